"""Convert text to token ids using a pretrained vocabulary from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tallybank.llm.batches import (
    chunks,
    from_binary,
    lengths_to_offsets,
    to_binary,
    to_lists,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# A worker clears its cache of encoded words once it exceeds this size.
MEMORY_BYTES = 32 << 20
CHUNK_BYTES = 3 << 20
WORDS_PER_STRING, STRINGS_PER_CALL = 64, 64


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, loaded once and broadcast so executors do not need the file."""

    definition: str
    size: int
    splits_at_spaces: bool

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a tokenizer file, defaulting to the byte-level BPE in ``TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        definition = Path(path).read_text("utf-8")
        size = Tokenizer.from_str(definition).get_vocab_size()
        return cls(definition, size, _splits_at_spaces(json.loads(definition)))

    @property
    def dtype(self) -> np.dtype:
        """The narrowest dtype (uint16 or uint32) that holds every token id."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")


def _splits_at_spaces(config: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer, whose tokens never span two words."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or not re.fullmatch("[!-~]+", token["content"])
            for token in config.get("added_tokens", [])
        )
    )


class WordEncoder:
    """Caches the token ids of each distinct word and encodes texts by concatenating them.

    Texts are split only where a byte-level tokenizer always splits, so the result is identical to
    encoding the whole text, at a fraction of the cost.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        token_to_id = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int64)
        self.token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        self.dtype = np.min_scalar_type(len(self.token_bytes))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = from_binary(texts)
        boundaries = self._sparing_special_tokens(
            _word_boundaries(data, offsets), data, offsets
        )
        words = to_binary(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _sparing_special_tokens(
        self, boundaries: np.ndarray, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Drop boundaries inside texts containing a special token, so the tokenizer recognises it."""
        for special_token in self.tokenizer.get_added_tokens_decoder().values():
            if special_token.content.encode() in data.tobytes():
                has_token = np.asarray(
                    pc.match_substring(to_binary(data, offsets), special_token.content)
                )
                row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
                boundaries = np.union1d(
                    boundaries[:-1][~has_token[row_indices]], offsets
                )
        return boundaries

    def _forget(self) -> None:
        id_type = pa.from_numpy_dtype(self.dtype)
        self.words, self.ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(id_type)
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self.words.nbytes + self.ids.nbytes > MEMORY_BYTES:
            self._forget()
        input_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        data, offsets = from_binary(words)
        # Sort cache misses by first byte so that words with a leading space are adjacent.
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[np.argsort(data[offsets[misses]], kind="stable")]
        cache_indices[misses], new_words = len(self.words) + np.arange(
            len(misses)
        ), words.take(misses)
        self.ids = pa.concat_arrays([self.ids, self._encode_apart(new_words)])
        self.words = pa.concat_arrays([self.words, new_words])
        return self.ids.take(cache_indices)

    def _encode_apart(self, words: pa.Array) -> pa.Array:
        data, offsets = from_binary(words)
        # The tokenizer is faster on a few long strings, so concatenate words it will split anyway.
        boundaries = offsets[1:-1]
        can_merge = _is_graphic_ascii(data[boundaries - 1]) & (
            data[boundaries] == ord(" ")
        )
        can_merge[::WORDS_PER_STRING] = False
        strings = to_binary(data, np.r_[0, boundaries[~can_merge], len(data)]).cast(
            pa.string()
        )
        inputs = strings.to_numpy(zero_copy_only=False).tolist()
        flat_ids = []
        for start in range(0, len(inputs), STRINGS_PER_CALL):
            (encoding,) = self.tokenizer.encode_batch_fast(
                [inputs[start : start + STRINGS_PER_CALL]],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            flat_ids += encoding.ids
        ids = np.array(flat_ids, self.dtype)
        # Tokens match the input byte for byte, so every word boundary is also a token boundary.
        return to_lists(
            ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        )


def _is_graphic_ascii(data: np.ndarray) -> np.ndarray:
    return (data >= ord("!")) & (data <= ord("~"))


def _word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets of text boundaries and guaranteed token boundaries."""
    is_graphic = _is_graphic_ascii(data)
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    # Split after a run of ASCII letters, and between a graphic character and whitespace.
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[1:-1] |= is_graphic[:-1] & (is_space | is_newline)[1:]
    # Split after a single newline that precedes a letter.
    is_boundary[2:-1] |= is_graphic[:-2] & is_newline[1:-1] & is_letter[2:]
    is_boundary[offsets] = True
    # Split before a space that precedes a letter in the same text.
    is_boundary[:-2] |= is_space[:-1] & is_letter[1:] & ~is_boundary[1:-1]
    return np.flatnonzero(is_boundary)


class TextEncoder:
    """Encodes whole texts, for tokenizers whose tokens may depend on neighbouring words."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            np.array(
                self.tokenizer.encode(text or "", add_special_tokens=False).ids,
                np.uint32,
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids_per_text), lengths_to_offsets(
            [len(ids) for ids in ids_per_text]
        )


def tokenize(documents: DataFrame, vocabulary: Vocabulary, end_id: int) -> DataFrame:
    """Return each row's ``doc_id`` and ``ids``, the text's token ids followed by ``end_id``.

    The ids are packed as ``vocabulary.dtype``. Null text is treated as empty and yields only
    ``end_id``.
    """
    tokenize_batches = make_batch_tokenizer(documents.sparkSession, vocabulary, end_id)
    return select_id_and_text(documents).mapInArrow(
        tokenize_batches, "doc_id long, ids binary"
    )


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), "text")


def make_batch_tokenizer(
    spark: SparkSession, vocabulary: Vocabulary, end_id: int
) -> Callable:
    """Build the ``mapInArrow`` function that ``tokenize`` uses to convert text batches to ids."""
    if not 0 <= end_id < vocabulary.size:
        raise ValueError(
            f"the end id {end_id} is not in a vocabulary of {vocabulary.size} ids"
        )
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    worker_state = spark.sparkContext.broadcast({"definition": vocabulary.definition})
    dtype = vocabulary.dtype
    encoder_cls = WordEncoder if vocabulary.splits_at_spaces else TextEncoder

    def tokenize_batches(batches):
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for chunk in chunks(batches, "text", CHUNK_BYTES):
            if "encoder" not in worker_state.value:
                worker_state.value["encoder"] = encoder_cls(
                    _load_whole_text_tokenizer(worker_state.value["definition"])
                )
            ids, offsets = worker_state.value["encoder"].encode(chunk["text"])
            terminated_ids = np.insert(ids.astype(dtype), offsets[1:], end_id)
            packed = to_binary(terminated_ids, offsets + np.arange(len(offsets)))
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": packed})

    return tokenize_batches


def _load_whole_text_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
