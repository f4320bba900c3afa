r"""A chat template that prevents control token injection, implemented as column expressions.

A turn is ``<|im_start|>ROLE\nTEXT<|im_end|>\n``. In message text, an extra backslash is inserted
between any ``<`` and ``|`` separated by zero or more backslashes. This escapes every control token,
is fully reversible, and leaves all other text unchanged. Roles are percent-encoded.
"""

from __future__ import annotations

import operator
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_sort,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from tallybank.llm.expressions import extract_spans, find_all, let, prefix_scan

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"

_TURN_PATTERN = rf"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}"


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def render_chat(turns: Column) -> Column:
    """Render ``(role, text)`` structs into a struct of ``formatted`` and ``loss_spans``.

    Spans are 0-based code point offsets covering the assistant's text, excluding turn markers.
    """

    def render_turn(turn: Column) -> Column:
        header = concat(lit(TURN_START), url_encode(turn["role"]), lit("\n"))
        return struct(
            concat(header, escape(turn["text"]), lit(TURN_END)).alias("whole"),
            length(header).alias("head_length"),
            (turn["role"] == TRAINED_ROLE).alias("trained"),
        )

    def get_loss_span(part: Column, end: Column) -> Column:
        start = end - length(part["whole"]) + part["head_length"]
        return when(
            part["trained"],
            struct(start.alias("start"), (end - len(TURN_END)).alias("end")),
        )

    def concat_turns(parts: Column) -> Column:
        ends = prefix_scan(
            transform(parts["whole"], lambda text: length(text)), operator.add
        )
        return struct(
            array_join(parts["whole"], "").alias("formatted"),
            array_compact(zip_with(parts, ends, get_loss_span)).alias("loss_spans"),
        )

    return let(transform(turns, render_turn), concat_turns)


def parse_chat(formatted: Column) -> Column:
    """Parse a rendered conversation back into ``(role, text)`` structs."""
    return zip_with(
        find_all(formatted, _TURN_PATTERN, 1),
        find_all(formatted, _TURN_PATTERN, 2),
        lambda role, text: struct(
            url_decode(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Unescape and concatenate the text covered by the loss spans."""
    return array_join(
        transform(extract_spans(formatted, loss_spans), lambda t: unescape(t)), ""
    )


def compute_checksums(chats: DataFrame) -> DataFrame:
    """Parse formatted chats and compute checksums of their turns and loss text.

    Partial checksums cannot be merged, so multipart conversations are aggregated into one row.
    """
    turns = col("turns")
    lines = transform(turns, lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    parts = chats.withColumn("turns", parse_chat(col("formatted"))).withColumns(
        {
            "n_turns": size(turns).cast("long"),
            "formatted_chars": length("formatted").cast("long"),
            "lines": array_join(lines, ""),
            "trained": extract_loss_text(col("formatted"), col("loss_spans")),
        }
    )

    def concat_in_order(name: str) -> Column:
        return array_join(array_sort(collect_list(struct("part", name)))[name], "")

    multipart_chats = (
        parts.where("n_parts > 1")
        .groupBy("conv_id", "leaf_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
            *(concat_in_order(name).alias(name) for name in ("lines", "trained")),
        )
    )
    single_part_chats = parts.where("n_parts = 1").select(multipart_chats.columns)
    return single_part_chats.union(multipart_chats).select(
        "conv_id",
        "n_turns",
        sha2("lines", 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
