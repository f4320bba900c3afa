"""Extract the main text of web pages with a recurrent block labeller.

A bidirectional LSTM processes a page's leaf blocks in order, so each is classified with the whole
page as context (based on Leonhardt et al., "Boilerplate Removal using a Neural Sequence Labeling
Model", 2020). It is trained on a bounded sample, and then applied to all pages in one pass without
a shuffle.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from tallybank.llm import lstm
from tallybank.llm.batches import chunks, lengths_to_offsets
from tallybank.llm.html_blocks import (
    KIND_BITS,
    BOILERPLATE_BITS,
    Page,
    vectorize_blocks,
    parse_page,
)
from tallybank.llm.page_layouts import SyntheticPageGenerator

SAMPLE_PAGE_BYTES = 100_000


def train_labeller(
    pages: DataFrame, sample_pages: int = 300, composed_pages: int = 2000, seed: int = 0
) -> lstm.Weights:
    """Train the labeller on up to ``sample_pages`` real and ``composed_pages`` synthetic pages.

    The sample is drawn by hash from the ``pages`` of up to ``SAMPLE_PAGE_BYTES``. A sampled page is
    used as a training example if it is labelled with ``data-main-text`` or its markup is
    unambiguous. The synthetic pages reuse the sample's text in other layouts, and are sufficient on
    their own if the sample is empty.
    """
    sampled = [parse_page(html) for html in _sample_pages(pages, sample_pages, seed)]
    generator = SyntheticPageGenerator(
        [text for page in sampled for text in page.texts], seed
    )
    examples = sampled + [parse_page(generator.page()) for _ in range(composed_pages)]
    labelled = [
        (page, labels)
        for page in examples
        if (labels := _infer_labels(page)) is not None
    ]
    train_pages, labels = zip(*labelled)
    features = _split_by_page(vectorize_blocks(list(train_pages)), train_pages)
    return lstm.train(list(zip(features, labels)), seed=seed)


def predict_main_texts(htmls: list[str | None], weights: lstm.Weights) -> list[str]:
    """Return the blocks classified as main text for each page, joined by spaces."""
    pages = [parse_page(html) for html in htmls]
    lengths = np.array([len(page.texts) for page in pages])
    is_main = lstm.logits(weights, vectorize_blocks(pages), lengths) > 0
    return [
        " ".join(compress(page.texts, mask))
        for page, mask in zip(pages, _split_by_page(is_main, pages))
    ]


def extract_main_text(pages: DataFrame, weights: lstm.Weights) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    The text is empty if the page is null, empty or all boilerplate. Malformed markup is parsed on a
    best-effort basis. Each input row produces one output row, including duplicates and rows with a
    null id or URL. A block with a logit of exactly zero is excluded. An empty input produces no
    rows. Other columns are ignored.
    """

    def extract_batches(batches):
        for chunk in chunks(batches, "html"):
            texts = pa.array(
                predict_main_texts(chunk["html"].to_pylist(), weights), pa.string()
            )
            yield chunk.drop_columns("html").append_column("text", texts)

    input_df = pages.select("page_id", "url", "html")
    return input_df.mapInArrow(
        extract_batches, input_df.drop("html").schema.add("text", "string")
    )


def _sample_pages(pages: DataFrame, size: int, seed: int) -> list[str]:
    """Sample distinct pages, prefiltering by hash so that few rows are sent even with many tasks."""
    html_hash = xxhash64("html", lit(seed))
    downsampled = pages.select("html").where(
        pmod(html_hash, lit(pages.count() // (2 * size + 1) + 1)) == 0
    )
    eligible = downsampled.where(octet_length("html") <= SAMPLE_PAGE_BYTES).distinct()
    return [html for (html,) in eligible.orderBy(html_hash).limit(size).collect()]


def _infer_labels(page: Page) -> np.ndarray | None:
    """Return explicit labels, or infer them if every block is in an article or known boilerplate."""
    if not page.texts:
        return None
    if page.labels is not None:
        return page.labels
    in_article = (
        page.paths & (KIND_BITS["article"] | KIND_BITS["inner_article"])
        == KIND_BITS["article"]
    )
    boilerplate = page.paths & BOILERPLATE_BITS
    is_header_headline = (boilerplate == KIND_BITS["header"]) & (
        page.paths & KIND_BITS["headline"] > 0
    )
    is_main = in_article & ((boilerplate == 0) | is_header_headline)
    return is_main if is_main.any() and (in_article | (boilerplate > 0)).all() else None


def _split_by_page(rows: np.ndarray, pages: list[Page]) -> list[np.ndarray]:
    return np.split(rows, lengths_to_offsets([len(page.texts) for page in pages])[1:-1])
