"""Corpus jobs, each of which applies one operator to a full table in a corpus directory.

Jobs return a compact summary of the operator's output, with checksums in place of large values, so
that runs can be compared. Call the operators directly to get the full IDs, spans and texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from tallybank.llm import pii, url_filter
from tallybank.llm.decontamination import flag_contaminated
from tallybank.llm.html_extraction import extract_main_text, train_labeller
from tallybank.llm.jaccard_join import cluster_similar_documents
from tallybank.llm.packing import pack_documents
from tallybank.llm.passages import find_repeated_passages
from tallybank.llm.quality import evaluate_quality
from tallybank.llm.reply_trees import format_reply_trees, thread_turns
from tallybank.llm.tables import read_table
from tallybank.llm.token_files import read_token_files, write_token_files
from tallybank.llm.tokenizing import Vocabulary
from tallybank.sources.scratch import resolve_output_folder


def token_shards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as Huffman-coded token shards, then read back and summarise them."""
    folder = resolve_output_folder(spark, output_dir)
    vocabulary = Vocabulary.load(tokenizer_file)
    write_token_files(
        read_table(spark, input_dir, "documents"), folder, vocabulary, end_id=0
    )
    stored = read_token_files(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts for the core kinds."""
    core_kinds = [recognizer.kind for recognizer in pii.CORE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return pii.with_pii(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def packed_sequences(
    spark: SparkSession, input_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the placement of each piece."""
    documents = read_table(spark, input_dir, "documents")
    return pack_documents(documents, Vocabulary.load(tokenizer_file)).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def copied_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find passages of at least 50 words copied from an earlier document, with or without edits."""
    passages = find_repeated_passages(read_table(spark, input_dir, "documents"))
    return passages.drop("version", "source_version")


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    clusters = cluster_similar_documents(read_table(spark, input_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics and its rule-based and outlier filter results."""
    return evaluate_quality(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text, even with some words replaced."""
    return flag_contaminated(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train the block labeller and use it to extract the main text of every page."""
    pages = read_table(spark, input_dir, "pages")
    texts = extract_main_text(pages, train_labeller(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def formatted_chats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format every conversation for training, including its loss mask spans."""
    return format_reply_trees(
        thread_turns(read_table(spark, input_dir, "conversations"))
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply the default allow/block rules to each page, following redirects and canonical links."""
    pages = read_table(spark, input_dir, "pages")
    rules = url_filter.create_rule_table(spark, url_filter.DEFAULT_RULES)
    return url_filter.evaluate_urls(
        pages, rules, url_filter.extract_declared_links(pages)
    )
