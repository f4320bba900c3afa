"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
Its output is materialized before the next stage starts, so losing an executor recomputes at most
part of one stage. See the operators for how nulls, empty texts, duplicate rows and empty tables are
handled. Extra document columns pass through every stage except the last.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallybank.llm.decontamination import drop_contaminated
from tallybank.llm.jaccard_join import drop_near_duplicates
from tallybank.llm.packing import pack_documents
from tallybank.llm.pii import redact_pii
from tallybank.llm.quality import drop_low_quality
from tallybank.llm.tables import read_table
from tallybank.llm.tokenizing import Vocabulary
from tallybank.sources.filesystem import temporary_folder
from tallybank.sources.scratch import (
    materialize_result,
    scratch_scope,
    get_shared_folder,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty, too short or repetitive documents, and outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from the corpus directory's ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` (null if the text is null)."""
    return redact_pii(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token ids a training sequence position."""
    return pack_documents(docs, Vocabulary.load())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus directory's ``documents`` table and return the packed chunks.

    Each intermediate table is deleted once the next is written, so at most two exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with ExitStack() as previous_stack:
        for name, stage in cleaning_stages:
            with ExitStack() as current_stack, scratch_scope(spark):
                temp_dir = current_stack.enter_context(
                    temporary_folder(spark, get_shared_folder(spark))
                )
                stage(spark, docs, sf_dir).write.parquet(f"{temp_dir}/{name}")
                docs = spark.read.parquet(f"{temp_dir}/{name}")
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
        return materialize_result(spark, lambda: final_stage(spark, docs, sf_dir))
