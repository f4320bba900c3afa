"""Evaluate document quality from text statistics using only built-in Spark functions.

Two fixed rules reject documents that are too short or too repetitive. The rest are compared with a
cohort of the same language and source: a document is rejected as an outlier if its feature vector
is too far from the cohort's robust centre. Baselines for code or German text, for example, are
therefore learned from the data rather than configured.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    min_by,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from tallybank.llm.expressions import WORD_PATTERN, find_all, let, text_or_empty
from tallybank.llm.outliers import fit_mcd, squared_mahalanobis
from tallybank.llm.selection import exclude_keys
from tallybank.operators.common.frames import skew_join
from tallybank.sources.scratch import materialize, materialize_result

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOL_PATTERN = "[#*$%&|<>]"

# Maps each feature expression to a lower bound on its spread. The square root stabilizes the
# variance of a proportion, and the smoothing constant in the denominator stops a single phone
# number in a short text from skewing the feature.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / (word_chars + 200))": 0.035,
    "sqrt(n_capitals / (word_chars + 200))": 0.06,
    "sqrt(n_non_letters / (word_chars + 200))": 0.06,
    "sqrt(n_dup_lines / (n_lines + 5))": 0.14,
    "sqrt(n_repeat_words / (n_words + 20))": 0.14,
}

# Ordered from most to least specific. Hashing the JSON form distinguishes null from any string.
_COHORT_KEYS = {
    "own_cohort": "xxhash64(2, to_json(struct(lang, source)))",
    "language_cohort": "xxhash64(1, to_json(struct(lang)))",
    "corpus_cohort": "xxhash64(0)",
}
_ROW_KEY = f"xxhash64(doc_id, text, {_COHORT_KEYS['own_cohort']})"


def count_repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Count the ``words`` covered by n-grams of length ``window`` that occur more than once."""

    def filter_repeated(ngrams: Column) -> Column:
        return F.filter(
            ngrams,
            lambda ngram, i: (ngram["run"] == get(ngrams, i - 1)["run"])
            | (ngram["run"] == get(ngrams, i + 1)["run"]),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda pos, i: least(pos - get(starts, i - 1), lit(window))
        )
        return aggregate(increments, lit(0), operator.add)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda ngram, pos: struct(ngram.alias("run"), pos.alias("at"))
        )
        starts = sort_array(let(sort_array(indexed), filter_repeated)["at"])
        return when(
            size(array_distinct(ngrams)) < size(ngrams),
            let(starts, count_covered_words),
        )

    ngrams = transform(
        sequence(lit(1), size(words) - window + 1),
        lambda pos: concat_ws(" ", F.slice(words, pos, window)),
    )
    return coalesce(when(size(words) > window, let(ngrams, count_from_ngrams)), lit(0))


def text_statistics(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules, computed over the full text."""

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\s]")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        find_all(text, WORD_PATTERN),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def evaluate_quality(
    documents: DataFrame,
    max_distance: float = 6.0,
    min_cohort: int = 30,
    support: float = 0.6,
) -> DataFrame:
    """Return a quality result for each row of ``documents``.

    Columns: ``doc_id``, the ``text_statistics``, ``base_failed`` (rejected by a fixed rule),
    ``distance`` (Mahalanobis, using the MCD estimate from the closest ``support`` fraction of the
    cohort), ``kept``, and ``row_key`` (a hash of the row).

    Rows that pass the fixed rules are compared within their language and source. If that cohort has
    fewer than ``min_cohort`` such rows, the comparison falls back to the language, then the whole
    corpus. If the corpus is also too small, or the row fails a fixed rule, ``distance`` is null and
    only the fixed rules apply.

    Null or empty text has no words and fails. A null ``lang`` or ``source`` is treated as its own
    value, and ``doc_id`` may be null or duplicated. Identical rows get identical results, and
    ``max_distance`` is inclusive. Empty input returns no rows. Other columns are ignored.
    """

    def score_documents() -> DataFrame:
        stats = materialize(_compute_document_stats(documents))
        valid_stats = stats.where("NOT base_failed")
        cohorts = materialize(_select_cohorts(valid_stats, min_cohort))
        vectors = valid_stats.select(explode(array(*_COHORT_KEYS)).alias("cohort"), "x")
        training_vectors = skew_join(
            vectors, cohorts.select("cohort").distinct(), "cohort", "left_semi"
        )
        model = skew_join(
            cohorts,
            fit_mcd(training_vectors, list(FEATURES.values()), support),
            "cohort",
        )
        is_outlier = coalesce(col("distance") > max_distance, lit(False))
        return (
            skew_join(stats, materialize(model), "own_cohort", "left")
            .withColumn(
                "distance", F.round(sqrt(squared_mahalanobis(len(FEATURES))), 3)
            )
            .withColumn("kept", ~col("base_failed") & ~is_outlier)
            .drop("x", *_COHORT_KEYS, *model.columns)
        )

    return materialize_result(documents.sparkSession, score_documents)


def drop_low_quality(documents: DataFrame, **settings) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns."""
    rejected = evaluate_quality(documents, **settings).where("NOT kept")
    return exclude_keys(documents, expr(_ROW_KEY), rejected.select("row_key"))


def _compute_document_stats(documents: DataFrame) -> DataFrame:
    too_repetitive = f"100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (
        documents.select(
            "doc_id",
            inline(array(text_statistics(text_or_empty()))),
            *(expr(f"{key} AS {name}") for name, key in _COHORT_KEYS.items()),
            expr(_ROW_KEY).alias("row_key"),
        )
        .withColumn("base_failed", expr(f"n_words < {MIN_WORDS} OR {too_repetitive}"))
        .withColumn("x", expr(f"if(base_failed, NULL, array({', '.join(FEATURES)}))"))
    )


def _select_cohorts(valid_stats: DataFrame, min_cohort: int) -> DataFrame:
    """Map each ``own_cohort`` to its most specific ``cohort`` with at least ``min_cohort`` rows."""
    cohort_levels = (
        valid_stats.groupBy(*_COHORT_KEYS)
        .count()
        .select(
            "own_cohort",
            "count",
            posexplode(array(*_COHORT_KEYS)).alias("width", "cohort"),
        )
    )
    eligible_cohorts = (
        cohort_levels.groupBy("cohort")
        .agg(F.sum("count").alias("n"))
        .where(col("n") >= min_cohort)
    )
    candidates = skew_join(cohort_levels, eligible_cohorts, "cohort").groupBy(
        "own_cohort"
    )
    return candidates.agg(min_by("cohort", "width").alias("cohort"))
