"""Filter rows against a table of 64-bit hashes without shuffling the text of non-matching rows.

The hashes are stored in a blocked Bloom filter that keeps all bits of a key in one word (Putze et
al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). The filter is a table of *pages*
(arrays of words) and is broadcast, so each row is tested in the task that reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, struct

from tallybank.functions.bitmaps import bit_mask
from tallybank.operators.common.frames import skew_join
from tallybank.sources.scratch import materialize

BITS_PER_KEY = 5
PAGE_WORDS = 64
# One word per key gives a false positive rate of 1 in 10,000, but the filter is capped at 64 MB.
# At 50 million keys the rate is about 2%.
MAX_PAGES = 1 << 17


def with_candidate_flag(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Add a ``suspect`` flag for rows whose key may be in the single-column DataFrame ``keys``.

    False positives are rare but possible, so follow up with an exact join. ``keys`` is read twice
    and should be materialized.
    """
    key = keys.columns[0]
    n_pages = min(keys.count() // PAGE_WORDS + 1, MAX_PAGES)
    # Each bit position uses six bits of the hash; the remaining bits select the word.
    mask = " | ".join(
        bit_mask(f"shiftright({key}, {6 * n})") for n in range(BITS_PER_KEY)
    )
    word_index = f"pmod(shiftright({key}, {6 * BITS_PER_KEY}), {n_pages * PAGE_WORDS})"
    page = expr(f"{word_index} DIV {PAGE_WORDS} AS page")
    word_offset = f"int({word_index} % {PAGE_WORDS})"
    bloom_pages = (
        keys.dropna()
        .groupBy(page, expr(f"{word_offset} AS word"))
        .agg(expr(f"bit_or({mask}) AS bits"))
        .groupBy("page")
        .agg(expr("map_from_entries(collect_list(struct(word, bits))) AS used"))
        .selectExpr(
            "page",
            f"transform(sequence(0, {PAGE_WORDS - 1}), n -> nvl(used[n], 0)) bits",
        )
    )
    probed = df.select("*", page).join(broadcast(bloom_pages), "page", "left")
    return probed.selectExpr(
        *df.columns, f"((({mask}) & ~bits[{word_offset}]) = 0) IS TRUE AS suspect"
    )


def exclude_keys(documents: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is not in ``keys``. Inputs may have any column names."""
    keys = materialize(keys.toDF("key").distinct())
    flagged = with_candidate_flag(
        documents.select(struct("*").alias("row"), key.alias("key")), keys
    )
    false_positives = skew_join(flagged.where("suspect"), keys, "key", "left_anti")
    return flagged.where("NOT suspect").unionByName(false_positives).select("row.*")
