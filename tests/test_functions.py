"""Check column expressions against pure-Python reference implementations."""

from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from tallybank.functions.bitmaps import bit_mask, word_index
from tallybank.functions.money import card_sum, money_sum, rounded_mean
from tallybank.functions.text_forms import parse_typed_value
from tallybank.schema import AMOUNT, BALANCE, DATE, FLAG, ID, INTEGER
from tests.support.one_by_one import parse_value

# Synthetic input strings, both valid and deliberately malformed.
TEXTS = [
    *[
        None,
        "",
        " ",
        "null",
        "-",
        "+1",
        "--1",
        "1 1",
        "1e3",
        "0x1",
        "1L",
        "١٢",
        "7\n",
        "\t7",
        "\u00a07",
    ],
    *[
        "0",
        "-0",
        " 007 ",
        "0" * 60 + "1",
        "2147483647",
        "2147483648",
        "-2147483648",
        "9" * 60,
    ],
    *[
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "-9223372036854775809",
    ],
    *[
        "4.0",
        ".5",
        "5.",
        "12,50",
        "0.005",
        "-0.005",
        "0.004" + "9" * 60,
        "NaN",
        "1.2.3",
    ],
    *[
        "99999.99",
        "99999.994",
        "99999.995",
        "-99999.995",
        "99999999.994",
        "99999999.995",
    ],
    *[
        "2023-04-30",
        " 2024-02-29 ",
        "2023-02-29",
        "2023-04-31",
        "2023-7-4",
        "2023-13-01",
        "2023-01",
    ],
    *[
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "10000-01-01",
        "2023-01-01T00:00",
    ],
    *["true", " FALSE ", "tRuE", "t", "yes", "falſe"],
]


def _parse_or_none(text, data_type):
    try:
        return parse_value(text, data_type)
    except ValueError:
        return None


@pytest.mark.parametrize(
    "data_type", [ID, INTEGER, AMOUNT, BALANCE, DATE, FLAG], ids=str
)
def test_parse_typed_value_enforces_strict_formats(spark, data_type):
    input_df = spark.range(1).select(explode(lit(TEXTS)).alias("text"))
    parsed = input_df.select(
        "text", parse_typed_value(col("text"), data_type).alias("value")
    ).toArrow()
    assert parsed.to_pylist() == [
        {"text": text, "value": _parse_or_none(text, data_type)} for text in TEXTS
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**9), 10**9), st.integers(1, 200)),
        min_size=20,
        max_size=40,
    )
)
@example([(344996, 100000), (345, 100), (-345, 100), (-1, 200), (0, 3), (2**31 - 1, 1)])
def test_mean_rounds_half_up_without_double_rounding(spark, pairs):
    totals_df = spark.sql(f"VALUES {', '.join(map(str, pairs))} AS t(total, n)")
    for scale in (1, 2):
        mean = rounded_mean(col("total"), col("n"), 12, scale)
        for total, count, actual in totals_df.withColumn("mean", mean).collect():
            unscaled = int(abs(Fraction(total, count)) * 10**scale + Fraction(1, 2))
            assert actual == Decimal(unscaled if total >= 0 else -unscaled).scaleb(
                -scale
            )


def test_mean_of_empty_input_is_null(spark):
    assert (
        spark.range(0).agg(rounded_mean(F.sum("id"), F.count("id"), 12, 2)).first()[0]
        is None
    )


def test_sums_preserve_decimal_precision(spark):
    amounts_df = spark.range(100_000).select(lit(Decimal("99999.99")).alias("amount"))
    assert set(amounts_df.agg(card_sum("amount"), money_sum("amount")).first()) == {
        Decimal("9999999000.00")
    }


def test_bitmap_positions_are_unique_per_value_and_set(spark):
    values = [*range(-130, 130), -(2**63), 2**63 - 1]
    members_df = spark.range(64).select(
        col("id").alias("set"), explode(lit(values)).alias("n")
    )
    positions_df = members_df.selectExpr(
        word_index("n", "set"), bit_mask("n")
    ).distinct()
    assert positions_df.count() == 64 * len(values)
