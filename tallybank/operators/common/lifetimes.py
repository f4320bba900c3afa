"""Point-in-time lookups of rows as of each command's ``seq``.

Rows inserted or deleted during a batch have a *lifetime*: ``inserted_at`` and ``deleted_at``, the
``seq`` of the commands that inserted and deleted them. A row is visible to a command whose ``seq``
is in that range, inclusive. Rows without these columns are visible to every command and need only
a plain equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tallybank.operators.common.frames import skew_join

BEGINNING, END = -(2**63), 2**63 - 1
LIFETIME_COLUMNS = ("inserted_at", "deleted_at")

# One row per interval size, 2**bits, that fits in [first, last].
_DYADIC_LEVELS_SQL = "explode(sequence(0, length(bin(last - first + 1)) - 1)) AS bits"


def get_lifetime_columns(df: DataFrame) -> tuple[str, ...]:
    """Return the lifetime column names, or an empty tuple if ``df`` lacks them."""
    return LIFETIME_COLUMNS if LIFETIME_COLUMNS[0] in df.columns else ()


def with_lifetime(df: DataFrame) -> DataFrame:
    """Add an unbounded lifetime unless ``df`` already has lifetime columns."""
    if get_lifetime_columns(df):
        return df
    return df.withColumns({"inserted_at": lit(BEGINNING), "deleted_at": lit(END)})


def look_up(commands: DataFrame, lookup: DataFrame, key: str, *exprs: str) -> DataFrame:
    """Add SQL ``exprs`` from the one visible row matching each command's ``key``, or nulls."""
    lifetime = [f"{name} AS _{name}" for name in get_lifetime_columns(lookup)]
    is_visible = expr("seq BETWEEN _inserted_at AND _deleted_at") if lifetime else None
    joined = skew_join(
        commands, lookup.selectExpr(key, *exprs, *lifetime), key, "left", is_visible
    )
    return joined.drop("_inserted_at", "_deleted_at") if lifetime else joined


def look_up_max(
    commands: DataFrame, lookup: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Add the maximum ``value_col`` over visible rows matching each command's ``key``, or null.

    With lifetimes, a direct join on the key could be many-to-many. To avoid that, each lifetime is
    split into dyadic intervals (aligned ``seq`` ranges with power-of-two sizes, indexed by
    ``tile``), and a command reads the one interval of each size that contains it. Sizes are capped
    at the ``seq`` range of the key's commands, so a key looked up once has a single interval.
    """
    max_value = F.max(value_col).alias(value_col)
    if not get_lifetime_columns(lookup):
        return skew_join(commands, lookup.groupBy(key).agg(max_value), key, "left")

    bounds = commands.groupBy(key).agg(
        F.min("seq").alias("first"), F.max("seq").alias("last")
    )
    clipped = skew_join(lookup, bounds, key).selectExpr(
        key,
        value_col,
        "greatest(inserted_at, first) AS first",
        "least(deleted_at, last) AS last",
    )
    intervals = (
        split_into_dyadic_intervals(clipped).groupBy(key, "bits", "tile").agg(max_value)
    )
    probes = explode_enclosing_intervals(
        skew_join(commands.select("seq", key), bounds, key), "seq"
    )
    max_by_seq = (
        skew_join(probes, intervals, [key, "bits", "tile"])
        .groupBy("seq")
        .agg(max_value)
    )
    return commands.join(max_by_seq, "seq", "left")


def split_into_dyadic_intervals(df: DataFrame) -> DataFrame:
    """Explode ``[first, last]`` into the fewest dyadic intervals that cover it exactly.

    Each interval has size ``2**bits`` and index ``tile``.
    """
    return (
        df.where("first <= last")
        .selectExpr("*", _DYADIC_LEVELS_SQL)
        .selectExpr(
            "*",
            "shiftright(first - 1, bits) + 1 low",
            "shiftright(last + 1, bits) - 1 high",
        )
        .where("low <= high")
        # At each level, keep the first and last intervals that fit unless a larger one covers them.
        .selectExpr(
            "*",
            "explode(array(if(low % 2 <> 0, low, NULL), if(high % 2 = 0, high, NULL))) AS tile",
        )
        .where("tile IS NOT NULL")
    )


def explode_enclosing_intervals(df: DataFrame, point_col: str) -> DataFrame:
    """Emit each dyadic interval containing ``point_col``, up to the size of ``[first, last]``."""
    return df.selectExpr("*", _DYADIC_LEVELS_SQL).selectExpr(
        "*", f"shiftright({point_col}, bits) AS tile"
    )
