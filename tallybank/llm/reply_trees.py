"""Convert reply trees into conversations using only built-in Spark functions.

``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
Each self-join doubles the distance from a message to its known ancestor (pointer jumping), so a
thread of depth d reaches its root in log2(d) iterations. This yields the path score of every leaf.
The same ancestor tables are then used to expand the paths of the top leaves. Only ids and scores
are shuffled in these steps; texts are joined at the end. Very long paths are formatted in parts,
so no task has to collect an entire thread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from tallybank.llm import chat_template
from tallybank.llm.expressions import text_or_empty
from tallybank.operators.common.frames import skew_join
from tallybank.sources.scratch import materialize, materialize_result

TURNS_PER_PART = 1024


def thread_turns(turns: DataFrame) -> DataFrame:
    """Convert a flat log of ``conv_id``, ``turn``, ``role`` and ``text`` into messages.

    Each row's parent is the previous row. No rows are dropped: null turns sort last, and ties on
    turn are ordered by role and text. Row numbers for long logs are computed in blocks of turns.
    """
    block = struct("conv_id", expr(f"turn DIV {TURNS_PER_PART} AS number")).alias(
        "block"
    )
    rows = turns.select(block, "conv_id", "turn", "role", "text")
    block_window = Window.partitionBy("block.conv_id").orderBy(
        asc_nulls_last("block.number")
    )
    preceding_count = F.sum("count").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        rows.groupBy("block").count().select("block", preceding_count.alias("earlier"))
    )
    turn_window = Window.partitionBy("block").orderBy("turn", "role", "text")
    numbered = rows.join(
        block_offsets.where("earlier > 0"), "block", "left"
    ).withColumn("n", coalesce("earlier", lit(0)) + row_number().over(turn_window))
    return numbered.selectExpr(
        "conv_id",
        "n AS message_id",
        "nullif(n - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def format_reply_trees(
    messages: DataFrame,
    max_branches: int | None = 1,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format the top ``max_branches`` root-to-leaf paths per ``conv_id``, or all paths if None.

    Returns ``conv_id``, ``leaf_id``, ``score`` (the mean over the path), ``formatted`` and
    ``loss_spans``; see ``chat_template``. Ties are broken by longer path, then by lower leaf id.

    A path with more than ``turns_per_part`` messages is split into ``n_parts`` rows, each with its
    own spans. Concatenating their texts in ``part`` order gives the full conversation.

    Null roles and texts are treated as empty, and null scores as 0. Null is a valid ``conv_id`` or
    ``message_id``, but a message with a null or unknown parent is a root. Rows with the same ids
    are deduplicated, keeping the highest score. Messages in or below a cycle have no root and are
    excluded. Texts are never truncated. Empty input returns no rows. Other columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")

    def format_paths() -> DataFrame:
        nodes = materialize(_deduplicate_nodes(messages))
        ancestors = _build_ancestor_tables(nodes)
        leaves = materialize(_select_top_leaves(ancestors, max_branches))
        sorted_turns = array_sort(collect_list(struct(-col("height"), "role", "text")))
        part = expr(f"(depth - 1 - height) DIV {turns_per_part} AS part")
        n_parts = expr(f"(depth - 1) DIV {turns_per_part} + 1 AS n_parts")
        parts = (
            skew_join(
                _expand_paths(leaves, ancestors),
                nodes.select("node", "role", "text"),
                "node",
            )
            .groupBy(
                "leaf.conv_id", col("leaf.id").alias("leaf_id"), "score", part, n_parts
            )
            .agg(sorted_turns.alias("turns"))
        )
        rendered = inline(array(chat_template.render_chat(col("turns"))))
        return parts.select("conv_id", "leaf_id", "score", "part", "n_parts", rendered)

    return materialize_result(messages.sparkSession, format_paths)


def _deduplicate_nodes(messages: DataFrame) -> DataFrame:
    parent_id = col("parent_id").cast(messages.schema["message_id"].dataType)
    content = struct(
        coalesce(col("score").cast("double"), lit(0.0)).alias("score"),
        when(parent_id.isNotNull(), struct("conv_id", parent_id.alias("id"))).alias(
            "parent"
        ),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    by_node = messages.groupBy(
        struct("conv_id", col("message_id").alias("id")).alias("node")
    )
    return by_node.agg(F.max(content).alias("content")).select("node", "content.*")


def _build_ancestor_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build tables where table ``i`` maps each node to its ``ancestor`` ``2**i`` levels up.

    ``ancestor`` is null past the root. ``depth`` and ``total`` are the message count and score sum
    from the node up to, but excluding, that ancestor.
    """
    parent_lookup = nodes.selectExpr("node AS parent", "node AS ancestor")
    level = skew_join(
        nodes.drop("role", "text"), parent_lookup, "parent", "left"
    ).selectExpr("node", "ancestor", "1L AS depth", "score AS total")
    tables, prev_n_unresolved = [], None
    while True:
        tables.append(level := materialize(level))
        unresolved = level.where("ancestor IS NOT NULL")
        # In a forest every iteration resolves some node's root, so no progress means only cycles remain.
        if (n_unresolved := unresolved.count()) in (0, prev_n_unresolved):
            return tables
        next_hop = level.toDF("ancestor", "next_ancestor", "more_depth", "more_total")
        doubled = skew_join(unresolved, next_hop, "ancestor").selectExpr(
            "node", "next_ancestor", "depth + more_depth", "total + more_total"
        )
        level = level.where("ancestor IS NULL").union(doubled)
        prev_n_unresolved = n_unresolved


def _select_top_leaves(
    ancestors: list[DataFrame], max_branches: int | None
) -> DataFrame:
    parents = ancestors[0].selectExpr("ancestor AS node").distinct()
    rooted_leaves = (
        ancestors[-1].where("ancestor IS NULL").join(parents, "node", "left_anti")
    )
    leaves = rooted_leaves.selectExpr("node AS leaf", "total / depth AS score", "depth")
    if max_branches is None:
        return leaves
    # Spark pushes down the rank limit, so each task shuffles only its top rows per tree.
    rank_window = Window.partitionBy("leaf.conv_id").orderBy(
        desc("score"), desc("depth"), "leaf.id"
    )
    return leaves.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= max_branches
    )


def _expand_paths(leaves: DataFrame, ancestors: list[DataFrame]) -> DataFrame:
    """Return one row per ``node`` on each leaf's path, with its ``height`` above the leaf.

    Each height is reached as a sum of power-of-two jumps.
    """
    paths = leaves.selectExpr("leaf", "score", "depth", "leaf AS node", "0L AS height")
    for level, table in reversed(list(enumerate(ancestors[:-1]))):
        stack_expr = f"stack(2, node, height, ancestor, height + {1 << level}L) AS (node, height)"
        paths = (
            skew_join(paths, table.select("node", "ancestor"), "node")
            .selectExpr("leaf", "score", "depth", stack_expr)
            .where("node IS NOT NULL")
        )
    return paths
