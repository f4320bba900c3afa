"""Exact Jaccard similarity self-join on word shingles, using R-trees of count vectors.

Shingle sets are partitioned by ``assign_neighbourhoods``, and each neighbourhood is split into
*tiles* that fit in one task. A task indexes a tile's count vectors in an R-tree, queries it with
each set from the same or another tile, and verifies the candidate pairs against their actual
shingles. It returns a spanning forest rather than all matching pairs, and skips pairs that are
already connected. A very large cluster of near-duplicates is therefore merged tile by tile, without
pairwise comparisons between its tiles.

Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from tallybank.llm.batches import lengths_to_offsets, concat_ranges
from tallybank.llm.count_tree import CountRTree, count_vectors, is_similar
from tallybank.llm.neighbourhoods import (
    build_candidate_sets,
    assign_neighbourhoods,
    row_key,
    prefilter_documents,
)
from tallybank.llm.selection import with_candidate_flag, exclude_keys
from tallybank.operators.common.components import build_star_forest, with_component
from tallybank.operators.common.frames import skew_join, union_all
from tallybank.sources.scratch import materialize, materialize_result

TILE_SHINGLES = 1 << 19
# Minimum weight of a set when sizing tiles, which also bounds the number of sets per tile.
MIN_SET_WEIGHT = 512


def cluster_similar_documents(
    documents: DataFrame,
    k: int = 5,
    percent: int = 75,
    count_links: bool = False,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and the ``row_key`` hash for each row.

    Each document is represented by its set of ``k``-word shingles; a shorter text is one shingle.
    Two documents are linked if their intersection is at least ``percent`` percent of their union.
    ``component_id`` is the lowest ``doc_id`` in the component, and ``is_first`` flags the
    component's representative row. ``count_links`` adds ``n_links``, the number of directly linked
    rows, which requires comparing every pair within a cluster of near-duplicates.

    Texts are compared in full. A null text or one without words has no shingles and no links. Each
    row is a separate document, so duplicate rows link like any other exact duplicates. A row with a
    null ``doc_id`` gets its component's ID, or null if there is none. Empty input returns no rows.
    Other columns are ignored.
    """
    if k < 1 or not 0 < percent <= 100:
        raise ValueError("k must be positive and percent between 1 and 100")

    def build_clusters() -> DataFrame:
        rows = prefilter_documents(documents, k, percent)
        copy_counts = (
            rows.where("size > 0").groupBy("set_id").agg(count("*").alias("copies"))
        )
        sets = build_candidate_sets(documents, rows, k)
        members = assign_neighbourhoods(sets, percent)
        tile_join = TileJoin(
            sets, percent, tile_shingles, copy_counts if count_links else None
        )
        links = (
            tile_join.all_links(members)
            if count_links
            else tile_join.spanning_links(members)
        )
        clustered = with_component(
            rows, "set_id", _connected_components(links), "component"
        )
        if count_links:
            link_counts = union_all(
                [links, copy_counts.selectExpr("set_id", "copies - 1 AS n_links")]
            )
            totals = link_counts.groupBy("set_id").agg(
                F.sum("n_links").alias("n_links")
            )
            clustered = skew_join(clustered, totals, "set_id", "left").fillna(
                {"n_links": 0}
            )
        return _assign_component_ids(clustered, *["n_links"] * count_links)

    return materialize_result(documents.sparkSession, build_clusters)


def drop_near_duplicates(documents: DataFrame, **kwargs) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each component, preserving all columns."""
    row_counts = (
        cluster_similar_documents(documents, **kwargs)
        .groupBy("row_key", "is_first")
        .count()
    )
    duplicates = materialize(row_counts.where("NOT is_first OR count > 1"))
    unique_rows = exclude_keys(documents, row_key(), duplicates.select("row_key"))
    if (repeated_keys := duplicates.where("is_first")).isEmpty():
        return unique_rows
    # Representative rows with exact duplicates were excluded above, so restore one copy of each.
    keyed = documents.select(struct("*").alias("row"), row_key())
    restored = skew_join(keyed, repeated_keys, "row_key", "left_semi").dropDuplicates(
        ["row_key"]
    )
    return unique_rows.union(restored.select("row.*"))


class TileJoin:
    """Tiled similarity join that maps each linked ``set_id`` to a ``root`` it is connected to."""

    def __init__(
        self,
        sets: DataFrame,
        percent: int,
        tile_shingles: int,
        copy_counts: DataFrame | None,
    ):
        self.percent = percent
        self.tile_shingles = tile_shingles
        self.counting = copy_counts is not None
        shingles = sets.select("set_id", "shingles")
        self.payload = (
            shingles.join(copy_counts, "set_id") if self.counting else shingles
        )

    def spanning_links(self, members: DataFrame) -> DataFrame:
        """Return enough links to span each connected component.

        Each tile is self-joined. In neighbourhoods with multiple tiles, the resulting roots are
        re-tiled and joined again until they fit in one tile. Components that remain disconnected
        in those neighbourhoods are then compared exhaustively.
        """
        round_links, active, oversized = [], members, None
        while True:
            tiled = self._tiled(active, ["hood"], salt=len(round_links))
            within_tile = tiled.selectExpr(
                "set_id", "tile", "tile AS other", "set_id AS component"
            )
            round_links.append(self._join(within_tile))
            multi_tile = tiled.where("n_tiles > 1").select(*members.columns)
            if multi_tile.isEmpty():
                break
            oversized = oversized or multi_tile
            active = multi_tile.join(
                round_links[-1].where("set_id = root"), "set_id", "left_semi"
            )
        if oversized:
            components = _connected_components(union_all(round_links))
            round_links.append(
                self._between_tiles(
                    with_component(oversized, "set_id", components, "component")
                )
            )
        return union_all(round_links)

    def all_links(self, members: DataFrame) -> DataFrame:
        """Return links with ``n_links``, which sums per set to its number of linked rows."""
        return self._between_tiles(members.withColumn("component", col("set_id")))

    def _between_tiles(self, members: DataFrame) -> DataFrame:
        """Join every pair of tiles in a neighbourhood that could link two components.

        This is the top level of the index. Sets are blocked by size, and two blocks are compared
        only if their size ranges allow a match. A large component gets dedicated blocks, which are
        not compared with each other.
        """
        large_components = (
            members.groupBy("component")
            .agg(F.sum(_set_weight()).alias("weight"), count("*").alias("n"))
            .where((col("weight") >= self.tile_shingles / 2) & (col("n") > 1))
            .selectExpr("component", "component AS only_component")
        )
        size_class = floor(log("size") / math.log(200 / self.percent))
        bucketed = skew_join(members, large_components, "component", "left").withColumn(
            "class", size_class
        )
        tiled = self._tiled(bucketed, ["hood", "only_component", "class"])
        size_bounds = tiled.groupBy("hood", "block", "n_tiles", "only_component").agg(
            F.min("size").alias("least"), F.max("size").alias("most")
        )
        join_condition = f"""
            a.hood = b.hood AND (a.only_component = b.only_component) IS NOT TRUE
            AND 100 * least(a.most, b.most) >= {self.percent} * greatest(a.least, b.least)
        """
        pairs = size_bounds.alias("a").join(
            size_bounds.alias("b"), expr(join_condition)
        )
        block_pairs = pairs.selectExpr(
            "a.block", "b.block AS other_block", "b.n_tiles AS n_others"
        )
        replicated = skew_join(tiled, block_pairs, "block").selectExpr(
            "*", "explode(sequence(0L, n_others - 1)) AS part"
        )
        return self._join(
            replicated.withColumn("other", xxhash64("other_block", "part"))
        )

    def _tiled(self, members: DataFrame, keys: list[str], salt: int = 0) -> DataFrame:
        """Assign each set a ``block`` by ``keys`` and a ``tile``, splitting blocks as needed."""
        blocks = members.withColumn("block", xxhash64(to_json(struct(*keys))))
        n_tiles = ceil(
            F.sum(least(_set_weight(), lit(self.tile_shingles))) / self.tile_shingles
        )
        sized_blocks = skew_join(
            blocks, blocks.groupBy("block").agg(n_tiles.alias("n_tiles")), "block"
        )
        tile_index = pmod(xxhash64("set_id", lit(salt)), "n_tiles")
        return materialize(
            sized_blocks.withColumn("tile", xxhash64("block", tile_index))
        )

    def _join(self, assignments: DataFrame) -> DataFrame:
        """Group sets by unordered (``tile``, ``other``) pair and find the links in each group."""
        percent, count_links = self.percent, self.counting
        candidates = with_candidate_flag(
            self.payload, assignments.select("set_id")
        ).where("suspect")
        rows = assignments.select("set_id", "tile", "other", "component").join(
            candidates, "set_id"
        )
        pairs = rows.select(
            "*", least("tile", "other").alias("a"), greatest("tile", "other").alias("b")
        )
        return materialize(
            pairs.groupBy("a", "b").applyInArrow(
                lambda sets: _link_sets(sets, percent, count_links),
                "set_id long, root long, n_links long",
            )
        )


def _set_weight() -> Column:
    return greatest("size", lit(MIN_SET_WEIGHT))


def _link_sets(sets: pa.Table, percent: int, count_links: bool) -> pa.Table:
    """Query the R-tree of tile ``b`` with each set of tile ``a`` and verify the candidates."""
    sets = sets.sort_by("set_id")
    set_ids, tile, a, b = (
        sets[name].to_numpy() for name in ("set_id", "tile", "a", "b")
    )
    shingles = sets["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    points = count_vectors(shingles.flatten().to_numpy(), sizes)
    tokens = shingles.flatten().dictionary_encode().indices.to_numpy()
    token_counts = np.bincount(tokens)
    # Query by descending mean shingle frequency: the most typical set links the most others, so it
    # goes first and becomes the root.
    query_order = np.argsort(
        -np.add.reduceat(token_counts[tokens], offsets[:-1]) / sizes, kind="stable"
    )

    indexed = np.flatnonzero(tile == b)
    tree = CountRTree(points[indexed])
    in_query = np.zeros(len(token_counts), bool)
    roots = sets["component"].to_numpy().copy()
    visited = np.zeros(len(sets), bool)
    copy_counts = (
        sets["copies"].to_numpy() if count_links else np.ones(len(sets), np.int64)
    )
    n_links = np.zeros(len(sets), np.int64)
    for query in query_order[(tile == a)[query_order]]:
        visited[query] = True
        eligible = ~visited & (count_links | (roots != roots[query]))
        if not eligible[indexed].any():
            continue
        candidates = indexed[tree.search(points[query], percent)]
        if not len(candidates := candidates[eligible[candidates]]):
            continue
        in_query[tokens[offsets[query] : offsets[query + 1]]] = True
        is_shared = in_query[
            tokens[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_query[tokens[offsets[query] : offsets[query + 1]]] = False
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            is_similar(overlaps, sizes[query], sizes[candidates], percent)
        ]
        n_links[query] += copy_counts[matches].sum()
        n_links[matches] += copy_counts[query]
        roots[np.isin(roots, roots[matches])] = roots[query]
    return pa.table({"set_id": set_ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _connected_components(links: DataFrame) -> DataFrame:
    edges = links.selectExpr(
        "greatest(set_id, root) AS higher", "least(set_id, root) AS lower"
    )
    return build_star_forest(edges.where("higher > lower"))


def _assign_component_ids(clustered: DataFrame, *extra_columns: str) -> DataFrame:
    rows = clustered.withColumn("component", expr("if(size = 0, row_key, component)"))
    representatives = rows.groupBy("component").agg(
        expr("min(struct(doc_id IS NULL, doc_id, row_key)) AS first")
    )
    return skew_join(rows, representatives, "component").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        *extra_columns,
        "row_key = first.row_key AS is_first",
        "row_key",
    )
