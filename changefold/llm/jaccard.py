"""An exact n-gram Jaccard self-join, as a blocked sparse product of the incidence matrix with its transpose.

Each matrix row is a distinct shingle set, and each entry of the product is the overlap of two rows. Rows are split
into blocks of bounded size, with similar rows colocated, and each pair of blocks is a tile that one task multiplies.

Prefix and size filtering limit the tiles a row is sent to. With columns ordered from rare to common, the first column
shared with a similar row must leave enough columns to meet the threshold. So only a row's prefix columns matter, and
each has a *reach*: the largest set size that could still match. All other products are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.folders import keeps_only_result, materialize
from changefold.llm.arrays import (
    from_lists,
    parent_indices,
    slice_by_weight,
    concat_ranges,
)
from changefold.llm.corpus import filter_by_doc_ids
from changefold.llm.shingles import shingle_sets
from changefold.llm.totals import with_prefix_sum
from changefold.operators.graph import connected_components
from changefold.operators.keyed import lookup_join, union_by_name

_ENTRIES_PER_ROW = 1024
_PRODUCTS_PER_BATCH = 1_000_000
_LEADERS_BLOCK = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their ``n_words``-word shingle sets have Jaccard similarity of at least ``min_percent``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words is one shingle; a null
    text or one without words has no shingles and matches nothing. A block has at most ``block_rows`` sets.
    """

    n_words: int = 5
    min_percent: int = 75
    block_rows: int = 128


@keeps_only_result
def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles`` and ``component_id`` (its cluster's minimum id) per document of ``deduplicate_by_id``.

    Large near-duplicate groups avoid an all-pairs comparison. Their rows are first compared only with the leaders of
    their hot columns; rows connected that way need no more edges, so only products that could add a connection follow.
    """
    sets = shingle_sets(docs, similarity.n_words, similarity.min_percent)
    members = _map_docs_to_sets(sets)
    matrix = _build_block_matrix(sets, members, similarity)
    leader_clusters = _cluster_by_leader(matrix, similarity)
    if leader_clusters is not None:
        labels = leader_clusters.select(F.col("one").alias("row"), "other")
        matrix = (
            matrix.join(labels, "row", "left")
            .withColumn("label", F.coalesce("other", "row"))
            .drop("other")
        )
        matrix = materialize(matrix)
    edges = _multiply_tiles(
        matrix, _candidate_tiles(matrix, similarity), similarity, spanning=True
    )
    components = connected_components(
        union_by_name(edges, leader_clusters)
    ).withColumnRenamed("node", "representative")
    return lookup_join(members, components, ["representative"]).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "representative").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    Pairs have ``one`` < ``other``, their ``overlap`` and their ``jaccard`` similarity; each set is identified by its
    minimum document id. The mapping has ``doc_id``, ``n_shingles`` and that id as ``representative``.
    """
    sets = shingle_sets(docs, similarity.n_words, similarity.min_percent)
    members = _map_docs_to_sets(sets)
    matrix = _build_block_matrix(sets, members, similarity)
    return (
        _multiply_tiles(
            matrix, _candidate_tiles(matrix, similarity), similarity, spanning=False
        ),
        members,
    )


def _map_docs_to_sets(sets: DataFrame) -> DataFrame:
    candidates = sets.filter("digest IS NOT NULL")
    min_ids = candidates.groupBy("digest").agg(F.min("doc_id").alias("representative"))
    members = lookup_join(candidates, min_ids, ["digest"], "inner").select(
        "doc_id", "n_shingles", "representative"
    )
    return materialize(
        members.union(
            sets.filter("digest IS NULL").select("doc_id", "n_shingles", "doc_id")
        )
    )


@keeps_only_result
def _build_block_matrix(
    sets: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build the matrix: each ``row`` with its ``size``, ``block``, ``label`` and shared ``columns``, rarest first."""
    distinct_sets = filter_by_doc_ids(
        sets.filter("digest IS NOT NULL"), members.filter("doc_id = representative")
    )
    entries = distinct_sets.select(
        F.col("doc_id").alias("row"),
        F.col("n_shingles").alias("size"),
        F.explode("shingles").alias("column"),
    )
    shared = materialize(entries.groupBy("column").count().filter("count > 1"))
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "column")))["column"]
    rows = (
        entries.join(shared, "column")
        .repartition("row")
        .groupBy("row", "size")
        .agg(by_rarity.alias("columns"))
    )
    rows = materialize(
        rows.filter(
            F.size("columns").cast("long") * 100
            >= similarity.min_percent * F.col("size")
        )
    )
    # Similar rows usually share their minimum hash, so this order puts most matches in diagonal tiles.
    weight = F.greatest(F.size("columns"), F.lit(_ENTRIES_PER_ROW))
    with_offsets = with_prefix_sum(
        rows, weight, [F.array_min("columns"), F.col("row")], "before"
    )
    block = F.floor(F.col("before") / (similarity.block_rows * _ENTRIES_PER_ROW))
    return with_offsets.select(
        "row", "size", block.alias("block"), F.col("row").alias("label"), "columns"
    )


def _prefix_entries(matrix: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Explode each row's prefix into one entry per ``column``, with its ``reach``."""
    percent = similarity.min_percent
    with_counts = matrix.withColumn("n_shared", F.size("columns").cast("long"))
    prefix_length = F.expr(f"int(n_shared - (size * {percent} + 99) div 100 + 1)")
    entries = with_counts.select(
        "*", F.posexplode(F.slice("columns", 1, prefix_length)).alias("place", "column")
    )
    max_match_size = F.expr(
        f"(n_shared - place) * {100 + percent} div {percent} - size"
    )
    return entries.select(
        "column", "row", "size", "block", "label", max_match_size.alias("reach")
    )


def _cluster_by_leader(
    matrix: DataFrame, similarity: SimilarityConfig
) -> DataFrame | None:
    """Return the components formed by matching rows with their hot columns' leaders, or ``None`` if none are hot."""
    entries = _prefix_entries(matrix, similarity)
    column_stats = entries.groupBy("column").agg(
        F.max_by("row", "reach").alias("leader"), F.count("*").alias("count")
    )
    hot_columns = materialize(
        column_stats.filter(F.col("count") > similarity.block_rows)
    )
    if hot_columns.isEmpty():
        return None
    block = F.col("block")
    leaders = F.lit(_LEADERS_BLOCK).cast("long")
    both_sides = F.stack(
        F.lit(2), "row", block, leaders, "leader", leaders, block
    ).alias("row", "side", "other_side")
    assignments = entries.join(hot_columns, "column").select(both_sides).distinct()
    return connected_components(
        _multiply_tiles(matrix, assignments, similarity, spanning=True)
    ).toDF("one", "other")


@keeps_only_result
def _candidate_tiles(matrix: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``row``, its block as ``side``, and each ``other_side`` that may hold a match with another label.

    Within a column, rows that share the leader's label probe only the remaining rows, never each other.
    """
    entries = _prefix_entries(matrix, similarity)
    labels = entries.groupBy("column").agg(
        F.max_by("label", "reach").alias("leading"),
        (F.min("label") < F.max("label")).alias("is_mixed"),
    )
    mixed = materialize(labels.filter("is_mixed").drop("is_mixed"))
    entries = materialize(
        entries.join(mixed, "column").withColumn(
            "leading", F.col("label") == F.col("leading")
        )
    )
    block_stats = entries.groupBy(
        "column", "leading", F.col("block").alias("other_side")
    ).agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("greatest_reach"),
        F.when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"),
    )
    probe_keys = F.when(F.col("leading"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    joined = entries.withColumn("leading", F.explode(probe_keys)).join(
        materialize(block_stats), ["column", "leading"]
    )
    candidates = joined.filter(
        "least_size <= reach AND size <= greatest_reach AND label IS DISTINCT FROM only_label"
    )
    return candidates.select(
        "row", F.col("block").alias("side"), "other_side"
    ).distinct()


def _multiply_tiles(
    matrix: DataFrame,
    assignments: DataFrame,
    similarity: SimilarityConfig,
    spanning: bool,
) -> DataFrame:
    """Return the edges between labels in each assigned tile; if ``spanning``, only a spanning forest per tile."""
    sides = ("side", "other_side")
    rows = assignments.join(matrix, "row").select(
        F.least(*sides).alias("low"),
        F.greatest(*sides).alias("high"),
        "side",
        "label",
        "size",
        "columns",
    )
    return rows.groupBy("low", "high").applyInArrow(
        lambda tile: _multiply_tile(tile, similarity.min_percent, spanning),
        "one long, other long, overlap long, jaccard double",
    )


def _multiply_tile(tile: pa.Table, min_percent: int, spanning: bool) -> pa.Table:
    left, right = (
        tile.filter(pc.equal(tile["side"], tile[side])) for side in ("low", "high")
    )
    overlaps = sparse_product(
        *from_lists(left["columns"]), *from_lists(right["columns"])
    )
    unions = left["size"].to_numpy()[:, None] + right["size"].to_numpy() - overlaps
    src, dst = np.meshgrid(
        left["label"].to_numpy(), right["label"].to_numpy(), indexing="ij", copy=False
    )
    is_candidate = src < dst if tile["low"][0] == tile["high"][0] else src != dst
    is_match = is_candidate & (100 * overlaps >= min_percent * unions)
    src = src[is_match]
    dst = dst[is_match]
    overlaps = overlaps[is_match]
    unions = unions[is_match]
    edges = pa.table(
        {
            "one": np.minimum(src, dst),
            "other": np.maximum(src, dst),
            "overlap": overlaps,
            "jaccard": overlaps / unions,
        }
    )
    return edges.filter(_spanning_forest_mask(src, dst)) if spanning else edges


def sparse_product(
    left_columns: np.ndarray,
    left_offsets: np.ndarray,
    right_columns: np.ndarray,
    right_offsets: np.ndarray,
) -> np.ndarray:
    """Count the columns each left row shares with each right row, for binary matrices in CSR format."""
    shape = (len(left_offsets) - 1, len(right_offsets) - 1)
    by_column = right_columns.argsort()
    right_columns = right_columns[by_column]
    right_rows = parent_indices(np.diff(right_offsets))[by_column]
    starts = np.searchsorted(right_columns, left_columns)
    counts = np.searchsorted(right_columns, left_columns, "right") - starts
    row_offsets = parent_indices(np.diff(left_offsets)) * shape[1]
    overlaps = np.zeros(shape[0] * shape[1], np.int64)
    for batch in slice_by_weight(counts, _PRODUCTS_PER_BATCH):
        cells = (
            np.repeat(row_offsets[batch], counts[batch])
            + right_rows[concat_ranges(starts[batch], counts[batch])]
        )
        overlaps += np.bincount(cells, minlength=len(overlaps))
    return overlaps.reshape(shape)


def _spanning_forest_mask(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return a mask of the edges that join previously separate components, using union-find."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node)) is not None:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    mask = np.zeros(len(src), bool)
    for idx, edge in enumerate(zip(src.tolist(), dst.tolist())):
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high], mask[idx] = low, True
    return mask
