"""Approximate maximum inner product search (MIPS) using LSH collision counting.

Implements Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search" (2015).
Each index shard stores the sorted projections of its vectors onto many random directions. A window is centred on
the query's projection in each direction, and a vector counts one collision for every window it falls in.
Vectors that reach the collision threshold become candidates and are scored exactly. Instead of rehashing at a
larger radius, the windows are widened (virtual rehashing) until the radius contains ``k`` candidates.

Vectors are scaled into the unit ball and mapped onto the unit sphere by adding one coordinate. The nearest
neighbour of a unit-length query is then the vector with the largest inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefold.folders import materialize
from changefold.llm.arrays import from_lists
from changefold.llm.corpus import deduplicate_by_id
from changefold.session import parallelism

# Window half-width in radii, chosen so that collision counts best discriminate between distances.
_HALF_WIDTH = 1.5
# Initial radius as a fraction of the query's mean distance to the shard, and the radius growth factor.
_FIRST_SHARE, _GROWTH = 0.125, 1.25
# Pilot queries per block, which use that initial radius. The rest start at the 75th percentile of the pilots'
# final relative distances.
_N_PILOTS = 12
_MAX_SHARD_ROWS = 32_768

_INDEX_SCHEMA = (
    "shard long, ids binary, vectors binary, lines binary, places binary, ranks binary"
)
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class IndexShard:
    """A shard of vectors with their sorted projections (``places``) and ``ranks`` along each direction in ``lines``."""

    ids: np.ndarray
    vectors: np.ndarray
    lines: np.ndarray
    places: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, n_lines: int, seed: int
    ) -> IndexShard:
        """Build a shard. Directions are drawn in orthogonal sets to reduce the variance of collision counts."""
        points = _lift_to_unit_sphere(vectors / _max_norm(vectors))
        dim = points.shape[1]
        rng = np.random.default_rng(seed)
        direction_sets = [
            rng.standard_normal((dim, min(dim, n_lines - offset)))
            for offset in range(0, n_lines, dim)
        ]
        lines = np.hstack(
            [np.linalg.qr(directions).Q for directions in direction_sets]
        ).T * math.sqrt(dim)
        projections = (lines @ points.T).astype(np.float32)
        ranks = projections.argsort(axis=1).argsort(axis=1).astype(np.uint16)
        return cls(ids, vectors, lines, np.sort(projections, axis=1), ranks)

    @classmethod
    def from_row(cls, row: dict) -> IndexShard:
        ids = np.frombuffer(row["ids"], np.int64)
        vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
        lines = np.frombuffer(row["lines"]).reshape(-1, vectors.shape[1] + 1)
        projections = np.frombuffer(row["places"], np.float32).reshape(len(lines), -1)
        return cls(
            ids,
            vectors,
            lines,
            projections,
            np.frombuffer(row["ranks"], np.uint16).reshape(projections.shape),
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, miss_rate: float
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query's id with the ids and exact scores of all its candidates."""
        dim = self.vectors.shape[1]
        max_norm = _max_norm(self.vectors)
        queries = np.pad(
            queries[:, :dim], [(0, 0), (0, max(0, dim - queries.shape[1]))]
        )
        norms = np.linalg.norm(queries, axis=1)
        norms[norms == 0] = 1
        points = np.pad(queries / norms[:, None], [(0, 0), (0, 1)])
        centres = points @ self.lines.T
        threshold = collision_threshold(len(self.lines), miss_rate)
        mean_distances = np.maximum(
            _cosine_to_distance(
                points @ _lift_to_unit_sphere(self.vectors / max_norm).mean(axis=0)
            ),
            1e-3,
        )
        # Distance to each query's k-th best candidate, initialised to the maximum possible on the unit sphere.
        kth_distances = np.full(len(queries), 2.0)

        def search_expanding_radius(
            pending: np.ndarray, initial_fraction: float
        ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
            radii = initial_fraction * mean_distances
            while len(pending):
                unfinished = []
                for query, collisions in zip(
                    pending, self._collisions(centres[pending], radii[pending])
                ):
                    meets_threshold = collisions >= threshold
                    candidates = np.flatnonzero(
                        meets_threshold & (self.ids != query_ids[query])
                    )
                    scores = np.einsum(
                        "ij,j->i", self.vectors.take(candidates, axis=0), queries[query]
                    )
                    if len(scores) >= k:
                        kth_distances[query] = _cosine_to_distance(
                            np.partition(scores, -k)[-k] / (norms[query] * max_norm)
                        )
                    if meets_threshold.all() or (
                        len(scores) >= k and kth_distances[query] <= radii[query]
                    ):
                        yield query_ids[query], self.ids[candidates], scores
                    else:
                        radii[query] = min(
                            radii[query] * _GROWTH,
                            kth_distances[query] if len(scores) >= k else math.inf,
                        )
                        unfinished.append(query)
                pending = np.array(unfinished, int)

        pilots, remaining = np.split(query_ids.argsort(), [_N_PILOTS])
        yield from search_expanding_radius(pilots, _FIRST_SHARE)
        yield from search_expanding_radius(
            remaining,
            max(
                _FIRST_SHARE,
                np.quantile(kth_distances[pilots] / mean_distances[pilots], 0.75),
            ),
        )

    def _collisions(
        self, centres: np.ndarray, radii: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each query's collision counts: the number of its windows that contain each vector."""
        edges = centres.T[:, :, None] + np.outer(radii, [-_HALF_WIDTH, _HALF_WIDTH])
        windows = np.array(
            [
                np.searchsorted(*line)
                for line in zip(self.places, edges.astype(np.float32))
            ],
            np.uint16,
        )
        rank_offsets = np.empty_like(self.ranks)
        in_window = np.empty(self.ranks.shape, bool)
        for window in windows.swapaxes(0, 1):
            start, stop = window[:, :1], window[:, 1:]
            # Ranks below the window underflow to large unsigned values, so one comparison checks both bounds.
            np.less(
                np.subtract(self.ranks, start, out=rank_offsets),
                stop - start,
                out=in_window,
            )
            yield in_window.view(np.uint8).sum(
                axis=0, dtype=np.min_scalar_type(len(self.lines))
            )


def collision_threshold(n_lines: int, miss_rate: float) -> int:
    """Return the collision count that a vector at the search radius fails to reach with probability ``miss_rate``."""
    if miss_rate == 0:
        return 0
    collision_prob = 2 * NormalDist().cdf(_HALF_WIDTH) - 1
    distribution = NormalDist(
        n_lines * collision_prob,
        math.sqrt(n_lines * collision_prob * (1 - collision_prob)),
    )
    return min(n_lines, max(0, math.floor(distribution.inv_cdf(miss_rate))))


def build_index(
    vectors: DataFrame, shard_rows: int = 8192, n_lines: int = 96, seed: int = 0
) -> DataFrame:
    """Materialize an index of ``embedding`` by ``vec_id``, with one row per shard of about ``shard_rows`` vectors.

    Ids are handled as in ``deduplicate_by_id``. Vectors that are null, empty or zero, or have a null or non-finite
    component, are dropped. Shorter vectors are zero-padded. Other columns are ignored.
    """
    if shard_rows > _MAX_SHARD_ROWS:
        raise ValueError(
            f"ranks have 16 bits, so shard_rows can be {_MAX_SHARD_ROWS} at most"
        )

    def index_shard(rows: pa.Table) -> pa.Table:
        shard = IndexShard.build(*_to_matrix(rows.sort_by("vec_id")), n_lines, seed)
        return pa.table(
            {"shard": rows["part"][:1]}
            | {name: [array.tobytes()] for name, array in vars(shard).items()}
        )

    partitioned_df, n_shards = _partition_vectors(vectors, shard_rows)
    return materialize(
        partitioned_df.repartition(n_shards, "part")
        .groupBy("part")
        .applyInArrow(index_shard, _INDEX_SCHEMA)
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    miss_rate: float = 0.05,
    block_rows: int = 1024,
) -> DataFrame:
    """Find each query's approximate top ``k`` neighbours (or all, if there are fewer), excluding its own id.

    ``queries`` are preprocessed as in ``build_index`` and run against every shard in blocks of about ``block_rows``.
    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact inner product ``score``; ties go to the
    smaller id. A true neighbour is missed with probability at most ``miss_rate``; 0 gives an exhaustive search.
    """

    def search_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (
            batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
        ):
            shard = IndexShard.from_row(tile.drop_columns(["queries"]).to_pylist()[0])
            block = _to_matrix(
                pa.RecordBatch.from_struct_array(tile["queries"].flatten())
            )
            results = []
            for query_id, ids, scores in shard.search(*block, k, miss_rate):
                top_k = _top_k_indices(ids, scores, k)
                results.append(
                    (np.full(len(top_k), query_id), ids[top_k], scores[top_k])
                )
            yield pa.record_batch(
                list(map(np.concatenate, zip(*results))),
                names=["query_id", "vec_id", "score"],
            )

    partitioned_df, n_blocks = _partition_vectors(queries, block_rows)
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    blocks = partitioned_df.groupBy("part").agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("queries")
    )
    n_tasks = max(parallelism(index.sparkSession), n_blocks * (last_shard + 1) // 4)
    shard_tiles = index.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1).cast("long")))
    )
    block_tiles = blocks.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(last_shard).cast("long")))
    )
    shard_tiles, block_tiles = (
        df.repartition(n_tasks, "shard", "part") for df in (shard_tiles, block_tiles)
    )
    candidates = shard_tiles.join(
        block_tiles.hint("merge"), ["shard", "part"]
    ).mapInArrow(search_tiles, _NEIGHBOUR_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def recall(approximate_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of neighbours in ``exact_df`` (a search with ``miss_rate=0``) found in ``approximate_df``."""
    joined_df = exact_df.join(
        approximate_df.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined_df.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _partition_vectors(
    vectors: DataFrame, partition_rows: int
) -> tuple[DataFrame, int]:
    """Assign valid vectors by id hash to partitions of about ``partition_rows``; also return the partition count."""
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    valid_df = deduplicate_by_id(typed_df, "vec_id", "embedding").filter(
        is_finite & F.exists("embedding", lambda x: x != 0)
    )
    n_partitions = math.ceil(valid_df.count() / partition_rows) or 1
    return (
        valid_df.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions))),
        n_partitions,
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    components, offsets = from_lists(rows["embedding"])
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = components
    return rows["vec_id"].to_numpy(), matrix


def _top_k_indices(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by smaller id."""
    candidates = np.flatnonzero(
        scores >= (np.partition(scores, -k)[-k] if len(scores) > k else -math.inf)
    )
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]


def _max_norm(vectors: np.ndarray) -> float:
    return np.linalg.norm(vectors, axis=1).max()


def _lift_to_unit_sphere(points: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [points, np.sqrt(np.maximum(0, 1 - np.square(points).sum(axis=1)))]
    )


def _cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray | float:
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))
