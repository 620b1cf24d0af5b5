"""Size-balanced sharding using longest-processing-time (LPT) scheduling of groups that must be co-located."""

from __future__ import annotations

import heapq
import math
import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.folders import keeps_only_result, materialize
from changefold.llm.totals import with_random_order_prefix_sum
from changefold.operators.keyed import lookup_join


def assign_shards(
    df: DataFrame,
    group_key: Column,
    size: Column,
    row_id: Column,
    n_shards: int,
    lane_depth: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, assigning rows with the same ``group_key`` string to the same shard.

    Groups are assigned to the least loaded shard in descending size order. The largest ``lane_depth * n_shards``
    groups determine the balance and are scheduled with a single heap. The rest are hash-partitioned into lanes of
    about that many groups, and each lane uses its own heap to offset its share of the remaining imbalance. A group
    larger than the average shard size gets a dedicated shard. ``slot`` is the zero-based row index within a shard,
    in a random order determined by ``row_id`` and ``seed``.

    All rows are preserved, including duplicates and rows with nulls. Null keys form one group and a null size
    counts as 0. Size ties are broken by group digest. Existing ``shard`` and ``slot`` columns are replaced.
    """
    members = df.select(
        F.coalesce(F.unhex(F.sha2(group_key, 256)), F.lit(b"")).alias("group"),
        F.zeroifnull(size).cast("long").alias("size"),
        row_id.alias("identity"),
        F.struct("*").dropFields("shard", "slot").alias("row"),
    )
    assigned = lookup_join(
        members,
        _assign_groups(members, n_shards, lane_depth * n_shards),
        ["group"],
        "inner",
    )
    with_slots = with_random_order_prefix_sum(
        assigned, "shard", F.lit(1), "identity", seed, "slot"
    )
    return with_slots.select("row.*", "shard", "slot")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new path, partitioned by shard. File name order matches slot order."""
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def assign_least_loaded(
    sizes: Sequence[int], loads: Sequence[float], seed: int
) -> list[int]:
    """Greedily assign each size to the currently least loaded shard, using ``seed`` to break ties."""
    tiebreakers = random.Random(seed).sample(range(len(loads)), len(loads))
    heap = sorted(zip(loads, tiebreakers, range(len(loads))))
    shards = []
    for size in sizes:
        load, tiebreaker, shard = heap[0]
        heapq.heapreplace(heap, (load + size, tiebreaker, shard))
        shards.append(shard)
    return shards


@keeps_only_result
def _assign_groups(members: DataFrame, n_shards: int, lane_groups: int) -> DataFrame:
    groups = materialize(members.groupBy("group").agg(F.sum("size").alias("size")))
    largest = groups.orderBy(F.desc("size"), "group").limit(lane_groups)
    assigned = materialize(_assign_lanes(largest, 1, [0.0] * n_shards))
    loads = dict(assigned.groupBy("shard").sum("size").collect())

    remaining = groups.join(assigned, "group", "left_anti")
    count, total_size = remaining.agg(F.count("*"), F.sum("size")).first()
    load_per_byte = [
        loads.get(shard, 0) / (total_size or 1) for shard in range(n_shards)
    ]
    return assigned.union(
        _assign_lanes(remaining, math.ceil(count / lane_groups) or 1, load_per_byte)
    ).drop("size")


def _assign_lanes(
    groups: DataFrame, n_lanes: int, load_per_byte: Sequence[float]
) -> DataFrame:
    """Schedule each lane independently, with initial shard loads of ``load_per_byte`` times the lane size."""

    def schedule_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by([("size", "descending"), ("group", "ascending")])
        sizes = lane["size"].to_pylist()
        lane_size = sum(sizes)
        shards = assign_least_loaded(
            sizes, [load * lane_size for load in load_per_byte], lane["lane"][0].as_py()
        )
        return lane.select(["group", "size"]).append_column(
            "shard", pa.array(shards, pa.int32())
        )

    lanes = groups.withColumn("lane", F.pmod(F.xxhash64("group"), F.lit(n_lanes)))
    return lanes.groupBy("lane").applyInArrow(
        schedule_lane, "group binary, size long, shard int"
    )
