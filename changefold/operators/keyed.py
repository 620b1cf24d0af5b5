"""Skew-tolerant operators for deduplicating, joining and repartitioning by key."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
TASK_ROWS_SETTING = "spark.changefold.taskRows"

_DEFAULT_TASK_ROWS = 100_000
# Approximate per-row sort overhead, excluding text columns: keys, numbers, offsets and pointers.
_BASE_ROW_BYTES = 256
_SAMPLES_PER_TASK = 100
# Chunks of a key are hash-partitioned, so each task needs several for the load to balance.
_CHUNKS_PER_TASK = 8


class KeyStats(NamedTuple):
    """Size and skew statistics from ``compute_key_stats``. ``n_keys`` and ``hot_weight`` are estimates."""

    n_rows: int
    n_keys: int
    weight: int
    hot_weight: int
    is_hot: Column
    hot_rows: DataFrame


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key by ``order_by``, or an arbitrary row if it is omitted. Null is a valid key.

    Partial aggregation removes duplicates before the shuffle, so heavily duplicated keys do not cause skew.
    """
    return (
        _select_row_per_key(df, keys, order_by, F.min_by)
        if order_by
        else df.dropDuplicates(list(keys))
    )


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, with nulls sorting first."""
    return _select_row_per_key(df, keys, order_by, F.max_by)


def get_top_n_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows with a 1-based rank as the first column. Each task emits at most ``n`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(n).select(row_number.alias(rank_column), "*")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key. The join is null-safe.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle
    and nothing downstream relies on the join's partitioning. Using a temporary struct as the join key
    ensures both, even when ``lookup_df`` has just been aggregated by the same keys.
    """
    join_key = F.struct(*keys)
    right = lookup_df.withColumn("_join_key", join_key).drop(*keys)
    return (
        df.withColumn("_join_key", join_key)
        .join(right, "_join_key", how)
        .drop("_join_key")
    )


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Measure ``df`` and hint a broadcast join if it fits in ``limit_bytes``, or a sort-merge join otherwise."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return df.hint("broadcast" if size_bytes <= limit_bytes else "merge")


def row_weight(*text_columns: str | Column) -> Column:
    """Return a row's weight for task sizing: 1 plus the size of its text columns in units of ``_BASE_ROW_BYTES``."""
    return 1 + sum(
        F.zeroifnull(F.octet_length(column)) / _BASE_ROW_BYTES
        for column in text_columns
    )


def weighted_count(df: DataFrame, weight: Column) -> int:
    """Count rows, weighting each by its ``row_weight``."""
    return math.ceil(df.agg(F.sum(weight)).first()[0] or 0)


def repartition_by_key(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Repartition by key, scaling the partition count with the row count. Small inputs are returned unchanged.

    Spark sizes tasks by compressed bytes, a poor estimate of memory use once rows are parsed, exploded and
    sorted. Omitting ``n_rows`` triggers a count, so ``df`` should then be cheap to compute. Pass a
    ``weighted_count`` as ``n_rows`` to account for row size as well.
    """
    rows_per_task = _get_rows_per_task(df)
    n_rows = df.count() if n_rows is None else n_rows
    if n_rows <= rows_per_task:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        n_cores * math.ceil(n_rows / (rows_per_task * n_cores)), *keys
    )


def get_max_chunk_rows(df: DataFrame) -> int:
    """Return the maximum rows per hot-key chunk that lets ``repartition_by_key`` distribute chunks evenly."""
    return math.ceil(_get_rows_per_task(df) / _CHUNKS_PER_TASK)


def repartition_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n_rows: int
) -> DataFrame:
    """Apply ``get_latest_by_key`` to an input of at most ``n_rows`` rows, sizing tasks with ``repartition_by_key``.

    Keys are salted and pre-aggregated so that a hot key does not overload a task.
    """
    rows_per_task = _get_rows_per_task(df)
    if n_rows > rows_per_task:
        n_salts = _CHUNKS_PER_TASK * math.ceil(n_rows / rows_per_task)
        # Salting with the input partition id also spreads exact duplicates, and is stable across retries.
        salted = df.withColumn(
            "_piece",
            F.pmod(F.xxhash64(*order_by, F.spark_partition_id()), F.lit(n_salts)),
        )
        salted_keys = [*keys, "_piece"]
        df = get_latest_by_key(
            repartition_by_key(salted, salted_keys, n_rows), salted_keys, order_by
        ).drop("_piece")
    return get_latest_by_key(repartition_by_key(df, keys, n_rows), keys, order_by)


def compute_key_stats(
    df: DataFrame, keys: Sequence[str], weight: Column, max_key_rows: int | None = None
) -> KeyStats:
    """Compute the row count, total weight and hot keys in a single pass.

    A key is hot if sampling shows that it is too large for one task or has more than ``max_key_rows`` rows.
    """
    key_hash = F.xxhash64(*keys)
    rows_per_task = _get_rows_per_task(df)
    hot_key_weights, totals = _find_heavy_hitters(
        df, key_hash, weight, rows_per_task, max_key_rows or rows_per_task
    )
    is_hot = key_hash.isin(sorted(hot_key_weights)) if hot_key_weights else F.lit(False)
    return KeyStats(
        **totals,
        hot_weight=sum(hot_key_weights.values()),
        is_hot=is_hot,
        hot_rows=df.filter(is_hot),
    )


def repartition_for_grouping(
    df: DataFrame,
    keys: Sequence[str],
    fallback_keys: Sequence[str],
    weight: Column,
    stats: KeyStats | None = None,
) -> list[DataFrame]:
    """Repartition with ``repartition_by_key`` so that grouping by ``keys`` needs no further shuffle.

    Hot keys, detected by sampling, go into a second DataFrame partitioned by ``fallback_keys``. Aggregate each
    DataFrame separately, so the extra shuffles for the second carry only partial aggregates of its few keys.
    Skew is measured by ``weight``, so a few large rows can make a key as hot as many small ones. Key statistics
    are computed unless ``stats`` is provided.
    """
    stats = stats or compute_key_stats(df, keys, weight)
    if not stats.hot_weight:
        return [repartition_by_key(df, keys, stats.weight)]
    return [
        repartition_by_key(
            df.filter(~stats.is_hot), keys, stats.weight - stats.hot_weight
        ),
        repartition_by_key(stats.hot_rows, fallback_keys, stats.hot_weight),
    ]


def union_by_name(*dfs: DataFrame | None) -> DataFrame:
    """Union DataFrames by column name, skipping ``None`` inputs and filling missing columns with null."""
    inputs = [df for df in dfs if df is not None]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), inputs)


def union_with_tag(dfs: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union named DataFrames, recording each row's source name in a leading ``tag_column``."""
    return union_by_name(
        *(
            df.drop(tag_column).select(F.lit(name).alias(tag_column), "*")
            for name, df in dfs.items()
        )
    )


def _get_rows_per_task(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def _find_heavy_hitters(
    df: DataFrame, value: Column, weight: Column, max_weight: int, max_rows: int
) -> tuple[dict[int, int], dict[str, int]]:
    """Sample for values that exceed either limit, and return their estimated weights and the totals for all rows."""
    weighted = df.select(
        value.alias("value"), weight.alias("weight"), F.rand(seed=0).alias("chance")
    )
    sampled = weighted.withColumns(
        {
            "drawn_weight": _sample_weight(F.col("weight"), max_weight),
            "drawn_rows": _sample_weight(F.lit(1), max_rows),
        }
    )
    estimated_weight = F.col("drawn_weight")
    estimated_rows = F.col("drawn_rows")
    # Unsampled rows fall into a single null group, which contributes only to the totals.
    stats = sampled.groupBy(
        F.when(estimated_weight + estimated_rows > 0, F.col("value")).alias("sampled")
    ).agg(
        F.sum(estimated_weight).alias("drawn_weight"),
        F.sum(estimated_rows).alias("drawn_rows"),
        F.count("*").alias("n_rows"),
        F.approx_count_distinct("value").alias("n_keys"),
        F.sum("weight").alias("weight"),
    )
    heavy_hitter = F.when(
        (estimated_weight > max_weight) | (estimated_rows > max_rows), F.col("sampled")
    ).alias("heavy")
    total_columns = ("n_rows", "n_keys", "weight")
    groups = (
        stats.groupBy(heavy_hitter)
        .agg(*(F.sum(name).alias(name) for name in ("drawn_weight", *total_columns)))
        .collect()
    )
    weights = {
        group.heavy: max(1, math.ceil(group.drawn_weight))
        for group in groups
        if group.heavy is not None
    }
    return weights, {
        name: math.ceil(sum(group[name] for group in groups)) for name in total_columns
    }


def _sample_weight(amount: Column, threshold: int) -> Column:
    """Return a row's weight in a sample sized to detect ``amount`` totals above ``threshold``, or 0 if unsampled."""
    sampling_interval = threshold / min(_SAMPLES_PER_TASK, threshold)
    # Stochastic rounding samples rows in proportion to their amount, so large rows are never missed.
    return F.floor(amount / sampling_interval + F.col("chance")) * sampling_interval


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_columns = [column for column in df.columns if column not in keys]
    selected = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns), F.struct(*order_by)).alias("_picked")
    )
    return selected.select(*keys, "_picked.*").select(*df.columns)
