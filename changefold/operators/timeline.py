"""Skew-aware running aggregates over ordered rows per key.

A standard window sorts all rows of a key in one task. A ``Timeline`` splits hot keys into contiguous ranges
called *slices*. It computes a partial aggregate per slice, accumulates these across the key, and seeds each
slice with a carry-in row holding the aggregate of the preceding slices. The window then runs per slice.
Other keys are not split, and without hot keys the plan is a standard window.

Split points affect only load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from changefold.functions.documents import evaluate_once
from changefold.operators.keyed import union_by_name
from changefold.session import parallelism

SLICE = "_slice"
MIN_SLICE_ROWS_SETTING = "spark.changefold.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = 10_000
_SLICES_PER_TASK = 4
# Slices are hash-partitioned across tasks, so the load is balanced only if there are enough of them.
_MIN_SLICES = 128
_SAMPLES_PER_SLICE = 100
_IS_ROW = "_is_row"


class WindowFrame(Enum):
    """The rows of a key included in a running aggregate, relative to the current row."""

    BEFORE = "earlier rows"
    UP_TO = "earlier rows and the row itself"
    AFTER = "later rows"

    @property
    def looks_ahead(self) -> bool:
        return self is WindowFrame.AFTER


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the window frame ``reach``, ignoring nulls.

    ``function`` is ``"sum"``, ``"min"``, ``"max"``, or ``"nearest"`` for the closest non-null value.
    """

    function: str
    value: Column
    reach: WindowFrame = WindowFrame.UP_TO


class _SplitPoint(NamedTuple):
    key_hash: int
    position: int
    place_json: str


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``keys`` and sorted by ``order``. ``cuts`` holds the sorted split points of hot keys."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    key_hash: Column
    n_rows: int
    cuts: tuple[_SplitPoint, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        max_slice_rows: int | None = None,
        n_rows: int | None = None,
    ) -> Timeline:
        """Detect hot keys in ``df`` and choose their split points, reading only the key and order columns.

        The timeline works on any DataFrame with these columns, so build it from the cheapest one. Slice size grows
        with the row count up to about ``max_slice_rows``, after which the number of slices grows instead. If the
        total row count is passed as ``n_rows``, ``df`` only needs to contain the potentially hot keys.
        """
        n_rows = df.count() if n_rows is None else n_rows
        unsplit = cls(tuple(keys), tuple(order), F.xxhash64(*keys), n_rows, cuts=())
        return replace(
            unsplit,
            cuts=_find_split_points(
                df.select(unsplit._place().alias("place")),
                unsplit.n_rows,
                max_slice_rows,
            ),
        )

    @property
    def has_hot_keys(self) -> bool:
        return bool(self.cuts)

    @property
    def is_hot(self) -> Column:
        """Whether a row belongs to a key that is split into slices."""
        return self.key_hash.isin(sorted({split.key_hash for split in self.cuts}))

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` index column, which increases in sort order within a hot key and is null for other keys."""
        sort_key = self._place()
        boundaries_json = F.lit(
            f"[{','.join(split.place_json for split in self.cuts)}]"
        )
        boundaries = F.from_json(
            boundaries_json, ArrayType(df.select(sort_key).schema[0].dataType)
        )
        slice_index = evaluate_once(
            sort_key, lambda value: _bisect_right(boundaries, len(self.cuts), value)
        )
        return df.withColumn(
            SLICE, F.explode(F.array(F.when(self.is_hot, slice_index)))
        )

    def refined_by(self, *columns: str) -> Timeline:
        """Return a copy of this timeline with additional partition key columns."""
        return replace(self, keys=(*self.keys, *columns))

    def scan(self, df: DataFrame, **running_aggs: RunningAggregate) -> DataFrame:
        """Add one column per named running aggregate."""
        df = df.withColumns({name: spec.value for name, spec in running_aggs.items()})
        if not self.has_hot_keys:
            return df.withColumns(
                _build_window_columns(running_aggs, self.keys, self.order)
            )
        df = self.sliced(df).withColumn(_IS_ROW, F.lit(True))
        window_cols = _build_window_columns(
            running_aggs,
            [*self.keys, SLICE],
            self.order,
            leading=[F.col(_IS_ROW).asc_nulls_first()],
        )
        scanned_df = union_by_name(df, self._carried_in(df, running_aggs)).withColumns(
            window_cols
        )
        return scanned_df.filter(F.col(_IS_ROW)).drop(SLICE, _IS_ROW)

    def _place(self) -> Column:
        return F.struct(self.key_hash.alias("_key"), *self.order)

    def _carried_in(
        self, df: DataFrame, running_aggs: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Build one carry-in row per slice, aggregating its key's earlier slices (later ones for look-ahead frames)."""
        partial_aggs = [
            _slice_aggregate(name, spec, self.order)
            for name, spec in running_aggs.items()
        ]
        slices_df = df.filter(self.is_hot).groupBy(*self.keys, SLICE).agg(*partial_aggs)
        carry_in_aggs = {
            name: RunningAggregate(
                spec.function,
                spec.value,
                WindowFrame.AFTER if spec.reach.looks_ahead else WindowFrame.BEFORE,
            )
            for name, spec in running_aggs.items()
        }
        return slices_df.withColumns(
            _build_window_columns(carry_in_aggs, self.keys, [SLICE])
        )


def get_min_slice_rows(df: DataFrame) -> int:
    """Return the minimum number of rows a key must have before it can be split."""
    return int(
        df.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS))
    )


def _find_split_points(
    sort_keys_df: DataFrame, n_rows: int, max_slice_rows: int | None
) -> tuple[_SplitPoint, ...]:
    """Estimate from a sample the points that split each hot key into slices of the target size."""
    n_slices = max(
        _MIN_SLICES, _SLICES_PER_TASK * parallelism(sort_keys_df.sparkSession)
    )
    rows_per_slice = max(
        get_min_slice_rows(sort_keys_df),
        min(n_rows // n_slices, max_slice_rows or n_rows),
    )
    if n_rows <= rows_per_slice:
        return ()
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    position = F.row_number().over(Window.partitionBy("place._key").orderBy("place"))
    sample_df = sort_keys_df.sample(
        fraction=samples_per_slice / rows_per_slice, seed=0
    ).withColumn("position", position)
    splits_df = sample_df.filter(F.col("position") % samples_per_slice == 0).select(
        "place._key", "position", F.to_json("place")
    )
    return tuple(sorted(map(_SplitPoint._make, splits_df.collect())))


def _bisect_right(sorted_values: Column, length: int, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""
    strides = F.lit([1 << bit for bit in reversed(range(length.bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(sorted_values, index + stride) <= value, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def _aggregate(function: str, name: str) -> Column:
    if function == "nearest":
        return F.last(name, ignorenulls=True)
    return {"sum": F.sum, "min": F.min, "max": F.max}[function](name)


def _slice_aggregate(
    name: str, spec: RunningAggregate, order_cols: Sequence[str]
) -> Column:
    if spec.function != "nearest":
        return _aggregate(spec.function, name).alias(name)
    agg_fn = F.min_by if spec.reach.looks_ahead else F.max_by
    return agg_fn(name, F.when(F.col(name).isNotNull(), F.struct(*order_cols))).alias(
        name
    )


def _build_window_columns(
    running_aggs: dict[str, RunningAggregate],
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    leading: Sequence[Column] = (),
) -> dict[str, Column]:
    """Build a window expression for each running aggregate.

    Frames always start at the beginning of the partition, so Spark evaluates them in one linear pass.
    """
    columns = {}
    for name, spec in running_aggs.items():
        direction = F.desc if spec.reach.looks_ahead else F.asc
        window = Window.partitionBy(*partition_cols).orderBy(
            *leading, *map(direction, order_cols)
        )
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if spec.reach is WindowFrame.UP_TO else -1
        )
        columns[name] = _aggregate(spec.function, name).over(frame)
    return columns
