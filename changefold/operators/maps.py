"""Aggregate positions into map tiles and regions. Inputs must have a valid numeric ``longitude`` and ``latitude``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefold.folders import keeps_only_result, materialize
from changefold.operators.graph import connected_components

# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def compute_grid_density(
    positions: DataFrame, cell_degrees: Sequence[int] = (1, 10)
) -> DataFrame:
    """Compute point, distinct user and active point counts and the mean position per grid cell at each zoom level."""
    cell_size = F.col("cell_degrees")
    exploded = positions.withColumn(
        "cell_degrees", F.explode(F.lit(list(cell_degrees)))
    )
    return exploded.groupBy(
        cell_size,
        _cell_index("longitude", cell_size).alias("cell_x"),
        _cell_index("latitude", cell_size).alias("cell_y"),
    ).agg(
        F.count("*").alias("n_points"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_if("is_active").alias("n_active"),
        F.avg("longitude").alias("mean_longitude"),
        F.avg("latitude").alias("mean_latitude"),
    )


@keeps_only_result
def hotspot_regions(positions: DataFrame) -> DataFrame:
    """Return the one-degree cells with more points than the average non-empty cell, labelled by region.

    A region is a connected component of such cells that share an edge or corner, including across the antimeridian,
    and is identified by its minimum cell. At most 360 * 181 rows remain after the first aggregation.
    """
    cell_size = F.lit(1)
    cell = F.struct(
        _wrap_longitude(_cell_index("longitude", cell_size)).alias("x"),
        _cell_index("latitude", cell_size).alias("y"),
    )
    cells = materialize(
        positions.groupBy(cell.alias("node")).agg(F.count("*").alias("n_points"))
    )
    n_cells, n_points = cells.agg(F.count("*"), F.sum("n_points")).first()
    dense_cells = cells.filter(F.col("n_points") * n_cells > (n_points or 0))

    x, y = F.col("node.x"), F.col("node.y")
    neighbours = [
        F.struct(_wrap_longitude(x + dx).alias("x"), (y + dy).alias("y"))
        for dx, dy in _NEIGHBOUR_OFFSETS
    ]
    candidates = dense_cells.select(
        F.col("node").alias("one"), F.explode(F.array(*neighbours)).alias("other")
    )
    edges = candidates.join(
        dense_cells.select(F.col("node").alias("other")), "other", "left_semi"
    )

    labelled = dense_cells.join(connected_components(edges), "node", "left")
    region_window = Window.partitionBy("region")
    return labelled.withColumn("region", F.coalesce("component", "node")).select(
        x.alias("cell_x"),
        y.alias("cell_y"),
        "n_points",
        F.col("region.x").alias("region_x"),
        F.col("region.y").alias("region_y"),
        F.count("*").over(region_window).alias("region_cells"),
        F.sum("n_points").over(region_window).alias("region_points"),
    )


def _cell_index(coordinate: str, cell_size: Column) -> Column:
    return F.floor(F.col(coordinate) / cell_size).cast("int")


def _wrap_longitude(x: Column) -> Column:
    return F.pmod(x + 180, F.lit(360)) - 180
