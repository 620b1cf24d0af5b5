"""Enrich rows with a ``location`` based on ``ip_address``. Both operators also support streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.functions.places import UNKNOWN_LOCATION, ipv4_number
from changefold.operators.keyed import broadcast_if_small, lookup_join

_MAX_IPV4_ADDRESS = 2**32 - 1


def enrich_location_udf(
    df: DataFrame, lookup: Callable[[str], str | None] | None = None
) -> DataFrame:
    """Add a ``location`` column by calling ``lookup`` once per distinct address in each Arrow batch.

    Null and unresolved addresses get ``UNKNOWN_LOCATION``. If ``lookup`` is omitted, every row gets that
    default and no Python UDF runs.
    """
    if lookup is None:
        return df.withColumn("location", F.lit(UNKNOWN_LOCATION))

    @F.pandas_udf("string")
    def geolocate(addresses: pd.Series) -> pd.Series:
        locations = {
            address: lookup(address) for address in addresses.dropna().unique()
        }
        return addresses.map(locations.get).astype(object)

    return df.withColumn(
        "location", F.coalesce(geolocate("ip_address"), F.lit(UNKNOWN_LOCATION))
    )


def enrich_ip_range(
    df: DataFrame, ranges: DataFrame, block_bits: int = 16
) -> DataFrame:
    """Add the ``range_id`` and ``location`` of the narrowest matching IPv4 range, breaking ties by lowest id.

    Ranges are bucketed into blocks of ``2 ** block_bits`` addresses, each listing its overlapping ranges in
    priority order. The lookup is then a single equi-join on the block, with no aggregation afterwards. Use
    smaller blocks for denser range tables.
    """
    start = F.greatest("first_address", F.lit(0))
    end = F.least("last_address", F.lit(_MAX_IPV4_ADDRESS))
    width = F.col("last_address").cast("decimal(20,0)") - F.col("first_address")
    candidate = F.struct(
        width.alias("width"), "range_id", "first_address", "last_address", "place_name"
    )
    blocks = (
        ranges.filter(start <= end)
        .withColumn(
            "_block",
            F.explode(
                F.sequence(
                    F.shiftright(start, block_bits), F.shiftright(end, block_bits)
                )
            ),
        )
        .groupBy("_block")
        .agg(F.sort_array(F.collect_list(candidate)).alias("_candidates"))
    )

    ip_number = F.col("_number")
    parsed = df.withColumn("_number", ipv4_number(F.col("ip_address")))
    # Salt malformed addresses with negative block ids, which never match, to avoid skew on a null join key.
    hash_columns = [
        column.name
        for column in df.schema
        if column.dataType.typeName() in ("string", "long")
    ]
    salted_block = -1 - F.shiftrightunsigned(F.xxhash64(*hash_columns), 1)
    bucketed = parsed.withColumn(
        "_block", F.coalesce(F.shiftright(ip_number, block_bits), salted_block)
    )
    matching_ranges = F.filter(
        "_candidates",
        lambda c: ip_number.between(c["first_address"], c["last_address"]),
    )
    joined = lookup_join(bucketed, broadcast_if_small(blocks), ["_block"]).withColumn(
        "_range", F.get(matching_ranges, 0)
    )
    location = F.coalesce("_range.place_name", F.lit(UNKNOWN_LOCATION))
    return joined.select(*df.columns, "_range.range_id", location.alias("location"))
