"""Reports over typed sales with a money-typed ``price`` and an ``amount``. Null stores form a separate group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefold.functions.numbers import sum_money
from changefold.functions.places import UNKNOWN_LOCATION
from changefold.functions.times import utc_date
from changefold.operators.keyed import lookup_join
from changefold.operators.temporal import as_of_join


def sales_aggregates() -> list[Column]:
    """Return the ``n_sales`` and ``revenue`` aggregate expressions."""
    return [F.count("*").alias("n_sales"), sum_money(F.col("amount")).alias("revenue")]


def compute_drilldown_totals(sales: DataFrame) -> DataFrame:
    """Compute sales count, distinct buyers and revenue over a cube of day, store and payment method."""
    dimensions = {
        "by_day": "sale_day",
        "by_store": "store_location",
        "by_payment": "payment_method",
    }
    grouping_flags = [
        (F.grouping(column) == 0).alias(flag) for flag, column in dimensions.items()
    ]
    totals = (
        sales.withColumn("sale_day", utc_date(F.col("sale_date")))
        .cube(*dimensions.values())
        .agg(
            *grouping_flags,
            *sales_aggregates(),
            F.count_distinct("user_id").alias("n_buyers"),
        )
    )
    return totals.select(
        *dimensions, *dimensions.values(), "n_sales", "n_buyers", "revenue"
    )


def get_top_products_by_store(sales: DataFrame, n: int = 5) -> DataFrame:
    """Return each store's top ``n`` products by revenue, with their revenue share. Ties go to the lower product ID."""
    product_totals = (
        sales.dropna(subset=["product_id"])
        .groupBy("store_location", "product_id")
        .agg(*sales_aggregates())
    )
    # Computing only the rank over this window lets Spark keep just each task's top rows before the shuffle.
    rank_window = Window.partitionBy("store_location").orderBy(
        F.desc("revenue"), "product_id"
    )
    top_products = product_totals.withColumn(
        "product_rank", F.row_number().over(rank_window)
    ).filter(F.col("product_rank") <= n)
    store_totals = product_totals.groupBy("store_location").agg(
        F.sum("revenue").cast("double").alias("store_revenue")
    )
    return lookup_join(top_products, store_totals, ["store_location"]).select(
        "store_location",
        F.col("product_rank").cast("bigint"),
        "product_id",
        "n_sales",
        "revenue",
        F.try_divide(F.col("revenue").cast("double"), F.col("store_revenue")).alias(
            "revenue_share"
        ),
    )


def aggregate_sales_by_buyer_country(
    sales: DataFrame, positions: DataFrame
) -> DataFrame:
    """Aggregate daily sales by the country of the buyer's latest position at or before the sale."""
    dated_sales = sales.dropna(subset=["sale_date"]).select(
        "user_id", "sale_date", "amount"
    )
    user_locations = positions.select("user_id", "doc_time", "doc_id", "country")
    sales_with_location = as_of_join(
        dated_sales, user_locations, "user_id", "sale_date", "doc_time", "doc_id"
    )
    country = F.coalesce("reading.country", F.lit(UNKNOWN_LOCATION)).alias("country")
    return sales_with_location.groupBy(
        utc_date(F.col("sale_date")).alias("sale_day"), country
    ).agg(*sales_aggregates())


def fit_revenue_trend_lines(sales: DataFrame, key: str = "store_location") -> DataFrame:
    """Fit a least-squares line to each key's daily revenue, over the date range of all sales.

    Days without sales count as 0 and do not contribute to the regression sums, so no gap filling is needed.
    The sums are exact decimals; only the final divisions use floating point.
    """
    day = F.unix_date(utc_date(F.col("sale_date"))).alias("day")
    dated_sales = sales.dropna(subset=["sale_date"]).select(key, day, "amount")
    date_range = dated_sales.agg(
        F.struct(F.min("day").alias("first"), F.max("day").alias("last"))
    ).scalar()
    sums = dated_sales.groupBy(key).agg(
        sum_money(F.col("amount")).alias("total"),
        sum_money(F.col("amount") * F.col("day")).alias("moment"),
    )
    first_day = F.col("calendar.first").cast("bigint")
    last_day = F.col("calendar.last").cast("bigint")
    n_days = last_day - first_day + 1
    centred_moment = (
        2 * F.col("moment") - (first_day + last_day) * F.col("total")
    ).cast("double") / 2
    slope = F.try_divide(centred_moment, n_days * (F.pow(n_days, 2) - 1) / 12)
    mean = F.col("total").cast("double") / n_days
    return sums.withColumn("calendar", date_range).select(
        key,
        n_days.alias("n_days"),
        mean.alias("mean_revenue"),
        slope.alias("slope"),
        (mean + slope * (n_days + 1) / 2).alias("next_day_revenue"),
    )
