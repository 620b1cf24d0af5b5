"""Graph analysis of users linked by transactions from the same valid IPv4 address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.folders import keeps_only_result, materialize
from changefold.functions.places import is_ipv4
from changefold.operators.graph import connected_components, nearest_sources
from changefold.operators.keyed import lookup_join
from changefold.operators.transactions import ALERT_AMOUNT, alert_high_value


def group_users_by_shared_address(transactions: DataFrame) -> DataFrame:
    """Return every user with the ``group_id`` (minimum user id) and ``group_size`` of their connected component.

    Users of an address are linked to its minimum user id rather than pairwise, so a gateway with a million users
    produces only a million edges.
    """
    edges = _shared_address_users(transactions).select(
        F.col("user_id").alias("one"), F.col("least_user").alias("other")
    )
    components = connected_components(edges).toDF("user_id", "group_id")
    sizes = components.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    members = _distinct_users(transactions).join(components, "user_id", "left")
    grouped = members.withColumn("group_id", F.coalesce("group_id", "user_id"))
    return lookup_join(grouped, sizes, ["group_id"]).fillna(1, subset=["group_size"])


@keeps_only_result
def exposure_hops(
    transactions: DataFrame, threshold: float = ALERT_AMOUNT
) -> DataFrame:
    """Return each user's distance, in shared-address hops, to the nearest user with a high-value transaction."""
    edges = _shared_address_users(transactions).select(
        F.col("user_id").alias("node"), F.col("ip_address").alias("hub")
    )
    flagged = _distinct_users(alert_high_value(transactions, threshold)).toDF("node")
    distances = nearest_sources(materialize(edges), flagged).select(
        F.col("node").alias("user_id"),
        "hops",
        F.col("source").alias("nearest_flagged_user"),
    )
    return _distinct_users(transactions).join(distances, "user_id", "left")


def _distinct_users(transactions: DataFrame) -> DataFrame:
    return transactions.select("user_id").dropna().distinct()


def _shared_address_users(transactions: DataFrame) -> DataFrame:
    """Return the distinct users of each multi-user address, with the address's minimum user id as ``least_user``."""
    user_ips = (
        transactions.select("ip_address", "user_id")
        .dropna()
        .filter(is_ipv4(F.col("ip_address")))
        .distinct()
    )
    addresses = user_ips.groupBy("ip_address").agg(
        F.min("user_id").alias("least_user"), F.count("*").alias("n_users")
    )
    return lookup_join(
        user_ips, addresses.filter(F.col("n_users") > 1), ["ip_address"], "inner"
    )
