"""Test approximate and random sampling queries against exact results."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from changefold.operators.activity import approx_active_users
from changefold.operators.collections import random_sample
from changefold.operators.keyed import union_by_name
from changefold.operators.monitoring import approx_hot_documents
from changefold.queries import (
    collections,
    indices,
    indices_sql,
    monitoring,
    transactions,
)
from changefold.queries.sql import STORED_TRANSACTIONS
from changefold.schema import DOCUMENT_KEY
from changefold.sources.tables import read_collections, read_table
from tests.building import make_dataframe
from tests.comparing import collect_dicts, run_sql, collect_tuples


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_approx_active_users(spark, any_dir):
    activity = collect_tuples(
        read_table(spark, any_dir, "transaction_docs")
        .select("user_id", "transaction_time")
        .dropna()
    )
    users_by_day = defaultdict(list)
    for user, time in activity:
        users_by_day[time.date()].append(user)

    def expected_row(day):
        weekly_users = {
            user
            for days_ago in range(7)
            for user in users_by_day.get(day - timedelta(days=days_ago), [])
        }
        return (
            day,
            len(users_by_day[day]),
            approx_estimate(len(set(users_by_day[day]))),
            approx_estimate(len(weekly_users)),
        )

    assert collect_tuples(transactions.approx_active_users(spark, any_dir)) == [
        expected_row(day) for day in sorted(users_by_day)
    ]


def test_approx_active_users_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    two_day_time_expr = "timestamp_seconds(id % 2 * 86400) AS transaction_time"
    users = spark.range(200_000).selectExpr("string(id) AS user_id", two_day_time_expr)
    estimates = collect_tuples(
        approx_active_users(users), "activity_date", "daily_users", "weekly_users"
    )
    assert [row[1:] for row in estimates] == [
        (approx_estimate(100_000), approx_estimate(100_000)),
        (approx_estimate(100_000), approx_estimate(200_000)),
    ]
    with_duplicates = approx_active_users(users.union(users).repartition(3))
    assert (
        collect_tuples(with_duplicates, "activity_date", "daily_users", "weekly_users")
        == estimates
    )


def test_approx_amount_quantiles(spark, any_dir):
    daily_amounts_sql = f"""WITH {STORED_TRANSACTIONS}
        SELECT transaction_time::DATE AS day, list_sort(list(transaction_amount)) AS amounts FROM first_stored
        WHERE isfinite(transaction_amount) AND day IS NOT NULL GROUP BY day ORDER BY day"""
    estimates = collect_tuples(transactions.approx_amount_quantiles(spark, any_dir))
    for exact, (day, n, *quantiles) in zip(
        run_sql(daily_amounts_sql, any_dir).to_pylist(), estimates, strict=True
    ):
        assert (day, n, quantiles) == (
            exact["day"],
            len(exact["amounts"]),
            sorted(quantiles),
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, amount in enumerate(exact["amounts"], 1)
                if amount == estimate
            ]
            assert min(abs(rank - probability * n) for rank in ranks) <= 0.005 * n + 1


def test_approx_field_cardinality(spark, any_dir):
    exact = sorted(
        tuple(row.values())
        for row in run_sql(indices_sql.EXACT_FIELD_CARDINALITY, any_dir).to_pylist()
    )
    assert collect_tuples(indices.approx_field_cardinality(spark, any_dir)) == [
        (*row[:3], approx_estimate(row[3])) for row in exact
    ]


def assert_hot_documents(result, changes):
    counts = Counter(collect_tuples(changes.dropna(subset=["doc_id"]), *DOCUMENT_KEY))
    total = counts.total()
    estimates_by_key = {row[:3]: row[3:] for row in collect_tuples(result)}
    assert (
        estimates_by_key.keys()
        >= {key for key, count in counts.items() if count >= 0.002 * total}
        != set()
    )
    for key, estimates in estimates_by_key.items():
        assert counts[key] >= 0.001 * total
        assert estimates == (pytest.approx(counts[key], abs=0.001 * total), total)


def test_approx_hot_documents(spark, any_dir):
    assert_hot_documents(
        monitoring.approx_hot_documents(spark, any_dir),
        read_table(spark, any_dir, "change_events"),
    )


def test_approx_hot_documents_when_cardinality_exceeds_sketch_capacity(spark):
    doc_id_expr = "CASE WHEN id % 500 = 1 THEN 'just hot' WHEN id % 1010 = 2 THEN 'just cold' ELSE string(id) END AS doc_id"
    changes = spark.range(200_000).selectExpr(
        "'d' AS db_name", "string(NULL) AS coll_name", doc_id_expr
    )
    assert_hot_documents(approx_hot_documents(changes), changes)


def test_random_samples_are_complete_documents_from_source_collection(
    spark, awkward_dir
):
    collection_dfs = read_collections(spark, awkward_dir)
    sampled_rows = collect_dicts(collections.random_document(spark, awkward_dir))
    assert [row.pop("coll_name") for row in sampled_rows] == list(collection_dfs)
    assert all(
        row in collect_dicts(documents.select(*row))
        for row, documents in zip(sampled_rows, collection_dfs.values())
    )

    sample = set(
        collect_tuples(collections.random_sample(spark, awkward_dir, seed=None))
    )
    assert len(sample) == 25 and sample <= set(collect_tuples(collection_dfs["sales"]))


def test_seeded_sample_is_order_independent_and_unbiased(spark):
    documents = make_dataframe(spark, "doc_id string", [(name,) for name in "abc"])
    assert collect_tuples(random_sample(documents, 2, 7)) == collect_tuples(
        random_sample(documents.sort(F.desc("doc_id")), 2, 7)
    )
    sample_counts = Counter(
        collect_tuples(
            union_by_name(
                *(random_sample(documents.coalesce(1), 1, seed) for seed in range(90))
            )
        )
    )
    assert len(sample_counts) == 3 and min(sample_counts.values()) >= 18
