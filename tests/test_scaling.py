"""Test query plan properties that matter only at scale: skew, broadcasts, pushdown and shuffles."""

import re
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from changefold.operators import enrich, keyed
from changefold.operators.history import document_versions
from changefold.operators.state import compact_changes, materialize_state
from changefold.operators.timeline import SLICE, Timeline
from changefold.plans import saved_filters
from changefold.queries import dashboards, state, transactions
from changefold.session import session_setting
from changefold.sinks.tables import KeyedTable
from changefold.sources.tables import read_table
from changefold.streaming.state import StateTable
from tests.building import make_event, make_dataframe
from tests.comparing import collect_tuples


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with session_setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where one hot key has a third of the rows, most with the same timestamp."""
    key_expr = "if(id % 3 = 0, -1, id DIV 10) AS key"
    return spark.range(600_000).selectExpr(
        "id", key_expr, "if(id % 10 = 0, id, 300000) AS time"
    )


def test_only_hot_keys_are_split_into_balanced_slices(skewed):
    sliced_df = Timeline.of(skewed, ["key"], ["time", "id"]).sliced(skewed)
    assert (
        sliced_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
        < 600_000 / 20
    )
    assert collect_tuples(
        sliced_df.dropna(subset=[SLICE]).select("key").distinct()
    ) == [(-1,)]


def test_uniform_data_has_no_hot_keys(skewed):
    assert not Timeline.of(
        skewed.filter("key >= 0"), ["key"], ["time", "id"]
    ).has_hot_keys


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_join_with_aggregate_uses_aqe_skew_join(spark, skewed, plan_of, how):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.shuffle.partitions": "32",
    }
    with ExitStack() as stack:
        for setting in skew_join_settings.items():
            stack.enter_context(session_setting(spark, *setting))
        joined_df = keyed.lookup_join(
            skewed, skewed.filter("key < 100").groupBy("key").count(), ["key"], how
        )
        aggregated_df = joined_df.groupBy("key").agg(F.sum("id"))
        aggregated_df.collect()
    assert "skew=true" in plan_of(aggregated_df)


def test_ip_ranges_are_broadcast_only_within_size_limit(
    spark, sample_dir, plan_of, monkeypatch
):
    broadcast_join_df = transactions.enrich_ip_range(spark, sample_dir)
    monkeypatch.setattr(
        enrich,
        "broadcast_if_small",
        lambda df: keyed.broadcast_if_small(df, limit_bytes=1000),
    )
    shuffle_join_df = transactions.enrich_ip_range(spark, sample_dir)
    assert "BroadcastHashJoin" in plan_of(
        broadcast_join_df
    ) and "Broadcast" not in plan_of(shuffle_join_df)
    assert collect_tuples(shuffle_join_df) == collect_tuples(broadcast_join_df)


def test_saved_filter_matches_are_independent_of_condition_batch_size(
    spark, awkward_dir, monkeypatch
):
    changes_df, conditions_df = (
        read_table(spark, awkward_dir, name)
        for name in ("change_events", "filter_rules")
    )

    def collect_matches() -> list[tuple]:
        return collect_tuples(
            saved_filters.match_saved_filters(
                changes_df, "full_document", conditions_df
            ),
            "filter_id",
            "seq",
        )

    single_batch_matches = collect_matches()
    monkeypatch.setattr(saved_filters, "_CONDITIONS_PER_PACK", 10)
    assert collect_matches() == single_batch_matches != []


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    totals_plan = plan_of(transactions.user_totals(spark, sample_dir))
    assert (
        "GreaterThan(transaction_amount,1000.0)" in totals_plan
        and "ip_address" not in totals_plan
    )
    as_of_plan = plan_of(state.state_as_of(spark, sample_dir))
    assert (
        "EqualTo(coll_name,dummyuser)" in as_of_plan
        and "LessThanOrEqual(event_time" in as_of_plan
        and "received_at" not in as_of_plan
    )


def test_json_is_parsed_once_for_all_fields_and_filters(spark, sample_dir, plan_of):
    decoded_df = transactions.decode_json(spark, sample_dir).filter(
        "transaction_amount > 1000 AND user_id <> ''"
    )
    # One parse appears three times in the plan: once for the input, twice in the fallback for JSON nested too deeply.
    assert plan_of(decoded_df).count("parseJson") == 3


def test_document_versions_shuffles_once_after_deduplication(
    spark, sample_dir, plan_of
):
    assert (
        plan_of(
            document_versions(read_table(spark, sample_dir, "change_events"))
        ).count("Exchange")
        == 2
    )


def test_document_versions_does_not_sort_or_aggregate_full_versions(
    spark, sample_dir, plan_of
):
    post_shuffle_plan = plan_of(
        document_versions(read_table(spark, sample_dir, "change_events"))
    ).partition("Exchange")[0]
    assert (
        post_shuffle_plan.count("Sort [") == 2 and "Aggregate" not in post_shuffle_plan
    )


def test_large_state_batch_is_written_once(spark, tmp_path, monkeypatch):
    state_table = StateTable(spark, str(tmp_path))
    stage_calls = []
    original_stage = state_table.digests._stage
    monkeypatch.setattr("changefold.sinks.tables._BUCKET_ROWS", 32)
    monkeypatch.setattr(
        state_table.digests,
        "_stage",
        lambda *args: stage_calls.append(args) or original_stage(*args),
    )
    changes_df = make_dataframe(
        spark,
        "change_events",
        [make_event(n, "insert", str(n), {"n": n}) for n in range(200)],
    )
    state_table.merge(changes_df, 0)
    assert (
        len(stage_calls) == 1
        and len(list(tmp_path.glob("_batch=0/_hash_prefix=*"))) == 8
    )
    previous_state_df = state_table.merge(changes_df.filter("seq < 3"), 1).before
    assert sorted(collect_tuples(previous_state_df, "doc_id", "base_document")) == [
        (str(n), f'{{"n":{n}}}') for n in range(3)
    ]


def test_top_products_uses_partial_window_group_limit(spark, sample_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        plan_of(dashboards.top_products_by_store(spark, sample_dir)),
    )


@pytest.mark.parametrize("fold", [materialize_state, compact_changes])
def test_fold_scans_change_feed_once(spark, sample_dir, plan_of, fold):
    plan = plan_of(fold(read_table(spark, sample_dir, "change_events")))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def measure_lookup_bytes(spark, base_dir, n_rows: int) -> int:
    """Return the bytes read when looking up five keys in a table of `n_rows` 64-byte documents."""
    get_storage_stats = (
        spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics
    )
    table = KeyedTable(spark, str(base_dir / str(n_rows)), ["id"])
    table.upsert(
        spark.range(n_rows, numPartitions=2).selectExpr(
            "id", "sha2(string(id), 256) AS document"
        )
    )
    bytes_before = get_storage_stats().get("file").getLong("bytesRead")
    # Disable vectored reads, which bypass Hadoop's storage statistics.
    with session_setting(spark, "parquet.hadoop.vectored.io.enabled", "false"):
        assert table.lookup(spark.range(5), before=1).count() == 5
    return get_storage_stats().get("file").getLong("bytesRead") - bytes_before


def test_lookup_reads_small_fraction_of_state(spark, tmp_path):
    assert 0 < measure_lookup_bytes(spark, tmp_path, 1_000_000) < 0.06 * 64 * 1_000_000


def test_lookup_bytes_scale_sublinearly_with_state_size(spark, tmp_path):
    assert measure_lookup_bytes(
        spark, tmp_path, 1_000_000
    ) < 1.6 * measure_lookup_bytes(spark, tmp_path, 100_000)
