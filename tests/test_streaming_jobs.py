"""Test streaming job behavior across micro-batches, as well as configuration, startup and shutdown."""

import json
import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from changefold.operators.records import TopicNames
from changefold.plans.chains import key_by
from changefold.queries import transaction_streams, transactions
from changefold.queries.connectors import TAGGED_INSERT_STEPS
from changefold.sinks.serving import MirrorSink
from changefold.sources.streams import StreamSource
from changefold.streaming.alerts import AlertCooldownJob, FeedStallJob
from changefold.streaming.bootstrap import IndexBootstrapJob
from changefold.streaming.connectors import (
    ChainedCaptureJob,
    FeedToIndexJob,
    IndexSinkJob,
)
from changefold.streaming.job import await_idle
from changefold.streaming.payments import PaymentMatchJob
from changefold.streaming.scores import LeaderboardJob
from changefold.streaming.state import StateJob, StoreRevenueJob, UserSummaryJob
from changefold.streaming.totals import LocationTotalsJob, UserSessionsJob
from changefold.streaming.transactions import (
    ExpiringDedupJob,
    TransactionIngestJob,
    TransactionJob,
)
from changefold.streaming.watch import ChangeLogJob
from tests.awkward_tables import write_table
from tests.building import (
    Inbox,
    at_minute,
    make_event,
    make_dataframe,
    make_record,
    make_transaction,
)
from tests.comparing import collect_tuples


@pytest.fixture
def topic(spark, tmp_path):
    return Inbox(tmp_path, "transaction_records")


@pytest.fixture
def feed(spark, tmp_path):
    return Inbox(tmp_path, "change_events")


@pytest.fixture
def documents(spark, tmp_path):
    return Inbox(tmp_path, "document_records")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_amount_filter_precedes_deduplication_and_alerts_ignore_surcharge(
    spark, topic, folder
):
    first_batch = [
        ("t1", 1000),
        ("t2", 3000),
        ("t3", 10000),
        ("t5", 500),
        (None, 4000),
        ("t6", None),
    ]
    second_batch = [
        ("t2", 20000),
        ("t4", 10001),
        ("t4", 2000),
        ("t5", 2000),
        (None, 5000),
    ]
    for start_offset, batch in ((0, first_batch), (10, second_batch)):
        topic.deliver(
            *(
                make_transaction(offset, *values)
                for offset, values in enumerate(batch, start_offset)
            )
        )
        job = TransactionJob(spark, topic.source, folder, locate=str.upper).catch_up()

    expected_amounts = {None: 4000, "t2": 3000, "t3": 10000, "t4": 10001, "t5": 2000}
    assert collect_tuples(
        job.result(), "transaction_id", "adjusted_amount", "location"
    ) == [
        (transaction_id, amount * 1.1, "Unknown Location")
        for transaction_id, amount in expected_amounts.items()
    ]
    assert collect_tuples(job.alerts.read(), "transaction_id") == [("t4",)]


def test_job_fails_on_sink_error_and_recovers_on_restart(
    spark, topic, folder, tmp_path
):
    topic.deliver(make_transaction(0, "t", 20000))
    (tmp_path / "a-file").touch()
    with pytest.raises(StreamingQueryException):
        TransactionJob(
            spark, topic.source, folder, alerts_path=str(tmp_path / "a-file/alerts")
        ).run(threading.Event())
    assert spark.streams.active == []

    job = TransactionJob(spark, topic.source, folder).catch_up()
    assert (job.result().count(), job.alerts.read().count()) == (1, 1)


def test_ingest_is_incremental_and_writes_nothing_without_new_records(
    spark, topic, folder, tmp_path
):
    def ingest_and_list_partitions():
        TransactionIngestJob(spark, topic.source, folder).catch_up()
        return sorted(
            path.parent.name
            for path in (tmp_path / "job/transactions").glob("*/part-*")
        )

    topic.deliver(make_transaction(0, "a", 1), make_record(1, None))
    assert ingest_and_list_partitions() == ["arrival_date=2025-03-01"]
    topic.deliver(make_transaction(1440, "a", 2))
    assert (
        ingest_and_list_partitions()
        == ingest_and_list_partitions()
        == ["arrival_date=2025-03-01", "arrival_date=2025-03-02"]
    )
    ingested_df = TransactionIngestJob(spark, topic.source, folder).result()
    assert collect_tuples(ingested_df, "record_offset", "transaction_amount") == [
        (0, 1),
        (1, None),
        (1440, 2),
    ]


def test_dedup_state_persists_across_restarts_until_expiry(spark, topic, folder):
    for batch in ([(0, "a"), (1, None)], [(59, "a")], [(500, "b")], [(501, "a")]):
        topic.deliver(
            *(
                make_transaction(minute, transaction_id, 1)
                for minute, transaction_id in batch
            )
        )
        job = ExpiringDedupJob(spark, topic.source, folder).catch_up()
    assert collect_tuples(job.result(), "record_offset", "transaction_id") == [
        (0, "a"),
        (500, "b"),
        (501, "a"),
    ]


def test_record_from_lagging_partition_is_emitted_unless_duplicate(
    spark, topic, folder
):
    for batch in (
        [(0, "a")],
        [(500, "b")],
        [(501, "c")],
        [(30, "a"), (31, "new"), (32, "new"), (200, "a")],
    ):
        topic.deliver(
            *(
                make_transaction(minute, transaction_id, 1)
                for minute, transaction_id in batch
            )
        )
        job = ExpiringDedupJob(spark, topic.source, folder).catch_up()
    expected = [(0, "a"), (31, "new"), (200, "a"), (500, "b"), (501, "c")]
    assert collect_tuples(job.result(), "record_offset", "transaction_id") == expected


def test_expiring_dedup_of_backlog_emits_one_source_record_per_id(spark, any_dir):
    deduplicated_df = transaction_streams.stream_dedup_expiring(spark, any_dir)
    source_rows = collect_tuples(
        transactions.decode_json(spark, any_dir).dropna(subset=["transaction_id"]),
        *deduplicated_df.columns,
    )
    assert set(collect_tuples(deduplicated_df)) <= set(source_rows)
    assert Counter(
        transaction_id
        for (transaction_id,) in collect_tuples(deduplicated_df, "transaction_id")
    ) == Counter({row[3] for row in source_rows})


def test_late_and_undated_transactions_are_quarantined(
    spark, topic, folder, awkward_dir
):
    undated_record = make_record(
        12, {"transactionId": "undated", "transactionAmount": 2000}
    )
    topic.deliver(
        make_transaction(10, "just in time", 2000, minute=0),
        make_transaction(11, "late", 2000, minute=0),
        undated_record,
    )
    job = LocationTotalsJob(
        spark, topic.source, folder, ip_ranges_path=f"{awkward_dir}/ip_ranges.parquet"
    ).catch_up()
    assert collect_tuples(job.set_aside.read(), "transaction_id") == [
        ("late",),
        ("undated",),
    ]
    assert collect_tuples(job.result(), "window_start", "n_transactions") == [
        (at_minute(start), 1) for start in (-45, -30, -15, 0)
    ]


def test_late_record_merges_two_sessions(spark, topic, folder):
    job = UserSessionsJob(spark, topic.source, folder)
    topic.deliver(
        *(
            make_transaction(minute, str(minute), minute, minute)
            for minute in (0, 60, 200)
        )
    )
    assert job.catch_up().result().count() == 3
    topic.deliver(
        make_transaction(300, "between", None, minute=30),
        make_transaction(301, "before", 1, minute=190),
    )
    assert collect_tuples(job.catch_up().result()) == [
        ("u", at_minute(0), at_minute(60), 3, 60),
        ("u", at_minute(190), at_minute(200), 2, 200),
    ]


def test_alert_cooldown_persists_across_restarts_and_is_not_extended(
    spark, topic, folder
):
    for minutes in ([10, 20], [39, 5], [40, 41]):
        topic.deliver(
            *(make_transaction(minute, f"t{minute}", 20000) for minute in minutes)
        )
        job = AlertCooldownJob(spark, topic.source, folder).catch_up()
    assert collect_tuples(job.result(), "transaction_id", "n_suppressed") == [
        ("t10", 3),
        ("t40", 1),
    ]


def test_sales_and_payments_match_regardless_of_arrival_order(
    spark, topic, feed, folder
):
    job = PaymentMatchJob(spark, topic.source, folder, changes=feed.source)
    topic.deliver(
        make_transaction(0, "early", 25.005, minute=115),
        make_transaction(1, "too late", 25, minute=115.001),
    )
    job.catch_up()
    feed.deliver(
        make_event(100, "insert", "s", {"userId": "u", "price": "12.50", "quantity": 2})
    )
    assert collect_tuples(job.catch_up().result(), "n_payments", "first_paid_at") == [
        (1, at_minute(115))
    ]
    topic.deliver(
        make_transaction(2, "again", 25, minute=100),
        make_transaction(3, "early", 25, minute=101),
    )
    assert collect_tuples(job.catch_up().result(), "n_payments", "first_paid_at") == [
        (2, at_minute(100))
    ]


def test_feed_stall_spanning_restarts_is_reported_once(spark, feed, folder):
    for minutes in ([0, 15], [100], [0, 100, 101]):
        feed.deliver(*(make_event(minute, "drop", None) for minute in minutes))
        job = FeedStallJob(spark, feed.source, folder).catch_up()
    assert collect_tuples(job.result()) == [
        ("sales", at_minute(15), at_minute(100), 5100.0)
    ]


def test_early_update_is_buffered_and_late_insert_does_not_undo_delete(
    spark, feed, folder
):
    job = StateJob(spark, feed.source, folder)
    feed.deliver(
        make_event(3, "update", "a", {"n": 2}, removed=["gone"]),
        make_event(4, "delete", "b"),
    )
    assert job.catch_up().result().isEmpty()
    feed.deliver(
        make_event(1, "insert", "a", {"n": 1, "gone": 1}),
        make_event(2, "insert", "b", {}),
    )
    assert collect_tuples(
        job.catch_up().result(), "doc_id", "last_seq", "document"
    ) == [("a", 3, '{"n":2}')]


def test_store_is_removed_when_no_active_sales_remain(spark, feed, folder):
    job = StoreRevenueJob(spark, feed.source, folder)
    sale = {"price": "2.50", "quantity": 2, "isDeleted": False}
    feed.deliver(
        *(
            make_event(seq, "insert", store, {**sale, "storeLocation": store})
            for seq, store in enumerate("abc")
        )
    )
    assert job.catch_up().result().count() == 3
    store_update = make_event(5, "update", "a", {"storeLocation": "b", "quantity": 3})
    feed.deliver(store_update, make_event(6, "update", "c", {"isDeleted": True}))
    assert collect_tuples(job.catch_up().result()) == [("b", 2, 5, Decimal("12.50"))]


def test_user_summary_falls_back_to_previous_profile_and_is_removed_when_none_remain(
    spark, feed, folder
):
    def make_profile_event(seq, operation, doc_id, **fields):
        return make_event(
            seq,
            operation,
            doc_id,
            {"isDeleted": False, **fields},
            coll_name="dummyuser",
        )

    job = UserSummaryJob(spark, feed.source, folder)
    feed.deliver(
        make_profile_event(1, "insert", "a", userId=7, score=1),
        make_profile_event(2, "insert", "b", userId=7, score=2),
    )
    assert collect_tuples(job.catch_up().result(), "user_id", "score") == [(7, 2)]
    feed.deliver(make_profile_event(3, "update", "b", userId=8))
    assert collect_tuples(job.catch_up().result(), "user_id", "score") == [
        (7, 1),
        (8, 2),
    ]
    feed.deliver(make_profile_event(4, "delete", "a"))
    assert collect_tuples(job.catch_up().result(), "user_id", "score") == [(8, 2)]


def test_leaderboard_is_refilled_after_score_drop_or_delete(spark, documents, folder):
    job = LeaderboardJob(spark, documents.source, folder, size=2)
    batches = [
        ({"a": 9, "b": 8, "c": 7, "d": 7}, "ab"),
        ({"e": 10}, "ea"),
        ({"e": 1}, "ab"),
        ({"a": None}, "bc"),
    ]
    for offset, (scores, expected_leaders) in enumerate(batches):
        versions = [
            {"_id": doc_id, "score": score or 99, "isDeleted": score is None}
            for doc_id, score in scores.items()
        ]
        documents.deliver(
            *(make_record(offset, version, "mass.dummyuser") for version in versions)
        )
        assert collect_tuples(job.catch_up().result(), "board_rank", "doc_id") == list(
            enumerate(expected_leaders, 1)
        )


def test_wildcard_subscription_creates_index_for_new_topic(
    spark, documents, folder, tmp_path
):
    job = IndexSinkJob(spark, documents.source, folder, pattern="shop.*")
    for offset, topics in enumerate([["shop.a", "shopXa"], ["shop.B"]]):
        documents.deliver(
            *(make_record(offset, {"_id": "1"}, topic) for topic in topics)
        )
        job.catch_up()
    assert collect_tuples(job.result(), "index_name", "document") == [
        ("shop.a", "{}"),
        ("shop.b", "{}"),
    ]
    assert [path.name for path in tmp_path.glob("job/indices/_batch=1/index*")] == [
        "index_name=shop.b"
    ]


def test_concurrent_stages_propagate_changes_to_index_and_mirrors(
    spark, feed, folder, tmp_path
):
    mirrors = {
        name: MirrorSink("parquet", {"path": str(tmp_path / name)})
        for name in ("topic_mirror", "index_mirror")
    }
    job = FeedToIndexJob(spark, feed.source, folder, **mirrors)
    with job.running() as queries:
        for event in (
            make_event(1, "insert", "a", {"n": 1}),
            make_event(2, "update", "a", {"m": 2}),
        ):
            feed.deliver(event)
            await_idle(queries)

    assert [
        json.loads(text) for (text,) in collect_tuples(job.result(), "document")
    ] == [{"n": 1, "m": 2}]
    messages_df = spark.read.parquet(str(tmp_path / "topic_mirror"))
    assert collect_tuples(
        messages_df.selectExpr("string(headers[0].value)", "topic", "key")
    ) == [(seq, "mass.sales", '{"_id":"a"}') for seq in "12"]
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "index_mirror")), "doc_id", "seq"
    ) == [("a", 1), ("a", 2)]


def test_capture_merges_late_event_and_publishes_corrected_version(spark, feed, folder):
    insert = make_event(1, "insert", "a", {"n": 1, "m": 1})
    job = FeedToIndexJob(spark, feed.source, folder)
    for batch in (
        [insert, make_event(3, "update", "a", {"n": 3})],
        [make_event(2, "update", "a", {"n": 2, "m": 2})],
    ):
        feed.deliver(*batch)
        job.catch_up()
    assert [
        json.loads(text) for (text,) in collect_tuples(job.result(), "document")
    ] == [{"n": 3, "m": 2}]

    feed.deliver(insert, make_event(4, "update", "a", {"k": 4}))
    published = collect_tuples(
        job.catch_up().topics.read(), "seq", "revision", "record_value"
    )
    assert [
        (seq, revision, json.loads(text)["m"]) for seq, revision, text in published
    ] == [
        (1, 0, 1),
        (3, 0, 1),
        (3, 1, 2),
        (4, 2, 2),
    ]
    assert collect_tuples(job.overtaken.read(), "seq", "last_seq") == [(1, 3), (2, 3)]


def test_transform_chain_routes_full_documents_and_reports_missing_keys(
    spark, feed, folder
):
    topic_names = TopicNames(
        "in", "v1", {"mass.sales": "shop", "final": "archive", "*": "rest"}
    )
    settings = {
        "database": None,
        "collections": (),
        "chain": key_by("userId"),
        "index_chain": (),
    }
    feed.deliver(
        make_event(1, "insert", "a", {"userId": 7}),
        make_event(2, "update", "a", {"n": 1}),
        make_event(3, "insert", "b", {"userId": True}, db_name="final"),
        make_event(4, "insert", "c", {"userId": "x"}, coll_name="other"),
        make_event(5, "insert", "d", {"userId": [7]}),
    )
    job = FeedToIndexJob(
        spark, feed.source, folder, topic_names=topic_names, **settings
    ).catch_up()
    assert collect_tuples(job.result(), "index_name", "doc_id", "seq") == [
        ("in.archive.sales.v1", "true", 3),
        ("in.rest.v1", "x", 4),
        ("in.shop.v1", "7", 2),
    ]
    assert collect_tuples(job.unkeyed.read(), "seq", "source_id") == [(5, "d")]


def test_stale_record_is_not_written_to_mirror(spark, documents, folder, tmp_path):
    mirror = MirrorSink("parquet", {"path": str(tmp_path / "mirror")})
    job = IndexSinkJob(
        spark, documents.source, folder, index_mirror=mirror, tombstones=True
    )
    documents.deliver(
        make_record(5, {"_id": "a"}), make_record(6, None, record_key='{"_id":"b"}')
    )
    job.catch_up()
    documents.deliver(
        *(make_record(offset, {"_id": doc_id}) for offset, doc_id in enumerate("abc"))
    )
    assert collect_tuples(job.catch_up().result(), "doc_id", "record_offset") == [
        ("a", 5),
        ("c", 2),
    ]
    mirrored_df = spark.read.parquet(str(tmp_path / "mirror"))
    assert collect_tuples(mirrored_df, "doc_id", "record_offset") == [
        ("a", 5),
        ("b", 6),
        ("c", 2),
    ]


def test_snapshot_is_served_immediately_and_does_not_overwrite_later_changes(
    spark, feed, folder, tmp_path
):
    write_table(
        [{"doc_id": "a", "price": "1.00", "quantity": 1}],
        "sale_docs",
        tmp_path / "copy.parquet",
    )
    job = IndexBootstrapJob(
        spark, feed.source, folder, copies={"sales": str(tmp_path / "copy.parquet")}
    )
    job.load()
    assert collect_tuples(job.result()) == [
        ("mass.sales", "a", None, '{"price":"1.00","quantity":1}')
    ]
    feed.deliver(make_event(1, "update", "a", {"quantity": 2}))
    job.catch_up().load()
    assert collect_tuples(job.result()) == [
        ("mass.sales", "a", 1, '{"price":"1.00","quantity":2}')
    ]


def test_job_stops_on_request_and_resumes(spark, feed, folder):
    feed.deliver(make_event(1, "insert", "a", {}))
    stop_event = threading.Event()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            ChangeLogJob(spark, feed.source, folder).run, stop_event, timedelta(0)
        )
        stop_event.wait(1)
        stop_event.set()
        future.result(timeout=90)
    assert spark.streams.active == []

    feed.deliver(make_event(1, "insert", "a", {}), make_event(2, "rename", None))
    assert collect_tuples(
        ChangeLogJob(spark, feed.source, folder).catch_up().result(), "header"
    ) == [
        ("[2025-03-01T00:01:00.000Z] INSERT in sales:",),
        ("[2025-03-01T00:02:00.000Z] RENAME operation in sales:",),
    ]


def test_reads_change_event_envelopes_from_kafka_messages(spark, folder, tmp_path):
    common_fields = {"ns": {"db": "mass", "coll": "sales"}, "documentKey": {"_id": "a"}}
    update = {"updatedFields": {"n": None}, "removedFields": ["m"]}
    envelopes = [
        {
            "seq": 1,
            "operationType": "insert",
            "fullDocument": {"n": 1, "m": 1},
            **common_fields,
        },
        {
            "seq": 2,
            "operationType": "update",
            "updateDescription": update,
            "fullDocument": None,
            **common_fields,
        },
        {"heartbeat": True},
    ]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages = [
        (None, json.dumps(envelope), "changes", 0, n, at_minute(n))
        for n, envelope in enumerate(envelopes)
    ]
    make_dataframe(spark, schema, messages).write.parquet(str(tmp_path / "messages"))

    job = StateJob(
        spark, StreamSource(str(tmp_path / "messages"), schema), folder
    ).catch_up()
    assert collect_tuples(job.result()) == [("mass", "sales", "a", 2, '{"n":null}')]


def test_only_inserts_with_string_id_are_published_to_tagged_topic(spark, tmp_path):
    feed = Inbox(tmp_path, "change_events")
    documents = [
        {"_id": "a", "hello": "x"},
        {"hello": "x"},
        {"_id": 7, "hello": "x"},
        {"_id": None, "hello": "x"},
    ]
    feed.deliver(
        *(
            make_event(seq, "insert", str(seq), document)
            for seq, document in enumerate(documents, 1)
        )
    )
    namespace_filter = {"database": "mass", "collections": ["sales"]}
    job = ChainedCaptureJob(
        spark,
        feed.source,
        str(tmp_path / "job"),
        chain=TAGGED_INSERT_STEPS,
        **namespace_filter,
    ).catch_up()
    assert collect_tuples(job.topics.read(), "seq") == [(1,)]
