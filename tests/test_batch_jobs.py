"""Test the backfill, quarantine, compaction and schema evolution batch jobs."""

import json

import pytest
from pyspark.sql import functions as F

from changefold.batch import evolving, indices
from changefold.batch.transactions import (
    backfill_transactions,
    merge_topic_transactions,
    quarantine_bad_records,
)
from changefold.sinks.tables import BatchTable
from changefold.sources.tables import read_table
from tests.building import make_dataframe, make_record, make_transaction
from tests.comparing import collect_tuples

MINUTES_PER_DAY = 24 * 60


def test_backfill_and_merge_are_idempotent(spark, tmp_path):
    stored_df = make_dataframe(
        spark,
        "transaction_docs",
        [("s1", "both", "u", 2000.0), ("s2", None, "u", 3000.0)],
    )
    topic_records = [
        make_transaction(0, "both", 9000),
        make_transaction(1, None, 9000),
        make_transaction(2, "new", 4000),
    ]
    serving_table = BatchTable(spark, str(tmp_path))
    for _ in range(2):
        backfill_transactions(serving_table, stored_df)
        merge_topic_transactions(
            serving_table, make_dataframe(spark, "transaction_records", topic_records)
        )
        assert collect_tuples(
            serving_table.read(), "transaction_id", "transaction_amount", "origin"
        ) == [
            (None, 3000, "stored"),
            ("both", 2000, "stored"),
            ("new", 4000, "topic"),
        ]


def test_records_are_decoded_or_quarantined_with_raw_bytes(spark, tmp_path):
    # The malformed values are synthetic test data.
    malformed_values = [
        b"",
        b'{"userId": "\xff"}',
        b'{"transactionAmount": "5", "timestamp": 1}',
        b'{"timestamp": "2025-03-01"}',
    ]
    records = [
        make_record(offset, value)
        for offset, value in enumerate([*malformed_values, b' {"userId": 7} '])
    ]
    decoded_table = BatchTable(spark, str(tmp_path / "decoded"))
    quarantine_table = BatchTable(spark, str(tmp_path / "rejects"))
    quarantine_bad_records(
        make_dataframe(spark, "transaction_records", records),
        decoded_table,
        quarantine_table,
    )

    assert collect_tuples(decoded_table.read(), "record_offset", "user_id") == [
        (4, "7")
    ]
    reasons = ["empty", "not_object", "bad_amount", "bad_timestamp"]
    assert collect_tuples(
        quarantine_table.read(), "record_offset", "record_value", "reason"
    ) == list(zip(range(4), malformed_values, reasons))


def test_compaction_preserves_documents_and_is_idempotent(spark, awkward_dir, tmp_path):
    index_table = indices.IndexBatchTable(spark, str(tmp_path))
    index_table.add(read_table(spark, awkward_dir, "document_records"))
    documents = collect_tuples(index_table.documents())

    assert index_table.compact().filter("n_kept < n_before").count() > 0
    assert collect_tuples(index_table.table.read()) == documents
    assert index_table.compact().filter("n_kept <> n_before").count() == 0


def test_compaction_is_not_committed_when_validation_fails(
    spark, tmp_path, monkeypatch
):
    index_table = indices.IndexBatchTable(spark, str(tmp_path))
    index_table.add(
        make_dataframe(
            spark,
            "document_records",
            [make_record(0, {"_id": "a"}), make_record(1, {"_id": "a"})],
        )
    )
    monkeypatch.setattr(indices, "_fingerprint", lambda _: object())
    with pytest.raises(RuntimeError, match="differs"):
        index_table.compact()
    assert index_table.table.read().count() == 2


def test_schema_evolution_preserves_values_across_incremental_runs(spark, tmp_path):
    documents = {
        0: {"price": "1.50"},
        MINUTES_PER_DAY: {"price": 2, "Price": {"a": [1]}},
        2 * MINUTES_PER_DAY: {"a.b": True, "price": None},
    }
    records = [make_record(minute, document) for minute, document in documents.items()]
    for run_records in (records[:2], records):
        evolving.EvolvingTable(spark, str(tmp_path)).append_days(
            make_dataframe(spark, "document_records", run_records)
        )

    table = evolving.EvolvingTable(spark, str(tmp_path))
    assert table.columns() == ["price", "Price", "a.b"]
    with table.exact_names():
        json_rows = collect_tuples(
            table.read().select(F.to_json(F.struct("price", "Price", "`a.b`")))
        )
    assert [json.loads(text) for (text,) in json_rows] == [
        {"a.b": True},
        documents[0],
        documents[MINUTES_PER_DAY],
    ]


def test_schema_evolution_accepts_any_field_name_and_batches_days_without_new_columns(
    spark, tmp_path
):
    documents = [
        {},
        {"a": 1},
        {"a": 2},
        {"a": None},
        {"day": 1, "$batch_date": 2, "_batch": 3},
        {"day_": 4},
    ]
    table = evolving.EvolvingTable(spark, str(tmp_path))
    table.append_days(
        make_dataframe(
            spark,
            "document_records",
            [
                make_record(2 * i * MINUTES_PER_DAY, document)
                for i, document in enumerate(documents)
            ],
        )
    )

    profile_df = table.column_profile().select(
        "field_name", F.day("first_date"), "n_filled", "n_null", "n_older"
    )
    assert collect_tuples(profile_df) == [
        ("$batch_date", 9, 1, 5, 4),
        ("_batch", 9, 1, 5, 4),
        ("a", 3, 2, 4, 1),
        ("day", 9, 1, 5, 4),
        ("day_", 11, 1, 5, 5),
    ]
    assert (
        len(list(tmp_path.glob("_batch=*"))),
        len(list(tmp_path.glob("_batch=*/day*=*"))),
    ) == (4, 6)
