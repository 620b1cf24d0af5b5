"""Raw change envelopes. The damaged records here are made up for the tests."""

import json
from datetime import UTC, datetime
from operator import itemgetter

from changefold.queries.changes import change_envelope_ingest_job
from changefold.schema import ARRIVAL_ORDER
from changefold.sources.tables import read_table
from changefold.streaming.landing import EnvelopeIngestJob
from changefold.streaming.state import StateJob
from tests.building import Inbox, make_record
from tests.comparing import collect_dicts, collect_tuples
from tests.instalments import remove_last_commit


def make_envelope(
    operation: str, cluster_seconds: object, key: object = "a", **extra_fields
) -> dict:
    metadata = {
        "clusterTime": {"$timestamp": {"t": cluster_seconds, "i": 1}},
        "ns": {"db": "mass", "coll": "sales"},
    }
    return {
        "operationType": operation,
        "documentKey": {"_id": key},
        **metadata,
        **extra_fields,
    }


def get_nested_value(value: object, *path: str, kind: type) -> object:
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value if type(value) is kind else None


def plain(value: object) -> object:
    match value:
        case {"$oid": text}:
            return text
        case {"$numberLong": text} | {"$numberDecimal": text}:
            return json.loads(text)
        case {"$date": {"$numberLong": millis}}:
            return plain(
                {"$date": datetime.fromtimestamp(int(millis) / 1000, UTC).isoformat()}
            )
        case {"$date": text}:
            return (
                datetime.fromisoformat(text)
                .astimezone(UTC)
                .isoformat(timespec="milliseconds")[:-6]
                + "Z"
            )
        case dict():
            return {name: plain(member) for name, member in value.items()}
        case list():
            return list(map(plain, value))
    return value


def expected_row(text: str | None, seen_cluster_times: set) -> tuple:
    """Compute a record's expected outcome, seq, document ID and payload in pure Python."""
    try:
        event = json.loads(text or "")
    except ValueError:
        event = None
    operation = get_nested_value(event, "operationType", kind=str)
    seconds, increment = (
        get_nested_value(event, "clusterTime", "$timestamp", name, kind=int)
        for name in "ti"
    )
    key_formats = [((), str), ((), int), (("$oid",), str), (("$numberLong",), str)]
    keys = [
        key
        for path, kind in key_formats
        if (key := get_nested_value(event, "documentKey", "_id", *path, kind=kind))
        is not None
    ]
    rejection_checks = {
        "not_object": not isinstance(event, dict),
        "not_event": operation is None
        or get_nested_value(event, "ns", "db", kind=str) is None,
        "no_position": seconds is None or increment is None,
        "no_key": operation in ("insert", "update", "replace", "delete") and not keys,
        "repeat": (seconds, increment) in seen_cluster_times,
    }
    for reason in filter(rejection_checks.get, rejection_checks):
        return reason, None, None, None
    seen_cluster_times.add((seconds, increment))
    path = (
        ("updateDescription", "updatedFields")
        if operation == "update"
        else ("fullDocument",)
    )
    return (
        "accepted",
        seconds * 2**32 + increment,
        str(keys[0]) if keys else None,
        plain(get_nested_value(event, *path, kind=dict)),
    )


def test_ingest_matches_python_reference_on_sample_records(spark, sample_dir):
    get_position = itemgetter("partition_no", "record_offset")
    seen_cluster_times = set()
    records = collect_dicts(
        read_table(spark, sample_dir, "change_envelopes").orderBy(*ARRIVAL_ORDER)
    )
    rows = collect_dicts(change_envelope_ingest_job(spark, sample_dir))
    assert len(rows) == len(records)
    assert {
        get_position(row): (
            row["outcome"],
            row["seq"],
            row["doc_id"],
            json.loads(row["payload"] or "null"),
        )
        for row in rows
    } == {
        get_position(row): expected_row(row["record_value"], seen_cluster_times)
        for row in records
    }


def test_materializes_valid_envelopes_and_quarantines_malformed_or_duplicate_records(
    spark, tmp_path
):
    key, large_int = {"$oid": "a"}, 2**53 + 1
    insert = make_envelope(
        "insert",
        1,
        key,
        fullDocument={"_id": key, "n": {"$numberLong": str(large_int)}, "m": 1},
    )
    update = make_envelope(
        "update",
        2,
        updateDescription={"updatedFields": {"k": None}, "removedFields": ["m"]},
    )
    malformed_values = [
        '{"cut',
        {"ns": 1},
        make_envelope("insert", "3"),
        make_envelope("insert", 2**31),
        make_envelope("delete", 1, {"x": 1}),
    ]
    topic = Inbox(tmp_path, "change_envelopes")
    job = EnvelopeIngestJob(spark, topic.source, str(tmp_path / "job"))
    for start_offset, batch in (
        (0, [update, update, *malformed_values]),
        (10, [update, insert, make_envelope("drop", 4, None)]),
    ):
        topic.deliver(
            *(
                make_record(offset, value)
                for offset, value in enumerate(batch, start_offset)
            )
        )
        job.catch_up()
    remove_last_commit(job)

    assert collect_tuples(job.catch_up().result(), "record_offset") == [
        (0,),
        (11,),
        (12,),
    ]
    assert collect_tuples(job.quarantine.read(), "record_offset", "reason") == [
        (1, "repeat"),
        (2, "not_object"),
        (3, "not_event"),
        (4, "no_position"),
        (5, "no_position"),
        (6, "no_key"),
        (10, "repeat"),
    ]
    for name, source in (("landed", job.feed), ("raw", topic.source)):
        [(text,)] = collect_tuples(
            StateJob(spark, source, str(tmp_path / name)).catch_up().result(),
            "document",
        )
        assert json.loads(text) == {"_id": "a", "n": large_int, "k": None}


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert change_envelope_ingest_job(spark, empty_dir).isEmpty()
