"""Test index upserts that use the topic record key as the document ID."""

from changefold.plans.chains import DROP_ID_STEP
from changefold.schema import CROSS_TOPIC_ORDER
from changefold.sinks import serving
from tests.building import make_dataframe, make_record
from tests.comparing import collect_tuples


def test_upsert_encodes_only_latest_valid_record_per_key(spark, tmp_path, monkeypatch):
    records = [
        make_record(1, {"_id": "a", "n": 1}, record_key="7"),
        make_record(2, {"_id": "b", "n": 2}, topic="MASS.sales", record_key="7"),
        *(
            make_record(3 + n, value, record_key="7")
            for n, value in enumerate([None, "[1]", "null", "{} {}", '"text"'])
        ),
        make_record(8, {}, record_key="8"),
        make_record(9, {"_id": "unkeyed"}),
    ]
    original_encode = serving.encode_records
    encoded_counts = []
    monkeypatch.setattr(
        serving,
        "encode_records",
        lambda df: encoded_counts.append(df.count()) or original_encode(df),
    )
    indices = serving.index_table(spark, str(tmp_path), CROSS_TOPIC_ORDER)
    serving.sink_index_upsert(
        make_dataframe(spark, "document_records", records), indices, 0, [DROP_ID_STEP]
    )
    indexed = sorted(collect_tuples(indices.read(), "index_name", "doc_id", "document"))
    assert indexed == [
        ("mass.sales", "7", '{"n":2}'),
        ("mass.sales", "8", "{}"),
    ] and encoded_counts == [3]
