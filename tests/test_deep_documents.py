"""Documents nested more deeply than Spark's JSON parser goes. The damaged ones are made up for the tests."""

from pyspark.sql import functions as F

from changefold.functions.documents import parse_document
from changefold.operators.exports import simplify_json
from changefold.operators.schemas import describe_mapping
from changefold.operators.state import materialize_state
from tests.building import make_event, make_dataframe
from tests.comparing import collect_tuples


def make_nested_document(leaf_json: str, n_pairs: int = 1000) -> str:
    """Build a JSON document with a scalar field and a ``cause`` field nested ``2 * n_pairs`` levels deep."""
    return '{"cause":' + '{"c":[' * n_pairs + leaf_json + "]}" * n_pairs + ',"n":1}'


def test_partial_update_preserves_deeply_nested_fields(spark):
    text = make_nested_document('"é ] \\" {"')
    events = [
        make_event(1, "insert", "a", full_document=text),
        make_event(2, "update", "a", {"n": 2}),
    ]
    state_df = materialize_state(make_dataframe(spark, "change_events", events))
    assert collect_tuples(state_df, "document") == [(text.replace('"n":1', '"n":2'),)]


def test_extended_json_is_unwrapped_at_any_depth(spark):
    lines_df = make_dataframe(
        spark, "line_text string", [(make_nested_document('{"$oid":"x"}'),)]
    )
    assert collect_tuples(simplify_json(lines_df), "plain_text", "n_unwrapped") == [
        (make_nested_document('"x"'), 1)
    ]


def test_mapping_includes_all_deeply_nested_paths(spark):
    indexed_df = make_dataframe(
        spark,
        "index_name string, record_value string",
        [("i", make_nested_document("true", 510))],
    )
    mapping = dict(
        collect_tuples(describe_mapping(indexed_df), "field_path", "field_type")
    )
    object_fields = {"cause" + ".c[]" * level: "object" for level in range(510)}
    array_fields = {f"{path}.c": "array" for path in object_fields}
    assert mapping == {
        "n": "number",
        **object_fields,
        **array_fields,
        "cause" + ".c[]" * 510: "boolean",
    }


def test_malformed_json_at_any_depth_parses_to_null(spark):
    valid_json = make_nested_document("1")
    texts = [
        valid_json,
        make_nested_document("1,"),
        make_nested_document("tru"),
        make_nested_document("{]"),
        valid_json[:-1],
        valid_json + "}",
        valid_json + " 1",
        valid_json[:4000],
    ]
    df = make_dataframe(spark, "number int, text string", list(enumerate(texts)))
    assert collect_tuples(
        df.filter(parse_document(F.col("text")).isNotNull()), "number"
    ) == [(0,)]
