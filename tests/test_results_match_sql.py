"""Compare each query that has a SQL equivalent with that SQL on sample, edge-case and empty tables."""

import pytest

from changefold.queries import connectors
from tests.cases import CASES
from tests.comparing import assert_same_table, run_sql
from tests.instalments import IncrementalRunner

# These queries report which versions were published, which depends on event arrival order.
ORDER_DEPENDENT_QUERIES = {
    connectors.change_capture_publish_job,
    connectors.change_feed_to_index_job,
    connectors.user_keyed_capture_job,
}

pytestmark = pytest.mark.parametrize(
    "case", CASES, ids=lambda case: case.query.__name__
)


def test_sample_tables(spark, sample_dir, case):
    assert_same_table(
        case.query(spark, sample_dir).toArrow(),
        run_sql(case.sql, sample_dir),
        case.json_columns,
    )


def test_edge_case_tables_with_hot_keys_and_restarts(
    spark, awkward, awkward_dir, sliced_keys, tmp_path, case
):
    order_column = "seq" if case.query in ORDER_DEPENDENT_QUERIES else "received_at"
    result_df = IncrementalRunner(awkward, tmp_path / "inbox", order_column).run(
        case.query, spark, awkward_dir
    )
    expected = run_sql(case.sql, awkward_dir)
    assert expected.num_rows > 0
    assert_same_table(result_df.toArrow(), expected, case.json_columns)


def test_empty_tables(spark, empty_dir, case):
    assert_same_table(
        case.query(spark, empty_dir).toArrow(),
        run_sql(case.sql, empty_dir),
        case.json_columns,
    )
