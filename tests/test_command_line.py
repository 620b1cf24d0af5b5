"""Test the query and job catalog and the command-line interface."""

import json
from pathlib import Path

import pytest

from changefold import cli
from changefold.catalog import JOBS, QUERIES, job_from_settings
from changefold.sources.streams import StreamSource
from tests.building import Inbox, at_minute, make_transaction
from tests.cases import CASES
from tests.comparing import collect_tuples

EXAMPLES = sorted(Path(__file__).parent.parent.glob("examples/*.json"))
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - {case.query.__name__ for case in CASES})


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_command_prints_all_queries_and_jobs(capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES) + len(JOBS) + 2


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_handle_empty_tables(spark, empty_dir, name):
    assert len(collect_tuples(QUERIES[name](spark, empty_dir))) == (
        144 if name == "change_volume_forecast" else 0
    )


def test_query_command_writes_output(spark, empty_dir, tmp_path):
    cli.main(
        ["query", "collection_counts", empty_dir, "--output", str(tmp_path / "counts")]
    )
    assert collect_tuples(spark.read.parquet(str(tmp_path / "counts"))) == [
        ("dummyuser", 0),
        ("geolocation", 0),
        ("sales", 0),
    ]


def test_job_command_runs_from_config_file(spark, tmp_path):
    topic = Inbox(tmp_path, "transaction_records")
    topic.deliver(
        make_transaction(0, "a", 2000, minute=1),
        make_transaction(1, "b", 4000, minute=59),
    )
    source = {"path": topic.source.path, "schema": "transaction_records"}
    settings = {
        "job": "window_averages",
        "folder": str(tmp_path / "job"),
        "source": source,
        "window": 3600,
    }
    (tmp_path / "job.json").write_text(json.dumps(settings))

    cli.main(["job", str(tmp_path / "job.json")])
    assert collect_tuples(job_from_settings(spark, settings).result()) == [
        ("u", at_minute(0), at_minute(60), 3000, 2)
    ]


def test_job_command_reports_unknown_config_key(tmp_path, capsys):
    (tmp_path / "job.json").write_text(
        json.dumps({"job": "state", "folder": "f", "source": {"pth": "p"}})
    )
    with pytest.raises(SystemExit):
        cli.main(["job", str(tmp_path / "job.json")])
    assert "unknown entry 'pth'" in capsys.readouterr().err


@pytest.mark.parametrize("example", EXAMPLES, ids=lambda path: path.stem)
def test_example_configs_are_valid(spark, example):
    assert isinstance(
        job_from_settings(spark, json.loads(example.read_text())).source, StreamSource
    )
