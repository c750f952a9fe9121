"""End-to-end CLI tests. API responses are stubbed, so no network requests are made."""

from contextlib import contextmanager
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyledger.cli import commands, main
from skyledger.models import temperature
from skyledger.models.registry import load_card
from skyledger.plans.catalog import discover_queries
from skyledger.sources.http import Endpoint, Reply
from skyledger.sources.raw_files import save_raw_files
from skyledger.storage import layout
from skyledger.storage.outside import ExternalTable
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming.catalog import STREAMS
from tests.builders import (
    make_arrow_table,
    body,
    make_df,
    make_response,
    collect_sorted_tuples,
)


@pytest.fixture
def home(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def listed(tmp_path):
    """Return CLI options for a data directory containing only a two-row locations.csv."""
    (tmp_path / "locations.csv").write_text(
        'city_name,latitude,longitude\nA,1,2\n"B, ""C""",3,4\n'
    )
    return ["--data", str(tmp_path)]


def test_ingest_reports_failure_through_its_exit_code(
    spark, awkward_dir, empty_dir, home
):
    target = ["--warehouse", home, "--namespace", "scheduled"]
    assert main(["ingest", "--data", awkward_dir, *target]) == 0
    assert main(["ingest", "--data", empty_dir, *target]) == 1
    assert not spark.table("scheduled.hourly_weather").isEmpty()


def test_live_ingest_passes_check_and_is_queryable(
    spark, listed, home, tmp_path, monkeypatch
):
    response = Reply(200, body(range(24), temperature_2m=[3.5] * 24))

    @contextmanager
    def stub_transport(endpoint):
        yield lambda params, timeout: (
            response if params["past_days"] == 1 else Reply(400)
        )

    monkeypatch.setattr(
        commands, "Endpoint", partial(Endpoint, transport=stub_transport)
    )
    target = ["--warehouse", home, "--namespace", "live"]
    options = [*listed, *target, "--past-days", "1"]
    output = str(tmp_path / "means")
    statement = "SELECT city_name, avg(heat_index) AS felt FROM hourly_weather GROUP BY city_name"

    assert main(["check", *options]) == 1
    assert main(["ingest", "--endpoint", "unused", *options]) == 0
    assert main(["check", *options]) == 0
    assert main(["sql", statement, *target, "--output", output]) == 0
    assert collect_sorted_tuples(spark.read.parquet(output)) == [
        ("A", 3.5),
        ('B, "C"', 3.5),
    ]
    assert collect_sorted_tuples(
        discover_queries()["run_history"](spark, home), "runs", "rows_loaded"
    ) == [(1, 48)]
    assert collect_sorted_tuples(
        discover_queries()["fetch_tally"](spark, home), "usable", "total_rows"
    ) == [(2, 48)]


def test_history_is_initialized_live_and_backfilled_from_archive(
    spark, listed, home, monkeypatch
):
    live_response = Reply(200, body(range(24, 48)))
    archive_response = Reply(200, body(range(24)))

    @contextmanager
    def stub_transport(endpoint):
        yield lambda params, timeout: (
            archive_response if "start_date" in params else live_response
        )

    monkeypatch.setattr(
        commands, "Endpoint", partial(Endpoint, transport=stub_transport)
    )
    options = [*listed, "--warehouse", home]

    assert main(["check", "--history", *options]) == 1
    assert main(["extend", "--endpoint", "unused", *options]) == 0
    assert main(["check", "--history", *options]) == 0
    assert main(["job", "compact", *options]) == 0
    assert main(["fill", "--endpoint", "unused", "--dates", "2", *options]) == 0

    history_df = Warehouse(spark, home).table(layout.HISTORY).read()
    assert collect_sorted_tuples(history_df.groupBy("date").count()) == [
        (date(2025, 1, day), 48) for day in (1, 2)
    ]
    assert collect_sorted_tuples(
        discover_queries()["run_history"](spark, home), "runs", "rows_loaded"
    ) == [(2, 96)]


def test_maintenance_jobs_share_one_warehouse(spark, awkward_dir, home, capsys):
    for name in commands.MAINTENANCE_JOBS:
        assert main(["job", name, "--data", awkward_dir, "--warehouse", home]) == 0
    warehouse = Warehouse(spark, home)
    for spec in (layout.LONG_TERM_HISTORY, layout.DAILY_SUMMARY, layout.CAMPAIGN_DAYS):
        assert warehouse.table(spec).dates()
    assert main(["unreferenced", "--warehouse", home]) == 0
    assert capsys.readouterr().out.split() == warehouse.unreferenced_paths() != []


def test_raw_responses_are_loaded_from_files_or_as_a_stream(
    spark, listed, home, tmp_path, capsys
):
    rows = [make_response(1, "A", body([0, 1, 2]))]
    landing_dir = tmp_path / "landing"
    save_raw_files(make_df(spark, "api_responses", rows), str(tmp_path / "raw"))
    landing_dir.mkdir()
    pq.write_table(make_arrow_table("api_responses", rows), landing_dir / "first")
    statement = (
        "SELECT count(*) AS n FROM live_hours JOIN rebuilt_hours USING (timestamp)"
    )

    assert main(["transform", str(tmp_path / "raw"), *listed, "--warehouse", home]) == 0
    assert (
        main(["stream", "live_hours", str(landing_dir), *listed, "--warehouse", home])
        == 0
    )
    assert main(["sql", statement, "--warehouse", home]) == 0
    assert "|  3|" in capsys.readouterr().out


def test_trained_model_is_saved_to_warehouse(spark, awkward_dir, home):
    options = ["--data", awkward_dir, "--warehouse", home]
    assert main(["train", "next_day_temperature_model", *options]) == 0
    assert load_card(Warehouse(spark, home), temperature.NAME).quality["test_rows"] > 0


def test_query_output_uses_requested_format(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "top")
    options = [
        "--data",
        awkward_dir,
        "--output",
        output,
        "--format",
        "csv",
        "--option",
        "sep",
        ";",
    ]
    assert main(["query", "extreme_top10", *options]) == 0
    assert (
        spark.read.csv(output, header=True, sep=";").select("city_name").count() == 10
    )


def test_repeated_export_overwrites_target(spark, awkward_dir, tmp_path):
    options = [
        "--data",
        awkward_dir,
        "--output",
        str(tmp_path),
        "--format",
        "orc",
        "--replace",
    ]
    assert [main(["query", "extreme_top10", *options]) for _ in range(2)] == [0, 0]
    assert (
        ExternalTable(spark, str(tmp_path), layout.SNAPSHOT_EXTREMES, "orc")
        .read()
        .count()
        == 10
    )


def test_query_applies_date_options(spark, awkward_dir, tmp_path):
    def run_query(name, *options):
        output = str(tmp_path / name)
        assert (
            main(["query", name, "--data", awkward_dir, "--output", output, *options])
            == 0
        )
        return spark.read.parquet(output)

    start_date = date(2025, 1, 8)
    end_date = date(2025, 1, 9)
    date_options = ["--first", str(start_date), "--last", str(end_date)]
    assert set(
        collect_sorted_tuples(run_query("daily_summary", *date_options), "date")
    ) == {(start_date,), (end_date,)}
    date_ranges = collect_sorted_tuples(
        run_query("channel_summary", *date_options), "first_date", "last_date"
    )
    assert date_ranges == [(start_date, end_date)] * 3
    assert set(
        collect_sorted_tuples(
            run_query("freshness_check", "--as-of", "2025-01-13"), "table_stale"
        )
    ) == {(False,)}
    with pytest.raises(SystemExit, match="no range of dates"):
        run_query("null_audit", *date_options)


def test_every_job_stream_and_query_is_documented():
    root = Path(__file__).parents[1]
    text = "".join(
        (root / page).read_text("utf-8") for page in ("README.md", "docs/queries.md")
    )
    names = [*commands.MAINTENANCE_JOBS, *STREAMS, *discover_queries()]
    assert [name for name in names if f"`{name}`" not in text] == []
