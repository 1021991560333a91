"""Tests for the command-line interface."""

import shlex
import shutil

import pytest

from tallystar import MODELS, Tables
from tallystar.cli import main
from tallystar.streaming.catalog import STREAM_INPUTS
from tests.comparing import collect_sorted


@pytest.fixture
def run(spark, sample_folder, capsys):
    def run_cli(command: str) -> tuple[int, str]:
        source_args = (
            [] if command.startswith("describe") else ["--folder", sample_folder]
        )
        exit_code = main([*shlex.split(command), *source_args])
        return exit_code, "".join(capsys.readouterr())

    return run_cli


def test_describe(run):
    assert "cost_by_tag" in run("describe")[1]
    exit_code, output = run("describe billing_usage")
    assert (
        exit_code == 0
        and "cluster.worker_pool_node" in output
        and "List Cost (USD)" in output
    )


def test_query_writes_full_result(run, spark, sample_folder, tmp_path):
    exit_code, _ = run(
        "query billing_usage --by sku cloud --measures list_cost_usd "
        f"--where \"cloud <> 'AWS'\" --output {tmp_path}/result"
    )
    expected = MODELS["billing_usage"].query(
        Tables.from_folder(spark, sample_folder), ["sku", "cloud"], ["list_cost_usd"]
    )
    actual = spark.read.parquet(f"{tmp_path}/result")
    assert (
        exit_code == 0
        and collect_sorted(actual)
        == collect_sorted(expected.filter("cloud <> 'AWS'"))
        != []
    )


def test_multi_fact_query_and_report_print_tables(run):
    exit_code, output = run(
        "query platform --by activity_month --measures list_cost_usd node_minutes --labels "
        "--highest node_minutes --window 2026-06-01 2026-07-01"
    )
    assert (
        exit_code == 0
        and "Node Minutes" in output
        and "2026-06-01" in output
        and "2026-05" not in output
    )
    assert "overlapping_windows" in run("report price_window_audit")[1]


def test_reports_accept_only_supported_period_options(run):
    assert "JOBS" in run("report list_cost_trailing_days --as-of 2026-06-01")[1]
    assert "JOBS" not in run("report list_cost_trailing_days --as-of 2999-01-01")[1]
    assert run("report closed_month_cost --window 2026-05-01 2026-06-01")[0] == 0
    assert run("report price_window_audit --as-of 2026-06-01")[0] == 2


@pytest.mark.parametrize("model", ["job_run_timeline", "platform"])
def test_published_semantic_model_is_queryable_without_sources(
    run, tmp_path, capsys, model
):
    query = f"query {model} --by job_name --measures failed_runs"
    exit_code, expected = run(query)
    assert (
        run(f"publish --to-folder {tmp_path} --only job_run_timeline --semantic")[0]
        == exit_code
        == 0
    )
    assert main([*query.split(), "--published", "--folder", str(tmp_path)]) == 0
    assert capsys.readouterr().out == expected


def test_versions_are_listed_and_rolled_back(run, tmp_path, capsys):
    for _ in range(2):
        run(
            f"publish --to-folder {tmp_path} --only job_run_timeline --since 2026-07-30"
        )
    rollback_args = [
        "versions",
        "job_run_timeline",
        "--folder",
        str(tmp_path),
        "--roll-back",
        "1",
    ]
    assert main(rollback_args) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(":")[0] for line in lines] == [
        "kept    version 2",
        "live    version 3",
    ]
    assert main(rollback_args) == 2


def test_catalog_incremental_refresh_and_rollback(run, spark, capsys):
    spark.sql("CREATE NAMESPACE from_a_shell")
    for refresh_option in ("--since 2026-07-30", "--changed-only"):
        assert (
            run(
                f"publish --to-catalog from_a_shell --only job_run_timeline {refresh_option}"
            )[0]
            == 0
        )
    assert (
        main("versions job_run_timeline --catalog from_a_shell --roll-back 1".split())
        == 0
    )
    states, sizes = zip(
        *(line.split(":") for line in capsys.readouterr().out.splitlines())
    )
    assert states == ("kept    version 2", "live    version 3") and len(set(sizes)) == 1


def test_query_and_reconcile_support_bucketed_tables(run, tmp_path):
    assert run(f"bucket --to-folder {tmp_path}/logs --buckets 3")[0] == 0
    assert (
        run(f"bucket --to-folder {tmp_path}/logs --buckets 3")[1].count(" 0 rows") == 2
    )
    query = "query column_lineage --by query_statement_type --measures lineage_events"
    assert run(f"{query} --bucketed {tmp_path}/logs") == run(query)
    assert run(f"{query} --bucketed {tmp_path}/nowhere")[0] == 2
    options = f"--bucketed {tmp_path}/logs --differences {tmp_path}/differences"
    exit_code, output = run(f"reconcile --only column_lineage {options}")
    assert exit_code == 0 and "surplus_rows" in output


def test_exit_codes(run, tmp_path):
    assert run("query billing_usage --by colour")[0] == 2
    assert run(f"publish --to-folder {tmp_path} --only nothing")[0] == 2
    exit_code, output = run(f"publish --to-folder {tmp_path} --dry-run")
    assert exit_code == 0 and output.count("planned") == len(MODELS)
    exit_code, output = run(
        f"publish --to-folder {tmp_path} --only audit,job_run_timeline"
    )
    assert exit_code == 1 and "ok      job_run_timeline_metrics" in output
    assert run("validate --only job_run_timeline")[0] == 0
    assert run("validate --only audit")[0] == 1


@pytest.mark.parametrize("name", STREAM_INPUTS)
def test_stream_processes_available_data_and_stops(
    run, spark, sample_folder, tmp_path, name
):
    for source in STREAM_INPUTS[name]:
        (tmp_path / source).mkdir()
        shutil.copy(f"{sample_folder}/{source}.parquet", tmp_path / source)
    assert (
        run(f"stream {name} --landing {tmp_path} --table {tmp_path}/stored --monthly")[
            0
        ]
        == 0
    )
    table_args = ["table", name, "--table", f"{tmp_path}/stored"]
    assert main([*table_args, "--compact", "--monthly"]) == (
        2 if name == "enrich_usage" else 0
    )
    assert main([*table_args, "--output", f"{tmp_path}/rows"]) == 0
    assert (
        any(tmp_path.rglob("filed_month=*"))
        and spark.read.parquet(f"{tmp_path}/rows").count()
    )
