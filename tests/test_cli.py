"""End-to-end CLI tests that run commands in sequence against one lake, as an operator would."""

import shlex

import pyarrow.parquet as pq
import pytest

from ridelake.cli import main
from ridelake.plain_sql import load_statement
from ridelake.plans.reports import AUDITS, REPORTS
from tests.support.compare import assert_same_rows, run_sql

RUN_COMMAND = """
    run --lake {lake} --customer-log {tables}/customer_log.parquet
    --driver-log {tables}/driver_log.parquet --trip-log {tables}/trip_log.parquet
    --zone-lookup {zones} --source {source} --run-time 2025-03-31T00:00:00 --ledger
"""

# Maps reports on stored tables to their reference SQL over the raw tables, where one exists.
REPORT_STATEMENTS = {
    "image-keys": "image_keys",
    "latest-changes": "last_change_per_id",
    "customers-as-of": "customers_at_cutoff",
    "identity-groups": "identity_groups",
    "column-changes": "changed_columns",
    "daily-commits": "daily_commits",
    "sequence-anomalies": "sequence_anomalies",
    "out-of-order-changes": "overtaken_changes",
    "number-profiles": "number_profiles",
    "duplicate-trips": "resent_trips",
    "arrival-delays": "arrival_delays",
    "unmatched-locations": "unmatched_locations",
    "layer-consistency": "rows_by_layer",
    "top-revenue": "top_revenue_hours",
    "top-zones": "top_daily_zones",
    "rolling-demand": "rolling_demand",
    "boroughs": "borough_totals",
    "routes": "routes",
    "vendor-revenue": "vendor_revenue",
    "net-revenue": "net_revenue",
    "unexplained-amounts": "unexplained_amounts",
    "supply-and-demand": "supply_and_demand",
    "change-counts": "quarter_hour_counts",
    "silences": "silences",
    "fleet": "fleet_by_city",
}


def command_line(spark, input_dir: str, lake):
    paths = {
        "tables": input_dir,
        "lake": lake,
        "zones": f"{input_dir}/zone_lookup.parquet",
        "source": f"{input_dir}/source_{{table}}.parquet",
    }

    def run_command(command: str, status: int = 0, **format_args) -> None:
        argv = [arg.format(**paths, **format_args) for arg in shlex.split(command)]
        assert main(argv, spark) == status

    return run_command


@pytest.fixture
def cli(spark, awkward, lake):
    return command_line(spark, awkward, lake.root.path)


@pytest.fixture(scope="module")
def loaded(spark, awkward, tmp_path_factory):
    """Return a CLI runner for a lake populated by a full run and all streaming monitors."""
    cli = command_line(spark, awkward, tmp_path_factory.mktemp("lake"))
    cli(RUN_COMMAND, status=1)
    for table in ("customer", "driver"):
        for stream in ("stream-counts", "stream-silence"):
            log_path = f"{{tables}}/{table}_log.parquet"
            cli(f"{stream} --lake {{lake}} --table {table}s --log {log_path} --once")
    cli("stream-fleet --lake {lake} --log {tables}/driver_log.parquet --once")
    return cli


def test_drift_checks_report_delta_and_pass_after_resync(cli, lake, awkward, capsys):
    cli(
        "cdc-bronze --lake {lake} --table customers --log {tables}/customer_log.parquet "
        "--ending-offsets {end}",
        end='{"0": 100, "1": 0}',
    )
    cli(
        "cdc-bronze --lake {lake} --table customers --log {tables}/customer_log.parquet "
        "--starting-offsets saved"
    )
    cli("cdc-silver --lake {lake} --table customers")
    cli(
        "stream-mirror --lake {lake} --table drivers --log {tables}/driver_log.parquet --once"
    )

    drift = run_sql(load_statement("row_count_drift"), awkward).to_pylist()
    (delta,) = (row["delta"] for row in drift if row["scope"] == "total")
    for command in ("validate", "health"):
        cli(command + " --lake {lake} --source {source}", status=1)
        assert f"silver_pg_delta={delta}." in capsys.readouterr().out
    for table in ("customers", "drivers"):
        cli("cdc-resync --lake {lake} --source {source} --table " + table)
    for command in ("validate", "health"):
        cli(command + " --lake {lake} --source {source}", status=0)
    assert lake.table("health").read().count() == 2


def test_published_trip_file_is_processed_through_gold(cli, lake, tmp_path):
    log_path = tmp_path / "published"
    cli("trip-publish --file {tables}/trip_records.parquet --log {log}", log=log_path)
    cli("trip-bronze --lake {lake} --log {log} --once", log=log_path)
    cli("trip-quarantine --lake {lake} --log {log}", log=log_path)
    cli("trip-silver --lake {lake} --zone-lookup {zones} --once")
    silver_version = lake.table("silver_trips").current()
    cli(
        "trip-backfill --lake {lake} --file {tables}/trip_records.parquet --zone-lookup {zones}"
    )
    cli("trip-gold --lake {lake}")
    cli("trip-restate --lake {lake} --zone-lookup {zones}")
    assert lake.table("silver_trips").current() == silver_version
    cli("trip-replay --lake {lake} --zone-lookup {zones}")
    assert lake.table("bronze_trips").read().count() == 300
    assert 0 < lake.table("rejects_trips").read().count() < 300
    (gold_trip_count,) = (
        lake.table("gold_trips").read().groupBy().sum("trip_count").first()
    )
    assert gold_trip_count == lake.table("silver_trips").read().count() > 0


def test_versions_rollback_and_maintenance(cli, lake, awkward, tmp_path, capsys):
    cli(
        "stream-gold --lake {lake} --log {tables}/trip_log.parquet --zone-lookup {zones} --once"
    )
    cli("rollback --lake {lake} --name gold_trips --to-version 0")
    cli("versions --lake {lake} --name gold_trips")
    cli(
        "versions --lake {lake} --name gold_trips --output {out}",
        out=tmp_path / "versions",
    )
    assert pq.read_table(tmp_path / "versions")["version"].to_pylist() == [2, 1, 0]
    cli("tables --lake {lake}")
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|rollback|0|" in stdout and "|gold_trips|0|\n" in stdout

    cli(
        "show --lake {lake} --name gold_trips --version 1 --output {out}",
        out=tmp_path / "gold",
    )
    assert_same_rows(
        pq.read_table(tmp_path / "gold"), run_sql(load_statement("trip_gold"), awkward)
    )
    cli("maintain --lake {lake} --keep-versions 1")
    assert (
        capsys.readouterr().out.split()
        == lake.table("gold_trips").unused_folders()
        != []
    )
    cli("maintain --lake {lake} --verify")
    assert capsys.readouterr().out.count("|true") == 2


def test_auxiliary_cdc_table_commands(cli, loaded, lake, awkward, tmp_path):
    export_path = tmp_path / "export"
    loaded("show --lake {lake} --name bronze_customers --output {out}", out=export_path)
    cli(
        "cdc-deduplicate --lake {lake} --table customers --file {file}",
        file=export_path,
    )
    cli("customer-history --lake {lake}")
    cli(
        "cdc-quarantine --lake {lake} --table drivers --log {tables}/driver_log.parquet"
    )
    expected_history = run_sql(load_statement("customer_versions"), awkward)
    assert_same_rows(lake.table("customer_history").read(), expected_history)
    assert not lake.table("rejects_drivers").read().isEmpty()
    cli("customer-partial --lake {lake} --output {out}", out=tmp_path / "partial")
    expected_customers = run_sql(
        load_statement("customers_from_partial_images"), awkward
    )
    assert_same_rows(pq.read_table(tmp_path / "partial"), expected_customers)


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("report top-revenue --lake {lake}-mistyped", "There is no lake"),
        ("show --lake {lake} --name unknown", "There is no table"),
        ("show --lake {lake} --name gold_trips --version 99", "not 99"),
        ("report boroughs --lake {lake}", "needs the zone lookup"),
    ],
)
def test_invalid_arguments_exit_with_error_message(loaded, capsys, command, message):
    loaded(command, status=2)
    assert message in capsys.readouterr().err


def test_long_running_stream_stops_after_max_seconds(spark, cli, lake):
    command = "trip-bronze --lake {lake} --log {tables}/trip_log.parquet"
    cli(f"{command} --max-seconds 1")
    assert spark.streams.active == []
    cli(f"{command} --once")
    assert lake.table("bronze_trips").read().count() == 700


def test_health_import_is_idempotent(cli, lake):
    for _ in range(2):
        cli("health-import --lake {lake} --file {tables}/health_log.parquet")
    assert lake.table("health").read().count() == 80


def test_purging_delete_markers_leaves_only_live_rows(cli, lake, awkward):
    cli(
        "stream-mirror --lake {lake} --table drivers --log {tables}/driver_log.parquet --once"
    )
    cli("cdc-forget-deletes --lake {lake} --table drivers --before 2026-01-01")
    expected = run_sql(load_statement("mirrored_drivers"), awkward)
    assert_same_rows(
        lake.table("silver_drivers").read().select(*expected.column_names), expected
    )


def test_sql_command_returns_only_live_rows(loaded, awkward, tmp_path):
    query = "SELECT id, name, email, country, created_at FROM silver_customers"
    loaded(
        "sql {query} --lake {lake} --output {out}", query=query, out=tmp_path / "result"
    )
    expected = run_sql(load_statement("mirrored_customers"), awkward)
    assert_same_rows(pq.read_table(tmp_path / "result"), expected.drop_columns("phone"))


def test_changes_since_version_zero_are_all_inserts(loaded, awkward, tmp_path):
    options = "--lake {lake} --table drivers --since-version 0 --output {out}"
    loaded(f"cdc-changes {options}", out=tmp_path / "changes")
    live_count = run_sql(load_statement("mirrored_drivers"), awkward).num_rows
    assert (
        pq.read_table(tmp_path / "changes")["change_type"].to_pylist()
        == ["insert"] * live_count
    )


@pytest.mark.parametrize("audit", AUDITS)
def test_input_audits_return_rows(cli, tmp_path, audit):
    cli(
        "audit {audit} --inputs {tables} --output {out}",
        audit=audit,
        out=tmp_path / "audit",
    )
    assert pq.read_table(tmp_path / "audit").num_rows > 0


@pytest.mark.parametrize("report", REPORTS)
def test_reports_on_stored_tables(loaded, awkward, tmp_path, report):
    options = "--lake {lake} --zones {zones} --against {source} --at 2025-03-17 --output {out}"
    loaded(f"report {report} {options}", out=tmp_path / "report")
    result = pq.read_table(tmp_path / "report")
    assert result.num_rows > 0 or report in ("schedule-gaps", "missed-events")
    if report in REPORT_STATEMENTS:
        assert_same_rows(
            result, run_sql(load_statement(REPORT_STATEMENTS[report]), awkward)
        )
