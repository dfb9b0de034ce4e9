"""End-to-end CLI tests covering the lifecycle of a small table."""

import json
from datetime import date

import pytest

from tests.builders import collect_row_counts, stage, collect_values_by_key
from varve import cli


@pytest.fixture
def varve(spark, staging, logs, snapshots, tmp_path, capsys):
    """Return a function that runs a command with the named default options and returns its stdout."""
    (tmp_path / "keys.csv").write_text("TABLE_NAME,COLUMN_NAME\nt,K\n")
    defaults = {
        "staging": staging.root,
        "logs": logs.root,
        "snapshots": snapshots.root,
        "registry": tmp_path / "keys.csv",
        "table": "db/s/t",
    }

    def run(command, default_names, **options):
        cli_options = {name: defaults[name] for name in default_names.split()} | options
        cli.main(
            [
                *command.split(),
                *(f"--{name}={value}" for name, value in cli_options.items()),
            ]
        )
        return capsys.readouterr().out

    return run


def test_jobs(varve, staging, log, store, tmp_path):
    table_options = "logs snapshots registry table"
    stage(
        staging,
        "db/s/t/FULLLOAD-20240307-010000000-LOAD00000001.csv",
        "K,V\na,1\nb,1\n",
    )
    assert json.loads(
        varve("run-day", "staging logs snapshots registry", date="2024-03-07")
    ) == {
        "ingested": {"consumed_files": {"db/s/t": 1}, "quarantined_files": 0},
        "snapshot_modes": {"db/s/t": "rebuild"},
    }

    stage(staging, "db/s/t/20240308-080000000.csv", "Op,K,V\nU,a,2\nD,b\n")
    varve("follow", "staging logs", checkpoint=tmp_path / "checkpoint")
    assert json.loads(varve("backfill", table_options)) == ["2024-03-08"]
    assert json.loads(varve("catch-up", table_options, date="2024-03-09")) == [
        "2024-03-09"
    ]
    output = varve(
        "snapshot --overlap-days 1", "logs snapshots registry", date="2024-03-10"
    )
    assert json.loads(output) == {"db/s/t": "incremental"}

    stage(staging, "db/s/t/20240309-080000000.csv", "Op,K,V\nU,a,3\n")
    varve("restate", f"staging {table_options}", out=tmp_path / "corrected")
    assert (
        staging.spark.read.parquet(str(tmp_path / "corrected")).first().correction
        == "replaced"
    )
    varve("verify", table_options, out=tmp_path / "drift")
    assert staging.spark.read.parquet(str(tmp_path / "drift")).isEmpty()

    stage(staging, "db/s/t/20240311-080000000.csv", "Op,K,V\nU,a,2\nD,b\n")
    varve("ingest", "staging logs")
    varve("staging-report resent-files", "staging", out=tmp_path / "resent")
    varve(
        "retract", table_options, files=tmp_path / "resent", out=tmp_path / "retracted"
    )

    with pytest.raises(SystemExit):
        varve("purge", table_options, before="2024-03-10")
    varve("purge", table_options, before="2024-03-10", out=tmp_path / "purged")
    varve("retain", "logs registry table", before="2024-03-10")
    varve("compact", "logs table")
    assert collect_row_counts(log.read(), "k", "v") == {("a", "3"): 1}
    assert collect_values_by_key(store.state_on(date(2024, 3, 10))) == {"a": "3"}

    varve(
        "erase",
        "staging logs snapshots",
        column="V",
        value=3,
        link="K",
        out=tmp_path / "erased",
    )
    varve(
        "sweep",
        "staging logs",
        **{n: tmp_path / n for n in ("archive", "quarantine", "out")},
    )
    assert (
        log.read().isEmpty() and store.read().isEmpty() and staging.listing().isEmpty()
    )


def test_reports(varve, staging, exports):
    stage(staging, "db/s/t/20240307-080000000.csv", "Op,K,Kilos\nI,a,1\nX,b,1\nI,A,1\n")
    stage(staging, "db/s/t/20240308-080000000.csv", "Op,K,Weight\nU,a,2\n")
    varve("ingest", "staging logs")
    inventory_options = {
        "listing": f"{exports['small']}/lake_objects.parquet",
        "logs": "store://event-log",
        "snapshots": "store://snapshot",
        "date": "2024-01-01",
    }

    outputs = {
        name: varve(f"staging-report {name}", "staging") for name in cli.STAGING_REPORTS
    }
    outputs |= {
        name: varve(f"log-report {name}", "logs registry table")
        for name in cli.LOG_REPORTS
    }
    outputs |= {
        name: varve(f"inventory-report {name}", "", **inventory_options)
        for name in cli.INVENTORY_REPORTS
    }

    assert (
        "unknown_op" in outputs["problems"]
        and "unknown_op" in outputs["implausible-ops"]
    )
    assert "kilos" in outputs["renamed-columns"]
    assert "[A]" in outputs["key-variants"]
    assert "incremental" in outputs["run-plan"]


def test_exits_with_error_when_table_has_no_log_or_key(varve):
    with pytest.raises(SystemExit, match="no event log"):
        varve("compact", "logs table")
    with pytest.raises(SystemExit, match="no key for db/s/other"):
        varve("verify", "logs snapshots registry", table="db/s/other")
