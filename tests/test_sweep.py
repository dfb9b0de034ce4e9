"""Tests for archiving staged files once all their records have been ingested."""

from pathlib import Path

import pytest

from tests.builders import collect_row_counts, stage
from varve import ingest
from varve.plans.ingest import IngestReport
from varve.plans.sweep import sweep
from varve.sources.staged_files import StagedFiles

LOGGED, GROWN, EMPTY, NEW = (
    f"db/s/t/2024030{day}-080000000.csv" for day in range(1, 5)
)


def _read_file_contents(root):
    files = (path for path in Path(root).rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes().decode() for path in files}


def test_archives_only_fully_ingested_files(staging, logs, tmp_path):
    initial_files = {
        LOGGED: "Op,K\r\nI,é\r\nI,é",
        GROWN: "Op,K\nI,a\n",
        "db/s/t/_notes": "x",
    }
    for path, content in initial_files.items():
        stage(staging, path, content)
    ingest(staging, logs)
    post_ingest_files = {GROWN: "Op,K\nI,a\nI,b\n", EMPTY: "", NEW: "Op,K\nI,c\n"}
    for path, content in post_ingest_files.items():
        stage(staging, path, content)

    report_df = sweep(staging, logs, tmp_path / "archive", tmp_path / "quarantine")

    columns = "file_path", "record_count", "missing_records", "outcome"
    assert set(collect_row_counts(report_df, *columns)) == {
        (f"store://staging/{LOGGED}", 2, 0, "archived"),
        (f"store://staging/{GROWN}", 2, 1, "kept"),
        (f"store://staging/{EMPTY}", 0, 0, "archived"),
        (f"store://staging/{NEW}", 1, 1, "kept"),
        ("store://staging/db/s/t/_notes", None, None, "quarantined"),
    }
    assert _read_file_contents(tmp_path / "archive") == {
        LOGGED: initial_files[LOGGED],
        EMPTY: "",
    }
    assert _read_file_contents(tmp_path / "quarantine") == {"db/s/t/_notes": "x"}
    assert set(_read_file_contents(staging.root.path)) == {GROWN, NEW}

    assert ingest(staging, logs) == IngestReport({"db/s/t": 2}, 0)
    sweep(staging, logs, tmp_path / "archive", tmp_path / "quarantine")
    assert _read_file_contents(staging.root.path) == {}


def test_move_is_idempotent_never_overwrites_and_skips_modified_files(
    staging, tmp_path
):
    files = StagedFiles(staging.root.qualified, "zone")
    archive_uri = f"file:{tmp_path}/archive"
    suffixes = []
    for content in ("first", "sent again"):
        stage(staging, LOGGED, content)
        (file,) = files.listed("", recursive=True)
        suffixes.append(files.move(file, archive_uri))
        assert files.move(file, archive_uri) == suffixes[-1]
    stage(staging, LOGGED, "changed since it was listed")

    assert files.move(file, archive_uri) is None
    assert _read_file_contents(tmp_path / "archive") == {
        LOGGED: "first",
        LOGGED + suffixes[1]: "sent again",
    }


def test_rejects_archive_inside_staging_zone(staging, logs, tmp_path):
    with pytest.raises(ValueError, match="must lie outside"):
        sweep(staging, logs, f"{staging.root}/archive", tmp_path / "quarantine")
