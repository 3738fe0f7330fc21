"""End-to-end CLI tests covering two weekly load cycles of a warehouse."""

import json
import os

import pytest

from revisory.cli import main
from tests.builders import (
    PEOPLE,
    WORK,
    at,
    make_population_record,
    make_release_archive,
    make_labour_record,
    write_data_dir,
)
from tests.support import to_sorted_tuples


def test_end_to_end_from_inbox_to_dashboard_snapshot(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr("revisory.cli.build_session", lambda: spark)
    inbox = tmp_path / "inbox"
    landing = tmp_path / "landing"

    def run_cli(command: str, *options: object, exit_code: int = 0) -> dict | str:
        if command not in ("audit", "query"):
            options += ("--warehouse", tmp_path / "warehouse")
        assert main([command, *map(str, options)]) == exit_code
        output = capsys.readouterr().out
        return json.loads(output) if output.startswith("{") else output

    def write_archive(table_id: str, release_date: str, *records: list) -> None:
        path = inbox / table_id / f"{release_date}.zip"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(make_release_archive(*records))
        os.utime(path, (at(release_date).timestamp(),) * 2)

    run_cli("init", "--data", write_data_dir(tmp_path / "data"))
    write_archive(
        PEOPLE,
        "2026-01-05",
        make_population_record(1, 2019, 800),
        make_population_record(1, 2024, 900),
    )
    write_archive(
        WORK,
        "2026-01-05",
        *(make_labour_record(1, y, "Unemployment rate", 6.1) for y in (2019, 2024)),
    )
    assert (
        run_cli("weekly", "--inbox", inbox, "--landing", landing)["published_batches"]
        == 2
    )
    assert (
        run_cli("weekly", "--inbox", inbox, "--landing", landing)["published_batches"]
        == 0
    )

    write_archive(PEOPLE, "2026-01-12", make_population_record(1, 2024, 1000))
    landing_summary = run_cli("land", "--inbox", inbox, "--landing", landing)
    assert landing_summary["downloads"] == {"CREATED": 1, "SKIPPED": 2}
    run_cli("watch", "--landing", landing)
    assert run_cli("load")["published_batches"] == 0
    assert run_cli("refresh") == {"UPDATE": 1}

    run_cli("track")
    assert "|1000" in run_cli("sql", "SELECT population FROM provisional_population")
    assert run_cli("sql", "SELECT state FROM load_progress").count("|COMPLETE") == 3

    assert "25.00" in run_cli(
        "sql", "SELECT * FROM scorecard_median_population_growth_pct"
    )
    run_cli("sql", "SELECT status FROM batch_health", "--output", tmp_path / "health")
    assert (
        to_sorted_tuples(spark.read.parquet(str(tmp_path / "health")))
        == [("PUBLISHED",)] * 3
    )
    assert "All ages" in run_cli("profile", "--columns", "c05", "--limit", 1)
    assert run_cli("export", "--output", tmp_path / "snapshots") == {
        "areas": 1,
        "faults": 0,
    }
    assert (tmp_path / "snapshots/2024/register/regional_outlook.jsonl").exists()

    rebuilt_counts = run_cli("rebuild", "--output", tmp_path / "rebuilt")
    assert rebuilt_counts == {"population_history": 3, "labour_history": 2}
    assert "is_complete" in run_cli(
        "query", "panel_coverage", "--data", tmp_path / "data"
    )

    (inbox / PEOPLE / "empty.zip").touch()
    failure_summary = run_cli(
        "weekly", "--inbox", inbox, "--landing", landing, exit_code=1
    )
    assert failure_summary["failures"] == {"EMPTY_DOWNLOAD": 1}
    with pytest.raises(SystemExit):
        run_cli("land", "--inbox", inbox, "--landing", landing, "--table-id", "17-10")
    assert "The catalog has no table 17-10" in capsys.readouterr().err

    assert run_cli("audit", "--landing", landing)["artifacts"] == {"INTACT": 6}
    next(landing.rglob("data.csv")).write_text("altered for the test")
    assert run_cli("audit", "--landing", landing, exit_code=1)["faults"] == 1


def test_land_command_requires_a_source(capsys):
    with pytest.raises(SystemExit):
        main(["land", "--warehouse", "w", "--landing", "l"])
    assert "--downloads --inbox is required" in capsys.readouterr().err
