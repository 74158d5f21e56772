"""Tests for the CLI and its settings."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from habitlens import settings
from habitlens.cli import main
from habitlens.plans.catalog import PLANS
from habitlens.sources.schemas import APP_TABLES
from habitlens.storage.store import Store
from habitlens.streaming.activity import read_user_streaks
from tests.support import AS_OF, make_input_table, make_checkin, day, rows, write_tables


@pytest.fixture
def extracts(tmp_path):
    tables = dict.fromkeys(APP_TABLES, ()) | {
        "activity": [make_checkin(1, "2026-06-08")] * 2
    }
    return write_tables(tmp_path / "in", **tables)


def test_list_prints_every_report_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(PLANS)
    assert all(line.endswith(".") for line in lines)


def test_run_writes_report_for_as_of_time(spark, extracts, tmp_path, monkeypatch):
    monkeypatch.delenv(settings.AS_OF)
    output_dir = str(tmp_path / "out")
    main(
        ["--as-of", "2026-06-10", "run", "stickiness", extracts, "--output", output_dir]
    )
    assert rows(spark.read.parquet(output_dir)) == [(0, 1, 0.0)]


def test_refresh_reads_loaded_tables(spark, extracts, tmp_path, capsys, monkeypatch):
    monkeypatch.delenv(settings.DATA_KEY)
    loaded_dir = str(tmp_path / "loaded")
    output_dir = str(tmp_path / "out")
    main(["load", extracts, loaded_dir])
    capsys.readouterr()
    main(
        [
            "refresh",
            str(tmp_path),
            output_dir,
            "--source",
            "database",
            loaded_dir,
            "--skip",
            "ios",
        ]
    )

    report = json.loads(capsys.readouterr().out)
    assert json.loads(Path(report["published"]).read_text())["dau"] == [
        ["2026-06-08", 1, 2]
    ]
    assert report["reasons"]["stores.ios"] == "skipped: ios is not configured"


def test_sequential_jobs_share_one_output_store(spark, extracts, tmp_path):
    output_dir = str(tmp_path / "out")
    main(["merge", "user_days", extracts, output_dir])
    main(["merge", "checkins", extracts, output_dir])
    main(
        [
            "backfill",
            extracts,
            output_dir,
            "--first",
            "2026-06-08",
            "--last",
            "2026-06-09",
        ]
    )
    store = Store(spark, output_dir)
    assert rows(store.read("user_days"), "checkins") == [(2,)]
    assert rows(store.read("checkins"), "versions") == [(2,)]
    assert rows(store.read("kpi_history"), "checkins24") == [(0,), (2,)]


def test_stream_resumes_from_previous_run(spark, tmp_path, capsys):
    landing_dir = tmp_path / "activity.parquet"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    for user in (1, 2):
        pq.write_table(
            make_input_table("activity", [make_checkin(user, "2026-06-08")]),
            landing_dir / f"{user}",
        )
        main(["stream", "daily_active", str(tmp_path), output_dir])
    assert rows(Store(spark, output_dir).read("daily_active"), "dau") == [(2,)]

    main(["superseded", output_dir])
    (superseded_path,) = capsys.readouterr().out.splitlines()
    assert "daily_active/write=v1-" in superseded_path


def test_streak_stream_uses_as_of_time(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(settings.AS_OF)
    checkins = [make_checkin(1, f"2020-06-0{n}") for n in (1, 2)]
    write_tables(tmp_path / "activity.parquet", activity=checkins)
    main(
        [
            "--as-of",
            "2020-06-01",
            "stream",
            "user_streaks",
            str(tmp_path),
            f"{tmp_path}/out",
        ]
    )
    streaks = read_user_streaks(Store(spark, f"{tmp_path}/out"), day("2020-06-01"))
    assert rows(streaks, "last_streak") == [(1,)]


def test_as_of_time_is_utc_and_defaults_to_now(monkeypatch):
    monkeypatch.setenv(settings.AS_OF, "2026-06-09T14:00:00+02:00")
    assert settings.get_as_of_time() == AS_OF
    monkeypatch.delenv(settings.AS_OF)
    assert abs(
        settings.get_as_of_time().replace(tzinfo=UTC) - datetime.now(UTC)
    ) < timedelta(minutes=1)


def test_missing_key_error_names_environment_variable(monkeypatch):
    monkeypatch.delenv(settings.DATA_KEY)
    assert settings.get_optional_key() is None
    with pytest.raises(LookupError, match=settings.DATA_KEY):
        settings.get_required_key()
