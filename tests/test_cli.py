"""End-to-end CLI tests following the README, from generating synthetic bookings to querying them."""

import re
from pathlib import Path

import pytest

from freightlens import cli
from freightlens.jobs import all_jobs
from freightlens.plans.reporting.application import PANELS

NUM_ROWS = 600


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Build a warehouse and booking history from generated landing files and yield the --output and --data options."""
    root = tmp_path_factory.mktemp("cli")
    landing_arg, output_arg, data_arg = (
        f"--{name}={root / name}" for name in ("landing", "output", "data")
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda: spark)
        cli.main(["generate", landing_arg, f"--rows={NUM_ROWS}", "--shards=2"])
        cli.main(["refresh", landing_arg, output_arg])
        cli.main(["history", landing_arg, output_arg, data_arg])
        cli.main(["publish", landing_arg, output_arg])
        yield output_arg, data_arg


def shown(capsys, *args):
    """Run a CLI command and parse the printed table into a list of dicts."""
    capsys.readouterr()
    cli.main(args)
    lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    header, *rows = ([cell.strip() for cell in line.split("|")[1:-1]] for line in lines)
    return [dict(zip(header, row, strict=True)) for row in rows]


def test_job_listing_and_docs_match_job_docstrings(capsys):
    cli.main(["jobs"])
    listed = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    documented = dict(re.findall(r"### \[(\w+)\].*\n\n(.*)", guide))
    assert (
        listed == documented == {name: job.__doc__ for name, job in all_jobs().items()}
    )


def test_run_panel_and_ask_report_consistent_booking_counts(capsys, folders):
    output_arg, data_arg = folders
    (summary,) = shown(capsys, "run", "kpi_summary", data_arg)
    assert summary["bookings"] == str(NUM_ROWS)
    assert shown(capsys, "panel", "summary", output_arg) == [summary]
    assert (
        sum(
            float(row["value"])
            for row in shown(capsys, "ask", "Bookings per mode?", output_arg)
        )
        == NUM_ROWS
    )
    assert [
        row["matches"]
        for row in shown(capsys, "ask", "List the 2 heaviest bookings", output_arg)
    ] == [str(NUM_ROWS)] * 2


def test_panel_rows_are_sorted_for_display(capsys, folders):
    panels = {name: shown(capsys, "panel", name, folders[0]) for name in PANELS}
    assert all(panels.values())
    for name, measure in {
        "channels": "ftr_rate",
        "lanes": "bookings",
        "defects": "n",
    }.items():
        assert panels[name] == sorted(
            panels[name], key=lambda row: -float(row[measure])
        )
    for name, dimension in {
        "trend": "booking_month",
        "completeness": "channel",
    }.items():
        assert panels[name] == sorted(panels[name], key=lambda row: row[dimension])


def test_what_if_scores_hypothetical_booking(capsys, folders):
    (scored,) = shown(capsys, "what-if", *folders, "channel=API", "weight_kg=40")
    assert (scored["channel"], scored["weight_kg"], scored["mode"]) == (
        "API",
        "40.0",
        "AIR",
    )
    assert 0 < float(scored["risk"]) < 1


def test_unsupported_question_exits_with_error_message(capsys, folders):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["ask", "Bookings per colour?", folders[0]])
    assert "does not cover: colour" in capsys.readouterr().err
