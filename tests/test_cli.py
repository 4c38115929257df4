"""Tests for the command-line interface."""

import pytest

from stagescope import cli
from stagescope.operators.rules import Thresholds
from stagescope.plans.joins.modes import JoinTuning
from tests.support import encode_event_log, skewed_stage_events, values


def parse_job_arguments(command: str) -> dict:
    options = cli.build_parser().parse_args(command.split())
    return cli.build_job_arguments(cli.COMMANDS[options.job], vars(options))


def test_options_map_to_job_arguments():
    assert parse_job_arguments(
        "analyze_shipped_logs in --output-dir out --strict --max-to-median 4 --shuffle-vs-uniform 5"
        " --records-vs-uniform 6 --spill-share 0.3 --gc-share 0.4"
    ) == {
        "data_dir": "in",
        "output_dir": "out",
        "strict": True,
        "thresholds": Thresholds(4, 5, 6, 0.3, 0.4),
    }
    assert parse_job_arguments(
        "profile_join_mitigations in --mode salted --hot-keys 0 -7 --buckets 4"
    ) == {
        "data_dir": "in",
        "mode": "salted",
        "tuning": JoinTuning(hot_keys=[0, -7], buckets=4),
    }


def test_omitted_options_use_job_defaults():
    assert parse_job_arguments("analyze_one_stage in --stage-id 9 --gc-share 0.5") == {
        "data_dir": "in",
        "stage_id": 9,
        "thresholds": Thresholds(2, 2, 2.5, 0.1, 0.5),
    }


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for name, job in cli.COMMANDS.items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


@pytest.fixture
def event_log(spark, tmp_path):
    path = tmp_path / "app-1"
    path.write_bytes(encode_event_log(skewed_stage_events(1) + skewed_stage_events(2)))
    return str(path)


def test_analyze_event_logs_prints_report(event_log, capsys):
    assert (
        cli.main(
            [
                "analyze_event_logs",
                event_log,
                "--stage-id",
                "2",
                "--max-to-median",
                "10",
            ]
        )
        == 0
    )
    assert (
        capsys.readouterr().out
        == "== app-1 ==\nStage 2: join at job.py:7 [completed] (8 tasks)\n  no findings\n"
    )


def test_failure_prints_error_and_exits_nonzero(event_log, capsys):
    assert cli.main(["analyze_event_logs", f"{event_log}-missing"]) == 1
    assert capsys.readouterr().err.startswith("stagescope: there is no event log")


def test_exported_logs_can_be_queried_as_records(spark, event_log, output):
    assert cli.main(["export_event_logs", event_log, "--output-dir", output]) == 0
    assert cli.main(["straggler_tasks", output, "--save", f"{output}/stragglers"]) == 0
    stragglers_df = spark.read.parquet(f"{output}/stragglers")
    assert values(stragglers_df, "stage_id", "task_id", "host_name", "data_heavy") == [
        (stage_id, 7, "worker-1.invalid", True) for stage_id in (1, 2)
    ]
