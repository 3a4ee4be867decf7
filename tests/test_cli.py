import inspect
import re
from functools import partial

import pyarrow.parquet as pq
import pytest

from paceline import cli, commands
from paceline.jobs.outputs import run_concurrently
from tests.samples import gpx, make_interval_latitudes
from tests.support import get_tables_dir, collect_sorted_tuples


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_option_types_and_defaults_come_from_command_signature():
    options = vars(
        cli.build_parser().parse_args("backfill-efforts in out --stop-after 2".split())
    )
    assert options["command"] is commands.backfill_efforts
    assert options["stop_after"] == 2
    assert (
        options["batches"]
        == inspect.signature(commands.backfill_efforts).parameters["batches"].default
    )


def test_job_applies_options_and_saves_result(spark, tmp_path):
    (tmp_path / "run.gpx").write_text(gpx(make_interval_latitudes()))
    options = [
        "--model",
        "haversine",
        "--vote-span",
        "1",
        "--save",
        f"{tmp_path}/result",
    ]
    cli.main(["report-intervals", str(tmp_path), f"{tmp_path}/zones", *options])
    report_df = spark.read.parquet(f"{tmp_path}/result")
    assert collect_sorted_tuples(report_df, "cat2", "dist_m", "time_s") == [
        (0, 100.07, 60),
        (1, 100.08, 30),
    ]


def test_command_pipelines_run_end_to_end(spark, tmp_path):
    pipelines = [
        [
            "extract-latest IN OUT/rides",
            "extract-road-rides IN OUT/rides --batch-size 3",
            "export-sidecars OUT/rides/summaries OUT/sidecars",
            "compare-rides OUT/rides/efforts OUT/sidecars",
        ],
        [
            "catch-up IN OUT/old 2022-03-01 --batches 1",
            "chart-trends OUT/old/efforts OUT/old/summaries OUT/chart",
        ],
        ["extract-responses IN OUT/log", "chart-power OUT/log/efforts"],
        ["backfill-efforts IN OUT/all --batches 2", "merge-efforts IN OUT/all"],
        ["merge-activities IN OUT/activities", "merge-segments IN OUT/segments"],
        [
            "extract-blogs IN OUT/b --treebank",
            "report-blogs OUT/b/stats OUT/b/corpus OUT/b/report",
        ],
        ["train-intervals IN OUT/laps", "label-intervals IN OUT/laps/model"],
        [
            "train-power IN/saved_efforts.parquet OUT/watts",
            "estimate-power IN/saved_efforts.parquet OUT/watts/model",
        ],
        ["refresh-zones IN OUT/zones monday", "refresh-terms IN OUT/terms"],
    ]

    def run_pipeline(pipeline):
        for command_line in pipeline:
            command, *raw_args = command_line.split()
            base_dirs = {"IN": get_tables_dir("sf0.001"), "OUT": str(tmp_path)}
            args = (
                re.sub("^(IN|OUT)", lambda m: base_dirs[m[0]], arg) for arg in raw_args
            )
            cli.main([command, *args, "--save", f"{tmp_path}/{command}"])
            assert len(pq.read_table(tmp_path / command)) > 0, command_line

    run_concurrently(
        spark, *(partial(run_pipeline, pipeline) for pipeline in pipelines)
    )


def test_query_prints_result(tables, capsys):
    cli.main(["query", "stopword_list", tables])
    assert "word|files" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [["query", "no_such_query", "in"], ["compare-rides", "", "in"], ["compare-rides"]],
)
def test_invalid_arguments_exit_with_error_message(arguments, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)
    assert "error:" in capsys.readouterr().err
