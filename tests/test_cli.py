from datetime import datetime

from gradecast.cli import build_parser, main
from tests.support import assert_same_table, run_reference_query


def test_options_are_parsed_using_job_parameter_types():
    parse_args = build_parser().parse_args
    study_args = parse_args(
        ["run_risk_study", "in", "--importances", "1", "5", "--months", "3"]
    )
    assert (study_args.importances, study_args.months, study_args.output_dir) == (
        [1, 5],
        3,
        None,
    )
    importances = parse_args(
        ["train_tree_grid", "in", "--importances", "1", "1.5"]
    ).importances
    assert list(map(repr, importances)) == ["1", "1.5"]
    refresh_args = parse_args(
        ["refresh_changed_courses", "in", "--cutoff", "2025-02-01"]
    )
    assert refresh_args.cutoff == datetime(2025, 2, 1)
    histogram_args = parse_args(
        ["source_histograms", "in", "--bins", '{"vle": {"week_to": 4}}']
    )
    assert histogram_args.bins == {"vle": {"week_to": 4}}


def test_prints_result_to_stdout(spark, awkward, capsys):
    main(["preview_click_log", awkward, "--n", "2"])
    assert "place" in capsys.readouterr().out


def test_runs_streaming_job_and_saves_result(spark, awkward, tmp_path):
    result_dir = str(tmp_path / "result")
    main(
        [
            "stream_running_grades",
            awkward,
            "--files-per-batch",
            "1",
            "--save-result",
            result_dir,
        ]
    )
    assert_same_table(
        spark.read.parquet(result_dir),
        run_reference_query("stream_running_grades", awkward),
    )
