import pytest

from roadgrade import cli
from roadgrade.sources.store import Table


@pytest.mark.parametrize(
    "arguments", [["--help"], ["tune_with_caller_options", "--help"]]
)
def test_help_describes_jobs(capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 0
    assert "Tune the kinds of model" in capsys.readouterr().out


def test_discover_jobs_excludes_helper_functions():
    assert {"best_model_from_exports", "stream_exports", "clean_accidents"} <= set(
        cli.discover_jobs()
    )
    assert not {"read_table", "saved_model", "clean_reports"} & set(cli.discover_jobs())


def test_passes_options_to_job_and_writes_result(spark, small_dir, tmp_path, capsys):
    cli.main(
        ["sample_exact", small_dir, "--sizes", "[3, 4]", "--result", str(tmp_path)]
    )
    assert "draw_no" in capsys.readouterr().out
    assert Table(spark, str(tmp_path)).read().count() == 7


def test_invalid_input_prints_error_and_exits_nonzero(spark, awkward_dir, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["parse_report_times", awkward_dir, "--strict", "true"])
    assert exc_info.value.code == 1
    assert "unreadable time" in capsys.readouterr().err
