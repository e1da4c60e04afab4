import signal
from pathlib import Path

import pytest

from mergeline import cli
from mergeline.queries.merges import merge_billing_customers
from tests.awkward_tables import generate_edge_case_tables, write_tables


@pytest.fixture(autouse=True)
def on_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda local_cores: spark)
    monkeypatch.setattr(signal, "signal", lambda *_: None)


@pytest.fixture
def settings(tmp_path):
    def write_config(text: str) -> str:
        path = tmp_path / "sync.toml"
        path.write_text(f'warehouse = "{tmp_path}/warehouse"\n{text}')
        return str(path)

    return write_config


def test_lists_queries_and_writes_query_output(spark, awkward_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "extract_companies" in capsys.readouterr().out
    assert (
        cli.main(
            ["query", "row_counts", awkward_dir, "--output", str(tmp_path / "out")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6


def test_stream_with_state_dir_processes_each_file_once(awkward_dir, tmp_path):
    for _ in range(2):
        cli.main(
            ["query", "stream_survey_extract", awkward_dir, "--state", str(tmp_path)]
        )
    assert len(list(tmp_path.glob("survey/v*"))) == 1
    with pytest.raises(SystemExit, match="keeps no state"):
        cli.main(["query", "row_counts", awkward_dir, "--state", str(tmp_path)])


def test_rejected_merge_returns_nonzero_exit_code(tmp_path, settings, capsys):
    data_dir = write_tables(
        tmp_path / "data", generate_edge_case_tables(conflicts=["tgt_company"])
    )
    path = settings(f'source_folder = "{data_dir}"\nstarting_targets = "{data_dir}"')
    assert cli.main(["run", "corporate", path]) == 1
    output = capsys.readouterr().out
    assert "tgt_company: refused" in output and "tgt_circuit: skipped" in output
    assert cli.main(["query", "sync_corporate", data_dir]) == 1
    assert "company_id refused" in capsys.readouterr().out
    assert cli.main(["superseded", path]) == 0
