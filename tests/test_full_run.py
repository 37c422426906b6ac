"""End-to-end tests for the library and the CLI."""

import json

import pytest
from fxloom.cli import main
from fxloom.config import INCREMENTAL, Settings
from fxloom.queries import catalog
from fxloom.runtime import RunContext
from fxloom.streaming.snapshots import LIVE_ALERTS
from tests.support import get_test_data_dir

SETTINGS = Settings(mode=INCREMENTAL)
RUN = RunContext()


def write_lines(path, lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\n".join(line if isinstance(line, str) else json.dumps(line) for line in lines)
    )


def make_fetch(fetch_id, rate):
    payload = json.dumps({"rates": {"BRL": rate}})
    return {
        "fetch_id": fetch_id,
        "base": "USD",
        "fetched_at": f"2024-01-0{fetch_id}T09:00:00",
        "payload": payload,
    }


def test_cli_indexes_searches_and_answers(spark, lake, tmp_path, capsys):
    # The documents and the question are synthetic.
    write_lines(tmp_path / "docs/peg.md", ["A peg fixes a currency to another."])
    write_lines(
        tmp_path / "asked/1.json",
        [{"question_id": 1, "text": "What is volatility?", "route": "conceptual"}],
    )
    main(["index", "--root", lake.root, "--documents", str(tmp_path / "docs")])
    write_lines(
        tmp_path / "docs/risk.md", ["Volatility is the spread of daily changes."]
    )
    main(["index", "--root", lake.root, "--documents", str(tmp_path / "docs")])
    main(
        [
            "search",
            "--root",
            lake.root,
            "--questions",
            str(tmp_path / "asked"),
            "--hits",
            "1",
        ]
    )
    stdout = capsys.readouterr().out
    assert (
        "holds 2 chunks" in stdout
        and "[risk.md] Volatility" in stdout
        and "peg.md" not in stdout
    )
    main(
        [
            "answer",
            "--root",
            lake.root,
            "--questions",
            str(tmp_path / "asked"),
            "--train",
        ]
    )
    assert "[risk.md] Volatility" in capsys.readouterr().out


def test_cli_lists_and_runs_jobs(spark, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(catalog())
    main(
        [
            "job",
            "history_volume",
            "--data",
            get_test_data_dir("sf0.001"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).first().n_rows > 0


def test_cli_exits_when_lake_has_no_tables(spark, lake):
    with pytest.raises(SystemExit, match="no silver table rates"):
        main(["sql", "--root", lake.root, "SELECT count(*) FROM rates"])
