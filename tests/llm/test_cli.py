from fxloom.llm.cli import main
from fxloom.llm.inputs import LEDGER_CONF_KEY
from fxloom.llm.secret_scan import LEDGER
from fxloom.sources.lake import Lake
from tests.llm.support import write_corpus
from tests.support import collect_sorted, session_settings


def test_secret_scan_reuses_configured_ledger_across_runs(spark, tmp_path):
    # The credential is fake test data.
    data_dir = write_corpus(
        tmp_path, documents=[(1, "f" * 16, "aa", "s", 16), (2, None, None, None, None)]
    )
    ledger_dir = str(tmp_path / "ledger")
    with session_settings(spark, {LEDGER_CONF_KEY: ""}):
        for output_dir in (str(tmp_path / "first"), str(tmp_path / "second")):
            main(
                [
                    "--conf",
                    f"{LEDGER_CONF_KEY}={ledger_dir}",
                    "secret_findings",
                    "--data",
                    data_dir,
                    "--output",
                    output_dir,
                ]
            )
            assert collect_sorted(
                spark.read.parquet(output_dir), "doc_id", "spans"
            ) == [(1, "hex:0:16"), (2, "")]
    assert Lake(spark, ledger_dir).table(LEDGER).version() == 1
