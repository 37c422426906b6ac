"""Tests for streaming jobs with out-of-order files and failures between writing and checkpointing."""

import json
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from fxloom.sources.lake import DEFAULT_BUCKETS
from fxloom.streaming import history, snapshots
from tests.support import make_df

FEED_TABLES = ("rate_feed", "currency_map")
PAYLOAD_TABLES = ("snapshot_payloads", "currency_map")
REQUEST_TABLES = ("quote_requests", "rate_versions")


@pytest.mark.parametrize(
    ("update", "spec"),
    [
        (history.revise_bars, history.WEEKLY_BARS),
        (history.add_first_arrivals, history.STREAMED_RATES),
    ],
)
def test_single_currency_batch_reads_and_writes_only_its_bucket(
    spark, lake, update, spec
):
    def make_batch(currencies, years, rate):
        rows = [
            (code, date(year, 6, 1), datetime(2025, 1, int(rate)), rate)
            for code in currencies
            for year in years
        ]
        return make_df(
            spark,
            rows,
            "currency string, rate_date date, landed_at timestamp_ntz, rate double",
        )

    def get_files(df):
        return {Path(urlparse(uri).path) for uri in df.inputFiles()}

    table = lake.table(spec)
    update(lake, make_batch(["BRL", *(f"C{n}" for n in range(40))], [2020, 2021], 1.0))
    brl_files = get_files(table.read_key("BRL"))
    other_files = get_files(table.read()) - get_files(table.read_key("BRL"))
    assert len(other_files) == (DEFAULT_BUCKETS - 1) * len(brl_files)
    # Corrupt the other buckets' files so that any attempt to read them fails.
    for file in other_files:
        file.write_bytes(b"unreadable")
    update(lake, make_batch(["BRL"], [2019, 2020, 2021], 2.0))
    assert (
        table.read_key("BRL").count() == 3
        and get_files(table.read()) - get_files(table.read_key("BRL")) == other_files
    )
