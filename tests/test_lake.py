from dataclasses import replace
from pathlib import Path

import pytest

from fxloom.sources.catalog import register_tables
from fxloom.sources.folders import Folder
from fxloom.sources.lake import BUCKETS_CONFIG_KEY, Lake, DatePartitioning, TableSpec
from tests.support import (
    RATES_SCHEMA,
    Stopped,
    day,
    make_df,
    collect_sorted,
    session_settings,
)

YEARLY_SPEC = TableSpec(
    "silver",
    "yearly",
    RATES_SCHEMA,
    DatePartitioning("rate_date", "year"),
    ("currency", "rate_date"),
)
BY_CURRENCY_SPEC = TableSpec("gold", "by_code", RATES_SCHEMA, "currency")
OLD = [("BRL", day("2020-03-02"), 4.5), ("BRL", day("2021-03-02"), 5.5)]
NEW = [("EUR", day("2021-03-02"), 0.9)]


def test_create_layers_is_idempotent(lake):
    lake.create_layers()
    lake.create_layers()
    assert sorted(path.name for path in Path(lake.root).iterdir()) == [
        "bronze",
        "gold",
        "silver",
    ]


def test_new_session_discovers_table_from_storage(spark, lake):
    assert (
        not lake.table(YEARLY_SPEC).exists()
        and collect_sorted(lake.read(YEARLY_SPEC)) == []
    )
    lake.table(YEARLY_SPEC).replace(make_df(spark, OLD, RATES_SCHEMA))
    reopened_table = Lake(spark.newSession(), lake.root).table(YEARLY_SPEC)
    assert reopened_table.exists() and collect_sorted(reopened_table.read()) == OLD


def test_replace_drops_old_partitions_and_preserves_schema_when_empty(spark, lake):
    table = lake.table(BY_CURRENCY_SPEC)
    table.replace(make_df(spark, OLD, RATES_SCHEMA))
    table.replace(make_df(spark, NEW, RATES_SCHEMA))
    assert table.partitions() == ["EUR"] and collect_sorted(table.read()) == NEW
    assert (
        not table.replace(make_df(spark, [], RATES_SCHEMA), allow_empty=False)
        and collect_sorted(table.read()) == NEW
    )
    table.replace(make_df(spark, [], RATES_SCHEMA))
    assert (
        collect_sorted(table.read()) == []
        and table.read().dtypes == make_df(spark, [], RATES_SCHEMA).dtypes
    )


def test_replace_supports_reading_from_target_table(spark, lake):
    table = lake.table(YEARLY_SPEC)
    table.replace(make_df(spark, OLD, RATES_SCHEMA))
    table.replace(table.read().selectExpr("currency", "rate_date", "rate * 2 as rate"))
    assert collect_sorted(table.read(), "rate") == [(9.0,), (11.0,)]


def test_uncommitted_write_is_not_visible_to_readers(spark, lake, stop_at):
    table = lake.table(YEARLY_SPEC)
    table.replace(make_df(spark, OLD, RATES_SCHEMA))
    stop_at(YEARLY_SPEC.name)
    with pytest.raises(Stopped):
        table.append(make_df(spark, NEW, RATES_SCHEMA), dropping=["2020"], progress=1)
    assert (
        collect_sorted(table.read()) == OLD
        and table.progress() is None
        and len(table.unused_folders()) == 1
    )
    table.append(make_df(spark, NEW, RATES_SCHEMA), progress=1)
    assert collect_sorted(table.read()) == OLD + NEW and table.progress() == 1


def test_version_cannot_be_published_twice(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first" and folder.names() == ["1.json"]


def test_upsert_rewrites_only_affected_partitions(spark, lake):
    table = lake.table(YEARLY_SPEC)
    table.replace(make_df(spark, OLD, RATES_SCHEMA))
    unaffected_files = table.read(["2020"]).inputFiles()
    updated_rows = [("BRL", day("2021-03-02"), 5.6)]
    table.upsert(
        make_df(spark, updated_rows + NEW, RATES_SCHEMA), ["currency", "rate_date"]
    )
    assert collect_sorted(table.read()) == OLD[:1] + updated_rows + NEW
    assert table.read(["2020"]).inputFiles() == unaffected_files


def test_read_since_prunes_older_partitions(spark, lake):
    table = lake.table(YEARLY_SPEC)
    table.replace(make_df(spark, OLD, RATES_SCHEMA))
    recent = table.read_since(day("2021-02-01"))
    assert collect_sorted(recent) == OLD[1:] and all(
        "year=2021" in path for path in recent.inputFiles()
    )


def test_compaction_preserves_rows_and_progress(spark, lake):
    table = lake.table(YEARLY_SPEC)
    table.append(make_df(spark, OLD[1:], RATES_SCHEMA))
    table.append(make_df(spark, NEW, RATES_SCHEMA), progress="load 2")
    table.compact()
    assert (len(table.folders()), collect_sorted(table.read()), table.progress()) == (
        1,
        OLD[1:] + NEW,
        "load 2",
    )


def test_special_partition_values_round_trip(spark, lake):
    rows = sorted(
        (code, day("2020-01-01"), 1.0)
        for code in ["a/b=c", "50% +1", "007", "it's: [x]*", ""]
    )
    table = lake.table(BY_CURRENCY_SPEC)
    table.replace(make_df(spark, rows, RATES_SCHEMA))
    assert collect_sorted(table.read()) == rows
    assert collect_sorted(table.read(["a/b=c"]), "currency") == [("a/b=c",)]


def test_catalog_views_show_only_committed_rows(spark, lake):
    lake.table(BY_CURRENCY_SPEC).replace(make_df(spark, OLD, RATES_SCHEMA))
    special_char_rows = [("a,b}`", day("2020-01-01"), 1.0)]
    lake.table(BY_CURRENCY_SPEC).append(
        make_df(spark, NEW + special_char_rows, RATES_SCHEMA), dropping=["BRL"]
    )
    register_tables(lake, [BY_CURRENCY_SPEC, YEARLY_SPEC], "test")
    assert collect_sorted(spark.table("test_gold.by_code")) == NEW + special_char_rows
    unwritten_df = spark.table("test_silver.yearly")
    assert (
        unwritten_df.isEmpty() and unwritten_df.dtypes == lake.read(YEARLY_SPEC).dtypes
    )


def test_bucket_count_is_preserved_until_compaction(spark, lake):
    table = lake.table(replace(YEARLY_SPEC, bucket_by="currency"))
    rows = [(f"C{n:02}", day("2020-01-01"), 1.0) for n in range(60)]
    with session_settings(spark, {BUCKETS_CONFIG_KEY: "2"}):
        table.replace(make_df(spark, rows, RATES_SCHEMA))
    with session_settings(spark, {BUCKETS_CONFIG_KEY: "5"}):
        table.upsert(make_df(spark, rows[:9], RATES_SCHEMA), ["currency", "rate_date"])
        assert (
            table.partitions() == ["2020/0", "2020/1"]
            and collect_sorted(table.read()) == rows
        )
        table.compact()
    assert len(table.partitions()) == 5 and collect_sorted(table.read_key("C07")) == [
        rows[7]
    ]
