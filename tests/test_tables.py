"""Tests for versioned tables and their maintenance jobs."""

from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelmill import CORE_INDICATORS
from panelmill.operators.cleaning import eligible_records
from panelmill.operators.dedup import long_panel
from panelmill.plans import maintenance, weekly
from panelmill.queries.upkeep import PANEL_INCREMENTAL_LOAD_SQL
from panelmill.schema import LONG_COLUMNS
from panelmill.sources import versioned
from panelmill.sources.versioned import VersionedTable
from panelmill.sources.warehouse import Warehouse
from panelmill.workspace import create_local_table
from tests.compare import assert_matches_sql, assert_rows, to_sorted_rows
from tests.samples import CORE_FEEDS, LONG_SCHEMA, RECORDS_SCHEMA

EXISTING_ROWS = [("A", "X", 2020, 1.0), ("A", "X", 2021, 0.0), ("B", "X", 2020, 3.0)]
UPDATE_ROWS = [("A", "X", 2020, 1.5), ("A", "X", 2021, -0.0), ("C", "X", 2020, 4.0)]


def pairs(spark, rows):
    return create_local_table(spark, rows, "k int, v int")


def test_upsert_replaces_rows_by_key_and_retains_old_versions(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, ["k"])
    table.replace(pairs(spark, [(1, 10), (1, 11), (2, 20)]))
    table.upsert(pairs(spark, [(1, 12), (3, 30)]), step="second")
    table.upsert(pairs(spark, [(3, 31), (3, 32)]))
    reopened = VersionedTable(spark, tmp_path)
    assert_rows(reopened.read(), [(1, 12), (2, 20), (3, 31), (3, 32)])
    assert_rows(reopened.read(version=1), [(1, 10), (1, 11), (2, 20)])
    assert list(reopened.notes()) == [{}, {"step": "second"}, {}]


@pytest.mark.parametrize("precedence", [None, "v"])
@pytest.mark.parametrize("base_size", [3, 20_000])
def test_compaction_preserves_rows(spark, tmp_path, monkeypatch, precedence, base_size):
    monkeypatch.setattr(versioned, "MAX_OVERRIDES", 2)
    table = VersionedTable(spark, tmp_path, ["k"], precedence)
    expected = dict.fromkeys(range(base_size), 5)
    table.replace(pairs(spark, expected.items()))
    for key, value in [(0, 9), (1, 1), (0, 7), (-1, 2)]:
        table.upsert(pairs(spark, [(key, value)]))
        expected[key] = max(value, expected.get(key, value)) if precedence else value
    assert_rows(table.read(), expected.items())
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) <= 3


def test_invalid_reads_and_writes_raise(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, ["k"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs(spark, [(1, 1)]))
    with pytest.raises(ValueError, match="not these columns"):
        table.upsert(pairs(spark, [(1, 1)]).drop("v"))
    with pytest.raises(ValueError, match="has a key"):
        table.append(pairs(spark, [(1, 1)]))


@pytest.mark.parametrize("job", [maintenance.refresh, maintenance.merge_cells])
def test_failed_job_leaves_table_unchanged(spark, tmp_path, job):
    table = maintenance.save_long(
        create_local_table(spark, EXISTING_ROWS, LONG_SCHEMA), tmp_path
    )
    failing_expr = F.when(
        F.col("country") == "C", F.raise_error("made-up failure")
    ).otherwise(9.0)
    with pytest.raises((PySparkException, Py4JJavaError), match="made-up failure"):
        job(
            table,
            create_local_table(spark, UPDATE_ROWS, LONG_SCHEMA)
            .repartition(3)
            .withColumn("value", failing_expr),
        )
    assert_rows(table.read(), EXISTING_ROWS)


def test_refresh_overwrites_table_and_writes_change_log(spark, tmp_path):
    table = maintenance.save_long(
        create_local_table(spark, EXISTING_ROWS, LONG_SCHEMA), tmp_path
    )
    maintenance.refresh(table, create_local_table(spark, UPDATE_ROWS, LONG_SCHEMA))
    assert_rows(table.read(), UPDATE_ROWS)
    change_log_df = spark.read.parquet(str(tmp_path / table.note["change_log"])).select(
        "country", "change"
    )
    assert_rows(change_log_df, [("A", "revised"), ("B", "removed"), ("C", "added")])


def test_merge_cells_is_idempotent(spark, tmp_path):
    table = maintenance.save_long(
        create_local_table(spark, EXISTING_ROWS, LONG_SCHEMA), tmp_path
    )
    first_result, second_result = (
        sorted(
            maintenance.merge_cells(
                table, create_local_table(spark, UPDATE_ROWS, LONG_SCHEMA)
            ).collect()
        )
        for _ in range(2)
    )
    assert [row.action for row in first_result] == [
        "updated",
        "unchanged",
        "kept",
        "inserted",
    ]
    assert [row.action for row in second_result] == [
        "unchanged",
        "unchanged",
        "kept",
        "unchanged",
    ]
    assert [row[:4] for row in first_result] == [row[:4] for row in second_result]


def test_reload_series_deletes_years_missing_from_source(spark, tmp_path):
    def make_series_df(rows):
        return create_local_table(
            spark, [(0, *row) for row in rows], f"feed_idx bigint, {LONG_SCHEMA}"
        )

    table = maintenance.save_series(make_series_df(EXISTING_ROWS), tmp_path)
    for _ in range(2):
        reloaded_df = maintenance.reload_series(table, make_series_df(UPDATE_ROWS[:1]))
        assert_rows(
            reloaded_df, [(0, *UPDATE_ROWS[0], True), (0, *EXISTING_ROWS[2], False)]
        )


def test_add_indicators_is_idempotent(spark, small_dir, tmp_path):
    data = Warehouse(spark, small_dir)
    table = maintenance.save_wide(data.wide_of(CORE_INDICATORS), tmp_path)
    for _ in range(2):
        extended_df = maintenance.add_indicators(
            table, data.records, data.feeds, ["LONG_RATE", "RATE"]
        )
    assert table.version == 2
    assert_rows(
        extended_df.where("since_version = 1").drop("LONG_RATE"),
        to_sorted_rows(table.read(1)),
    )


def test_weekly_load_resumes_after_partial_run(spark, awkward_dir, tmp_path):
    data = Warehouse(spark, awkward_dir)
    assert (
        weekly.load_weeks(data.records, data.feeds, tmp_path, date(2026, 4, 1)).version
        == 2
    )
    for _ in range(2):
        table = weekly.load_weeks(data.records, data.feeds, tmp_path)
        assert table.version == 4
    assert_matches_sql(
        weekly.read_load_log(table), PANEL_INCREMENTAL_LOAD_SQL, awkward_dir
    )
    assert_rows(table.read().select(*LONG_COLUMNS), to_sorted_rows(data.long()))

    data.records = data.records.where("fetched_at < TIMESTAMP_NTZ '2026-04-06'")
    assert_rows(
        table.read(version=3).select(*LONG_COLUMNS), to_sorted_rows(data.long())
    )


def test_late_arriving_record_is_loaded_into_its_fetch_week(spark, tmp_path):
    source_rows = []

    def append_and_load(seq, country, day):
        source_rows.append(
            (seq, 0, country, "M", "2020", str(seq), datetime(2026, 1, day))
        )
        records_df = create_local_table(
            spark, source_rows, f"{RECORDS_SCHEMA}, fetched_at timestamp_ntz"
        )
        table = weekly.load_weeks(records_df, CORE_FEEDS, tmp_path)
        full_rebuild_df = long_panel(eligible_records(records_df, CORE_FEEDS))
        assert_rows(table.read().select(*LONG_COLUMNS), to_sorted_rows(full_rebuild_df))
        return weekly.read_load_log(table).drop("indicator")

    first_week = date(2026, 1, 5)
    second_week = date(2026, 1, 12)
    append_and_load(10, "A", 5)
    append_and_load(20, "B", 6)
    assert_rows(append_and_load(30, "C", 7), [(first_week, 3, 3, 0, 0, 3)])
    # Out-of-order record: its seq falls between values that are already loaded.
    assert_rows(
        append_and_load(15, "D", 13),
        [(first_week, 3, 3, 0, 0, 3), (second_week, 1, 1, 0, 0, 4)],
    )
    # A higher-precedence record for the same cell arrives late for the earlier week.
    assert_rows(
        append_and_load(16, "D", 8),
        [(first_week, 4, 4, 0, 0, 4), (second_week, 1, 0, 0, 1, 4)],
    )


def test_append_compacts_small_parts_and_preserves_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_APPENDED_PARTS", 3)
    table = VersionedTable(spark, tmp_path)
    batches = [
        [(key, 0) for key in range(5000)],
        *[[(1, value)] * 2 for value in range(7)],
    ]
    table.append(pairs(spark, batches[0]))
    large_files = set(table.read().inputFiles())
    for rows in batches[1:]:
        table.append(pairs(spark, rows), order_by=["k"])
        assert len({path.split("/")[-2] for path in table.read().inputFiles()}) <= 3
    assert large_files <= set(table.read().inputFiles())
    assert_rows(table.read(), [row for rows in batches for row in rows])
