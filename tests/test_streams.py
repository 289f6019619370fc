"""Streaming tests. Recovery tests split shuffled input into three batches and fail the second."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from panelmill.operators.cleaning import project_records
from panelmill.queries import streams
from panelmill.queries.downloads import RESPONSE_AUDIT_SQL
from panelmill.sources import versioned
from panelmill.sources.versioned import VersionedTable
from panelmill.sources.warehouse import Warehouse
from panelmill.streaming import panels
from panelmill.streaming.alerts import create_revision_alert_job
from panelmill.streaming.ingest import ResponseIngest
from tests import samples
from tests.compare import assert_matches_sql, assert_rows, run_sql


def read_records_stream(data):
    return project_records(data.raw_stream(), data.feeds)


def long_panel(data, root):
    return panels.create_long_panel_job(read_records_stream(data), data.feeds, root)


def complete_cases(data, root):
    return panels.follow_complete_cases(read_records_stream(data), data.feeds, root)


def daily_validity(data, root):
    return panels.stream_daily_validity(data.raw_stream(), root)


def revision_alerts(data, root):
    return create_revision_alert_job(
        read_records_stream(data), data.feeds, data.stored(), root
    )


def response_ingest(data, root):
    return ResponseIngest(data.spark, data.feeds, root).follow(data.response_stream())


def run_stream_in_batches(spark, base_dir, make_job, monkeypatch, commit_before_crash):
    tables = samples.generate_edge_case_tables()
    streaming_tables = {
        name: tables.pop(name) for name in ("raw_observations", "feed_responses")
    }
    data = Warehouse(spark, samples.write_tables(base_dir / "in", **tables))
    for rows in streaming_tables.values():
        random.Random(1).shuffle(rows)
    original_publish = VersionedTable._publish

    def failing_publish(table, commit):
        if commit_before_crash:
            original_publish(table, commit)
        raise OSError("made-up crash")

    for batch_idx in range(3):
        for name, rows in streaming_tables.items():
            batch_path = (
                base_dir / "in" / f"{name}.parquet" / f"delivery-{batch_idx}.parquet"
            )
            samples.write_table(batch_path, name, rows[batch_idx::3])
        if batch_idx == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(VersionedTable, "_publish", failing_publish)
                make_job(data, base_dir / "out").drain()
        else:
            result_df = make_job(data, base_dir / "out").drain()
    return result_df


@pytest.mark.parametrize(
    ("make_job", "sql", "commit_before_crash"),
    [
        (long_panel, streams.STREAM_PANEL_LONG_SQL, True),
        (complete_cases, streams.STREAM_COMPLETE_CASES_SQL, False),
        (daily_validity, streams.STREAM_QUALITY_WINDOWS_SQL, True),
        (revision_alerts, streams.STREAM_REVISION_ALERTS_SQL, True),
        (revision_alerts, streams.STREAM_REVISION_ALERTS_SQL, False),
    ],
    ids=["long", "complete", "daily", "alerts-committed", "alerts-uncommitted"],
)
def test_stream_matches_batch_result_after_crash_recovery(
    spark, tmp_path, monkeypatch, make_job, sql, commit_before_crash
):
    result_df = run_stream_in_batches(
        spark, tmp_path, make_job, monkeypatch, commit_before_crash
    )
    assert_matches_sql(result_df.drop("precedence"), sql, str(tmp_path / "in"))


def test_responses_and_records_are_ingested_or_quarantined_exactly_once(
    spark, tmp_path, monkeypatch
):
    ingested_df = run_stream_in_batches(
        spark, tmp_path, response_ingest, monkeypatch, True
    )
    assert_matches_sql(
        ingested_df, streams.STREAM_RESPONSE_INGEST_SQL, str(tmp_path / "in")
    )

    audit_rows = run_sql(RESPONSE_AUDIT_SQL, str(tmp_path / "in")).to_pylist()
    quarantined_rows = (
        VersionedTable(spark, tmp_path / "out" / "quarantine").read().collect()
    )
    quarantined_responses = sorted(
        (row.response_id, row.reason)
        for row in quarantined_rows
        if row.record_no is None
    )
    invalid_responses = [row for row in audit_rows if row["n_records"] is None]
    assert quarantined_responses == sorted(
        (row["response_id"], row["verdict"]) for row in invalid_responses
    )
    invalid_records = [row for row in quarantined_rows if row.record_no]
    assert {row.reason for row in invalid_records} == {
        "no_country",
        "bad_year",
        "bad_value",
    }
    assert len(invalid_records) + ingested_df.count() == sum(
        row["n_records"] or 0 for row in audit_rows
    )


def test_alert_job_compacts_parts_and_reads_archive_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_APPENDED_PARTS", 2)
    tables = samples.generate_edge_case_tables()
    raw_rows = tables.pop("raw_observations")
    data = Warehouse(spark, samples.write_tables(tmp_path, **tables))
    job = revision_alerts(data, tmp_path / "out")
    archive_path = tmp_path / "panel_archive.parquet" / "part-0.parquet"
    archive_bytes = archive_path.read_bytes()
    archive_path.write_text("made unreadable for the test")
    for batch_idx in range(5):
        batch_path = (
            tmp_path / "raw_observations.parquet" / f"delivery-{batch_idx}.parquet"
        )
        samples.write_table(batch_path, "raw_observations", raw_rows[batch_idx::5])
        alerts_df = job.drain()
        assert len({path.split("/")[-2] for path in alerts_df.inputFiles()}) <= 2
    archive_path.write_bytes(archive_bytes)
    assert_matches_sql(alerts_df, streams.STREAM_REVISION_ALERTS_SQL, str(tmp_path))


def test_micro_batch_writes_only_changed_cells(spark, tmp_path):
    data = Warehouse(spark, samples.write_download(tmp_path, samples.CORE_FEEDS, []))
    job = long_panel(data, tmp_path / "out")
    for batch_idx, seq_by_area in enumerate([{"A": 5, "B": 6}, {"A": 1, "B": 7}]):
        rows = [
            samples.make_observation(0, area, "2020", str(seq), seq=seq)
            for area, seq in seq_by_area.items()
        ]
        batch_path = (
            tmp_path / "raw_observations.parquet" / f"delivery-{batch_idx}.parquet"
        )
        samples.write_table(batch_path, "raw_observations", rows)
        panel_df = job.drain()
    assert_rows(panel_df.select("country", "value"), [("A", 5.0), ("B", 7.0)])
    assert_rows(
        spark.read.parquet(*panel_df.inputFiles()).select("seq"), [(5,), (6,), (7,)]
    )
