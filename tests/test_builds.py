import csv
import math
import shutil
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill import CORE_INDICATORS
from panelmill.operators.quality import quality_report
from panelmill.paths import SharedPath
from panelmill.plans import build, from_service
from panelmill.plans.build import BadResponseError, build_from_responses, build_panel
from panelmill.plans.from_service import build_from_service
from panelmill.plans.resume import ResumableBuild
from panelmill.plans.sql_build import build_panel_in_sql
from panelmill.queries import builds
from panelmill.schema import RESPONSE_SCHEMA
from panelmill.sources.panel_folder import (
    AUDIT,
    AXES,
    COMPLETE,
    INDEX,
    LONG,
    QUALITY,
    TRACES,
    WIDE,
    PanelFolder,
)
from panelmill.sources.service import (
    ServiceResponse,
    FetchError,
    LiveService,
    RecordedService,
    build_feed_requests,
)
from panelmill.sources.warehouse import Warehouse
from panelmill.workspace import create_local_table
from tests import samples
from tests.compare import assert_matches_sql, assert_rows, to_sorted_rows
from tests.samples import CORE_FEEDS, records


def read_csv_rows(output_dir: Path) -> list[dict]:
    """Read an output's CSV part files in name order without Spark, as an external consumer would."""
    rows = []
    for part in sorted(output_dir.glob("part-*")):
        with part.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns for file in folder.rglob("*") if file.is_file()
    }


def with_read_counter(df: DataFrame, n_read: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``n_read`` each time a row is read."""

    def count_row() -> bool:
        n_read.add(1)
        return True

    return df.where(F.udf(count_row, "boolean").asNondeterministic()())


@pytest.fixture(scope="module")
def data(spark, awkward_dir) -> Warehouse:
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return Warehouse(session, awkward_dir)


@pytest.fixture(scope="module")
def out(data, tmp_path_factory) -> Path:
    """Run the DataFrame and SQL builds into one folder, with multiple part files per output."""
    folder = tmp_path_factory.mktemp("panels") / "run [1]"
    build_panel(data.records, data.feeds, folder)
    build_panel_in_sql(data.records, data.feeds, folder)
    return folder


def test_build_writes_all_outputs(spark, data, out, awkward_dir):
    folder = PanelFolder(spark, out)
    outputs = {
        builds.FEED_SERIES_SQL: folder.read_series(data.feeds),
        builds.PANEL_LONG_SQL: folder.read_long(numbered=True),
        builds.PANEL_WIDE_SQL: folder.read_wide(numbered=True),
        builds.PANEL_COMPLETE_SQL: folder.read_wide(COMPLETE, numbered=True),
        builds.QUALITY_REPORT_SQL: folder.read_table(QUALITY),
        builds.CHART_TRACES_SQL: folder.read_table(TRACES).drop("chart"),
        builds.CHART_AXES_SQL: folder.read_table(AXES),
        builds.ENTITY_INDEX_SQL: folder.read_table(INDEX),
    }
    for sql, df in outputs.items():
        assert_matches_sql(df, sql, awkward_dir)
    assert len(list((out / LONG).glob("part-*"))) > 1


def test_each_feed_has_separate_sorted_output(data, out):
    for name in data.feeds.output_names().values():
        output_dir = out / "series" / name
        keys = [(row["country"], int(row["year"])) for row in read_csv_rows(output_dir)]
        assert keys == sorted(keys)
        assert (
            min(output_dir.glob("part-*"))
            .read_bytes()
            .startswith(b"country,year,indicator,value\n")
        )
    assert [path.name for path in out.parent.iterdir()] == [out.name]


def test_sql_build_matches_dataframe_build_rows_and_order(spark, data, out):
    for name in (LONG, WIDE, COMPLETE):
        assert read_csv_rows(out / f"{name}_sql") == read_csv_rows(out / name)
    assert list(read_csv_rows(out / f"{LONG}_sql")[0]) == [
        "country",
        "indicator",
        "year",
        "value",
    ]
    for feed_idx, name in data.feeds.output_names("_sql").items():
        default_name = data.feeds.output_names()[feed_idx]
        assert read_csv_rows(out / "series_sql" / name) == read_csv_rows(
            out / "series" / default_name
        )
    report = PanelFolder(spark, out, suffix="_sql").read_table(QUALITY)
    assert_rows(report, to_sorted_rows(PanelFolder(spark, out).read_table(QUALITY)))
    assert data.spark.sql("SELECT * FROM wide_panel").count() == len(
        read_csv_rows(out / WIDE)
    )


def test_read_traces_returns_single_chart_partition(spark, out):
    traces = PanelFolder(spark, out).read_traces("CPI_YOY")
    assert {row.indicator for row in traces.collect()} == {"CPI_YOY"}
    assert (out / TRACES / "chart=cpi_yoy_3d").is_dir()


def test_rerun_overwrites_only_its_own_outputs(data, out, tmp_path):
    rerun_dir = Path(shutil.copytree(out, tmp_path / "again"))
    (rerun_dir / "notes.txt").write_text("kept")
    folder = build_panel(data.records.where("feed_idx = 10"), data.feeds, rerun_dir)
    assert {row.feed_idx for row in folder.read_series(data.feeds).collect()} == {10}
    assert {row.indicator for row in folder.read_table(TRACES).collect()} == {
        "LONG_RATE"
    }
    assert folder.read_wide(COMPLETE).collect() == []
    assert (rerun_dir / "notes.txt").read_text() == "kept"
    assert read_csv_rows(next(rerun_dir.glob(f"_previous/*/{LONG}"))) == read_csv_rows(
        out / LONG
    )
    assert read_csv_rows(rerun_dir / f"{LONG}_sql") == read_csv_rows(
        out / f"{LONG}_sql"
    )


def test_existing_files_at_output_path_are_backed_up(spark, tmp_path):
    (tmp_path / LONG).mkdir()
    (tmp_path / LONG / "thesis.txt").write_text("kept")
    folder = PanelFolder(spark, tmp_path)
    folder.write_long(create_local_table(spark, [], samples.LONG_SCHEMA))
    assert folder.read_long().collect() == []
    assert [file.read_text() for file in tmp_path.glob(f"_previous/*/{LONG}/*")] == [
        "kept"
    ]


def test_failed_build_preserves_previous_outputs(data, out, monkeypatch):
    def fail(long, folder):
        raise OSError("made-up disk failure")

    mtimes_before = get_file_mtimes(out)
    monkeypatch.setattr(build, "write_charts", fail)
    with pytest.raises(OSError, match="made-up"):
        build_panel(data.records.where("feed_idx = 10"), data.feeds, out)
    assert get_file_mtimes(out) == mtimes_before


@pytest.mark.parametrize("failing_move", range(4))
def test_rename_failure_rolls_back_to_previous_outputs(
    spark, tmp_path, monkeypatch, failing_move
):
    def publish(text):
        with PanelFolder(spark, tmp_path).draft() as staging:
            for name in (LONG, WIDE):
                Path(str(staging.path(name))).mkdir(parents=True)
                Path(str(staging.path(name) / "part")).write_text(text)

    original_move = SharedPath.move_to
    move_counter = count()

    def move_or_fail(path, target):
        if next(move_counter) == failing_move:
            raise OSError("made-up rename failure")
        original_move(path, target)

    publish("earlier")
    monkeypatch.setattr(SharedPath, "move_to", move_or_fail)
    with pytest.raises(OSError, match="made-up"):
        publish("later")
    contents = {file.parent: file.read_text() for file in get_file_mtimes(tmp_path)}
    assert contents == {tmp_path / LONG: "earlier", tmp_path / WIDE: "earlier"}


def test_failed_request_preserves_completed_feeds_and_previous_panels(spark, tmp_path):
    feeds = samples.catalog(*CORE_FEEDS.specs[:3])

    def run_build(value, responses):
        body = f"REF_AREA,MEASURE,TIME_PERIOD,OBS_VALUE\nA,M,2020,{value}"

        def get(url, timeout):
            return responses.get(
                url.split("/")[4], ServiceResponse(200, "text/csv", body)
            )

        service = LiveService(get=get)
        return build_from_service(
            build_feed_requests(spark, feeds), service, feeds, tmp_path
        )

    folder = run_build(
        1, {"FLOW1": ServiceResponse(200, "text/html", "<html>Busy</html>")}
    )
    assert (
        folder.reports_of("series1.csv").read_table(AUDIT).first().body
        == "<html>Busy</html>"
    )
    assert folder.reports_of("series0.csv").read_table(QUALITY).first().n_rows == 1
    mtimes_before = get_file_mtimes(tmp_path / LONG)
    with pytest.raises(FetchError, match="FLOW1.*status 503"):
        run_build(2, {"FLOW1": ServiceResponse(503)})
    assert_rows(
        folder.read_series(feeds).select("feed_idx", "value"), [(0, 2.0), (2, 1.0)]
    )
    assert get_file_mtimes(tmp_path / LONG) == mtimes_before
    assert_rows(folder.read_long().select("value"), [(1.0,), (1.0,)])


@pytest.fixture
def log(spark) -> DataFrame:
    """Synthetic response log with a duplicate, a null body, failures and no rows for feed 2."""
    header = "REF_AREA,MEASURE,TIME_PERIOD,OBS_VALUE\n"
    responses = [
        (1, 0, "a", 200, header + "A,M,2020,1\nA,M,2020,2\n,M,2020,3"),
        (1, 0, "a", 200, header + "A,M,2020,1\nA,M,2020,2\n,M,2020,3"),
        (2, 1, "b", 200, header + "B,,2020,4\nB,M,2021,5"),
        (3, 1, "c", 200, None),
        (4, 3, "e", 503, "Busy"),
        (5, 3, "d", None, None),
        (6, 3, None, 200, header + "C,M,2020,6"),
    ]
    rows = [
        (*request, None, status, None, body) for *request, status, body in responses
    ]
    return create_local_table(spark, rows, RESPONSE_SCHEMA)


def test_service_build_reads_responses_and_computes_quality_report_once(
    spark, log, tmp_path, monkeypatch
):
    n_read = spark.sparkContext.accumulator(0)
    recorded = RecordedService(log)
    service = SimpleNamespace(
        answer=lambda requests: with_read_counter(recorded.answer(requests), n_read)
    )
    monkeypatch.setattr(
        from_service, "quality_report", report_spy := Mock(wraps=quality_report)
    )
    folder = build_from_service(
        log, service, samples.catalog(*CORE_FEEDS.specs[:3]), tmp_path
    )
    expected = [
        (0, "feed 0", "A", 2020, 2020, 1, 1, 4, 0, 1),
        (1, "feed 1", "B", 2020, 2021, 2, 2, 4, 0, 0),
        (2, "feed 2", None, None, None, 0, 0, 4, 0, 0),
    ]
    assert_rows(folder.read_table(QUALITY), expected)
    for feed_idx, row in enumerate(expected):
        assert_rows(
            folder.reports_of(f"series{feed_idx}.csv").read_table(QUALITY), [row]
        )
    audit = folder.reports_of("series1.csv").read_table(AUDIT)
    assert_rows(audit.select("response_id", "verdict"), [(2, "ok"), (3, "empty")])
    assert not {"request_url", "status", "ok"} & set(audit.columns)
    assert (n_read.value, report_spy.call_count) == (3, 1)


@pytest.mark.parametrize(
    ("asked", "url"), [("request_url IS NOT NULL", "d"), ("true", None)]
)
def test_aborted_build_writes_reports_only_for_feeds_before_failure(
    spark, log, tmp_path, asked, url
):
    feeds = CORE_FEEDS.where(lambda spec: spec.feed_idx in (0, 3))
    with pytest.raises(FetchError) as exc_info:
        build_from_service(log.where(asked), RecordedService(log), feeds, tmp_path)
    assert (
        exc_info.value.feed_idx,
        exc_info.value.request_url,
        exc_info.value.status,
    ) == (3, url, None)
    written = sorted(str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/*"))
    assert written == ["reports/series0.csv", "series/series0.csv"]
    assert (
        PanelFolder(spark, tmp_path)
        .reports_of("series0.csv")
        .read_table(QUALITY)
        .count()
        == 1
    )


def test_quality_report_failure_does_not_fail_service_build(log, tmp_path, monkeypatch):
    monkeypatch.setattr(
        from_service, "quality_report", lambda counts, _: counts.select("absent")
    )
    feeds = samples.catalog(CORE_FEEDS.specs[0])
    assert (
        build_from_service(log, RecordedService(log), feeds, tmp_path)
        .read_long()
        .count()
        == 1
    )
    for folder in (tmp_path, tmp_path / "reports" / "series0.csv"):
        assert "absent" in (folder / QUALITY / "_FAILED").read_text()


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    countries = [
        "",
        " ",
        "NA",
        "null",
        '"',
        '""',
        "a\rb",
        "\r\n",
        "a\x00b",
        "\\n",
        "#",
        "\ufeffA",
    ]
    values = [
        0.0,
        5e-324,
        0.1 + 0.2,
        1.7976931348623157e308,
        math.inf,
        -math.inf,
        2.0e-3,
        1e23,
    ]
    rows = [
        (code, code, year, value)
        for code in countries
        for year, value in enumerate(values)
    ]
    folder = PanelFolder(spark, tmp_path)
    folder.write_long(create_local_table(spark, rows, samples.LONG_SCHEMA))
    assert_rows(
        folder.read_long().select("country", "indicator", "year", "value"), rows, 0
    )


def test_read_wide_rejects_header_mismatch(spark, out):
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        PanelFolder(
            spark, out, indicators=sorted(CORE_INDICATORS)
        ).read_wide().collect()


def test_quality_report_failure_does_not_fail_build(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(
        build, "quality_report", lambda counts, feeds: counts.select("absent")
    )
    records_df = records(spark, [(idx, idx, "A", "M", "2020", "1") for idx in range(4)])
    assert (
        build_panel(records_df, CORE_FEEDS, tmp_path).read_wide(COMPLETE).count() == 1
    )
    assert "quality report was not written" in caplog.text
    assert "absent" in (tmp_path / QUALITY / "_FAILED").read_text()


def test_strict_build_fails_on_bad_response_before_writing_panels(
    spark, data, tmp_path
):
    with pytest.raises(BadResponseError):
        build_from_responses(data.responses, data.feeds, tmp_path, strict=True)
    quarantine = spark.read.parquet(
        str(tmp_path / "response_audit" / "quarantined=true")
    )
    assert "<html>Busy</html>" in {row.body for row in quarantine.collect()}
    assert not (tmp_path / LONG).exists()


def test_build_resumed_after_crash_matches_uninterrupted_build(
    data, out, tmp_path, monkeypatch
):
    def make_job(records_df=data.records):
        return ResumableBuild(records_df, data.feeds, tmp_path)

    original_write = PanelFolder.write_one_series

    def write_or_fail(folder, series, name):
        original_write(
            folder, series.limit(3) if name == "series10.csv" else series, name
        )
        if name == "series10.csv":
            raise OSError("made-up disk failure")

    assert not make_job().run(max_feeds=2)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PanelFolder, "write_one_series", write_or_fail)
        make_job().run()
    assert not (tmp_path / LONG).exists()

    assert make_job(data.records.where("feed_idx = 10")).run()
    series_paths = [f"series/{name}" for name in data.feeds.output_names().values()]
    for name in (LONG, WIDE, COMPLETE, *series_paths):
        assert read_csv_rows(tmp_path / name) == read_csv_rows(out / name)
    for name in (QUALITY, TRACES, AXES):
        uninterrupted = PanelFolder(data.spark, out).read_table(name)
        assert_rows(make_job().folder.read_table(name), to_sorted_rows(uninterrupted))
    attempts = {row.feed_idx: row.attempt for row in make_job().summary().collect()}
    assert (attempts[1], attempts[2], attempts[10]) == (1, 2, 3)

    mtimes_before = get_file_mtimes(tmp_path)
    assert make_job().run()
    assert get_file_mtimes(tmp_path) == mtimes_before
    with pytest.raises(ValueError, match="other feed specs"):
        ResumableBuild(data.records, CORE_FEEDS, tmp_path).run()


def test_resumable_build_reads_input_once_and_counts_invalid_records(spark, tmp_path):
    # Synthetic records with nulls, unparseable values, a duplicate row and feeds without a spec.
    rows = [
        (1, 0, "A", "M", "2020", "1"),
        (1, 0, "A", "M", "2020", "1"),
        (2, 0, None, "M", "2020", "2"),
        (3, 0, "A", "M", "2020-Q1", "3"),
        (4, 0, "A", "M", "2020", "n/a"),
        (5, 1, None, None, None, None),
        (6, 2, "", None, "2020", "6"),
        (7, 99, "A", "M", "2020", "7"),
        (8, None, "A", "M", "2020", "8"),
    ]
    n_read = spark.sparkContext.accumulator(0)
    job = ResumableBuild(
        with_read_counter(records(spark, rows), n_read), CORE_FEEDS, tmp_path
    )
    assert job.run()
    assert_rows(
        job.summary(),
        [(0, 1, 5, 1, 1), (1, 1, 1, 0, 0), (2, 1, 1, 1, 1), (3, 1, 0, 0, 0)],
    )
    assert_rows(
        job.folder.read_long().select("country", "value"), [("A", 1.0), ("", 6.0)]
    )
    report = job.folder.read_table(QUALITY).select(
        "feed_idx", "country", "n_duplicates_before"
    )
    assert_rows(report, [(0, "A", 1), (1, None, 0), (2, "", 0), (3, None, 0)])
    assert n_read.value == len(rows)


def test_count_rows_scans_series_once_even_with_stale_panel(
    spark, tmp_path, monkeypatch
):
    def make_long_df(*keys):
        return create_local_table(
            spark, [(area, "X", year, 1.0) for area, year in keys], samples.LONG_SCHEMA
        )

    feeds = samples.catalog(
        *[samples.make_feed_spec(feed_idx, "X") for feed_idx in range(4)]
    )
    folder = PanelFolder(spark, tmp_path)
    shared_keys = [("A", 2020), ("", -1)]
    feed0_keys = [("A", 1956), ("A", 2**62), ("", 63)]
    folder.write_one_series(
        make_long_df(*shared_keys, *feed0_keys, feed0_keys[0], ("NEW", 2020)),
        "series0.csv",
    )
    folder.write_one_series(make_long_df(*shared_keys, ("A", 2021)), "series1.csv")
    folder.write_one_series(make_long_df(), "series2.csv")
    expected_without_panel = [(0, 7, None), (1, 3, None), (2, 0, None), (3, None, None)]
    assert_rows(folder.count_rows(feeds), expected_without_panel)

    folder.write_long(make_long_df(*shared_keys, *feed0_keys, ("GONE", 2020)))
    n_read = spark.sparkContext.accumulator(0)
    read_series = folder.read_series
    monkeypatch.setattr(
        folder,
        "read_series",
        lambda selected_feeds: with_read_counter(read_series(selected_feeds), n_read),
    )
    assert_rows(
        folder.count_rows(feeds), [(0, 7, 3), (1, 3, 2), (2, 0, 0), (3, None, 0)]
    )
    assert n_read.value == 10
