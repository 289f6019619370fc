import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from panelmill.operators import bitmap
from panelmill.queries.downloads import response_csv_scan
from panelmill.sources import responses as response_log
from panelmill.sources.panel_folder import SKIPPED_RESPONSES, PanelFolder
from panelmill.sources.responses import (
    parse_responses,
    explode_parsed_records,
    scan_responses,
)
from panelmill.workspace import create_local_table
from tests.compare import assert_rows, to_sorted_rows
from tests.samples import catalog, response, make_feed_spec, write_download

FEEDS = catalog(make_feed_spec(0, "X"))
HEADER = ["REF_AREA", "MEASURE", "TIME_PERIOD", "OBS_VALUE"]


def responses(spark, bodies):
    rows = [(response_id, 0, 200, body) for response_id, body in enumerate(bodies)]
    return create_local_table(
        spark, rows, "response_id bigint, feed_idx bigint, status int, body string"
    )


@st.composite
def written_tables(draw):
    """Generate rows with special characters and their body as serialized by Python's CSV writer."""
    fieldnames = draw(st.permutations([*HEADER, "Measure"]))
    row_strategy = st.fixed_dictionaries(
        dict.fromkeys(fieldnames, st.text('a,"\n\r é\\', max_size=4))
    )
    rows = draw(st.lists(row_strategy, max_size=4))
    body = io.StringIO()
    quoting = draw(st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    writer = csv.DictWriter(body, fieldnames, quoting=quoting)
    writer.writeheader()
    writer.writerows(rows)
    return rows, draw(st.sampled_from(["", "\ufeff"])) + body.getvalue()


@settings(max_examples=8)
@given(st.lists(written_tables(), min_size=10, max_size=10))
def test_csv_fields_round_trip(spark, tables):
    expected = [
        (response_id, record_no, 0, *[row[name] or None for name in HEADER])
        for response_id, (rows, _) in enumerate(tables)
        for record_no, row in enumerate(rows, start=1)
    ]
    assert_rows(
        scan_responses(responses(spark, [body for _, body in tables]), FEEDS), expected
    )


def test_malformed_quoting_does_not_affect_other_responses(spark):
    # Synthetic bodies: the first is truncated in a quoted field; the second has an unescaped quote.
    header = ",".join(HEADER)
    log_df = responses(
        spark, [f'{header}\nA,"M,2020', f'{header}\nB,5" pipe,2020,1\nC,M,2021,NaN']
    )
    intact_df = (
        scan_responses(log_df, FEEDS)
        .where("response_id = 1")
        .drop("response_id", "feed_idx")
    )
    assert_rows(
        intact_df, [(1, "B", '5" pipe', "2020", "1"), (2, "C", "M", "2021", "NaN")]
    )


def test_long_field_is_not_truncated(spark):
    note = 'a ""quoted"", long\nline ' * 40_000
    log_df = responses(spark, [f'{",".join(HEADER)}\nA,"{note}",2020,1\n'])
    assert scan_responses(log_df, FEEDS).first().measure == note.replace('""', '"')


def test_body_is_retained_only_for_malformed_responses(spark):
    header = ",".join(HEADER)
    bodies = [f"{header}\nA,M,2020,1", f"{header}\nA,M", "OBS_VALUE,measure,REF_AREA"]
    expected = [
        (0, 0, "ok", [], 1, 0, None),
        (1, 0, "ragged", [], 1, 1, bodies[1]),
        (2, 0, "missing_column", ["MEASURE", "TIME_PERIOD"], None, None, bodies[2]),
    ]
    parsed_df = parse_responses(responses(spark, bodies), FEEDS)
    assert_rows(parsed_df.drop("records"), expected)
    scanned_df = scan_responses(responses(spark, bodies), FEEDS)
    assert_rows(
        explode_parsed_records(parsed_df).drop("seq"), to_sorted_rows(scanned_df)
    )


def test_deduplication_keeps_unique_ids_on_bitmap_collision(scattered, monkeypatch):
    monkeypatch.setattr(bitmap, "BITMAP_WORDS", 1)
    log_df = scattered.range(320).selectExpr(
        "id % 300 AS response_id", "string(id % 300) AS body"
    )
    assert_rows(
        response_log.deduplicate_responses(log_df), [(n, str(n)) for n in range(300)]
    )


def test_scan_writes_skipped_responses(spark, tmp_path, monkeypatch):
    folder = PanelFolder(spark, tmp_path / "out")
    monkeypatch.setattr(PanelFolder, "temporary", lambda spark: folder)
    log_rows = [
        response(1, 0, ",".join(HEADER) + "\nA,M,2020,1"),
        *[response(2, 0, "REF_AREA,Measure,OBS_VALUE\nA,M,1")] * 2,
        response(3, 0, "busy", status=503),
    ]
    records_df = response_csv_scan(spark, write_download(tmp_path, FEEDS, [], log_rows))
    assert_rows(records_df, [(1, 1, 0, "A", "M", "2020", "1")])
    expected = [
        (2, 0, 200, "missing_column", ["MEASURE", "TIME_PERIOD"]),
        (3, 0, 503, "http_error", []),
    ]
    assert_rows(folder.read_table(SKIPPED_RESPONSES), expected)
