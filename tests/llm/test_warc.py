import base64
import hashlib
import io
import random
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import AnalysisException

from panelmill.llm.queries import archived_pages
from panelmill.llm.seekable import CorruptArchiveError, SeekableReader, SeekableWriter
from panelmill.llm.warc import WebArchive
from panelmill.llm.warc_records import decode_records, encode_record
from panelmill.workspace import create_local_table
from tests.compare import assert_rows
from tests.llm.corpora import LONG_TEXT, generate_words, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic pages: one payload mimics a WARC record and one URL attempts header injection.
FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né\x00😀"
EDGE_CASE_PAGES = [
    (3, "http://a.example/3", "same"),
    (1, "http://a.example/1", "same"),
    (1, "http://a.example/1", "same"),
    (None, "http://a.example/none", "same"),
    (5, None, None),
    (4, "", ""),
    (6, "http://a.example/a b\r\nWARC-Type: revisit", FAKE_WARC_RECORD),
    (7, "http://a.example/7", LONG_TEXT),
]
PLAIN_PAGES = [
    (n, f"http://b.example/{n}", " ".join(generate_words(random.Random(n), 50)))
    for n in range(10, 300)
]


def sha1(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archive") / "crawl [1] 5%"
    pages_df = with_conflicting_columns(
        create_local_table(spark, EDGE_CASE_PAGES + PLAIN_PAGES, PAGES_SCHEMA)
    )
    crawl_date = datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC)
    WebArchive(spark, path).write(
        pages_df.repartition(2), crawl_date, frame_bytes=4000, bundle_bytes=10_000
    )
    return path


def test_edge_case_pages_round_trip_as_responses_and_revisits(spark, folder):
    records_df = (
        WebArchive(spark, folder).read().where("page_id < 10 OR page_id IS NULL")
    )
    columns = (
        "page_id record_type refers_to url payload payload_bytes payload_digest".split()
    )
    size_and_digest = 4, sha1("same")
    escaped_url = "http://a.example/a%20b%0D%0AWARC-Type:%20revisit"
    expected = [
        *[(1, "response", None, "http://a.example/1", b"same", *size_and_digest)] * 2,
        (3, "revisit", 1, "http://a.example/3", None, *size_and_digest),
        (None, "revisit", 1, "http://a.example/none", None, *size_and_digest),
        (4, "response", None, None, b"", 0, sha1("")),
        (5, "revisit", 4, None, None, 0, sha1("")),
        *[
            (
                page_id,
                "response",
                None,
                url,
                text.encode(),
                len(text.encode()),
                sha1(text),
            )
            for page_id, url, text in [
                (6, escaped_url, FAKE_WARC_RECORD),
                EDGE_CASE_PAGES[-1],
            ]
        ],
    ]
    assert_rows(records_df.select(*columns), expected)


def test_fetches_individual_records_via_index(spark, folder):
    archive = WebArchive(spark, folder)
    fetched_df = archive.fetch(
        archive.index().where("page_id >= 10 AND page_id % 7 = 0")
    )
    expected = [
        (page_id, html.encode()) for page_id, _, html in PLAIN_PAGES if page_id % 7 == 0
    ]
    assert_rows(fetched_df.select("page_id", "payload"), expected)
    original_ids_df = (
        archive.read().where("page_id = 3").selectExpr("refers_to_record AS record_id")
    )
    assert {
        bytes(record.payload) for record in archive.fetch(original_ids_df).collect()
    } == {b"same"}


def test_bundles_are_valid_zstandard_with_frame_relative_offsets(spark, folder):
    entries = WebArchive(spark, folder).index().collect()
    assert len({entry.bundle for entry in entries}) > 2
    assert max(entry.frame for entry in entries) > 1
    for bundle_path in (folder / "bundles").iterdir():
        data = bundle_path.read_bytes()
        reader = SeekableReader(io.BytesIO(data), len(data))
        frames = [reader.read_frame(frame_index) for frame_index in range(len(reader))]
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        assert decompressed == b"".join(frames)
        for entry in (entry for entry in entries if entry.bundle == bundle_path.name):
            record = frames[entry.frame][entry.offset :][: entry.length]
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            assert f"WARC-Record-ID: <{entry.record_id}>\r\n".encode() in record
            assert b"WARC-Date: 2026-01-02T03:04:05Z\r\n" in record


def test_archive_ignores_failed_task_output_and_rejects_overwrite(spark, tmp_path):
    archive = WebArchive(spark, tmp_path)
    pages_df = create_local_table(spark, PLAIN_PAGES[:3], PAGES_SCHEMA)
    archive.write(pages_df)
    (tmp_path / "bundles" / "unfinished.warc.zst").write_bytes(
        b"made-up remains of a task"
    )
    assert archive.read().count() == 3
    with pytest.raises(AnalysisException, match="already exists"):
        archive.write(pages_df)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive = WebArchive(spark, tmp_path)
    archive.write(create_local_table(spark, [], PAGES_SCHEMA))
    assert archive.read().collect() == []


def test_corruption_is_detected_and_isolated_to_its_frame():
    stream = io.BytesIO()
    writer = SeekableWriter(stream)
    for content in (b"first frame", b"second frame"):
        writer.write_frame(content)
    writer.finish()
    data = stream.getvalue().replace(b"first", b"wrong")
    reader = SeekableReader(io.BytesIO(data), len(data))
    assert reader.read_frame(1) == b"second frame"
    with pytest.raises(CorruptArchiveError, match="checksum"):
        reader.read_frame(0)
    for size in (3, len(data) - 1):
        with pytest.raises(CorruptArchiveError, match="seek table"):
            SeekableReader(io.BytesIO(data[:size]), size)

    page = dict.fromkeys(["page_id", "url", "refers_to_record"]) | {
        "record_id": "urn:x"
    }
    record = encode_record(page | {"payload": b"right"}, "2026-01-01T00:00:00Z")
    with pytest.raises(CorruptArchiveError, match="digest"):
        list(decode_records(record.replace(b"right", b"wrong")))


def test_query_returns_payload_size_and_digest_for_every_page(spark, medium_dir):
    pages = pq.read_table(f"{medium_dir}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], len(page["html"].encode()), sha1(page["html"]))
        for page in pages
    ]
    records_df = archived_pages(spark, medium_dir)
    assert_rows(
        records_df.select("page_id", "payload_bytes", "payload_digest"), expected
    )
