import csv
import gzip
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelmill import MissingColumnError
from panelmill.sources import csv_blocks
from panelmill.sources.landing import read_landed_feeds
from tests.samples import catalog, make_feed_spec

FEEDS = catalog(
    make_feed_spec(0, "X"), make_feed_spec(1, "Y", indicator_col="TRANSACTION")
)
HEADER = "REF_AREA,MEASURE,TIME_PERIOD,OBS_VALUE\n"


def write_landing_files(folder, files):
    folder.mkdir(parents=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_reads_mixed_layouts_in_filename_and_record_order(spark, tmp_path):
    other_header = "\ufeffOBS_VALUE,Measure,MEASURE,REF_AREA,TIME_PERIOD\r\n"
    first_feed = {
        "b [2].csv": other_header + '3,"x,\r\n""y""",M,NA,\r\n',
        "a%20.csv": HEADER + ' a ,"M,N",2020,1\n\n"",M,2021,2',
        "c.csv": "",
        "_SUCCESS": "not a feed file",
    }
    second_feed = {"a.csv": HEADER.replace("MEASURE", "TRANSACTION") + "B,T,1,4"}
    folders = {
        0: write_landing_files(tmp_path / "first feed", first_feed),
        1: write_landing_files(tmp_path / "second", second_feed),
    }
    df = read_landed_feeds(spark, folders, FEEDS).orderBy("feed_idx", "seq").drop("seq")
    assert df.collect() == [
        (0, " a ", "M,N", "2020", "1"),
        (0, None, "M", "2021", "2"),
        (0, "NA", "M", None, "3"),
        (1, "B", "T", "1", "4"),
    ]


@pytest.mark.parametrize("multiline", [True, False])
def test_preserves_order_when_files_are_split_and_bin_packed(
    scattered, tmp_path, multiline
):
    ranges = {"1.csv": range(5), "2.csv": range(5, 900), "3.csv": range(900, 1000)}
    files = {
        name: HEADER + "".join(f"A,M,2020,{n}\n" for n in ranges[name])
        for name in ranges
    }
    folders = {0: write_landing_files(tmp_path / "feed", files)}
    df = read_landed_feeds(scattered, folders, FEEDS, multiline, block_bytes=2000)
    assert [int(row.obs_value) for row in df.orderBy("seq").collect()] == list(
        range(1000)
    )


def test_multiline_file_parses_identically_when_split_across_tasks(scattered, tmp_path):
    # The synthetic notes look like records, and some are longer than a block.
    notes = [
        "plain",
        '5" pipe',
        '"x\nB,M,1,0,""y""\n"',
        '"' + "C,M,2,0,z\r\n" * 30 + '"',
    ]
    text = HEADER[:-1] + ',"A note,\non two lines"\n'
    text += "".join(f"A,M,2020,{n},{notes[n % 4]}\n" for n in range(200))
    folders = {0: write_landing_files(tmp_path / "feed", {"a.csv": text})}
    for block_bytes, min_tasks in [(10**6, 1), (291, 8)]:
        df = read_landed_feeds(scattered, folders, FEEDS, block_bytes=block_bytes)
        rows = sorted(df.select("seq", "obs_value", F.spark_partition_id()).collect())
        assert [value for _, value, _ in rows] == [str(n) for n in range(200)]
        assert len({partition_id for *_, partition_id in rows}) >= min_tasks


@given(st.text('a,"\n', max_size=40), st.integers(1, 9))
def test_blocks_align_with_csv_module_record_boundaries(body, block_bytes):
    data, chunks, in_quotes = f"header\n{body}".encode(), [], False
    for start in range(len("header\n"), len(data), block_bytes):
        records = csv_blocks.read_records(
            io.BytesIO(data), start, start + block_bytes, in_quotes
        )
        chunks += [chunk.decode() for _, chunk in records]
        in_quotes = csv_blocks.scan_end_quote_states(
            io.BytesIO(data), start, start + block_bytes
        )[in_quotes]
    chunked_rows = [row for chunk in chunks for row in csv.reader(io.StringIO(chunk))]
    assert chunked_rows == list(csv.reader(io.StringIO(body)))


def test_read_header_stops_at_end_of_header():
    file = io.BytesIO(b'\xef\xbb\xbf\r\n"a\nb",c\n' + b"1,2\n" * 1000)
    assert csv_blocks.read_header(file) == (b'"a\nb",c\n', 13)
    assert file.tell() == 13


def test_missing_required_column_raises(spark, tmp_path):
    files = {"a.csv": HEADER, "b.csv": HEADER.replace("MEASURE", "Measure")}
    with pytest.raises(MissingColumnError, match=r"b\.csv: MEASURE"):
        read_landed_feeds(
            spark, {0: write_landing_files(tmp_path / "feed", files)}, FEEDS
        )


def test_header_must_be_on_first_line(spark, tmp_path):
    with pytest.raises(MissingColumnError, match="REF_AREA, MEASURE"):
        read_landed_feeds(
            spark,
            {0: write_landing_files(tmp_path / "feed", {"a": "A,M,1,2\n" + HEADER})},
            FEEDS,
        )


def test_files_in_subfolders_raise(spark, tmp_path):
    write_landing_files(tmp_path / "older", {"a.csv": HEADER})
    with pytest.raises(ValueError, match="directly in the folder"):
        read_landed_feeds(spark, {0: tmp_path}, FEEDS)


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(f"{HEADER[:-1]},NOTE\nA,M,1,2,x\n".encode())
    )
    df = read_landed_feeds(spark, {0: tmp_path}, FEEDS).drop("seq")
    assert df.collect() == [(0, "A", "M", "1", "2")]


def test_returns_no_records_without_input_files(spark, tmp_path):
    assert read_landed_feeds(spark, {}, FEEDS).collect() == []
    assert read_landed_feeds(spark, {0: tmp_path}, FEEDS).collect() == []
