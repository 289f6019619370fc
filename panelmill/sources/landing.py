"""Read feeds from folders of CSV files with headers; file and record order resolve duplicates.

Spark's CSV reader applies one column order to all files in a scan, cannot distinguish ``MEASURE``
from its label ``Measure``, and reads each multiline file in a single task. Instead, tasks split
files into record-aligned chunks, which are parsed like responses, each using its file's header.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelmill.feeds import FeedCatalog
from panelmill.functions.columns import any_of
from panelmill.functions.csv_text import split_records
from panelmill.paths import Location, SharedPath
from panelmill.schema import RECORD_FIELDS, MissingColumnError
from panelmill.sources import csv_blocks
from panelmill.sources.responses import check_headers, read_fields
from panelmill.workspace import create_local_table, materialize, get_shuffle_partitions

BLOCK_BYTES = 128 << 20

_RECORD_SCHEMA = """
    seq decimal(29, 0), feed_idx bigint, ref_area string, measure string, time_period string,
    obs_value string
"""

_FILE_SEQ_STRIDE = 2**60
# A chunk has fewer records than bytes, so position + record_no never reaches the next chunk.
_SEQ_EXPR = f"CAST(file_no * {_FILE_SEQ_STRIDE}BD + position + record_no AS DECIMAL(29, 0)) AS seq"


def read_landed_feeds(
    spark: SparkSession,
    folders: Mapping[int, Location],
    feeds: FeedCatalog,
    multiline: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read the records in each feed's folder, with ``seq`` ordered by file name, then record.

    All fields are read as strings, and only empty fields are null. Column order may differ between
    files. Files are read in blocks of ``block_bytes``, except gzip, bzip2 and Zstandard files,
    which are not splittable.

    Args:
        folders: The folder for each ``feed_idx``. A feed without a folder has no records.
        multiline: Whether quoted fields may contain line breaks. If false, multi-block files skip
            the extra pass that detects which blocks start inside a quoted field.

    Raises:
        MissingColumnError: If any file's header is missing a column that its feed requires.
    """
    landed_feeds = feeds.where(lambda spec: spec.feed_idx in folders)
    if not landed_feeds:
        return create_local_table(spark, [], _RECORD_SCHEMA)
    paths = {
        spec.feed_idx: SharedPath(spark, folders[spec.feed_idx])
        for spec in landed_feeds
    }
    files = materialize(_list_files(spark, paths, landed_feeds))
    _validate_files(files)
    blocks = _split_into_blocks(files, block_bytes)
    n_tasks = max(blocks.where("NOT is_last").count(), get_shuffle_partitions(spark))
    if multiline:
        blocks = materialize(_with_quote_states(blocks.repartition(n_tasks)))
    else:
        blocks = blocks.withColumn("in_quotes", F.lit(False))

    def read_chunks(file: BinaryIO, block: dict) -> Iterator[dict]:
        raw_chunks = csv_blocks.read_records(
            file, block["start"], block["end"], block["in_quotes"]
        )
        for position, chunk in raw_chunks:
            # Prepend a newline so the first record's text is not mistaken for a byte order mark.
            yield {"position": position, "body": "\n" + chunk.decode(errors="replace")}

    chunks = _read_files(
        blocks.repartition(n_tasks), read_chunks, "position bigint, body string"
    )
    exploded = F.posexplode(split_records(F.col("body"))).alias("record_no", "record")
    lines = chunks.select("feed_idx", "file_no", "position", "positions", exploded)
    return read_fields(lines).selectExpr(_SEQ_EXPR, "feed_idx", *RECORD_FIELDS)


def _list_files(
    spark: SparkSession, paths: Mapping[int, SharedPath], feeds: FeedCatalog
) -> DataFrame:
    """List each non-empty file with its feed, its number within the feed and header metadata."""

    def read_header(file: BinaryIO, _: dict) -> list[dict]:
        header, end = csv_blocks.read_header(file)
        return (
            [{"body": header.decode(errors="replace"), "header_end": end}]
            if header
            else []
        )

    globs = sorted({path.literal_glob for path in paths.values()})
    files = spark.read.load(globs, "binaryFile", recursiveFileLookup=True).select(
        "path", "length"
    )
    headers = _read_files(
        files, read_header, "body string, header_end bigint"
    ).withColumns(
        {"status": F.lit(200), "folder": F.regexp_replace("path", "/[^/]*$", "")}
    )
    lookup = feeds.lookup(
        spark, "folder string", lambda spec: (paths[spec.feed_idx].qualified,)
    )
    checked = check_headers(headers.join(F.broadcast(lookup), "folder", "left"), feeds)
    file_no = (
        F.row_number()
        .over(Window.partitionBy("feed_idx").orderBy("path"))
        .alias("file_no")
    )
    return checked.select(
        "feed_idx", "path", file_no, "length", "header_end", "positions", "missing"
    )


def _validate_files(files: DataFrame) -> None:
    invalid = (
        files.where("missing IS NULL OR size(missing) > 0").orderBy("path").first()
    )
    if invalid and invalid.missing:
        raise MissingColumnError(
            f"Missing from the header of {invalid.path}: {', '.join(invalid.missing)}"
        )
    if invalid:
        raise ValueError(
            f"{invalid.path} does not lie directly in the folder of a feed"
        )


def _split_into_blocks(files: DataFrame, block_bytes: int) -> DataFrame:
    """Split the data after each file's header into byte ranges from ``start`` to ``end``."""
    is_compressed = any_of(
        map(F.col("path").endswith, csv_blocks.COMPRESSED_EXTENSIONS)
    )
    step = F.when(is_compressed, _FILE_SEQ_STRIDE).otherwise(block_bytes)
    starts = F.sequence(
        "header_end", F.greatest("header_end", F.col("length") - 1), step
    )
    end = F.col("start") + step
    return files.withColumn("start", F.explode(starts)).withColumns(
        {"end": end, "is_last": end >= F.col("length")}
    )


def _with_quote_states(blocks: DataFrame) -> DataFrame:
    """Add ``in_quotes``: whether a block's first line continues a quoted field."""

    def read_end_states(file: BinaryIO, block: dict) -> list[dict]:
        if block["is_last"]:
            return [{}]
        return [
            {
                "endings": csv_blocks.scan_end_quote_states(
                    file, block["start"], block["end"]
                )
            }
        ]

    window = Window.partitionBy("feed_idx", "path").orderBy("start")
    preceding = F.collect_list("endings").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    in_quotes = F.aggregate(
        preceding, F.lit(False), lambda state, end_states: end_states[state.cast("int")]
    )
    scanned_blocks = _read_files(blocks, read_end_states, "endings array<boolean>")
    return scanned_blocks.withColumn("in_quotes", in_quotes)


def _read_files(
    df: DataFrame, read_fn: Callable[[BinaryIO, dict], Iterable[dict]], result_ddl: str
) -> DataFrame:
    """Apply ``read_fn`` to the file at each row's ``path`` and emit one row per result.

    Output rows contain the input columns plus those declared in ``result_ddl``.
    """
    schema = StructType([*df.schema.toNullable(), *StructType.fromDDL(result_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with csv_blocks.open_file(row["path"]) as file:
                    for result in read_fn(file, row):
                        yield pa.RecordBatch.from_pylist([row | result], arrow_schema)

    return df.mapInArrow(read_partition, schema)
