"""Web archives stored as seekable Zstandard bundles, with an index from record id to location.

An archive is a directory. ``bundles/`` holds ``.warc.zst`` files made of independent frames, each
containing only complete records. ``index/`` is a Parquet table with each record's bundle, frame,
and offset within the frame. Tasks write bundles under unique names and Spark commits the index, so
orphaned files from a lost executor are never indexed or read.

Executors open bundles through PyArrow, on a shared mount, HDFS or an object store.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelmill.llm.batches import iter_slices, sanitize_text
from panelmill.llm.seekable import SeekableReader, SeekableWriter
from panelmill.llm.tables import join_groups, nulls_last_key, checkpoint_table
from panelmill.llm.warc_records import RECORD_SCHEMA, decode_records, encode_record
from panelmill.paths import Location, SharedPath, resolve_arrow_path
from panelmill.workspace import get_shuffle_partitions

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)

_Frame = tuple[bytes, list[dict]]


class WebArchive:
    """Reads and writes an indexed WARC archive in ``folder``."""

    def __init__(self, spark: SparkSession, folder: Location):
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        self._bundles = (self.folder / "bundles").qualified

    def write(
        self,
        pages: DataFrame,
        date: datetime | None = None,
        frame_bytes: int = 256 << 10,
        bundle_bytes: int = 256 << 20,
    ) -> None:
        """Write the archive, with one record per row of ``page_id``, ``url`` and ``html``.

        Payloads are deduplicated: the page with the smallest id becomes the response record and the
        rest become revisit records. Null ids sort last, and ties are broken by record id. Null html
        is written as an empty payload. A null or empty URL is read back as null; spaces and control
        characters in URLs are percent-encoded. Duplicate rows produce duplicate records with the
        same record id. Other columns are ignored, and empty input produces an empty archive. Fails
        if the archive already exists.

        Args:
            date: Capture time. Defaults to now.
            frame_bytes: Target uncompressed frame size, checked after each record. Smaller frames
                make single records cheaper to fetch but compress less well.
            bundle_bytes: Target bundle size, checked after each frame.
        """
        timestamp = (
            (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        folder = self._bundles
        schema = _arrow_schema(INDEX_SCHEMA)

        def write_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            frames = _build_frames(batches, timestamp, frame_bytes)
            for first_frame in frames:
                for entries in _write_bundle(
                    folder, chain([first_frame], frames), bundle_bytes
                ):
                    yield pa.RecordBatch.from_pylist(entries, schema)

        index = _mark_revisits(pages).mapInArrow(write_bundles, INDEX_SCHEMA)
        index.write.parquet(str(self.folder / "index"))

    def index(self) -> DataFrame:
        return self.spark.read.schema(INDEX_SCHEMA).parquet(
            (self.folder / "index").literal_glob
        )

    def read(self) -> DataFrame:
        """Read all records as ``RECORD_SCHEMA``. Revisits have a size and digest but no payload."""
        folder = self._bundles
        schema = _arrow_schema(RECORD_SCHEMA)

        def read_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for name in chain.from_iterable(
                batch["bundle"].to_pylist() for batch in batches
            ):
                with _open_bundle(folder, name) as bundle:
                    for frame in range(len(bundle)):
                        records = list(decode_records(bundle.read_frame(frame)))
                        yield pa.RecordBatch.from_pylist(records, schema)

        bundle_names = (
            self.index()
            .select("bundle")
            .distinct()
            .repartition(get_shuffle_partitions(self.spark))
        )
        return bundle_names.mapInArrow(read_bundles, RECORD_SCHEMA)

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Look up records by ``record_id``, reading only the frames that contain them, once each."""
        folder = self._bundles
        schema = _arrow_schema(RECORD_SCHEMA)

        def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entries = chain.from_iterable(batch.to_pylist() for batch in batches)
            for name, bundle_entries in groupby(entries, itemgetter("bundle")):
                with _open_bundle(folder, name) as bundle:
                    for frame, frame_entries in groupby(
                        bundle_entries, itemgetter("frame")
                    ):
                        content = memoryview(bundle.read_frame(frame))
                        data = b"".join(
                            content[entry["offset"] :][: entry["length"]]
                            for entry in frame_entries
                        )
                        yield pa.RecordBatch.from_pylist(
                            list(decode_records(data)), schema
                        )

        return (
            self.index()
            .join(record_ids.select("record_id").distinct(), "record_id", "left_semi")
            .repartition(get_shuffle_partitions(self.spark), "bundle", "frame")
            .sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(read_records, RECORD_SCHEMA)
        )


def _mark_revisits(pages: DataFrame) -> DataFrame:
    """Assign record ids and link pages with duplicate payloads to their canonical response record."""
    records = pages.select(
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("content", F.sha2("payload", 256))
    records = records.withColumn("record_id", _record_id("page_id", "url", "content"))
    canonical = F.min(
        F.struct(nulls_last_key("page_id").alias("order"), "record_id", "page_id")
    )
    duplicate_groups = checkpoint_table(
        records.groupBy("content")
        .agg(canonical.alias("response"), F.count("*").alias("n_records"))
        .where("n_records > 1")
    )
    joined = join_groups(
        records, duplicate_groups, ["content"], spread_by="record_id", how="left"
    )
    response = F.when(
        F.col("response.record_id") != F.col("record_id"), F.col("response")
    )
    return joined.select(
        "record_id",
        "page_id",
        "url",
        "payload",
        response["record_id"].alias("refers_to_record"),
        response["page_id"].alias("refers_to"),
    )


def _record_id(*columns: str) -> Column:
    """Derive a deterministic UUIDv8 from ``columns``, so ids are stable across reruns."""
    digest = F.sha2(F.to_json(F.struct(*columns)), 256)
    pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(digest, pattern, "urn:uuid:$1-$2-8$3-8$4-$5")


def _build_frames(
    batches: Iterable[pa.RecordBatch], date: str, frame_bytes: int
) -> Iterator[_Frame]:
    """Pack complete records into frames and yield each frame with its index entries."""
    content, entries = bytearray(), []
    for batch in batches:
        for row_slice in iter_slices(batch["payload"]):
            for page in batch[row_slice].to_pylist():
                record = encode_record(page, date)
                location = {"offset": len(content), "length": len(record)}
                entries.append(
                    {"record_id": page["record_id"], "page_id": page["page_id"]}
                    | location
                )
                content += record
                if len(content) >= frame_bytes:
                    yield bytes(content), entries
                    content, entries = bytearray(), []
    if entries:
        yield bytes(content), entries


def _write_bundle(
    folder: str, frames: Iterator[_Frame], bundle_bytes: int
) -> Iterator[list[dict]]:
    """Write frames to a new bundle until it is full, yielding each frame's complete index entries."""
    file_system, path = resolve_arrow_path(folder)
    file_system.create_dir(path)
    name = f"{uuid.uuid4().hex}.warc.zst"
    with file_system.open_output_stream(f"{path}/{name}", compression=None) as stream:
        writer = SeekableWriter(stream)
        for content, entries in frames:
            location = {"bundle": name, "frame": writer.write_frame(content)}
            yield [entry | location for entry in entries]
            if writer.size >= bundle_bytes:
                break
        writer.finish()


@contextmanager
def _open_bundle(folder: str, name: str) -> Iterator[SeekableReader]:
    file_system, path = resolve_arrow_path(folder)
    with file_system.open_input_file(f"{path}/{name}") as stream:
        yield SeekableReader(stream, stream.size())


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
