"""Write CSV files with headers and read them back losslessly.

An output is a folder of part files numbered in row order. Nulls are written as empty fields, and
doubles are written with enough precision to round-trip exactly.
"""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

# Multiline CSV is not splittable, so one task reads each file. This limit keeps those tasks short.
MAX_ROWS_PER_FILE = 4_000_000

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that preserves row order and leading and trailing whitespace."""
    return df.write.format("csv").options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
    )


def scan_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType | str
) -> DataFrame:
    """Scan CSV output, failing on a malformed number or a header that does not match ``schema``."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema).csv(paths)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a panel from CSV. String columns are keys, so their nulls become empty strings."""
    return scan_csv(spark, path, schema).fillna("")


def read_csv_in_order(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a panel like :func:`read_csv`, adding ``row_no``, a 1-based row number across all files.

    One task reads each file sequentially, so row numbers are offset by the row count of preceding
    files. This needs no shuffle or copy and does not depend on how files are assigned to tasks.
    """
    df = scan_csv(spark, path, schema)
    with_file_df = df.selectExpr("*", "_metadata.file_name AS _file")
    row_counts = dict(with_file_df.groupBy("_file").count().collect())
    file_names = sorted(row_counts, key=_parse_part_number)
    first_row_numbers = dict(
        zip(
            file_names,
            accumulate(map(row_counts.get, file_names), initial=1),
            strict=False,
        )
    )

    def add_row_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_read = Counter()
        for batch in batches:
            file_runs = pc.run_end_encode(batch["_file"])
            row_ranges = pairwise([0, *file_runs.run_ends.to_pylist()])
            for file_name, (start, end) in zip(
                file_runs.values.to_pylist(), row_ranges, strict=True
            ):
                row_no = pa.array(
                    first_row_numbers[file_name]
                    + rows_read[file_name]
                    + np.arange(end - start)
                )
                rows_read[file_name] += end - start
                yield batch[start:end].drop_columns("_file").append_column(
                    "row_no", row_no
                )

    output_schema = StructType([*df.schema, StructField("row_no", LongType())])
    return with_file_df.mapInArrow(add_row_numbers, output_schema).fillna("")


def _parse_part_number(file_name: str) -> tuple[int, int]:
    """Parse the partition ID and file counter as integers, as they can outgrow their zero padding."""
    partition_id, file_counter = re.fullmatch(
        r"part-(\d+)-.*c(\d+)\.csv", file_name
    ).groups()
    return int(partition_id), int(file_counter)
