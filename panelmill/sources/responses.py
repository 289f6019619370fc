"""Read a log of downloaded CSV responses, each with its own column layout.

Each response is parsed against its own header in the task that reads it, so layouts can vary and
a malformed body does not affect other responses.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.feeds import FeedCatalog
from panelmill.functions import csv_text
from panelmill.functions.columns import evaluate_once
from panelmill.operators.bitmap import mark_candidate_rows
from panelmill.schema import RECORD_FIELDS
from panelmill.workspace import materialize

# A Spark string is under 2^31 bytes, and each record takes at least two bytes.
MAX_RECORDS_PER_RESPONSE = 2**30

_SEQ_EXPR = (
    f"CAST(response_id * {MAX_RECORDS_PER_RESPONSE}BD + record_no AS DECIMAL(29, 0))"
)


def is_success(status: Column) -> Column:
    """Check whether the HTTP status is below 400. A null status indicates a timeout."""
    return status.isNotNull() & (status < 400)


def filter_successful_responses(log: DataFrame, feeds: FeedCatalog) -> DataFrame:
    """Return the successful responses for ``feeds``, using filters that Spark can push down."""
    return log.where(is_success(F.col("status")) & feeds.owns_row())


def deduplicate_responses(log: DataFrame) -> DataFrame:
    """Deduplicate a materialized log. Rows with the same ``response_id`` are exact duplicates.

    Duplicates are detected from the IDs alone and marked in a bounded-size bitmap, so only marked
    rows are shuffled. Bitmap collisions add a little cost but do not affect the result.
    """
    duplicate_ids = log.groupBy("response_id").count().where("count > 1")
    marked = mark_candidate_rows(log, duplicate_ids, "response_id")
    deduplicated = marked.where("_marked").dropDuplicates(["response_id"])
    return marked.where("NOT _marked").unionByName(deduplicated).drop("_marked")


def check_headers(
    responses: DataFrame, feeds: FeedCatalog, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Validate each response's status and header against its feed's spec.

    Adds ``problem`` (null for a usable response), ``header``, ``missing`` (required columns absent
    from the header) and ``positions`` (the header index of each of ``fields``).
    """
    with_specs = feeds.attach(
        responses,
        "needed array<string>, wanted array<string>",
        lambda spec: (
            spec.needed_columns,
            [spec.csv_column(field) for field in fields],
        ),
        "left",
    )
    return _with_header(with_specs).withColumns(_header_check_columns())


def _with_header(responses: DataFrame) -> DataFrame:
    header = evaluate_once(header=csv_text.column_names(F.col("_first")))
    first_record = csv_text.first_record(F.col("body"))
    return (
        responses.withColumn("_first", first_record).select("*", header).drop("_first")
    )


@cache
def _header_check_columns() -> dict[str, Column]:
    required = F.col("needed")
    header = F.col("header")
    status = F.col("status")
    missing = F.filter(required, lambda name: ~F.array_contains(header, name))
    problem = (
        F.when(required.isNull(), "no_spec")
        .when(status.isNull(), "timeout")
        .when(~is_success(status), "http_error")
        .when(header.isNull(), "empty")
        .when(F.size(missing) > 0, "missing_column")
    )
    positions = F.expr(
        "transform(wanted, name -> int(array_position(header, name) - 1))"
    )
    return {"problem": problem, "missing": missing, "positions": positions}


def read_fields(lines: DataFrame, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Add ``fields`` parsed from the CSV text in ``record``, using the indices in ``positions``."""
    tokenized = lines.withColumn("_fields", csv_text.split_fields(F.col("record")))
    return tokenized.select("*", _extract_fields(tuple(fields))).drop("_fields")


@cache
def _extract_fields(names: tuple[str, ...]) -> Column:
    fields = F.col("_fields")
    positions = F.col("positions")
    columns = {
        name: csv_text.field_at(fields, positions[i]) for i, name in enumerate(names)
    }
    return evaluate_once(**columns)


def scan_responses(
    responses: DataFrame,
    feeds: FeedCatalog,
    fields: Sequence[str] = RECORD_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per data record in the usable responses, with a 1-based ``record_no``.

    Args:
        fields: The fields to read, named as in the raw observations. Values are unquoted but not
            trimmed. Only empty or missing values are null; ``NA`` is a valid code.
        keep: Additional response columns to pass through to each record.
    """
    checked = check_headers(
        filter_successful_responses(responses, feeds), feeds, fields
    )
    usable = checked.where(F.col("problem").isNull())
    exploded = F.posexplode(csv_text.split_records(F.col("body"))).alias(
        "record_no", "record"
    )
    lines = usable.select("response_id", "feed_idx", *keep, "positions", exploded)
    return read_fields(lines.where(F.col("record_no") > 0), fields).select(
        "response_id", F.col("record_no").cast("bigint"), "feed_idx", *keep, *fields
    )


def get_unusable_responses(log: DataFrame, feeds: FeedCatalog) -> DataFrame:
    """Return the distinct responses that :func:`scan_responses` skips, with their ``problem``."""
    unusable = check_headers(log, feeds).where(F.col("problem").isNotNull())
    return unusable.select(
        "response_id", "feed_idx", "status", "problem", _missing_columns()
    ).distinct()


def extract_response_records(responses: DataFrame, feeds: FeedCatalog) -> DataFrame:
    """Extract records for cleaning, with ``seq`` ordered by ``response_id``, then ``record_no``.

    A duplicate response repeats its records with the same ``seq`` and cannot change which record
    is selected, so only jobs that count records need :func:`deduplicate_responses`.
    """
    return scan_responses(responses, feeds).withColumn("seq", F.expr(_SEQ_EXPR))


def parse_responses(
    responses: DataFrame, feeds: FeedCatalog, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute each response's ``verdict`` and parsed ``records`` in a single pass over its body.

    ``body`` is retained only if the verdict is not ``ok``. ``keep`` lists pass-through columns.
    """
    problem, body = F.col("problem"), F.col("body")
    tokenized = F.transform(csv_text.split_records(body), csv_text.split_fields)
    checked = check_headers(responses, feeds)
    parsed = checked.select(
        "*", evaluate_once(lines=F.when(problem.isNull(), tokenized))
    )
    n_records = F.array_size("lines") - 1
    n_ragged = F.array_size(
        F.filter("lines", lambda fields: F.size(fields) != F.size("header"))
    )
    verdict = F.coalesce(
        problem,
        F.when(n_records == 0, "no_records")
        .when(n_ragged > 0, "ragged")
        .otherwise("ok"),
    )

    def select_fields(fields: Column) -> Column:
        return F.transform(
            "positions", lambda position: csv_text.field_at(fields, position)
        )

    return parsed.select(
        "response_id",
        "feed_idx",
        *keep,
        verdict.alias("verdict"),
        _missing_columns(),
        n_records.cast("bigint").alias("n_records"),
        n_ragged.cast("bigint").alias("n_ragged"),
        F.when(verdict != "ok", body).alias("body"),
        F.transform(F.slice("lines", 2, n_records), select_fields).alias("records"),
    )


def explode_parsed_records(parsed: DataFrame) -> DataFrame:
    """Explode :func:`parse_responses` output to match :func:`extract_response_records`."""
    lines = parsed.select("response_id", "feed_idx", F.posexplode("records"))
    fields = [f"col[{i}] AS {name}" for i, name in enumerate(RECORD_FIELDS)]
    records = lines.selectExpr(
        "response_id", "bigint(pos + 1) AS record_no", "feed_idx", *fields
    )
    return records.withColumn("seq", F.expr(_SEQ_EXPR))


def _missing_columns() -> Column:
    missing = F.when(F.col("problem") == "missing_column", F.col("missing"))
    return missing.otherwise(F.array()).alias("missing_columns")


def summarize_header_layouts(log: DataFrame) -> DataFrame:
    """Summarize each feed's distinct headers and how they differ from its most common header."""
    successful = log.where(is_success(F.col("status")))
    with_headers = _with_header(successful).withColumnRenamed("header", "names")
    layouts = materialize(
        with_headers.where(F.array_contains("names", "TIME_PERIOD"))
        .dropDuplicates(["response_id"])
        .groupBy("feed_idx", F.array_join("names", "|").alias("header"))
        .agg(
            F.count("*").alias("n_responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.min("names").alias("names"),
        )
    )
    most_common = F.min(F.struct(-F.col("n_responses"), "header", "names")).alias(
        "usual"
    )
    return layouts.join(
        layouts.groupBy("feed_idx").agg(most_common), "feed_idx"
    ).select(
        "feed_idx",
        "header",
        "n_responses",
        "first_seen",
        "last_seen",
        (F.col("header") == F.col("usual.header")).alias("is_usual"),
        F.sort_array(F.array_except("names", "usual.names")).alias("added"),
        F.sort_array(F.array_except("usual.names", "names")).alias("lost"),
    )
