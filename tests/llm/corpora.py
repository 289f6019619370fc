"""Synthetic test corpora, with many rows that deliberately cover edge cases."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.workspace import create_local_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """row result order digest node group name rank label payload spans cut guess component
    place weight draw term hash turn a.`b""".split()


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 50_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def replaced(rng: random.Random, words: Sequence[str], n_changes: int) -> list[str]:
    """Return a copy of ``words`` with new words at ``n_changes`` random positions."""
    positions = set(rng.sample(range(len(words)), n_changes))
    return [
        f"x{rng.random()}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


LONG_TEXT = " ".join(generate_words(random.Random(1), 120_000))
_PASSAGE = " ".join(generate_words(random.Random(2), 30))

# (doc_id, text) pairs: nulls, blanks, duplicate rows and IDs, and a text spanning many slices.
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "?! 42"),
    (5, _PASSAGE),
    (5, _PASSAGE),
    (5, "another text with the same id"),
    (None, f"before {_PASSAGE}"),
    (None, None),
    (-(2**63), "Ünïcödé 😀 İı\x00 non\xa0breaking 中文"),
    (2**63 - 2, "x" * 5000),
    (6, LONG_TEXT),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame, padding each row's missing trailing columns with nulls."""
    return create_local_table(
        spark, [(*row, None, None, None)[:5] for row in rows], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))


def assert_conflicting_columns_preserved(rows: Iterable) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the documents in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir, "documents.parquet"))).create_view(
            "documents"
        )
        return pa.table(connection.sql(sql))
