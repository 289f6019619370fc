"""Predefined corpus jobs, each applying one operator with standard settings to a whole table.

The data directory holds the Parquet tables ``documents``, ``pages``, ``labels`` and ``benchmark``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.llm.batches import sanitize_text
from panelmill.llm.decontamination import find_contamination
from panelmill.llm.language_id import identify_language, train_language_model
from panelmill.llm.license_texts import PHRASE
from panelmill.llm.licenses import scan_licenses
from panelmill.llm.mixing import plan_mix
from panelmill.llm.near_duplicates import classify_duplicates
from panelmill.llm.repeats import remove_repeats
from panelmill.llm.token_counts import count_tokens
from panelmill.llm.toxicity import score_toxicity, train_toxicity_model
from panelmill.llm.warc import WebArchive
from panelmill.llm.words import WORD_PATTERN
from panelmill.sources.warehouse import Warehouse
from panelmill.workspace import allocate_scratch_folder

VOCABULARY_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.7


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with payload deduplication, then read back the record metadata."""
    archive = WebArchive(spark, allocate_scratch_folder(spark, "archive"))
    archive.write(Warehouse(spark, data_dir).table("pages"))
    return archive.read().select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class, identified by its smallest ``doc_id``."""
    return classify_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", "class_id"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those too long for one training sequence.

    The vocabulary is read from ``tokenizer_dir``, by default the local path ``$TOKENIZER_DIR``.
    """
    vocab_dir = (
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    counts = count_tokens(
        _read_documents(spark, data_dir), f"{vocab_dir}/{VOCABULARY_FILE}"
    )
    over_limit = F.col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document in a corpus-sized mix weighted by ``SOURCE_WEIGHTS``."""
    plan = plan_mix(_read_documents(spark, data_dir), SOURCE_WEIGHTS)
    n_sampled_words = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "source",
        "copies",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter from training to measure accuracy."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_in_fold(2, n_folds=4)
    model = train_language_model(docs.where(F.col("doc_id").isNotNull() & ~held_out))
    return identify_language(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity score and class, holding out a third of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_in_fold(1, n_folds=3)
    model = train_toxicity_model(
        docs, Warehouse(spark, data_dir).table("labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and list each match's benchmark item, span and edit distance."""
    benchmark = Warehouse(spark, data_dir).table("benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.to_json("matches").alias("matches"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as repeats, and hash the remaining words."""
    remaining_text = F.array_join(
        F.regexp_extract_all(sanitize_text("text"), F.lit(WORD_PATTERN), 0), " "
    )
    return remove_repeats(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels. The ``base`` columns cover only the fixed phrases."""
    phrases = F.filter("licenses", lambda finding: finding["kind"] == PHRASE)
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"),
        F.array_max(phrases["start"]).alias("last_word"),
        _format_labels(phrases).alias("base_labels"),
        _format_labels(F.col("licenses")).alias("labels"),
        F.col("license_share").alias("score"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).table("documents")


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by a deterministic hash of ``doc_id``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _format_labels(licenses: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(licenses["label"])), ",")


# DuckDB reference query for repeated_passages; compares every window by brute force.
REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS wording
    FROM words
), judged AS (
    SELECT doc_id, place, word, place + 20 <= n_words
           AND row_number() OVER (PARTITION BY wording ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
), marked AS (
    SELECT doc_id, place, word, bool_or(is_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS is_removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

# DuckDB reference query for the license_findings columns that depend only on the fixed phrases.
LICENSE_PHRASES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), ahead AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS wording
    FROM words
), found AS (
    SELECT doc_id, place, CASE
        WHEN wording = 'under the mit license ' THEN 'mit'
        WHEN wording = 'apache license version 2 ' THEN 'apache-2'
        WHEN starts_with(wording, 'cc by nc ') THEN 'cc-by-nc' END AS label
    FROM ahead WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
GROUP BY doc_id
"""
