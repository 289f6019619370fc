"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
``sf_dir`` directory contains the Parquet tables ``documents``, ``labels`` and ``benchmark``.

Every stage handles nulls in any column, empty and very long texts, duplicate rows and empty tables
as documented by its operator, and passes unknown columns through unchanged.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.llm.decontamination import drop_contaminated
from panelmill.llm.mixing import mix
from panelmill.llm.near_duplicates import drop_near_duplicates
from panelmill.llm.queries import SOURCE_WEIGHTS, TOXICITY_THRESHOLD
from panelmill.llm.repeats import remove_repeats
from panelmill.llm.tables import pack_rows, checkpoint_table, unpack_rows
from panelmill.llm.toxicity import score_toxicity, train_toxicity_model
from panelmill.session import start_session
from panelmill.sources.warehouse import Warehouse
from panelmill.workspace import release_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model and drop the documents it flags. Keep all if there are no labels."""
    model = train_toxicity_model(docs, Warehouse(spark, sf_dir).table("labels"))
    scored_df = score_toxicity(pack_rows(docs, text=F.col("text")), model)
    return unpack_rows(scored_df.where(F.col("toxicity") < TOXICITY_THRESHOLD))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages, update ``n_chars`` and drop fully removed documents."""
    deduped_df = remove_repeats(
        pack_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    )
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        has_removals = F.col("n_removed") > 0
        updates["n_chars"] = F.when(has_removals, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
    return unpack_rows(
        deduped_df.where("n_removed = 0 OR n_removed < n_words"), **updates
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item."""
    return drop_contaminated(docs, Warehouse(spark, sf_dir).table("benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights. Adds a ``copy`` column."""
    return mix(docs, SOURCE_WEIGHTS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_copy),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet."""
    docs = Warehouse(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="a new folder for the mix")
    options = parser.parse_args()
    try:
        run(start_session(), options.tables).write.parquet(options.out_dir)
    finally:
        release_scratch()


if __name__ == "__main__":
    main()
