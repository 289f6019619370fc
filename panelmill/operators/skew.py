"""Salted joins for skewed data, where a few hot keys account for much of the input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.workspace import create_local_table, get_shuffle_partitions

RECORDS_PER_SALT_BUCKET = 5_000
MAX_SALT_BUCKETS_PER_PARTITION = 8
MAX_SALTED_KEYS = 10_000


def estimate_key_sizes(
    records: DataFrame, key: Sequence[str], fraction: float = 0.01
) -> DataFrame:
    """Estimate ``sizes`` for :func:`salted_join`. Sampling error never affects the join result."""
    counts = records.sample(fraction, seed=0).groupBy(*key).count()
    return counts.select(*key, (F.col("count") / fraction).alias("n_records"))


def salted_join(
    records: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
    spread_by: str = "seq",
    records_per_share: int = RECORDS_PER_SALT_BUCKET,
) -> DataFrame:
    """Run an inner or left join, salting hot keys to distribute their records across tasks.

    The largest keys are split into salt buckets and their lookup row is replicated per bucket.
    Any other key is left unsalted: it is either small or holds under 0.01% of the records.

    Args:
        lookup: At most one row per join key.
        sizes: The ``n_records`` of every hot key, including keys missing from ``lookup``, whose
            records are still shuffled. Defaults to ``lookup``, which is then read twice.
        spread_by: The column hashed to compute the salt. It must vary within a key.
    """
    spark = records.sparkSession
    max_buckets = MAX_SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    n_records = F.col("n_records")
    hot_keys = (
        (lookup if sizes is None else sizes)
        .where(n_records > records_per_share)
        .orderBy(n_records.desc())
        .select(
            *key,
            F.least(F.ceil(n_records / records_per_share), F.lit(max_buckets)).alias(
                "_shares"
            ),
        )
    )
    top_keys = hot_keys.take(MAX_SALTED_KEYS)
    if not top_keys:
        return records.join(lookup, list(key), how)

    bucket_counts = F.broadcast(create_local_table(spark, top_keys, hot_keys.schema))
    n_buckets = F.coalesce("_shares", F.lit(1))
    salted_records = records.join(bucket_counts, list(key), "left").select(
        *records.columns, F.pmod(F.xxhash64(spread_by), n_buckets).alias("_salt")
    )
    replicated_lookup = lookup.join(bucket_counts, list(key), "left").select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), n_buckets - 1)).alias("_salt")
    )
    return salted_records.join(replicated_lookup, [*key, "_salt"], how).drop("_salt")
