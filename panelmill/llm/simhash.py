"""SimHash fingerprints (Charikar, 2002) and near-duplicate search (Manku et al., 2007).

Uses only built-in Spark functions, so no Python runs on the executors.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.functions.columns import all_of, named
from panelmill.llm.batches import as_column, sanitize_text
from panelmill.llm.tables import checkpoint_table
from panelmill.operators.skew import salted_join

FINGERPRINT_BITS = 64
BUCKET_SHARE = 2_000

# ASCII characters other than lowercase letters and digits.
_TERM_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MAX_TERM_WEIGHT = 12


def fingerprint(
    docs: DataFrame, key: Sequence[str] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """Return one row per ``key`` with the 64-bit SimHash ``fingerprint`` of its full text.

    Each bit is a weighted majority vote over the hashes of the distinct lowercase terms. Terms are
    weighted by length, capped at 12, because short words tend to be common. Votes are partially
    aggregated before the shuffle.

    Identical texts have identical fingerprints. Ties resolve to 0, so a text that is null, empty or
    has no terms gets fingerprint 0. Null keys are grouped like any other key. Rows with the same
    key are aggregated together, which has no effect if they are duplicates. Other columns are
    ignored.
    """
    terms = F.array_distinct(
        F.split(F.lower(sanitize_text(text)), _TERM_SEPARATOR_PATTERN)
    )
    key_aliases = {f"key_{i}": name for i, name in enumerate(key)}
    weighted_terms = docs.select(
        *[named(name).alias(alias) for alias, name in key_aliases.items()],
        F.explode(terms).alias("term"),
    ).select(
        *key_aliases,
        F.xxhash64("term").alias("hash"),
        F.least(F.length("term"), F.lit(_MAX_TERM_WEIGHT)).cast("long").alias("weight"),
    )
    # Sign-extend each hash bit into an all-ones or all-zeros mask for the weight.
    vote_exprs = [
        f"sum(shiftright(shiftleft(hash, {63 - n}), 63) & weight)"
        for n in range(FINGERPRINT_BITS)
    ]
    bits = [
        F.expr(f"shiftleft(bigint(2 * {votes} > sum(weight)), {bit})")
        for bit, votes in enumerate(vote_exprs)
    ]
    result = weighted_terms.groupBy(*key_aliases).agg(
        reduce(lambda a, b: a.bitwiseOR(b), bits).alias("bits")
    )
    return result.toDF(*key, "fingerprint")


def distance(left: Column | str, right: Column | str) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return F.bit_count(as_column(left).bitwiseXOR(as_column(right)))


def hamming_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - distance(left, right) / FINGERPRINT_BITS


def find_similar_fingerprints(
    fingerprints: DataFrame,
    radius: int = 3,
    n_blocks: int = 6,
    bucket_share: int = BUCKET_SHARE,
) -> DataFrame:
    """Find all unique pairs of distinct ``fingerprint`` values within Hamming distance ``radius``.

    Returns ``fingerprint``, ``neighbour`` (the larger value) and their ``distance``. Fingerprints
    are deduplicated first; nulls and other columns are ignored.

    Each fingerprint is split into blocks, of which at most ``radius`` can differ in a matching
    pair. One hash table is built per combination of ``n_blocks - radius`` blocks and keyed on those
    blocks, which is equivalent to permuting them to the front. Only fingerprints in the same bucket
    are compared. Buckets with more than ``bucket_share`` fingerprints are salted across tasks. More
    blocks give longer keys but require more tables.
    """
    if not 0 <= radius < n_blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"There must be more blocks than the radius, and at most {FINGERPRINT_BITS}"
        )
    offsets = [FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [
        (1 << end) - (1 << start)
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]
    table_masks = [
        _signed_long_literal(sum(subset))
        for subset in combinations(block_masks, n_blocks - radius)
    ]

    bucket_keys = ["mask", "key"]
    value = F.col("fingerprint")
    distinct = checkpoint_table(fingerprints.select(value).dropna().distinct())
    entries = distinct.select(
        value, F.explode(F.array(*table_masks)).alias("mask")
    ).withColumn("key", value.bitwiseAND(F.col("mask")))
    sizes = (
        entries.groupBy(*bucket_keys)
        .agg(F.count("*").alias("n_records"))
        .where("n_records > 1")
    )
    candidates = checkpoint_table(
        salted_join(
            entries, checkpoint_table(sizes), bucket_keys, spread_by="fingerprint"
        )
    )

    n_salts = F.ceil(F.col("n_records") / bucket_share)
    salted = candidates.select(
        *bucket_keys, value, F.pmod(F.xxhash64(value), n_salts).alias("share")
    )
    replicated = candidates.select(
        *bucket_keys,
        value.alias("neighbour"),
        F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("share"),
    )
    # A pair can match in several tables. Keep it only in the one keyed on its lowest equal blocks.
    diff_bits = value.bitwiseXOR(F.col("neighbour"))
    mask = F.col("mask")
    is_first_table = all_of(
        (diff_bits.bitwiseOR(mask).bitwiseAND(_signed_long_literal(block_mask)) != 0)
        | (F.shiftrightunsigned(mask, start) == 0)
        for block_mask, start in zip(block_masks, offsets, strict=False)
    )
    return (
        salted.join(replicated, [*bucket_keys, "share"])
        .withColumn("distance", distance(value, "neighbour"))
        .where(
            (value < F.col("neighbour"))
            & (F.col("distance") <= radius)
            & is_first_table
        )
        .select(value, "neighbour", "distance")
    )


def count_neighbours(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Return ``n_neighbours`` per ``fingerprint`` matched by :func:`find_similar_fingerprints`."""
    pairs = find_similar_fingerprints(fingerprints, radius, n_blocks=radius + 3)
    endpoints = pairs.select(
        F.explode(F.array("fingerprint", "neighbour")).alias("fingerprint")
    )
    return endpoints.groupBy("fingerprint").agg(F.count("*").alias("n_neighbours"))


def _signed_long_literal(bits: int) -> Column:
    """Reinterpret an unsigned 64-bit value as a signed Spark long literal."""
    return F.lit(bits - (bits >> 63 << 64)).cast("long")
