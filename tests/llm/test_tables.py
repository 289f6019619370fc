from pyspark.sql import functions as F

from panelmill.llm.tables import balanced_sample, pack_rows, uniform, unpack_rows
from tests.compare import assert_rows, to_sorted_rows


def test_sample_is_bounded_balanced_and_independent_of_partitioning(scattered):
    df = scattered.range(50_000).selectExpr(
        "id", "IF(id < 5, 0, IF(id < 900, 1, 2)) AS label"
    )
    sample_df = balanced_sample(df, "label", uniform("id"), max_rows=405)
    counts = dict(sample_df.groupBy("label").count().collect())
    assert (
        counts[0] == 5
        and counts[1] + counts[2] == 400
        and abs(counts[1] - counts[2]) < 60
    )
    assert_rows(
        balanced_sample(df.repartition(3), "label", uniform("id"), 405),
        to_sorted_rows(sample_df),
    )


def test_pack_and_unpack_preserve_column_names_order_and_values(spark):
    df = spark.sql("SELECT 1 AS row, 2 AS `a.b`, 3 AS Size")
    packed_df = pack_rows(df, size=F.col("row") + 10)
    unpacked_df = unpack_rows(packed_df, extra=F.lit(0), size=F.col("size"))
    assert list(unpacked_df.first().asDict().items()) == [
        ("row", 1),
        ("a.b", 2),
        ("Size", 11),
        ("extra", 0),
    ]
