"""Test cluster scalability: efficient query plans, skew handling, and shared storage."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelmill import CORE_INDICATORS, workspace
from panelmill.cli import discover_queries
from panelmill.operators import provenance, splicing
from panelmill.operators.cleaning import valid_records
from panelmill.operators.dedup import summarise_keys
from panelmill.operators.ordering import add_row_numbers, rank_descending
from panelmill.operators.skew import RECORDS_PER_SALT_BUCKET, salted_join
from panelmill.plans.build import partition_by_country, derive_panels
from panelmill.sources.warehouse import Warehouse
from tests import samples
from tests.compare import assert_rows, to_sorted_rows

QUERIES = discover_queries()


def count_nodes(name, plan):
    """Count occurrences of a node in the operator tree at the top of a formatted plan."""
    return len(re.findall(rf"\b{name} +\(\d+\)", plan))


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("typed_observations", 0),
        ("filter_dimensions", 0),
        ("filter_periods", 0),
        ("stacked_series", 1),
        ("combined_series", 1),
        ("complete_cases", 1),
        ("panel_as_of", 1),
        ("series_gaps", 2),
        ("series_outliers", 2),
        ("series_unit_root", 2),
        ("country_regressions", 2),
        ("panel_lag_features", 2),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(
    scattered, small_dir, plan_of, name, n_shuffles
):
    plan = plan_of(QUERIES[name](scattered, small_dir))
    assert (count_nodes("Scan parquet", plan), count_nodes("Exchange", plan)) == (
        1,
        n_shuffles,
    )
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_scan_pushes_down_feed_filter_and_prunes_columns(scattered, small_dir, plan_of):
    plan = plan_of(QUERIES["complete_cases"](scattered, small_dir))
    assert "In(feed_idx, [0,1,2,3,4,5])" in plan
    assert "obs_note" not in plan


def test_values_are_parsed_once_and_partially_aggregated_before_shuffle(
    scattered, small_dir, plan_of
):
    plan = plan_of(QUERIES["combined_series"](scattered, small_dir))
    assert "partial_max_by" in plan and "Sort" not in plan
    assert plan.count("RLIKE(obs_value") == 1


def test_status_filter_is_pushed_down_and_only_duplicate_responses_are_shuffled(
    scattered, small_dir, plan_of
):
    plan = plan_of(QUERIES["response_csv_scan"](scattered, small_dir))
    pushed_filters = re.findall(r"PushedFilters: (.*)", plan)
    assert pushed_filters
    assert all(
        "LessThan(status,400)" in line and "In(feed_idx" in line
        for line in pushed_filters
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert (
        sum("first#" in columns or "body" in columns for columns in shuffle_inputs) == 1
    )
    assert re.search(r"Condition : .*NOT \(\(coalesce\(_bits", plan)


def test_upsert_scans_target_and_updates_once_each(scattered, small_dir, plan_of):
    plan = plan_of(QUERIES["panel_upsert"](scattered, small_dir))
    assert (count_nodes("Scan parquet", plan), count_nodes("Exchange", plan)) == (2, 2)


def test_each_trend_is_computed_once(scattered, small_dir, plan_of):
    plan = plan_of(QUERIES["trend_cycle_split"](scattered, small_dir))
    assert (count_nodes("ArrowEvalPython", plan), count_nodes("Exchange", plan)) == (
        1,
        2,
    )


def test_derive_panels_adds_no_shuffle(scattered, small_dir, plan_of):
    warehouse = Warehouse(scattered, small_dir)
    summary_df = partition_by_country(
        summarise_keys(valid_records(warehouse.records, warehouse.feeds))
    )
    with workspace.cached(summary_df):
        complete_df = derive_panels(
            summary_df, CORE_INDICATORS, quality=lambda: summary_df
        ).complete
        plan = plan_of(complete_df.orderBy("country", "year"))
    above_cache, marker, _ = plan.partition("InMemoryRelation")
    assert marker and count_nodes("Exchange", above_cache) == 0
    assert not summary_df.is_cached


def test_splice_sorts_at_most_once_per_stage(
    scattered, awkward_dir, plan_of, monkeypatch
):
    plans = []

    def materialize(df):
        plans.append(plan_of(df))
        return workspace.materialize(df)

    monkeypatch.setattr(splicing, "materialize", materialize, raising=False)
    plans.append(plan_of(QUERIES["series_splice"](scattered, awkward_dir)))
    stages = [
        stage for plan in plans for stage in re.split(r"\bExchange +\(\d+\)", plan)
    ]
    assert max(count_nodes("Sort", stage) for stage in stages) == 1
    assert "partial_max_by" in plans[0]


def test_splice_reduces_partition_size_and_preserves_session_config(
    spark, awkward_dir, monkeypatch
):
    session, captured_configs = spark.newSession(), []
    config_keys = [
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    ]

    def materialize(df):
        captured_configs.append([session.conf.get(key) for key in config_keys])
        return workspace.materialize(df)

    monkeypatch.setattr(splicing, "materialize", materialize, raising=False)
    QUERIES["series_splice"](session, awkward_dir)
    session.conf.set(config_keys[0], "1m")
    session.conf.set("spark.sql.shuffle.partitions", "300")
    QUERIES["series_splice"](session, awkward_dir)
    assert captured_configs == [["8m", "16m", "200"], ["1m", "16m", "300"]]
    assert [session.conf.get(key, None) for key in config_keys] == ["1m", None, None]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_skewed_key(scattered, how):
    df = scattered.range(9000).selectExpr(
        "id AS seq", "IF(id < 6000, 0, id % 100) AS key"
    )
    key_counts_df = (
        df.where("key < 50").groupBy("key").agg(F.count("*").alias("n_records"))
    )
    joined_df = salted_join(df, key_counts_df, ["key"], how, records_per_share=100)
    assert_rows(joined_df, to_sorted_rows(df.join(key_counts_df, "key", how)))
    partition_counts_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 2500


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write skewed tables where one hot key holds most records, nearly all with distinct values."""
    tables = samples.generate_edge_case_tables()
    raw, n_copies = tables["raw_observations"], 3 * RECORDS_PER_SALT_BUCKET
    hot_key = {"feed_idx": 1, "ref_area": "HOT", "time_period": "2020"}
    raw += [
        raw[n % 99] | hot_key | {"seq": n, "obs_value": str(n % 14_000)}
        for n in range(n_copies)
    ]
    hot_record = {"country": "HOT", "indicator": "CPI_YOY", "year": 2020, "value": 7.0}
    tables["panel_archive"].append(tables["panel_archive"][0] | hot_record)
    return samples.write_tables(tmp_path_factory.mktemp("crowded"), **tables)


def test_rejected_records_are_shuffled_and_sorted_once(scattered, awkward_dir, plan_of):
    warehouse = Warehouse(scattered, awkward_dir)
    rejected_df = provenance.get_rejected_records(warehouse.records, warehouse.feeds)
    rejected_df.collect()
    final_plan, marker, _ = plan_of(rejected_df).partition("== Initial Plan ==")
    assert marker and "SortMergeJoin" not in final_plan
    assert (count_nodes("Exchange", final_plan), count_nodes("Sort", final_plan)) == (
        1,
        1,
    )


def test_rejected_records_of_skewed_key_span_multiple_partitions(
    scattered, crowded_dir
):
    warehouse = Warehouse(scattered, crowded_dir)
    rejected_df = provenance.get_rejected_records(
        warehouse.records, warehouse.feeds
    ).select("ref_area", "winner_seq", F.spark_partition_id().alias("task"))
    superseded_df = rejected_df.where("ref_area = 'HOT' AND winner_seq IS NOT NULL")
    assert len({row.task for row in superseded_df.collect()}) > 1


@pytest.mark.parametrize(
    "crowded", [[], [("A", "X", 2020), ("", "Y", 2020)]], ids=["none", "all"]
)
def test_skewed_and_unskewed_keys_reject_same_records(scattered, monkeypatch, crowded):
    feeds = samples.catalog(
        samples.make_feed_spec(0, "X", ["BEST", "NEXT"]),
        samples.make_feed_spec(1, "X"),
        samples.make_feed_spec(2, "Y"),
    )
    # Synthetic records with nulls and duplicates, each with its rejection reason and winner_seq.
    cases = [
        ((1, 0, " a", "NEXT", "2020.0", "1"), "lower_priority", 5),
        ((2, 0, "A", "BEST", "2020", "2"), "later_feed", 5),
        ((2, 0, "A", "BEST", "2020", "2"), "later_feed", 5),
        ((3, 0, "A", "BEST", "2020", "3"), "duplicate", 5),
        ((None, 0, "A", "BEST", "2020", "3"), None, None),
        ((4, 1, "A", None, "2020", "4"), "duplicate", 5),
        ((5, 1, "A", None, "2020", "5"), None, None),
        ((5, 1, "A", None, "2020", "5"), None, None),
        ((6, 2, "A", "M", "2020", "6"), None, None),
        ((7, 2, " ", "M", "2020", "7"), "duplicate", 8),
        ((8, 2, "", "M", "2020", "8"), None, None),
        ((9, 0, "A", None, "2020", "9"), "measure_not_listed", None),
        ((10, 1, "A", "M", "2020", None), "bad_value", None),
        ((10, 1, "A", "M", None, "10"), "bad_year", None),
        ((11, 1, None, None, None, None), "no_country", None),
        ((12, 9, "A", "M", "2020", "12"), "no_spec", None),
        ((13, None, "A", "M", "2020", "13"), "no_spec", None),
    ]
    skewed_keys_df = workspace.create_local_table(
        scattered, crowded, "country string, indicator string, year long"
    )
    monkeypatch.setattr(
        provenance, "_crowded_cells", lambda *_: skewed_keys_df, raising=False
    )
    records_df = samples.records(scattered, [row for row, _, _ in cases])
    expected = [
        (*row[:3], *row[4:], reason, winner_seq)
        for row, reason, winner_seq in cases
        if reason
    ]
    assert_rows(provenance.get_rejected_records(records_df, feeds), expected)


def test_distributed_row_numbers_and_ranks_match_window_functions(scattered):
    df = scattered.range(3000).selectExpr(
        "IF(id % 5 = 0, id % 3, 9) AS g",
        "id",
        "double(IF(id % 4 < 3, 0, hash(id) % 20)) AS value",
    )
    window = Window.partitionBy("g")
    numbered_df = df.withColumn("place", F.row_number().over(window.orderBy("id")) - 1)
    assert_rows(
        add_row_numbers(df, ["g"], ["id"], "place"), to_sorted_rows(numbered_df)
    )

    ranked_df = rank_descending(df, ["g"], "value", "id")
    desc_window = window.orderBy(F.desc("value"))
    expected_df = df.select("*", F.count("*").over(window), F.rank().over(desc_window))
    assert_rows(ranked_df.drop("place"), to_sorted_rows(expected_df))
    row_numbers_df = df.select("g", F.row_number().over(desc_window), "value")
    assert_rows(ranked_df.select("g", "place", "value"), to_sorted_rows(row_numbers_df))


def test_broadcasts_only_tables_within_row_limit(scattered, plan_of):
    def join_lookup(max_rows):
        lookup_df = workspace.broadcast_if_small(scattered.range(10), max_rows)
        return scattered.range(100).join(lookup_df, "id")

    assert "BroadcastHashJoin" in plan_of(join_lookup(10))
    assert "Broadcast" not in plan_of(join_lookup(9))
    assert join_lookup(9).count() == join_lookup(10).count() == 10


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        workspace.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_release_scratch_removes_only_current_run_folders(spark):
    current_run_file = workspace.allocate_scratch_folder(spark, "test") / "file"
    other_run_file = (
        workspace.get_shared_root(spark) / "panelmill" / "of another run" / "file"
    )
    current_run_file.create("")
    other_run_file.create("")
    workspace.release_scratch()
    assert other_run_file.exists() and not current_run_file.exists()


def test_collect_bounded_returns_all_rows_or_raises(spark):
    assert workspace.collect_bounded(spark.range(5), "ids", max_rows=5).num_rows == 5
    with pytest.raises(ValueError, match="over 4 ids"):
        workspace.collect_bounded(spark.range(5), "ids", max_rows=4)
