import math

import pytest
from pyspark.sql import functions as F

from panelmill import CORE_INDICATORS, MissingColumnError
from panelmill.operators import dedup, quality, reshape
from panelmill.operators.cleaning import (
    nullify_na_values,
    eligible_records,
    project_records,
    valid_records,
)
from panelmill.operators.provenance import build_cell_lineage
from panelmill.queries.shared_sql import RAW_CTES
from panelmill.queries.steps import dedup_any
from panelmill.sources.warehouse import Warehouse
from panelmill.workspace import create_local_table
from tests.compare import assert_rows, to_sorted_rows, run_sql
from tests.samples import CORE_FEEDS, catalog, records, make_feed_spec

# Synthetic records, many intentionally malformed. Feed 0 has an allow-list and feed 1 has none.
DIRTY_RECORDS = [
    (1, 0, "SWE", "UNE_LF_M", "2020", "8.1"),
    (2, 0, " swe ", " UNE_LF ", "2020", "8.3"),
    (3, 0, "SWE", "UNE_LF", "2020", "8.5"),
    (4, 0, "NOR", "UNE_LF", "2020", None),
    (5, 0, "NOR", "UNE_LF_M", "2020", "4.4"),
    (6, 0, "FIN", "une_lf", "2020", "7.7"),
    (7, 0, "FIN", None, "2021", "7.6"),
    (8, 1, "SWE", "CPI", "2020", "0.4"),
    (9, 1, "SWE", "CPI", "2020", "0.5"),
    (10, 1, "SWE", "CPI", "2020", ".."),
    (11, 1, None, "CPI", "2020", "1.0"),
    (12, 1, "\tdnk", "CPI", "2020.0", "-0.2"),
    (13, 1, "DNK", "CPI", "2021-Q1", "1.0"),
    (14, 1, "DNK", "CPI", "2021.5", "1.0"),
    (15, 1, "DNK", "CPI", "2022", "NaN"),
    (16, 1, "DNK", "CPI", "2023", "inf"),
    (17, 1, "DNK", "CPI", "2024", "1.5d"),
    (18, 1, "FIN", None, "2009", "1.110223e-13"),
    (19, 1, "NA", "CPI", "2020", "2.2"),
    (20, 1, "  ", "CPI", "2020", "0"),
]
FEEDS = catalog(make_feed_spec(0, "U", ["UNE_LF", "UNE_LF_M"]), make_feed_spec(1, "C"))


def test_dirty_records_are_cleaned_and_deduplicated(spark):
    series = dedup.clean_series(eligible_records(records(spark, DIRTY_RECORDS), FEEDS))
    expected = [
        (0, "SWE", 2020, "U", 8.3),
        (0, "NOR", 2020, "U", 4.4),
        (1, "SWE", 2020, "C", 0.5),
        (1, "DNK", 2020, "C", -0.2),
        (1, "DNK", 2023, "C", math.inf),
        (1, "FIN", 2009, "C", 1.110223e-13),
        (1, "NA", 2020, "C", 2.2),
        (1, "", 2020, "C", 0.0),
    ]
    assert_rows(series, expected, tolerance=0)


@pytest.mark.parametrize(
    ("allow_list", "values"),
    [(["UNE_LF_M", "UNE_LF"], [4.4, 8.1]), ([], []), (None, [4.4, 7.6, 7.7, 8.5])],
)
def test_allow_list_filters_measures_and_breaks_ties(spark, allow_list, values):
    eligible = eligible_records(
        records(spark, DIRTY_RECORDS), catalog(make_feed_spec(0, "U", allow_list))
    )
    assert sorted(row.value for row in dedup.clean_series(eligible).collect()) == values


def test_configured_na_values_are_treated_as_null(spark):
    valid = valid_records(
        nullify_na_values(records(spark, DIRTY_RECORDS), ["NA", "null"]), FEEDS
    )
    assert {row.country for row in valid.collect()} == {"", "DNK", "FIN", "NOR", "SWE"}


def test_later_feed_overrides_only_matching_keys(spark):
    feeds = catalog(
        make_feed_spec(0, "X", ["UNE_LF", "UNE_LF_M"]), make_feed_spec(1, "X")
    )
    long = dedup.long_panel(eligible_records(records(spark, DIRTY_RECORDS[:10]), feeds))
    assert_rows(long, [("SWE", 2020, "X", 0.5), ("NOR", 2020, "X", 4.4)])


def test_feed_and_measure_take_precedence_over_extreme_seq_values(spark):
    min_seq, max_seq = -(2**63), 2**63 - 1
    rows = [
        (max_seq, 0, "A", "BEST", "2020", "1"),
        (min_seq, 0, "A", "NEXT", "2020", "2"),
        (min_seq + 1, 0, "B", "BEST", "2020", "3"),
        (min_seq + 2, 1, "B", None, "2020", "4"),
        (max_seq - 2, 1, "C", None, "2020", "5"),
        (max_seq - 1, 1, "C", None, "2020", "6"),
    ]
    feeds = catalog(make_feed_spec(0, "X", ["BEST", "NEXT"]), make_feed_spec(1, "X"))
    long = dedup.long_panel(eligible_records(records(spark, rows), feeds))
    assert_rows(long.select("country", "value"), [("A", 1.0), ("B", 4.0), ("C", 6.0)])


def test_per_feed_cleaning_matches_combined_cleaning(spark):
    feeds = catalog(
        make_feed_spec(0, "X", ["UNE_LF", "UNE_LF_M"]), make_feed_spec(1, "X")
    )
    schema = "seq bigint, REF_AREA string, MEASURE string, TIME_PERIOD string, OBS_VALUE string"
    series = {}
    for feed in feeds:
        rows = [
            (seq, *fields)
            for seq, feed_idx, *fields in DIRTY_RECORDS
            if feed_idx == feed.feed_idx
        ]
        series[feed.feed_idx] = dedup.clean_feed(
            create_local_table(spark, rows, schema), feed
        )
    expected = dedup.long_panel(eligible_records(records(spark, DIRTY_RECORDS), feeds))
    assert_rows(
        dedup.combine_feeds(dedup.union_series(spark, series)), to_sorted_rows(expected)
    )


def test_long_panel_is_independent_of_row_order_and_partitioning(
    scattered, awkward_dir
):
    warehouse = Warehouse(scattered, awkward_dir)
    shuffled = warehouse.records.repartition(7).sortWithinPartitions(F.xxhash64("seq"))
    assert_rows(
        dedup.long_panel(eligible_records(shuffled, warehouse.feeds)),
        to_sorted_rows(warehouse.long()),
        0,
    )


@pytest.mark.parametrize(
    "column", ["seq", "ref_area", "measure", "transaction", "obs_value"]
)
def test_missing_input_column_raises(spark, small_dir, column):
    warehouse = Warehouse(spark, small_dir)
    with pytest.raises(MissingColumnError, match=column):
        project_records(warehouse.raw.drop(column), warehouse.feeds)


def test_wide_panel_includes_all_listed_indicators_and_keeps_unlisted_rows(spark):
    eligible = eligible_records(records(spark, DIRTY_RECORDS), FEEDS)
    wide = reshape.wide_panel(eligible, ["U", "C"])
    assert_rows(reshape.complete_cases(wide), [("SWE", 2020, 8.3, 0.5)])
    with_absent = reshape.wide_panel(eligible, ["U", "ABSENT.`x`"])
    assert with_absent.columns == ["country", "year", "U", "ABSENT.`x`"]
    assert (with_absent.count(), reshape.complete_cases(with_absent).count()) == (7, 0)


def test_pivot_first_and_pivot_max_differ_on_duplicate_keys(spark):
    duplicates = eligible_records(records(spark, DIRTY_RECORDS[7:9]), FEEDS)
    assert_rows(reshape.pivot_first(duplicates, ["seq"]), [("SWE", 2020, 0.4)])
    assert_rows(reshape.pivot_max(duplicates, ["C"]), [("SWE", 2020, 0.5)])


def test_unpivot_restores_long_panel(spark):
    eligible = eligible_records(records(spark, DIRTY_RECORDS), FEEDS)
    restored = reshape.unpivot(reshape.wide_panel(eligible, ["U", "C"]))
    assert_rows(restored, to_sorted_rows(dedup.long_panel(eligible)), tolerance=0)


def test_duplicate_count_excludes_first_occurrence(spark):
    valid = valid_records(records(spark, DIRTY_RECORDS), FEEDS)
    assert_rows(quality.count_duplicate_rows(valid, ["feed_idx"]), [(0, 2), (1, 1)])


def test_unbalanced_panel_has_expected_row_counts(spark):
    first_years = {
        "DNK": (1995, 1983, 1995, 1994),
        "FIN": (1995, 1988, 1995, 1994),
        "NOR": (1995, 1989, 1995, 1994),
        "SWE": (1995, 1983, 1995, 1994),
    }
    rows = [
        (feed_idx, country, "M", str(year), "1.5")
        for country, start_years in first_years.items()
        for feed_idx, start_year in enumerate(start_years)
        for year in range(start_year, 2026)
    ]
    records_df = records(spark, [(seq, *row) for seq, row in enumerate(rows)])
    long = dedup.long_panel(eligible_records(records_df, CORE_FEEDS))
    wide = reshape.pivot_max(long, CORE_INDICATORS)
    assert (long.count(), wide.count(), reshape.complete_cases(wide).count()) == (
        537,
        161,
        124,
    )


def test_lineage_counts_more_feeds_than_fit_in_one_bitmask(spark):
    feeds = catalog(*[make_feed_spec(feed_idx, "X") for feed_idx in range(150)])
    records_df = records(
        spark, [(seq, seq % 150, "A", None, "2020", "1") for seq in range(300)]
    )
    with_metadata = records_df.selectExpr(
        "*", "TIMESTAMP_NTZ '2026-01-01' AS fetched_at", "'A' AS obs_status"
    )
    lineage = build_cell_lineage(eligible_records(with_metadata, feeds), feeds).first()
    assert (lineage.feed_idx, lineage.seq, lineage.n_candidates, lineage.n_feeds) == (
        149,
        299,
        300,
        150,
    )


def test_dedup_any_keeps_one_input_row_per_key(spark, awkward_dir):
    candidates_sql = f"""
        WITH {RAW_CTES} SELECT feed_idx, country, year, indicator, indicator_raw, value
        FROM valid WHERE allow_list IS NULL
    """
    candidates = set(to_sorted_rows(run_sql(candidates_sql, awkward_dir)))
    deduplicated = to_sorted_rows(dedup_any(spark, awkward_dir))
    assert set(deduplicated) <= candidates
    assert sorted(row[:3] for row in deduplicated) == sorted(
        {row[:3] for row in candidates}
    )
