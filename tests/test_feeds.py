from pathlib import Path

import pytest

from panelmill import CORE_INDICATORS, FeedCatalog
from panelmill.feeds import MAX_LISTED_MEASURES
from panelmill.urls import FeedUrl
from tests.samples import catalog, make_feed_spec


def test_catalog_sorts_by_feed_idx_and_rejects_duplicates():
    assert [
        feed.feed_idx
        for feed in catalog(make_feed_spec(2, "B"), make_feed_spec(1, "A"))
    ] == [1, 2]
    with pytest.raises(ValueError, match="feed_idx"):
        catalog(make_feed_spec(1, "A"), make_feed_spec(1, "B"))


def test_rejects_catalog_too_large_to_broadcast():
    with pytest.raises(ValueError, match="split the configuration"):
        catalog(make_feed_spec(1, "A", ["M"] * (MAX_LISTED_MEASURES + 1)))


def test_output_names_are_sanitized_and_unique():
    names = ["a.csv", "../b.csv", "same", "SAME", "_hidden", ""]
    feeds = catalog(
        *[make_feed_spec(idx, "X", out_file=name) for idx, name in enumerate(names)]
    )
    assert list(feeds.output_names("_sql").values()) == [
        "a_sql.csv",
        "feed1~.._b_sql.csv",
        "feed2~same_sql",
        "feed3~SAME_sql",
        "feed4~_hidden_sql",
        "feed5~_sql",
    ]


def test_example_config_covers_core_indicators():
    feeds = FeedCatalog.from_json(
        (Path(__file__).parents[1] / "examples/feeds.json").read_text()
    )
    assert feeds.indicators == sorted(CORE_INDICATORS)
    for feed in feeds:
        areas = FeedUrl(feed.url).slots[feed.key_dimensions.index("ref_area")]
        assert sorted(areas) == ["DNK", "FIN", "NOR", "SWE"]


@pytest.mark.parametrize(
    ("url", "slots", "years"),
    [
        (
            "x/F,1.0/A+B..C?startPeriod=1990&endPeriod=2000",
            [["A", "B"], [], ["C"]],
            (1990, 2000),
        ),
        ("x/F/A?next=/B.C&startPeriod=199&startPeriod=1990", [["A"]], (None, None)),
        ("A?xendPeriod=1990&endperiod=1991&endPeriod=0200", [["A"]], (None, 200)),
        ("x/F/", [[]], (None, None)),
    ],
)
def test_parses_key_and_year_range_from_url(url, slots, years):
    assert (FeedUrl(url).slots, FeedUrl(url).years) == (slots, years)


def test_splits_request_by_area_and_year():
    parts = FeedUrl("F/Q.A+B+C.?x=1&startPeriod=2000&endPeriod=2004").split(1, 2, 3)
    assert [part.url for part in parts] == [
        "F/Q.A+B.?startPeriod=2000&endPeriod=2002&x=1",
        "F/Q.A+B.?startPeriod=2003&endPeriod=2004&x=1",
        "F/Q.C.?startPeriod=2000&endPeriod=2002&x=1",
        "F/Q.C.?startPeriod=2003&endPeriod=2004&x=1",
    ]


def test_wildcard_dimensions_and_open_ended_ranges_are_not_split():
    url = "F/.A?startPeriod=2000"
    assert [part.url for part in FeedUrl(url).split(0, 1, 1)] == [url]
