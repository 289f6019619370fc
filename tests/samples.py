"""Synthetic test data, much of it intentionally malformed."""

import csv
import io
import math
import random
from collections.abc import Iterable
from dataclasses import asdict
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from panelmill import CORE_INDICATORS, FeedCatalog, FeedSpec
from panelmill.workspace import create_local_table

RECORDS_SCHEMA = (
    "seq bigint, feed_idx bigint, ref_area string, measure string, time_period string, "
    "obs_value string"
)
LONG_SCHEMA = "country string, indicator string, year bigint, value double"
WIDE_SCHEMA = "country string, year bigint, " + ", ".join(
    f"{name} double" for name in CORE_INDICATORS
)

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_ID = pa.int64()
_RAW_STRING_COLUMNS = """ref_area area_label freq measure transaction measure_label unit_measure adjustment
    transformation time_period obs_value obs_status obs_note""".split()
SCHEMAS = {
    "feed_specs": {
        "feed_idx": _ID,
        **dict.fromkeys(
            ["name", "url", "indicator_col", "final_indicator", "out_file"], _TEXT
        ),
        **dict.fromkeys(["key_dimensions", "keep_if_indicator_in"], pa.list_(_TEXT)),
    },
    "raw_observations": {
        "seq": _ID,
        "feed_idx": _ID,
        "fetched_at": _TIME,
        **dict.fromkeys(_RAW_STRING_COLUMNS, _TEXT),
    },
    "feed_responses": {
        "response_id": _ID,
        "feed_idx": _ID,
        "request_url": _TEXT,
        "fetched_at": _TIME,
        "status": pa.int32(),
        "content_type": _TEXT,
        "body": _TEXT,
    },
    "panel_archive": {
        "run_at": _TIME,
        "country": _TEXT,
        "year": _ID,
        "indicator": _TEXT,
        "value": pa.float64(),
    },
}


def make_feed_spec(
    feed_idx: int, indicator: str, allow_list: list | None = None, **overrides: object
) -> FeedSpec:
    defaults = {
        "name": f"feed {feed_idx}",
        "url": f"https://stats.example/data/FLOW{feed_idx}/.A",
        "indicator_col": "MEASURE",
        "out_file": f"series{feed_idx}.csv",
        "key_dimensions": ["ref_area", "freq"],
        "keep_if_indicator_in": allow_list,
    }
    return FeedSpec(feed_idx, final_indicator=indicator, **defaults | overrides)


def catalog(*specs: FeedSpec) -> FeedCatalog:
    return FeedCatalog(specs)


CORE_FEEDS = catalog(
    *[make_feed_spec(idx, indicator) for idx, indicator in enumerate(CORE_INDICATORS)]
)


def records(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_local_table(spark, rows, RECORDS_SCHEMA)


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all four input tables as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(
            folder / f"{name}.parquet" / "part-0.parquet", name, tables.get(name, [])
        )
    return str(folder)


DEFAULT_FETCHED_AT = datetime(2026, 1, 5)


def make_observation(
    feed_idx: int, area: str | None, period: str, value: str | None, **overrides: object
) -> dict:
    row = {
        "feed_idx": feed_idx,
        "ref_area": area,
        "time_period": period,
        "obs_value": value,
    }
    return row | {"fetched_at": DEFAULT_FETCHED_AT} | overrides


def response(
    response_id: int, feed_idx: int, body: str | None, **overrides: object
) -> dict:
    row = {"response_id": response_id, "feed_idx": feed_idx, "body": body}
    defaults = {
        "request_url": f"url {response_id}",
        "fetched_at": DEFAULT_FETCHED_AT,
        "status": 200,
    }
    return row | defaults | overrides


def write_download(
    folder: Path,
    specs: Iterable[FeedSpec],
    rows: Iterable[dict],
    responses: Iterable[dict] = (),
) -> str:
    """Write the input tables, assigning each observation a sequential ``seq`` starting at 1."""
    return write_tables(
        folder,
        feed_specs=[asdict(spec) for spec in specs],
        raw_observations=[row | {"seq": seq} for seq, row in enumerate(rows, start=1)],
        feed_responses=list(responses),
    )


EDGE_CASE_SPECS = [
    asdict(spec)
    for spec in [
        make_feed_spec(
            -4, "UNEMPLOYMENT_RATE", ["UNE_LF_M", None, "UNE_LF", "UNE_LF_M", "it's"]
        ),
        make_feed_spec(
            1, "CPI_YOY", url="F/A1+NA.A.x.y?startPeriod=2016&startPeriod=1"
        ),
        make_feed_spec(
            2, "GDP_GROWTH_REAL", indicator_col="TRANSACTION", out_file="../escape.csv"
        ),
        make_feed_spec(
            3,
            "RATE",
            url="F/.Q+?endPeriod=2020&startPeriod=20x0&a=/",
            out_file="same.csv",
        ),
        make_feed_spec(
            5,
            "CPI_YOY",
            out_file="same.csv",
            key_dimensions=["nowhere", "seq"],
            url="x/B.B",
        ),
        make_feed_spec(
            6,
            "UNEMPLOYMENT_RATE",
            ["OTHER", "UNE_LF"],
            url="?startPeriod=2022&endPeriod=2018",
        ),
        make_feed_spec(7, "cpi_yoy", out_file="_hidden"),
        make_feed_spec(
            8, 'O\'Hara "x", `é`.%/; DROP TABLE t', ["it's", ""], out_file=""
        ),
        make_feed_spec(9, "RATE", []),
        make_feed_spec(10, "LONG_RATE"),
        make_feed_spec(11, "year"),
        make_feed_spec(12, ""),
        make_feed_spec(13, "HOUSE_PRICE_GROWTH"),
        make_feed_spec(2**40, "CPI_YOY", ["OTHER"]),
    ]
]

_AREAS = ["A1", "A2", "A3", "NA", "XTOT", "ÉØ"]
_EDGE_CASE_AREAS = [
    None,
    "",
    " \t",
    " a1\xa0",
    "\u2003éø",
    'A,"B"',
    "A\nB",
    "A\r\nB",
    "#1",
    "\\",
]
# These two sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_AREAS += ["😀", "￥"]
_MEASURES = [
    "UNE_LF",
    "UNE_LF_M",
    " UNE_LF\u3000",
    "une_lf",
    "OTHER",
    "it's",
    " ",
    None,
]
_EDGE_CASE_PERIODS = [
    *[
        None,
        "",
        "2020.0",
        " 2021\t",
        "2.019e3",
        "2020.5",
        "FY2020",
        "inf",
        "+2018",
        "\xa02020",
    ],
    *[
        "9999",
        "202",
        "-3",
        "0",
        "9e18",
        "-9223372036854775808",
        "1e19",
        "2020-Q5",
        "2020-13",
    ],
]
_EDGE_CASE_VALUES = [
    *[
        None,
        "",
        "..",
        "NaN",
        "1,5",
        "1.5d",
        "1_250",
        "−2",
        "0x1p3",
        "1e",
        "\xa01",
        "１",
    ],
    *[
        "inf",
        "-Infinity",
        "+INF",
        "0",
        "-0.0",
        "+.5",
        "5.",
        " 5E-3\n",
        "1.110223e-13",
        "80",
    ],
]
_SUBANNUAL_PERIODS = [f"2020-Q{n}" for n in range(1, 5)] + [
    f" 2021-{n:02d}" for n in range(1, 13)
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate small input tables with frequent malformed values, duplicates and ties."""
    rng = random.Random(seed)
    observations = _generate_edge_case_observations(rng)
    return {
        "feed_specs": EDGE_CASE_SPECS,
        "raw_observations": observations,
        "feed_responses": _generate_edge_case_responses(
            rng, _generate_edge_case_observations(rng)
        ),
        "panel_archive": _generate_edge_case_archive(rng),
    }


def _generate_timestamp(rng: random.Random) -> datetime:
    return datetime(2026, 3, 22, 23) + timedelta(hours=rng.randrange(0, 500, 25))


def _generate_edge_case_observations(rng: random.Random) -> list[dict]:
    def maybe_corrupt(default: object, edge_cases: list) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.2 else default

    dense = [
        (feed, area, "UNE_LF", str(year), str(rng.randrange(-8, 40) / 4))
        for feed in (-4, 1, 2, 3)
        for area in [*_AREAS[:4], " "]
        for year in range(2013, 2025)
    ]
    noise = [
        (
            rng.choice([-4, -4, 1, 1, 2, 3, 5, 6, 7, 8, 9, 10, 11, 12, 99, 2**40]),
            maybe_corrupt(rng.choice(_AREAS), _EDGE_CASE_AREAS),
            rng.choice(_MEASURES),
            maybe_corrupt(str(rng.randrange(2008, 2027)), _EDGE_CASE_PERIODS),
            maybe_corrupt(str(rng.randrange(-2, 6) / 2), _EDGE_CASE_VALUES),
        )
        for _ in range(2500)
    ]
    subannual = [
        (
            feed,
            area,
            rng.choice(_MEASURES[:3]),
            period,
            maybe_corrupt(str(rng.random()), _EDGE_CASE_VALUES),
        )
        for feed in (-4, 1)
        for area in _AREAS[:2]
        for period in _SUBANNUAL_PERIODS * 2
    ]
    extremes = [
        (1, "FAR", None, year, "1") for year in ("-9223372036854775808", "9e18")
    ]
    return [
        {
            "seq": rng.randrange(-(2**63), 2**63),
            "feed_idx": feed,
            "fetched_at": _generate_timestamp(rng),
            "ref_area": area,
            "area_label": rng.choice(['Far, "outer"\r\nisles', None, "Near"]),
            "freq": rng.choice(["A", "A", " A", "Q", "", None]),
            "measure": "WRONG" if feed == 2 else measure,
            "transaction": measure if feed == 2 else "WRONG",
            "adjustment": maybe_corrupt("Y", ["N", "y", None]),
            "time_period": period,
            "obs_value": value,
            "obs_status": rng.choice(["A", "E", None]),
        }
        for feed, area, measure, period, value in dense + noise + subannual + extremes
    ]


def render_labelled_csv(
    rng: random.Random, rows: list[dict], measure_column: str
) -> str:
    """Render rows as a CSV response body with random column order, line endings and quoting."""
    columns = {
        "REF_AREA": "ref_area",
        "Area, name": "area_label",
        measure_column: measure_column.lower(),
        measure_column.capitalize(): "area_label",
        "TIME_PERIOD": "time_period",
        "OBS_VALUE": "obs_value",
    }
    header = list(columns)
    offset = rng.randrange(3) * 2
    header = header[offset:] + header[:offset]
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n", "\r\n\n"]), quoting=quoting
    )
    writer.writerows(
        [header, *[[row[columns[name]] for name in header] for row in rows]]
    )
    return rng.choice(["", "\ufeff", "\ufeff\r\n"]) + buffer.getvalue()


def _generate_edge_case_responses(
    rng: random.Random, observations: list[dict]
) -> list[dict]:
    header = "REF_AREA,MEASURE,TIME_PERIOD,OBS_VALUE"
    bad_bodies = [
        *[None, "", "\ufeff", "\r\n\n", "<html>Busy</html>", header],
        header.lower() + "\nA1,x,2020,1",
        "TIME_PERIOD,OBS_VALUE,extra\n2020,1,2",
        f'{header}\nA1,UNE_LF,2020\nA2,UNE_LF,2020,7,surplus\n \n""\nA3,,2020,NaN',
        f"{header},OBS_VALUE\nA\rB,UNE_LF,2019,1,2\n,,,,\n",
    ]
    responses = [(feed, 200, body) for feed in (-4, 1) for body in bad_bodies]
    for feed in sorted({row["feed_idx"] for row in observations}):
        rows = [row for row in observations if row["feed_idx"] == feed]
        for status in (200, 200, 304, 404, None):
            column = "TRANSACTION" if feed == 2 else "MEASURE"
            responses.append(
                (feed, status, render_labelled_csv(rng, rng.sample(rows, 60), column))
            )
    response_log = [
        {
            "response_id": rng.randrange(-(2**63), 2**63),
            "feed_idx": feed,
            "request_url": "https://stats.example/F"
            + rng.choice(["", "?a=1", "?format=x", "?"]),
            "fetched_at": _generate_timestamp(rng),
            "status": status,
            "body": body,
        }
        for feed, status, body in responses
    ]
    return response_log + rng.choices(response_log, k=30)


def _generate_edge_case_archive(rng: random.Random) -> list[dict]:
    run_timestamps = [
        datetime(2024, 6, 1),
        datetime(2025, 1, 1),
        datetime(2025, 1, 1, 0, 0, 1),
    ]
    special_values = [math.nan, math.inf, -math.inf, 0.0, -0.0]
    rows = [
        {
            "run_at": run_at,
            "country": country,
            "year": year,
            "indicator": indicator,
            "value": (
                rng.choice(special_values)
                if rng.random() < 0.08
                else rng.randrange(3) / 2
            ),
        }
        for run_at in [*run_timestamps, datetime(2025, 9, 1)]
        for country in [*_AREAS, "a1", "", None]
        for year in [*range(2000, 2025), 2**63 - 1, -(2**63)]
        for indicator in [*CORE_INDICATORS, "rate"]
        if rng.random() < 0.7
    ]
    return rows + rng.choices(rows, k=300)


def simulate_panel(
    n_countries: int,
    n_years: int,
    persistence: float = 0.0,
    missing: float = 0.15,
    seed: int = 0,
) -> pd.DataFrame:
    """Simulate a wide panel where inflation depends on the other indicators and a country effect."""
    rng = np.random.default_rng(seed)
    country_effects = 2 * rng.normal(size=n_countries)
    inflation, yearly_dfs = country_effects, []
    for year in range(1990, 2000 + n_years):
        regressors = (
            rng.normal(size=(n_countries, 3)) + [6, 2, 3] + country_effects[:, None] / 5
        )
        shocks = rng.normal(size=n_countries)
        inflation = (
            persistence * inflation
            + regressors @ [-0.3, 0.2, 0.6]
            + country_effects
            + shocks
        )
        year_df = pd.DataFrame(
            np.column_stack([inflation, regressors]), columns=CORE_INDICATORS
        )
        yearly_dfs.append(
            year_df.assign(country=[f"C{n}" for n in range(n_countries)], year=year)
        )
    panel = pd.concat(yearly_dfs[-n_years:])[["country", "year", *CORE_INDICATORS]]
    return panel[rng.random(len(panel)) >= missing].reset_index(drop=True)
