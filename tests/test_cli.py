import json

import pytest

from panelmill.cli import main
from panelmill.queries.upkeep import revision_history
from panelmill.sources.panel_folder import COMPLETE, PanelFolder
from panelmill.sources.service import FetchError
from panelmill.sources.warehouse import Warehouse
from tests.compare import assert_rows

# Synthetic responses from a statistics service.
RESPONSE_BODIES = {
    "JOBS": "REF_AREA,MEASURE,TIME_PERIOD,OBS_VALUE\naa,M,2020,5.5\nBB,M,2020,6\n",
    "PRICES": "OBS_VALUE,TIME_PERIOD,MEASURE,REF_AREA\n1,2020,M,AA\n2,2020,M,AA\n",
}


@pytest.fixture
def options(spark, tmp_path):
    """Return CLI options for two feeds with ``file://`` URLs, so downloads need no network."""
    specs = []
    for name, body in RESPONSE_BODIES.items():
        file = tmp_path / "landed" / name / "format=csv"
        file.parent.mkdir(parents=True)
        file.write_text(body)
        spec_fields = {"name": name, "final_indicator": name, "out_file": f"{name}.csv"}
        specs.append(
            {**spec_fields, "url": f"file://{file}", "indicator_col": "MEASURE"}
        )
    (tmp_path / "feeds.json").write_text(json.dumps(specs))
    path_args = [
        "--feeds",
        str(tmp_path / "feeds.json"),
        "--out-dir",
        str(tmp_path / "out"),
    ]
    return [*path_args, "--indicators", *RESPONSE_BODIES]


@pytest.mark.parametrize(
    ("command", "suffix"),
    [("build", ""), ("build-sql", "_sql"), ("build --resume --files {}/landed", "")],
)
def test_builds_panel_from_downloads_or_files(
    spark, tmp_path, options, command, suffix
):
    main([*command.format(tmp_path).split(), *options])
    folder = PanelFolder(spark, tmp_path / "out", list(RESPONSE_BODIES), suffix)
    assert_rows(folder.read_wide(COMPLETE), [("AA", 2020, 5.5, 2.0)])


def test_failed_download_aborts_build_before_writing_output(tmp_path, options):
    feeds_path = tmp_path / "feeds.json"
    feeds_path.write_text(
        feeds_path.read_text().replace("JOBS/format", "absent/format")
    )
    with pytest.raises(FetchError):
        main(["build", *options])
    assert not (tmp_path / "out").exists()


def test_downloads_and_archived_builds_produce_revision_history(
    spark, tmp_path, options
):
    tables_dir = str(tmp_path / "tables")
    main(["download", "--tables", tables_dir, *options[:2]])
    main(["build", "--tables", tables_dir, "--archive", tables_dir, *options[2:]])
    revised_body = RESPONSE_BODIES["PRICES"].replace("\n2,2020,M,AA", "")
    (tmp_path / "landed" / "PRICES" / "format=csv").write_text(revised_body)
    main(["download", "--tables", tables_dir])
    main(["build", "--responses", tables_dir, "--archive", tables_dir, *options[2:]])

    history = revision_history(spark, tables_dir).where("country = 'AA'")
    expected = [("JOBS", 1, 5.5, 2), ("PRICES", 1, 2.0, 1), ("PRICES", 2, 1.0, 1)]
    assert_rows(history.select("indicator", "version", "value", "n_runs"), expected)
    assert_rows(
        Warehouse(spark, tables_dir).long(["PRICES"]), [("AA", 2020, "PRICES", 1.0)]
    )
