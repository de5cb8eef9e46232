"""Tests for reviewing folders on disk, checked against a hand-calculated county report.

202,343 pixels are exactly 50 acres. The counties, counts and corrupt files are synthetic.
"""

import zipfile
from dataclasses import replace
from itertools import pairwise, product
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pytest import approx

from covershift import cli
from covershift.plans.folder_review import FolderReview
from covershift.settings import STANDARD_CLASSES, RuleGroup, Settings
from tests.builders import (
    NEW_FIRST_PERIOD,
    NEW_SECOND_PERIOD,
    OLD_FIRST_PERIOD,
    as_dict,
    make_dbf,
    rat_path,
    collect_tuples,
)

COUNTS = {
    NEW_FIRST_PERIOD: {
        1: 2023430,
        5: 4046860,
        205: 202343,
        501: 1,
        509: 607029,
        909: 404686,
        9999: 77,
    },
    NEW_SECOND_PERIOD: {1: 2023431, 5: 4046860, 9: 1011715, 502: 202343},
    OLD_FIRST_PERIOD: {1: 2023430, 5: 4046860, 509: 809372, 905: 202343},
}
YEARS = """T3,co_fips,T1,T2
2021,good_10001,2013,2018
2021,twin_10003,2013.0,2018
2021,lost_10005,2013,2018
2021,torn_10007,2013,2018
,late_10009,2013,2018
"""
SHEETS = [
    "2013-2018-2022ed",
    "2013-2018-2024ed",
    "2018-2021-2024ed",
    "2013-2018_2024ed-2022ed",
    "LC_Totals",
]


def write_rat_file(root: Path, unit_id: str, raster: tuple, content: bytes) -> None:
    edition, _, relative_path = rat_path(unit_id, *raster).partition("/")
    path = root / f"edition {edition}" / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def deliver(root: Path) -> Path:
    for unit_id, (raster, counts) in product(
        ("good_10001", "twin_10003"), COUNTS.items()
    ):
        write_rat_file(root, unit_id, raster, make_dbf(counts))
    write_rat_file(root, "lost_10005", NEW_FIRST_PERIOD, b"")
    for raster, counts in COUNTS.items():
        write_rat_file(
            root,
            "torn_10007",
            raster,
            make_dbf(counts)[: 100 if raster == OLD_FIRST_PERIOD else None],
        )
    names = dict(enumerate(STANDARD_CLASSES, start=1))
    transitions = {
        100 * a + b: f"{names[a]} to {names[b]}" for a, b in product(names, repeat=2)
    }
    lines = [f"{label},{code}\n" for code, label in (names | transitions).items()]
    (root / "lookup.csv").write_text("class,value\n" + "".join(lines))
    (root / "years.csv").write_text(YEARS)
    (root / "settings.toml").write_text(
        f'lookup = "{root}/lookup.csv"\nyears = "{root}/years.csv"\noutput = "{root}/out"\n'
        f'[editions]\n2024ed = "{root}/edition 2024ed"\n2022ed = "{root}/edition 2022ed"\n'
    )
    return root / "settings.toml"


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> FolderReview:
    pipeline = FolderReview(
        spark, Settings.from_toml(deliver(tmp_path_factory.mktemp("delivery")))
    )
    pipeline.review("good_10001,lost_10005,torn_10007,late_10009,nope_00000,good_10001")
    return pipeline


def sheet(pipeline: FolderReview, sheet_name: str, unit_id: str = "good_10001") -> dict:
    report_df = pipeline.outputs["reports"].read(unit_id)
    return as_dict(
        report_df.where(report_df.sheet == sheet_name),
        "row_label",
        "col_label",
        "amount",
    )


def drop_zero_cells(cells: dict) -> dict:
    return {position: amount for position, amount in cells.items() if amount}


def test_change_matrix_sheet(finished):
    cells = sheet(finished, "2013-2018-2024ed")
    assert len(cells) == 13 * 13 + 4 * 13 + 1
    assert drop_zero_cells(cells) == {
        ("EMWT", "LVEG"): 50,
        ("LVEG", "WATR"): 0.0002,
        ("LVEG", "ROAD"): 150,
        ("EMWT", "Decrease"): 50,
        ("LVEG", "Decrease"): 150.0002,
        ("Increase", "WATR"): 0.0002,
        ("Increase", "LVEG"): 50,
        ("Increase", "ROAD"): 150,
        ("Increase", "Decrease"): 200.0002,
        ("Decrease", "EMWT"): 50,
        ("Decrease", "LVEG"): 150.0002,
        ("Net Change", "WATR"): 0.0002,
        ("Net Change", "EMWT"): -50,
        ("Net Change", "LVEG"): -100.0002,
        ("Net Change", "ROAD"): 150,
    }


def test_edition_difference_sheet(finished):
    acres = {
        ("EMWT", "LVEG"): 50,
        ("LVEG", "WATR"): 0.0002,
        ("LVEG", "ROAD"): -50,
        ("ROAD", "LVEG"): -50,
        ("EMWT", "Decrease"): 50,
        ("LVEG", "Decrease"): -49.9998,
        ("ROAD", "Decrease"): -50,
        ("Increase", "WATR"): 0.0002,
        ("Increase", "ROAD"): -50,
        ("Increase", "Decrease"): -49.9998,
        ("Decrease", "EMWT"): 50,
        ("Decrease", "LVEG"): -49.9998,
        ("Decrease", "ROAD"): -50,
        ("Net Change", "WATR"): 0.0002,
        ("Net Change", "EMWT"): -50,
        ("Net Change", "LVEG"): 49.9998,
    }
    ratios = {position: amount / 200.0002 for position, amount in acres.items()}
    assert drop_zero_cells(sheet(finished, "2013-2018_2024ed-2022ed")) == approx(ratios)


def test_totals_sheet(finished):
    labels = [
        "2013_1318_2022ed",
        "2013_1318_2024ed",
        "2018_1318_2022ed",
        "2018_1318_2024ed",
    ]
    labels += ["2018_1821_2024ed", "2021_1821_2024ed"]
    rows = {
        "Emergent Wetlands": [0, 50, 0, 0, 0, 50],
        "Impervious Roads": [50, 100, 200, 250, 250, 250],
        "Low Vegetation": [1200, 1150.000247, 1050, 1050, 1050, 1000],
        "Water": [500, 500, 500, 500.000247, 500.000247, 500.000247],
        "Total Acres": [1750, 1800.000247, 1750, 1800.000247, 1800.000247, 1800.000247],
    }
    expected = {
        (c, label): a for c in rows for label, a in zip(labels, rows[c], strict=True)
    }
    assert sheet(finished, "LC_Totals") == approx(expected, abs=1e-6)


def test_flags_invalid_and_unlikely_transitions(finished):
    flagged_df = finished.outputs["reports"].read().where("severity IS NOT NULL")
    assert collect_tuples(
        flagged_df, "sheet", "row_label", "col_label", "severity", "amount"
    ) == [
        ("2013-2018-2022ed", "ROAD", "LVEG", "unlikely", 50),
        ("2013-2018-2024ed", "EMWT", "LVEG", "invalid", 50),
        ("2013-2018-2024ed", "LVEG", "WATR", "unlikely", 0.0002),
        ("2018-2021-2024ed", "LVEG", "EMWT", "invalid", 50),
    ]


def test_reports_all_validation_errors_in_one_run(finished):
    request_problems_df = finished.outputs["request_problems"].read()
    assert collect_tuples(request_problems_df) == [(0, "nope_00000", "unknown_unit")]
    assert collect_tuples(finished.outputs["county_problems"].read()) == [
        ("late_10009", None, "bad_years"),
        ("lost_10005", rat_path("lost_10005", *OLD_FIRST_PERIOD), "missing"),
        ("lost_10005", rat_path("lost_10005", *NEW_FIRST_PERIOD), "empty"),
        ("lost_10005", rat_path("lost_10005", *NEW_SECOND_PERIOD), "missing"),
        ("torn_10007", rat_path("torn_10007", *OLD_FIRST_PERIOD), "truncated"),
    ]


def read_workbook(path: str) -> dict[str, dict]:
    """Return each sheet's cells as (value, fill colour, number format), keyed by row and column label."""
    with zipfile.ZipFile(path) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    declared_parts = {part.get("PartName") for part in parts["[Content_Types].xml"]}
    targets = {
        rel.get("Id"): rel.get("Target") for rel in parts["xl/_rels/workbook.xml.rels"]
    }
    styles = parts["xl/styles.xml"]
    formats = {
        f.get("numFmtId"): f.get("formatCode") for f in styles.find("{*}numFmts")
    }
    sheets = {}
    for entry in parts["xl/workbook.xml"].find("{*}sheets"):
        part = "xl/" + targets[next(v for k, v in entry.items() if k.endswith("}id"))]
        assert f"/{part}" in declared_parts
        header, *rows = parts[part].find("{*}sheetData")
        cells = sheets[entry.get("name")] = {}
        for row in rows:
            for header_cell, cell in zip(header[1:], row[1:], strict=False):
                style = styles.find("{*}cellXfs")[int(cell.get("s"))]
                fill = styles.find("{*}fills")[int(style.get("fillId"))].find(
                    ".//{*}fgColor"
                )
                cells[row[0].findtext(".//{*}t"), header_cell.findtext(".//{*}t")] = (
                    float(cell.findtext("{*}v")),
                    None if fill is None else fill.get("rgb"),
                    formats[style.get("numFmtId")],
                )
    return sheets


def test_workbook_matches_report_values_order_and_colours(finished):
    workbook = read_workbook(
        finished.outputs["workbooks"].read("good_10001").first().path
    )
    assert list(workbook) == SHEETS
    for name, cells in workbook.items():
        assert {position: cell[0] for position, cell in cells.items()} == sheet(
            finished, name
        )
        assert all(("%" in cell[2]) == ("ed-" in name) for cell in cells.values())
    matrix = workbook["2013-2018-2024ed"]
    labels = list(STANDARD_CLASSES.values())
    assert [row for row, col in matrix if col == "WATR"] == [
        *labels,
        *("Increase", "Decrease", "Net Change"),
    ]
    assert [col for row, col in matrix if row == "WATR"] == [*labels, "Decrease"]
    assert list(workbook["LC_Totals"])[-1] == ("Total Acres", "2021_1821_2024ed")
    assert {position: cell[1] for position, cell in matrix.items() if cell[1]} == {
        ("EMWT", "LVEG"): "FFFF1300",
        ("LVEG", "WATR"): "FFEDFF00",
    }


def test_rerun_overwrites_only_requested_counties(spark, tmp_path):
    settings_path = deliver(tmp_path)
    assert (
        cli.main(["review", str(settings_path), "--counties", "good_10001,twin_10003"])
        == 0
    )
    for unit_id in ("good_10001", "twin_10003"):
        write_rat_file(tmp_path, unit_id, NEW_SECOND_PERIOD, make_dbf({5: 4046860}))
    (tmp_path / "list.csv").write_text("rank,county\n1,twin_10003\n")
    county_file_args = [
        "--county-file",
        str(tmp_path / "list.csv"),
        "--column",
        "county",
    ]
    assert (
        cli.main(
            [
                "review",
                str(settings_path),
                "--counties",
                "good_10001",
                *county_file_args,
            ]
        )
        == 0
    )
    pipeline = FolderReview(spark, Settings.from_toml(settings_path))
    assert sheet(pipeline, "2018-2021-2024ed")["LVEG", "EMWT"] == 50
    assert drop_zero_cells(sheet(pipeline, "2018-2021-2024ed", "twin_10003")) == {}


def test_rerun_with_no_records_clears_county_report(spark, tmp_path):
    pipeline = FolderReview(spark, Settings.from_toml(deliver(tmp_path)))
    pipeline.review("good_10001,twin_10003")
    other_county_rows = collect_tuples(pipeline.outputs["reports"].read("twin_10003"))
    for raster in COUNTS:
        write_rat_file(tmp_path, "good_10001", raster, make_dbf({}))
    assert collect_tuples(pipeline.review("good_10001")) == []
    assert collect_tuples(pipeline.outputs["reports"].read()) == other_county_rows != []
    assert collect_tuples(pipeline.outputs["workbooks"].read(), "unit_id") == [
        ("twin_10003",)
    ]
    assert not (
        tmp_path / "out/counties/good_10001/good_10001_change_qa.xlsx"
    ).read_bytes()


@pytest.mark.parametrize(
    "command", [["review", "--counties", "next_10011"], ["review-delivered"]]
)
def test_custom_editions_and_measures_with_four_years(spark, tmp_path, command):
    settings_path = deliver(tmp_path)
    settings_path.write_text(
        settings_path.read_text().partition("[editions]")[0]
        + f'[editions]\n2026ed = "{tmp_path}/new/edition 2026ed"\n'
        + f'2024ed = "{tmp_path}/new/edition 2024ed"\n'
        + '[edition_years]\n2026ed = ["T1", "T2", "T3", "T4"]\n2024ed = ["T1", "T2", "T3"]\n'
        + '[measures]\npixel_area_m2 = 100\nshared_codes = "sum"\nmin_ratio = 0.9\n'
    )
    (tmp_path / "years.csv").write_text(
        "co_fips,T1,T2,T3,T4\nnext_10011,2013,2018,2021,2025\n"
    )
    with (tmp_path / "lookup.csv").open("a") as lookup_file:
        lookup_file.write("Impervious Roads to Low Vegetation,7000\n")
    periods = list(pairwise((2013, 2018, 2021, 2025)))
    for period in periods:
        write_rat_file(
            tmp_path / "new",
            "next_10011",
            ("2026ed", *period),
            make_dbf({905: 202343, 7000: 607029}),
        )
    for period, count in zip(periods, (404686, 607029), strict=False):
        write_rat_file(
            tmp_path / "new",
            "next_10011",
            ("2024ed", *period),
            make_dbf({905: count, 1: count}),
        )
    options = ["--min-ratio", "0.5", "--min-share", "0.75"]
    assert cli.main([command[0], str(settings_path), *command[1:], *options]) == 0
    workbook = read_workbook(
        tmp_path / "out/counties/next_10011/next_10011_change_qa.xlsx"
    )
    assert len(workbook) == 3 + 2 + 2 + 1
    assert workbook["2018-2021_2026ed-2024ed"]["ROAD", "LVEG"][0] == 0.25
    assert workbook["LC_Totals"]["Total Acres", "2025_2125_2026ed"][0] == approx(20_000)
    report_df = (
        FolderReview(spark, Settings.from_toml(settings_path)).outputs["reports"].read()
    )
    assert collect_tuples(
        report_df.where("finding IS NOT NULL"), "sheet", "finding", "amount"
    ) == [
        ("2013-2018-2026ed", "inspect", 20_000),
        ("2013-2018_2026ed-2024ed", "differs", 0.5),
        ("2018-2021-2026ed", "inspect", 20_000),
        ("2021-2025-2026ed", "inspect", 20_000),
    ]


def test_colours_are_normalised_and_validated():
    colours = {
        RuleGroup("invalid", c, []).color for c in ("#CC0000", "cc0000", "FFCC0000")
    }
    assert colours == {"CC0000"}
    with pytest.raises(ValueError, match="'red' is not a colour"):
        RuleGroup("invalid", "red", [])


def test_custom_rules_without_class_list(spark, tmp_path):
    rules = [
        RuleGroup("invalid", "112233", [("Low Vegetation", "Water"), ("Lava", "Water")])
    ]
    settings = replace(Settings.from_toml(deliver(tmp_path)), classes={}, rules=rules)
    pipeline = FolderReview(spark, settings)
    assert collect_tuples(
        pipeline.review_all(batches=1), "unit_id", "status", "n_invalid", "change_acres"
    ) == [
        ("good_10001", "done", 1, 500.0002),
        ("late_10009", "bad_years", None, None),
        ("lost_10005", "missing_file", None, None),
        ("torn_10007", "bad_file", None, None),
        ("twin_10003", "done", 1, 500.0002),
    ]
    assert (
        sheet(pipeline, "2013-2018-2024ed")["Low Vegetation", "Impervious Roads"] == 150
    )
    assert collect_tuples(
        pipeline.outputs["rule_problems"].read(), "rule_no", "from_name"
    ) == [(2, "Lava")]


def test_failed_county_is_reprocessed_only_with_retry_flag(spark, tmp_path):
    settings_path = deliver(tmp_path)
    command = ["review-all", str(settings_path), "--batches", "1"]
    workbooks = FolderReview(spark, Settings.from_toml(settings_path)).outputs[
        "workbooks"
    ]
    assert cli.main(command) == 0
    initial_paths = as_dict(workbooks.read(), "unit_id", "path")
    write_rat_file(
        tmp_path, "torn_10007", OLD_FIRST_PERIOD, make_dbf(COUNTS[OLD_FIRST_PERIOD])
    )
    assert cli.main(command) == 0
    assert as_dict(workbooks.read(), "unit_id", "path") == initial_paths
    assert cli.main([*command, "--retry-failed"]) == 0
    changed = (
        as_dict(workbooks.read(), "unit_id", "path").items() ^ initial_paths.items()
    )
    assert [unit_id for unit_id, _ in changed] == ["torn_10007"]


def test_ingest_prints_record_and_rejected_file_counts(spark, tmp_path, capsys):
    assert cli.main(["ingest", str(deliver(tmp_path))]) == 0
    stdout = capsys.readouterr().out
    assert "rat_records: 41\nRejected files: 2\n" in stdout


@pytest.mark.parametrize(
    "arguments", [[], ["--county-file", "list.csv"], ["--column", "county"]]
)
def test_review_requires_county_arguments(tmp_path, capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["review", str(deliver(tmp_path)), *arguments])
    assert exc_info.value.code == 2
    assert "review needs --counties" in capsys.readouterr().err


def test_errors_identify_missing_columns_and_unknown_settings(spark, tmp_path):
    settings_path = deliver(tmp_path)
    (tmp_path / "years.csv").write_text("co_fips,T1,t2,T3\n")
    with pytest.raises(ValueError, match="lacks the columns T2"):
        FolderReview(spark, Settings.from_toml(settings_path)).review("good_10001")
    settings_path.write_text('outptu = "x"')
    with pytest.raises(ValueError, match="outptu"):
        Settings.from_toml(settings_path)


def test_workbook_name_is_configurable(spark, tmp_path):
    settings = replace(
        Settings.from_toml(deliver(tmp_path)), workbook_name="QA {county}.xlsx"
    )
    FolderReview(spark, settings).review("good_10001")
    assert [file.name for file in tmp_path.rglob("*.xlsx")] == ["QA good_10001.xlsx"]
    with pytest.raises(ValueError, match="have no folder"):
        replace(settings, workbook_name="../{county}.xlsx")
