"""Tests for file parsing. All file contents, valid or corrupt, are synthetic."""

import csv
import io
import os
from contextlib import chdir
from decimal import Decimal
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from covershift.functions.text import parse_bigint
from covershift.operators.sheets import unpivot_matrix
from covershift.schemas import conform_to_schema
from covershift.session import shared_folder
from covershift.sources import dbase, spreadsheets
from covershift.sources.folders import ArchivedFiles, InputFolders, write_files
from covershift.sources.sheets import read_sheets
from tests import builders
from tests.builders import (
    COUNTY,
    START,
    as_dict,
    make_dbf,
    make_df,
    rat_path,
    collect_tuples,
)


def parse_rat_files(spark, files: dict[str, bytes]):
    return dbase.parse_dbf_files(
        make_df(spark, "rat_files", [(p, START, c) for p, c in files.items()])
    )


def path(index: int) -> str:
    return rat_path(COUNTY, "2024ed", 1000 + index, 2020)


def test_parse_bigint_accepts_only_integers_in_range(spark):
    expected = {
        "  12 ": 12,
        "12.000": 12,
        "-7.": -7,
        "+0012": 12,
        "1.23e+002": 123,
        "1200E-2": 12,
        "0.0e+000": 0,
        ".0": 0,
        "9223372036854775807": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
        "9007199254740993.000": 2**53 + 1,
    }
    non_numeric = [
        "",
        " ",
        "***",
        "n/a",
        "1 2",
        "12\n",
        "\t12",
        "0x10",
        "1d",
        "NaN",
        "١٢",
        "1e",
    ]
    fractional = ["12.5", "1e-1", "1e-30", "1." + "0" * 30 + "1", "0." + "9" * 25]
    out_of_range = ["9223372036854775808", "9.3e18", "1e400", "1e99999999999"]
    expected |= dict.fromkeys(non_numeric + fractional + out_of_range)
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert as_dict(df.withColumn("n", parse_bigint(df.text)), "text", "n") == expected


def test_read_rats_resolves_fields_by_name_and_preserves_record_numbers(spark):
    fields = [("Note", 200), ("Count", 19), ("Value2", 3), ("Value", 6)]
    records = [("é\r\n", 2**40, 1, 5), ("", 1, 1, 6), ("*", "1.23e+002", 1, "7.0")]
    records.append(("", "**", 1, ""))
    parsed_df = parse_rat_files(
        spark, {path(0): make_dbf(records, fields, deleted={1}, padding=263, end=b"")}
    )
    assert collect_tuples(parsed_df, "status", "n_live", "n_deleted") == [("ok", 3, 1)]
    assert collect_tuples(
        dbase.read_rats(parsed_df), "record_no", "code", "pixel_count"
    ) == [
        (1, 5, 2**40),
        (3, 7, 123),
        (4, None, None),
    ]


def test_reads_all_records_from_large_dbf(spark):
    counts = {code: code * 3 for code in range(70_000)}
    records_df = dbase.read_rats(parse_rat_files(spark, {path(0): make_dbf(counts)}))
    assert as_dict(records_df, "code", "pixel_count") == counts


def test_file_status_identifies_each_error_type(spark):
    valid_dbf = make_dbf({1: 2}, end=b"")
    cases = [
        (path(0), valid_dbf, "ok"),
        (path(1), make_dbf({}), "ok"),
        (path(2), b"", "empty"),
        (path(3), b"\x83" + valid_dbf[1:], "not_dbf"),
        (path(4), valid_dbf[:1], "truncated"),
        (path(5), valid_dbf[:-1], "truncated"),
        (path(6), valid_dbf[:4] + b"\xff" * 8 + valid_dbf[12:], "truncated"),
        (path(7), make_dbf({1: 2}, [("value", 4), ("Count", 4)]), "missing_field"),
        (path(8) + ".bak", valid_dbf, "ignored"),
        (path(9).upper(), valid_dbf, "ignored"),
        (path(9).replace("2024ed", "2022ed"), valid_dbf, "bad_path"),
        (path(9).replace(COUNTY, "else_10003", 1), valid_dbf, "bad_path"),
        ("extra/" + path(9), b"", "bad_path"),
    ]
    parsed_df = parse_rat_files(spark, {name: content for name, content, _ in cases})
    assert as_dict(parsed_df, "file_path", "status") == {
        name: status for name, _, status in cases
    }


def test_dbf_parsing_tolerates_random_corruption(spark):
    rng, files = Random(0), {}
    for i in range(3000):
        content = bytearray(make_dbf({1: 2, 3: 4}))
        for _ in range(rng.randrange(1, 6)):
            content[rng.randrange(len(content))] = rng.choice([0, 1, 13, 42, 128, 255])
        files[path(i)] = bytes(content)
    parsed_df = parse_rat_files(spark, files)
    n_live = sum(n for (n,) in collect_tuples(parsed_df, "n_live") if n)
    assert len(collect_tuples(dbase.read_rats(parsed_df))) == n_live > 0


def test_csv_parsing_matches_stdlib_csv_reader(spark):
    rng = Random(0)
    tokens = ["x", "é", " ", ",", ",", '"', '""', "\n", "\r\n", "\\", "$1"]
    texts = [
        "b,a\n" + "".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(2000)
    ]
    texts.append('b,a\n"' + 'long, ""text""\n' * 8000 + '",z')
    expected = []
    for i, text in enumerate(texts):
        records = [
            [*fields, ""]
            for fields in csv.reader(io.StringIO(text, newline=""))
            if fields
        ]
        expected += [(f"{i}", n, r[1], r[0]) for n, r in enumerate(records) if n]
    files_df = make_df(
        spark, "csv_files", [(f"{n}", START, "\ufeff" + t) for n, t in enumerate(texts)]
    )
    records = spreadsheets.read_records(files_df, first="a", second="b")
    assert collect_tuples(records, "file_path", "line_no", "first", "second") == sorted(
        expected
    )


def test_reports_missing_columns_per_spreadsheet(spark):
    texts = {"whole": "class,value", "case": "Value,class\n1,A", "blank": ""}
    files_df = make_df(
        spark, "csv_files", [(name, START, text) for name, text in texts.items()]
    )
    incomplete_df = spreadsheets.find_files_missing_columns(
        files_df, spreadsheets.LOOKUP_COLUMNS
    )
    assert collect_tuples(incomplete_df) == [
        ("blank", "value,class"),
        ("case", "value"),
    ]


def test_unpacking_round_trips_safe_files_and_reports_unsafe_paths(spark):
    safe = {
        "a/u/input/x.dbf": b"1",
        "a/_u/.é %20:*.gz": b"2",
        "a/u/empty": b"",
        "b/top": b"3",
    }
    safe["loose"] = b"4"
    unsafe = dict.fromkeys(
        ["../out", "a/../../out", "/abs", "a//b", "a/" + "x" * 300], b"5"
    )
    rows = [(name, START, content) for name, content in (safe | unsafe).items()]
    archive = ArchivedFiles(make_df(spark, "rat_files", rows))
    shared_dir = Path(urlparse(shared_folder(spark)).path)
    existing_dirs = set(shared_dir.glob("covershift-*"))
    with archive.unpacked() as folders:
        assert as_dict(folders.read(), "file_path", "content") == safe
        assert collect_tuples(folders.read(".dbf"), "file_path") == [
            ("a/u/input/x.dbf",)
        ]
    assert as_dict(archive.unsafe(), "file_path", "content") == unsafe
    assert (
        set(shared_dir.glob("covershift-*")) == existing_dirs
        and not (shared_dir / "out").exists()
    )


def test_reports_unreadable_files_and_folders_without_failing(spark, tmp_path):
    readable, unreadable = (tmp_path / path(i) for i in (0, 1))
    readable.parent.mkdir(parents=True)
    readable.write_bytes(make_dbf({1: 2}))
    # Root bypasses permissions, so use a file no user can read and a path too long to list.
    unreadable.symlink_to("/proc/self/mem")
    with chdir(tmp_path / "2024ed"):
        for name in ["deep", *["x" * 250] * 17]:
            os.mkdir(name)
            os.chdir(name)
    parsed_df = dbase.parse_dbf_files(
        InputFolders.under(spark, str(tmp_path)).read(".dbf")
    )
    expected = {path(0): "ok", path(1): "unreadable", "2024ed/deep": "unreadable"}
    assert as_dict(parsed_df, "file_path", "status") == expected


def test_fetch_is_restricted_to_edition_folders(spark, tmp_path):
    (tmp_path / "new" / "u").mkdir(parents=True)
    (tmp_path / "new" / "u" / "file").write_bytes(b"in")
    (tmp_path / "outside").write_bytes(b"out")
    paths = [
        "e/u/file",
        "e/u/gone",
        "e/u",
        "e/../outside",
        "other/u/file",
        "absent/u/file",
    ]
    folders = InputFolders(
        spark, {"e": f"{tmp_path}/new", "absent": f"{tmp_path}/none"}
    )
    fetched_df = folders.fetch(
        spark.createDataFrame([(p,) for p in paths], "file_path string")
    )
    assert as_dict(fetched_df, "file_path", "content") == dict.fromkeys(paths) | {
        "e/u/file": b"in"
    }


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = make_df(spark, "rat_files", [("../escaped", START, b"")])
    with pytest.raises(PySparkException, match="unsafe path"):
        write_files(files_df, str(tmp_path / "new")).collect()


def test_sheets_are_read_by_column_name_and_require_all_class_columns(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        "decrease,roa,gra,mar,wat,note,row_ord,row_label,sheet,unit_id\n"
        ",-0.0002,0,0,0.0002,x,7,Net Change,2013-2018-2024-b,u\n"
    )
    axis = builders.legend(spark).axis
    sheet_df = spark.read.csv(str(tmp_path), header=True)
    assert collect_tuples(
        unpivot_matrix(sheet_df, axis), "edition", "late_year", "col_label", "acres"
    ) == [
        ("2024-b", 2018, "GRA", 0),
        ("2024-b", 2018, "MAR", 0),
        ("2024-b", 2018, "ROA", -0.0002),
        ("2024-b", 2018, "WAT", 0.0002),
    ]
    with pytest.raises(ValueError, match="no column for mar"):
        unpivot_matrix(sheet_df.drop("mar"), axis)
    schema = StructType.fromDDL("wat decimal(9, 4), row_ord int")
    files_df = spreadsheets.read_csv_files(spark, str(tmp_path))
    assert collect_tuples(read_sheets(files_df, schema)) == [(Decimal("0.0002"), 7)]
    with pytest.raises(PySparkException, match="sheet.csv lacks the columns ice"):
        read_sheets(files_df, schema.add("ice", "double")).collect()


def test_conform_to_schema_reports_all_mismatches(spark):
    years_df = spark.createDataFrame([], "unit_id string, t1 string, t2 int")
    with pytest.raises(
        ValueError, match="t1 should be int but is string; t3 .* is missing"
    ):
        conform_to_schema(years_df, "mapped_years")
