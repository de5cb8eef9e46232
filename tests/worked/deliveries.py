"""Test cases for delivery ingestion, completeness checks and fix tracking."""

from tests.builders import (
    COUNTY,
    START,
    make_dbf,
    fix_row,
    hours_after_start,
    lookup_rows,
    rat_path,
)
from tests.worked import (
    M2_PER_ACRE,
    FIFTY_ACRES_IN_PIXELS,
    NEW,
    OLD,
    OTHER_COUNTY,
    SECOND,
    make_tile_rows,
)


def area_accounting():
    rows = make_tile_rows(
        {None: 1, 999: 2, 81: 4, 80: 8, 3: 16, 33: 32, 34: 37, 12: None}, {3: None}
    )
    return {"rat_rows": rows}, [
        (*NEW, 7, 8, 48, 37, 100, 0.15),
        (*OLD, 0, 0, 0, 0, 0, None),
    ]


def unusable_codes():
    rows = make_tile_rows([(999, 5), (999, 5)], unit="b") + make_tile_rows(
        {999: 9, 80: 2}, unit="c"
    )
    rows += make_tile_rows({999: 10, 81: None, 3: 1, None: 3}, unit="a")
    return {"rat_rows": rows}, [
        ("2024ed", 999, "not_in_lookup", None, 4, 3, 29, "a"),
        ("2024ed", 81, "no_label", None, 1, 1, 0, "a"),
        ("2024ed", 80, "class_not_configured", "Grass to Lava", 1, 1, 2, "c"),
    ]


def shared_label_gap():
    rows = make_tile_rows(
        {
            23: 2 * FIFTY_ACRES_IN_PIXELS,
            123: 0,
            43: FIFTY_ACRES_IN_PIXELS,
            143: None,
            3: FIFTY_ACRES_IN_PIXELS,
            33: FIFTY_ACRES_IN_PIXELS,
        }
    )
    return {"rat_rows": rows}, [(*NEW, "MAR", "GRA", 2, 100, 50, 50)]


def middle_year_consistency():
    rows = make_tile_rows(
        {13: 60, 3: 40, 4: 1000, 2: None, 999: 5},
        {3: 1},
        {34: 99, 4: 989, 1: FIFTY_ACRES_IN_PIXELS},
    )
    period_pair_key = (COUNTY, "2024ed", 2013, 2018, 2021)
    return {"rat_rows": rows}, [
        (*period_pair_key, "Grass", 100, 99, -1 / M2_PER_ACRE, True),
        (*period_pair_key, "Road", 1000, 989, -11 / M2_PER_ACRE, False),
        (*period_pair_key, "Marsh", 0, 0, 0, True),
        (*period_pair_key, "Water", 0, FIFTY_ACRES_IN_PIXELS, 50, False),
    ]


def tile_coverage():
    rows = make_tile_rows({None: 1000, 999: 10}, {3: 990}, {3: 5})
    rows += make_tile_rows({3: 1011}, {3: 989}, number=2) + make_tile_rows(
        old={3: None}, number=3
    )
    tiles = [
        (1, COUNTY, 0, 0, 1000.0),
        (2, COUNTY, 1, 0, 1000.0),
        (3, COUNTY, 2, 0, None),
    ]
    return {
        "rat_rows": rows,
        "map_tiles": tiles,
        "mapped_years": [(COUNTY, 2013, 2018, None)],
    }, [
        (1, *SECOND, "unexpected", 5, None),
        (2, *NEW, "excess", 1011, 1000),
        (2, *OLD, "short", 989, 1000),
        (3, *NEW, "missing", None, None),
        (3, *OLD, "no_area", 0, None),
    ]


def reconcile_files_with_rows():
    file_only_key = (OTHER_COUNTY, *NEW[1:])
    files = {
        NEW: make_dbf({3: 100, 4: 5}),
        OLD: make_dbf({3: 97, 4: 3}),
        SECOND: b"",
        file_only_key: make_dbf({3: 8}),
    }
    return {
        "rat_rows": make_tile_rows({3: 100, None: 9, 1: None}, {3: 100}, {3: 7}),
        "rat_files": [
            (rat_path(*raster_key), START, content)
            for raster_key, content in files.items()
        ],
    }, [
        (*NEW, 105, 100, 5, 1, "agrees"),
        (*OLD, 100, 100, 6, 1, "differs"),
        (*SECOND, 0, 7, 7, 1, "tiles_only"),
        (*file_only_key, 8, 0, 8, 1, "file_only"),
    ]


def lookup_drift():
    lookup_csv = "value,class\n1,Water\n1,Ice\n2,marsh\n4,\n5,Lava\nx,Grass\n"
    return {
        "change_lookup": lookup_rows({1: "Water", 2: "Marsh", 3: "Grass", 4: None}),
        "csv_files": [
            ("lookups/a", START, lookup_csv),
            ("lookups/b", START, "value,class\nx,Grass"),
        ],
        "rat_rows": make_tile_rows({2: FIFTY_ACRES_IN_PIXELS})
        + make_tile_rows({2: FIFTY_ACRES_IN_PIXELS, 3: None}, unit=OTHER_COUNTY),
    }, [
        ("lookups/a", 2, "relabelled", "Marsh", "marsh", 2, 100),
        ("lookups/a", 3, "removed", "Grass", None, 1, 0),
        ("lookups/a", 5, "added", None, "Lava", 0, 0),
    ]


def rat_manifest():
    misnamed_path = rat_path(*OLD).replace("20132018_v2", "2013_2018")
    files = {rat_path(*NEW): b"x", rat_path(*SECOND): b"", misnamed_path: b"x"}
    files |= {
        misnamed_path.replace("2013_", "2014_"): b"x",
        f"2022ed/{COUNTY}/input/a.txt": b"x",
    }
    return {
        "mapped_years": [(COUNTY, 2013, 2018, 2021), (OTHER_COUNTY, 2013, None, 2021)],
        "rat_files": [(path, START, content) for path, content in files.items()],
    }, [
        (*NEW, rat_path(*NEW), "present", None),
        (*SECOND, rat_path(*SECOND), "empty", None),
        (*OLD, rat_path(*OLD), "missing", misnamed_path),
    ]


def missing_inputs():
    tables, manifest = rat_manifest()
    return tables, manifest[1:]


def load_lookup_files():
    lookup_csv = '\ufeffclass,note,value\r\nA to B to C,"x,\ny", 12.0\r\n\r\n'
    lookup_csv += " A,,12\r\n,,7\r\nB To C,,1.5\r\nD"
    files = {
        "lookups/a": lookup_csv,
        "lookups/b": "Value,class\n1,A",
        "lists/c": "value,class\n1,A",
    }
    return {"csv_files": [(path, START, text) for path, text in files.items()]}, [
        ("lookups/a", 1, 12, "A", "B to C", "ok"),
        ("lookups/a", 2, 12, " A", None, "repeated_code"),
        ("lookups/a", 3, 7, None, None, "ok"),
        ("lookups/a", 4, None, "B To C", None, "bad_code"),
        ("lookups/a", 5, None, "D", None, "bad_code"),
    ]


def read_unit_years():
    years_csv = "co_fips,T1,T2,T3\na,2013.0,2018,\n,2013,2018,2021\nb,213,2018,2021\nc,2013,2018,2018\n"
    return {"csv_files": [("dates/a", START, years_csv + "d,2013,2018,n/a")]}, [
        ("dates/a", 1, "a", 2013, 2018, None, None),
        ("dates/a", 2, "", 2013, 2018, 2021, "no_county"),
        ("dates/a", 3, "b", None, 2018, 2021, "bad_year"),
        ("dates/a", 4, "c", 2013, 2018, 2018, "years_out_of_order"),
        ("dates/a", 5, "d", 2013, 2018, None, "bad_year"),
    ]


def fix_outcomes():
    current_fix = fix_row(
        5, {23: 2, 123: 1, 43: None, 31: 4, 12: 9}, hours_after_start(1)
    )
    fixes = [
        current_fix,
        current_fix,
        fix_row(4, {}, hours_after_start(1)),
        fix_row(9, {}, hours_after_start(0)),
    ]
    fixes.append(fix_row(1, {}, START, tile=2))
    rows = make_tile_rows([(23, 5), (23, 5), (43, 7), (32, None)]) + make_tile_rows(
        {32: 1}, number=2
    )
    return {"rat_rows": rows + make_tile_rows({23: 1}, number=3), "rat_fixes": fixes}, [
        (1, *NEW, "MAR", "GRA", 5, "invalid", 10, 3, "remains"),
        (1, *NEW, "ROA", "GRA", 5, "unlikely", 7, 0, "cleared"),
        (1, *NEW, "GRA", "WAT", 5, "unlikely", 0, 4, "new"),
        (2, *NEW, "GRA", "MAR", 1, "invalid", 1, 0, "cleared"),
    ]


def fix_history():
    latest_fix = fix_row(5, {1: 2, 2: None, 3: 4}, hours_after_start(1))
    fixes = [
        latest_fix,
        latest_fix,
        fix_row(4, {}, hours_after_start(1)),
        fix_row(9, {1: 8}, START),
        fix_row(1, {1: 3}, START, tile=2),
    ]
    return {
        "rat_rows": make_tile_rows([(3, 5), (3, 5), (None, None)]),
        "rat_fixes": fixes,
    }, [
        (9, 1, *NEW, 1, START, hours_after_start(1), False, 8, 10),
        (4, 1, *NEW, 2, hours_after_start(1), hours_after_start(1), True, 0, 8),
        (5, 1, *NEW, 3, hours_after_start(1), None, False, 6, 0),
        (1, 2, *NEW, 1, START, None, False, 3, None),
    ]
