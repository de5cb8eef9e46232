"""Test cases for transition matrices, area totals and derived statistics."""

from itertools import product
from math import log

from tests.builders import COUNTY
from tests.worked import (
    M2_PER_ACRE,
    FIFTY_ACRES_IN_PIXELS,
    NEW,
    OTHER_COUNTY,
    make_tile_rows,
)

LABELS = ("WAT", "MAR", "GRA", "ROA")
ACRES_PER_PIXEL = 1 / M2_PER_ACRE
ONE_RASTER = {
    "rat_rows": make_tile_rows(
        {
            23: FIFTY_ACRES_IN_PIXELS,
            123: 3 * FIFTY_ACRES_IN_PIXELS,
            31: 1,
            3: FIFTY_ACRES_IN_PIXELS,
            12: None,
            80: FIFTY_ACRES_IN_PIXELS,
            999: FIFTY_ACRES_IN_PIXELS,
        }
    )
}
OUT_OF_STATE_COUNTY = "char_24001"
YEARS = [
    (COUNTY, 2013, 2018, 2021),
    (OTHER_COUNTY, 2010, 2013, 2018),
    (OUT_OF_STATE_COUNTY, 2013, 2018, None),
]


def decode_transitions():
    rows = make_tile_rows(
        {
            23: FIFTY_ACRES_IN_PIXELS,
            3: None,
            80: 0,
            81: FIFTY_ACRES_IN_PIXELS,
            999: 1,
            None: 5,
        }
    )
    rows += make_tile_rows({23: FIFTY_ACRES_IN_PIXELS}, number=2)
    return {"rat_rows": rows}, [
        (*NEW, 23, 2 * FIFTY_ACRES_IN_PIXELS, 100, "Marsh", "Grass", "MAR", "GRA"),
        (*NEW, 3, None, None, "Grass", None, "GRA", "GRA"),
        (*NEW, 80, 0, 0, "Grass", "Lava", "GRA", "Lava"),
        (*NEW, 81, FIFTY_ACRES_IN_PIXELS, 50, None, None, None, None),
        (*NEW, 999, 1, ACRES_PER_PIXEL, None, None, None, None),
    ]


def transition_cells():
    cells = [("MAR", "GRA", 2, 100), ("GRA", "WAT", 1, 0.0002), ("GRA", "GRA", 1, 50)]
    return ONE_RASTER, [(*NEW, *cell) for cell in cells]


def densify_cells():
    acres = {("MAR", "GRA"): 100, ("GRA", "WAT"): 0.0002}
    return ONE_RASTER, [
        (*NEW, from_label, to_label, row, column, acres.get((from_label, to_label), 0))
        for (row, from_label), (column, to_label) in product(
            enumerate(LABELS, start=1), repeat=2
        )
    ]


def net_change():
    marginal_totals = [
        (0, 0.0002, 0.0002),
        (100, 0, -100),
        (0.0002, 100, 99.9998),
        (0, 0, 0),
    ]
    return ONE_RASTER, [
        (*NEW, label, *totals)
        for label, totals in zip(LABELS, marginal_totals, strict=True)
    ]


def total_change():
    return ONE_RASTER, [(*NEW, 100.0002)]


def matrix_sheets():
    sheet_rows = [
        ("WAT", 1, 0, 0, 0, 0, 0),
        ("MAR", 2, 0, 0, 100, 0, 100),
        ("GRA", 3, 0.0002, 0, 0, 0, 0.0002),
        ("ROA", 4, 0, 0, 0, 0, 0),
        ("Increase", 5, 0.0002, 0, 100, 0, 100.0002),
        ("Decrease", 6, 0, 100, 0.0002, 0, None),
        ("Net Change", 7, 0.0002, -100, 99.9998, 0, None),
    ]
    return ONE_RASTER, [(COUNTY, "2013-2018-2024ed", *row) for row in sheet_rows]


def early_totals():
    totals = [
        ("Marsh", 4 * FIFTY_ACRES_IN_PIXELS, 200),
        ("Grass", 2 * FIFTY_ACRES_IN_PIXELS + 1, 100 + ACRES_PER_PIXEL),
        ("Water", 0, 0),
    ]
    return ONE_RASTER, [(*NEW, *total) for total in totals]


def late_totals():
    totals = [
        ("Grass", 5 * FIFTY_ACRES_IN_PIXELS, 250),
        ("Water", 1, ACRES_PER_PIXEL),
        ("Marsh", 0, 0),
        ("Lava", FIFTY_ACRES_IN_PIXELS, 50),
    ]
    return ONE_RASTER, [(*NEW, *total) for total in totals]


def period_totals():
    return ONE_RASTER, [
        (*NEW, "Grass", 100 + ACRES_PER_PIXEL, 250),
        (*NEW, "Lava", 0, 50),
        (*NEW, "Marsh", 200, 0),
        (*NEW, "Water", 0, ACRES_PER_PIXEL),
        (*NEW, "Total Acres", 300 + ACRES_PER_PIXEL, 300 + ACRES_PER_PIXEL),
    ]


def merge_period_totals():
    sheets = {
        "2022ed": {"Water": (0, 0), "Total Acres": (0, 0)},
        "2024ed": {
            "Grass": (50, 0, 0, 0),
            "Road": (0, 50, 50, 50),
            "Total Acres": (50,) * 4,
        },
    }
    return {
        "rat_rows": make_tile_rows(
            {34: FIFTY_ACRES_IN_PIXELS}, {1: None}, {4: FIFTY_ACRES_IN_PIXELS}
        )
    }, [
        (COUNTY, edition, f"{year_period}_{edition}", cover_class, acres)
        for edition, sheet in sheets.items()
        for cover_class, row in sheet.items()
        for year_period, acres in zip(
            ("2013_1318", "2018_1318", "2018_1821", "2021_1821"), row
        )
    ]


def totals_sheets():
    rows = make_tile_rows(
        {80: FIFTY_ACRES_IN_PIXELS}, {3: 2 * FIFTY_ACRES_IN_PIXELS, 1: None}
    ) + make_tile_rows({3: FIFTY_ACRES_IN_PIXELS}, unit=OUT_OF_STATE_COUNTY)
    header = "2013_1318_2022ed,2013_1318_2024ed,2018_1318_2022ed,2018_1318_2024ed,"
    header += "2018_1821_2024ed,2021_1821_2024ed"
    return {"rat_rows": rows, "mapped_years": YEARS}, [
        (COUNTY, "Grass", 1, header, 100, 50, 100, 0, None, None),
        (COUNTY, "Lava", 2, header, 0, 0, 0, 50, None, None),
        (COUNTY, "Water", 3, header, 0, 0, 0, 0, None, None),
        (COUNTY, "Total Acres", 4, header, 100, 50, 100, 50, None, None),
    ]


def transition_areas():
    counts = {
        23: FIFTY_ACRES_IN_PIXELS,
        123: FIFTY_ACRES_IN_PIXELS,
        2: 6 * FIFTY_ACRES_IN_PIXELS,
        3: FIFTY_ACRES_IN_PIXELS,
        33: FIFTY_ACRES_IN_PIXELS,
        80: FIFTY_ACRES_IN_PIXELS,
        12: 0,
        13: None,
    }
    return {"rat_rows": make_tile_rows(counts)}, [
        (*NEW, "MAR", "GRA", 2 * FIFTY_ACRES_IN_PIXELS, 100, 0.25, 0.5),
        (*NEW, "MAR", "MAR", 6 * FIFTY_ACRES_IN_PIXELS, 300, 0.75, 1),
        (*NEW, "GRA", "GRA", 2 * FIFTY_ACRES_IN_PIXELS, 100, 1, 0.5),
    ]


def top_transitions():
    area_multipliers = {43: 2, 143: 2, 34: 2, 41: 1, 21: 1, 14: 1, 12: 1, 3: 99}
    counts = {
        code: multiplier * FIFTY_ACRES_IN_PIXELS
        for code, multiplier in area_multipliers.items()
    }
    return {"rat_rows": make_tile_rows(counts, old={3: 9, 12: 0, 13: None})}, [
        (*NEW, 1, "ROA", "GRA", 200, 0.4, 0.4),
        (*NEW, 2, "GRA", "ROA", 100, 0.2, 0.6),
        (*NEW, 3, "WAT", "MAR", 50, 0.1, 0.7),
        (*NEW, 4, "WAT", "ROA", 50, 0.1, 0.8),
        (*NEW, 5, "MAR", "WAT", 50, 0.1, 0.9),
    ]


def annual_class_change():
    return {
        "rat_rows": make_tile_rows(
            {
                3: 3 * FIFTY_ACRES_IN_PIXELS,
                34: FIFTY_ACRES_IN_PIXELS,
                1: 0,
                2: None,
                80: FIFTY_ACRES_IN_PIXELS,
            }
        )
    }, [
        (*NEW, "Grass", 200, 50, 0, -10, -0.05),
        (*NEW, "Road", 0, 0, 50, 10, None),
    ]


def cover_projection():
    # Half of Grass transitions to Road at each step. Road has no initial area, so it is an absorbing state.
    expected = []
    for step in range(1, 11):
        acres = {
            "Water": 0,
            "Marsh": 0,
            "Grass": 50 / 2**step,
            "Road": 100 - 50 / 2**step,
        }
        expected += [
            (COUNTY, step, cover_class, 2018 + 5 * step, acres[cover_class])
            for cover_class in acres
        ]
    return {
        "rat_rows": make_tile_rows(
            {3: FIFTY_ACRES_IN_PIXELS, 34: FIFTY_ACRES_IN_PIXELS},
            {12: FIFTY_ACRES_IN_PIXELS},
            {3: None, 80: 9},
        )
    }, expected


def state_change_rollup():
    rows = make_tile_rows(
        {
            43: FIFTY_ACRES_IN_PIXELS,
            143: FIFTY_ACRES_IN_PIXELS,
            12: 2 * FIFTY_ACRES_IN_PIXELS,
        }
    ) + make_tile_rows({43: FIFTY_ACRES_IN_PIXELS}, unit=OTHER_COUNTY)
    rows += make_tile_rows(
        {43: 4 * FIFTY_ACRES_IN_PIXELS, 12: 0}, second={43: 9}, unit=OUT_OF_STATE_COUNTY
    ) + make_tile_rows({43: 9}, unit="unlisted")
    return {"rat_rows": rows, "mapped_years": YEARS}, [
        ("10", "2024ed", "T1-T2", "ROA", "GRA", 100, 1, 0.5),
        ("10", "2024ed", "T1-T2", "WAT", "MAR", 100, 1, 0.5),
        ("10", "2024ed", "T2-T3", "ROA", "GRA", 50, 1, 1),
        ("24", "2024ed", "T1-T2", "ROA", "GRA", 200, 1, 1),
        ("ALL", "2024ed", "T1-T2", "ROA", "GRA", 300, 2, 0.75),
        ("ALL", "2024ed", "T1-T2", "WAT", "MAR", 100, 1, 0.25),
        ("ALL", "2024ed", "T2-T3", "ROA", "GRA", 50, 1, 1),
    ]


def state_class_totals():
    rows = make_tile_rows({80: FIFTY_ACRES_IN_PIXELS, 1: 0, 999: 9}) + make_tile_rows(
        {3: 2 * FIFTY_ACRES_IN_PIXELS, 2: None}, second={3: 9}, unit=OUT_OF_STATE_COUNTY
    )
    state_totals = [
        *[
            ("10", "Grass", 50, 0, -50),
            ("10", "Lava", 0, 50, 50),
            ("10", "Total Acres", 50, 50, 0),
        ],
        *[("24", "Grass", 100, 100, 0), ("24", "Total Acres", 100, 100, 0)],
        *[("ALL", "Grass", 150, 100, -50), ("ALL", "Lava", 0, 50, 50)],
        ("ALL", "Total Acres", 150, 150, 0),
    ]
    expected = [(state, "2024ed", "T1-T2", *rest) for state, *rest in state_totals]
    return {"rat_rows": rows, "mapped_years": YEARS}, expected


def edition_bias_model():
    # A fit requires 30 tiles and 10 distinct values. Code 13 is one tile short; code 14 is one value short.
    rows = []
    for tile_number in range(30):
        old_counts = {
            12: tile_number % 10 + 1,
            13: tile_number or None,
            14: tile_number % 9 + 1,
        }
        new_counts = {code: 3 * (count or 1) ** 2 for code, count in old_counts.items()}
        rows += make_tile_rows(new_counts, old_counts, number=tile_number)
    return {"rat_rows": rows}, [("WAT", "MAR", 30, 2, log(3), 1)]
