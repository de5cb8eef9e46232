"""A small dataset of edge cases. All data, including the corrupt files, is synthetic.

Values come from narrow ranges, so ties, duplicates and boundary values are common. The data is
skewed toward one county, and toward one delivery within it.
"""

import csv
import io
from itertools import combinations, product
from random import Random

import numpy as np

from tests import builders
from tests.builders import make_dbf, hours_after_start, rat_path

YEARS = {
    "alfa_10001": (2013, 2018, 2021),
    "brav_10003": (2013, 2018, 2021),
    "chár_24005": (2013, 2018, 2021),
    "delt_24007": (2010, 2013, 2018),
    "echo_24009": (2010, 2018, 2021),
    "foxt_51011": (2013, 2018, None),
    "golf_51013": (None, 2018, 2021),
    "hote_51015": (2018, 2013, 2021),
    "indi_51017": (2018, 2018, 2018),
    "juli_36019": (2013, 2018, 2021),
    "k l%_36021": (2013, 2018, 2021),
    "mike_36023": (2010, 2013, 2021),
    "typo_36025": (213, 2018, 2021),
    "_x": (2013, 2018, 2021),
}
UNITS = [*YEARS, "unli_42001"]
LABELS = builders.LABELS | {
    123: "Marsh to Grass",
    143: "Road to Grass",
    243: "Road to Grass",
    114: "Water to Road",
    70: "Water to Marsh to Grass",
    71: "water to Grass",
    72: "Grass to Road ",
    73: "Étang",
    74: "Grass to Snow, Ice",
    75: " to Grass",
    76: None,
}
RULES = [
    *builders.RULES,
    (5, "invalid", "CC0000", "Water", "Road"),
    (9, "unlikely", "EEDD00", "Water", "Road"),
    (6, "invalid", "CC0000", "Road", "Road"),
    (7, "unlikely", "FFEE00", "road", "Marsh"),
]
CODES = [*LABELS, None, -1, 2**32]
COUNTS = [None, 0, 1, 1, 2, 3, 100, 4046, 4047, 8094, 202343]


def _random_count(rng: Random) -> int | None:
    return rng.choice([*COUNTS, *(rng.randrange(50_000) for _ in range(8))])


def _random_rasters(rng: Random, unit: str) -> list[tuple]:
    t1, t2, t3 = YEARS.get(unit, (2013, 2018, 2021))
    standard_rasters = [("2022ed", t1, t2), ("2024ed", t1, t2), ("2024ed", t2, t3)]
    standard_rasters = [
        r
        for r in standard_rasters
        if None not in r and 999 < r[1] < r[2] and rng.random() < 0.92
    ]
    periods = combinations((2010, 2013, 2018, 2021), 2)
    all_rasters = [(e, *p) for e, p in product(("2022ed", "2024ed", "2026ed"), periods)]
    return sorted(
        {*standard_rasters, *rng.sample(all_rasters, rng.choice([0, 0, 2, 9]))}
    )


def _random_tiles(rng: Random) -> list[tuple]:
    locations = [
        (unit, x, y)
        for unit in UNITS
        for x, y in product(range(-2, 4) if unit == UNITS[0] else range(2), repeat=2)
        if rng.random() < 0.9
    ]
    areas = [None, 0.0, 100.0, 250_000.0, 1e12]
    return [
        (n, *location, rng.choice(areas))
        for n, location in enumerate(locations, start=1)
    ]


def _rows(rng: Random, deliveries: list[tuple]) -> list[tuple]:
    rows = []
    for delivery in deliveries:
        made_at = hours_after_start(
            3 * rng.randrange(40) + rng.choice([0, 0, 1e-6 / 3600])
        )
        codes = rng.sample(CODES, rng.choice([1, 2, 12, 25, 30]))
        rows += [(*delivery, code, _random_count(rng), made_at) for code in codes]
    rows += [(*deliveries[-1], 3, 2**33, hours_after_start(0))]
    rows += builders.rat_rows({76: 5, None: 7}, unit="void_42003")
    rows += builders.rat_rows(
        {23: None, 3: 0}, builders.NEW_SECOND_PERIOD, unit="void_42003"
    )
    rows += builders.rat_rows({23: 9}, ("2026ed", 2013, 2018), unit="next_42007")
    rows += (
        rng.choices(rows, k=200)
        + [(*deliveries[0], 23, 1, hours_after_start(1))] * 1500
    )
    rng.shuffle(rows)
    return rows


def _random_fixes(rng: Random, deliveries: list[tuple]) -> list[tuple]:
    targets = [
        *rng.sample(deliveries, 25),
        (999, "newc_42005", *builders.NEW_FIRST_PERIOD),
    ]
    fixes = []
    for fix_id in rng.sample(range(1000), 90):
        codes = rng.choices(CODES, k=rng.choice([0, 1, 20]))
        delivery = rng.choice([deliveries[0], *rng.sample(targets, 2)])
        issued_at = hours_after_start(360 * rng.randrange(6))
        fixes.append(
            (
                fix_id,
                *delivery,
                issued_at,
                [(code, _random_count(rng)) for code in codes],
            )
        )
    fixes.append(builders.fix_row(1000, {}, hours_after_start(0), unit="void_42003"))
    return fixes + rng.sample(fixes, 10)


def _random_reviews(rng: Random, deliveries: list[tuple]) -> list[tuple]:
    verdicts = [
        "error",
        " Error ",
        "ERROR",
        "real",
        "Real ",
        "unsure",
        "\terror",
        "",
        None,
    ]
    return [
        (
            review_id,
            *rng.choice(deliveries),
            rng.choice([23, 123, 32, 43, 14, 3, -1]),
            hours_after_start(360 * rng.randrange(9) - rng.choice([0, 0, 0.5 / 3600])),
            rng.choice(verdicts),
            None,
        )
        for review_id in rng.sample(range(5000), 300)
    ]


def _random_dbf(rng: Random) -> bytes:
    fields = [("Value", 12), ("Count", 22), ("Name", 7), ("Counts", 3)]
    rng.shuffle(fields)
    records = []
    for code in rng.choices(CODES, k=rng.choice([0, 25, 25, 25, 40, 40, 40, 40])):
        count = _random_count(rng) or 0
        raw_counts = [
            count,
            count,
            f"{count}.000",
            f"{count:.6e}",
            "",
            "****",
            "1.5",
            "1e+030",
        ]
        values = {
            "Value": code or "",
            "Count": rng.choice(raw_counts),
            "Name": "É\r\n*",
        }
        records.append([values.get(name, 9) for name, _ in fields])
    return make_dbf(
        records, fields, {0, 7}, rng.choice([0, 263]), rng.choice([b"", b"\x1a"])
    )


def _files(rng: Random) -> list[tuple]:
    files = {}
    for unit in UNITS:
        t1, t2, t3 = YEARS.get(unit, (2013, 2018, 2021))
        for raster in (("2022ed", t1, t2), ("2024ed", t1, t2), ("2024ed", t2, t3)):
            if raster[1] != 213:
                files[rat_path(unit, *raster)] = _random_dbf(rng)
    valid_dbf = make_dbf({23: 5, 3: 9}, end=b"")
    corrupt_dbfs = [
        b"",
        b"<html>",
        b"\x03abc",
        valid_dbf[:-1],
        make_dbf({1: 1}, [("VALUE", 4), ("Count", 4)]),
    ]
    for year, content in enumerate(corrupt_dbfs, start=1990):
        files[rat_path(UNITS[0], "2024ed", year, 2000)] = content
    for unit, edition in product(UNITS[:2], ("2023ed", "2026ed")):
        files[rat_path(unit, edition, 2013, 2018)] = valid_dbf
    files[rat_path("juli_36019", *builders.NEW_FIRST_PERIOD)] = b""
    missing_path = rat_path("mike_36023", "2022ed", 2010, 2013)
    files[missing_path.replace("20102013_v2", "2010_2013")] = files.pop(missing_path)
    for unexpected_path in (
        f"{missing_path}.bak",
        missing_path.replace("input", "input/old"),
        "../up.tif.vat.dbf",
        "notes",
    ):
        files[unexpected_path] = valid_dbf
    return [(path, hours_after_start(0), content) for path, content in files.items()]


def _random_csv(rng: Random, columns: dict[str, list]) -> str:
    columns = columns | {"note": ['a "b"', "c,\r\nd", ""]}
    headers = rng.sample(list(columns), len(columns))
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    )
    writer.writerow(
        [header.swapcase() if rng.random() < 0.05 else header for header in headers]
    )
    for _ in range(rng.choice([0, 5, 30])):
        fields = [rng.choice(columns[header]) for header in headers]
        writer.writerow(fields[: rng.choice([0, 1, 9, 9, 9, 9, 9, 9])])
    return rng.choice(["", "\ufeff", "\n"]) + buffer.getvalue()


def _random_spreadsheets(rng: Random) -> list[tuple]:
    unit_ids = [*UNITS, "", " alfa_10001", "ALFA_10001"]
    codes = [*LABELS, "12.0", " 13 ", "1.5", "n/a", 99]
    columns_by_kind = {
        "lookups": {"value": codes, "class": [*LABELS.values()]},
        "dates": {
            "co_fips": unit_ids,
            "T1": [2013, 2013, "2010.0", 213],
            "T2": [2018, " 2018", 2013, "n/a"],
            "T3": [2021, 2021, "", 2018, " "],
        },
        "lists": {"county": unit_ids},
    }
    files = [
        (
            f"{kind}/{index}.csv",
            hours_after_start(rng.randrange(2)),
            _random_csv(rng, columns),
        )
        for kind, columns in columns_by_kind.items()
        for index in range(12)
    ]
    return files + [
        (f"{kind}/blank.csv", hours_after_start(0), "") for kind in columns_by_kind
    ]


def _random_requests(rng: Random) -> list[tuple]:
    unit_lists = [
        None,
        "",
        ",,",
        ",".join(UNITS),
        "alfa_10001,alfa_10001, brav_10003,nope",
    ]
    paths = [
        None,
        "",
        "lists/gone.csv",
        "lists/blank.csv",
        *[f"lists/{n}.csv" for n in range(5)],
    ]
    columns = [None, "", "county", "County"]
    choices = list(product(unit_lists, paths, columns))
    return [
        (n, hours_after_start(0), *choice)
        for n, choice in enumerate(rng.sample(choices, 120))
    ]


def _random_chips(rng: Random) -> list[tuple]:
    pixel_rng = np.random.default_rng(0)
    edition_years = [
        ("2022ed", 2013),
        ("2022ed", 2018),
        *[("2024ed", year) for year in (2013, 2018, 2021)],
    ]
    chips = []
    for unit, x, y in product(UNITS[:2] + ["foxt_51011"], (-1, 0), (-1, 0)):
        for edition, year in edition_years:
            dominant_class = 2 if year == 2018 else 3
            pixels = pixel_rng.choice(
                [*[dominant_class] * 22, 1, 2, 3, 4, 0, 99, -7], 1024
            )
            if rng.random() < 0.85:
                chips.append((unit, edition, year, x, y, pixels.tolist()))
    return chips


def _random_ground_points(rng: Random) -> list[tuple]:
    classes = [*["Marsh", "Grass"] * 4, "Water", "Road", "grass", "Road ", None]
    return [
        (
            point_id,
            rng.choice(UNITS[:3]),
            rng.choice([2013, 2018, 2018, 2018, 2021, 2022]),
            rng.choice([-33, -32, -1, 0, 31, 32, 2**40]),
            rng.randrange(-5, 5),
            rng.choice(["random", "random", "random", "flagged"]),
            rng.choice(classes),
            hours_after_start(rng.randrange(2)),
        )
        for point_id in rng.sample(range(5000), 1200)
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = Random(seed)
    tiles = _random_tiles(rng)
    rasters = {unit: _random_rasters(rng, unit) for unit in UNITS}
    deliveries = [
        (tile, unit, *raster)
        for tile, unit, *_ in [*tiles, (900, UNITS[1]), (1, UNITS[2])]
        for raster in rasters[unit]
        if rng.random() < 0.97
    ]
    fixes = _random_fixes(rng, deliveries)
    shuffled_labels = rng.sample(list(LABELS.items()), len(LABELS))
    return {
        "rat_rows": _rows(rng, deliveries),
        "rat_files": _files(rng),
        "rat_fixes": fixes,
        "change_lookup": builders.lookup_rows(dict(shuffled_labels)),
        "cover_classes": builders.CLASSES[::-1],
        "transition_rules": RULES,
        "mapped_years": [(unit, *years) for unit, years in YEARS.items()],
        "map_tiles": tiles,
        "flag_reviews": _random_reviews(
            rng, [fix[1:6] for fix in fixes] + deliveries[:30]
        ),
        "qa_requests": _random_requests(rng),
        "csv_files": _random_spreadsheets(rng),
        "cover_chips": _random_chips(rng),
        "ground_points": _random_ground_points(rng),
    }
