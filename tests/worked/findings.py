"""Test cases for flagged transitions, significance thresholds and edition differences."""

from math import log

from tests import builders
from tests.builders import COUNTY, hours_after_start
from tests.worked import (
    FIFTY_ACRES_IN_PIXELS,
    NEW,
    OLD,
    OTHER_COUNTY,
    PERIOD,
    make_tile_rows,
)

# Rule 9 overrides rule 2, and rule 5 misspells a class.
RULES = [
    (9, "unlikely", "EEDD00", "Grass", "Marsh"),
    *builders.RULES,
    (5, "invalid", "CC0000", "road", "Water"),
]


def flagged_transitions():
    new_counts = {
        23: FIFTY_ACRES_IN_PIXELS,
        123: 3 * FIFTY_ACRES_IN_PIXELS,
        32: 1,
        43: 0,
        31: None,
        34: FIFTY_ACRES_IN_PIXELS,
        41: FIFTY_ACRES_IN_PIXELS,
    }
    rows = make_tile_rows(
        new_counts,
        old=[(43, FIFTY_ACRES_IN_PIXELS), (43, FIFTY_ACRES_IN_PIXELS), (143, None)],
    )
    return {"rat_rows": rows, "transition_rules": RULES}, [
        (*NEW, "MAR", "GRA", 100, "invalid", "CC0000"),
        (*NEW, "GRA", "MAR", 0.0002, "unlikely", "EEDD00"),
        (*OLD, "ROA", "GRA", 100, "unlikely", "FFEE00"),
    ]


def required_fixes():
    rows = make_tile_rows({23: FIFTY_ACRES_IN_PIXELS, 123: None}, old={32: 1})
    rows += make_tile_rows(
        {23: FIFTY_ACRES_IN_PIXELS, 123: 2 * FIFTY_ACRES_IN_PIXELS}, number=2
    ) + make_tile_rows({23: 0, 43: FIFTY_ACRES_IN_PIXELS}, number=3)
    return {"rat_rows": rows, "map_tiles": [(1, COUNTY, 4, 5, None)]}, [
        (*NEW, "MAR", "GRA", 1, FIFTY_ACRES_IN_PIXELS, 100, 4, 5),
        (*NEW, "MAR", "GRA", 2, 3 * FIFTY_ACRES_IN_PIXELS, 100, None, None),
        (*OLD, "GRA", "MAR", 1, 1, 0.0002, 4, 5),
    ]


def significant_unlikely_flags():
    # With 1,000,000 labelled acres, 50 acres exactly meets the threshold; one pixel fewer does not.
    flagged_counts = {
        43: FIFTY_ACRES_IN_PIXELS,
        31: FIFTY_ACRES_IN_PIXELS - 1,
        23: FIFTY_ACRES_IN_PIXELS,
    }
    unflagged_counts = {
        80: 10_000 * FIFTY_ACRES_IN_PIXELS,
        3: 9997 * FIFTY_ACRES_IN_PIXELS + 1,
        999: 10**12,
        81: 10**12,
        1: None,
    }
    return {"rat_rows": make_tile_rows(flagged_counts | unflagged_counts)}, [
        (*NEW, "ROA", "GRA", 50, 1_000_000, 0.00005)
    ]


def significant_differences():
    # The new edition has 1,000 acres of change, so differences of at least 50 acres are significant.
    new_counts = {
        12: 16 * FIFTY_ACRES_IN_PIXELS,
        34: 2 * FIFTY_ACRES_IN_PIXELS,
        21: 2 * FIFTY_ACRES_IN_PIXELS,
        41: None,
    }
    old_counts = {
        12: 15 * FIFTY_ACRES_IN_PIXELS + 1,
        34: FIFTY_ACRES_IN_PIXELS,
        21: 3 * FIFTY_ACRES_IN_PIXELS,
        41: 4 * FIFTY_ACRES_IN_PIXELS,
    }
    rows = make_tile_rows(new_counts, old_counts, second=new_counts) + make_tile_rows(
        {3: FIFTY_ACRES_IN_PIXELS}, old_counts, unit=OTHER_COUNTY
    )
    return {"rat_rows": rows}, [
        (*PERIOD, "ROA", "WAT", 0, 200, -0.2, 1),
        (*PERIOD, "MAR", "WAT", 100, 150, -0.05, 2),
        (*PERIOD, "GRA", "ROA", 100, 50, 0.05, 3),
    ]


def county_review_queue():
    rows = make_tile_rows(
        {23: FIFTY_ACRES_IN_PIXELS}, second={32: 1}, unit="g"
    ) + make_tile_rows({23: FIFTY_ACRES_IN_PIXELS}, unit="f")
    rows += make_tile_rows(
        {43: FIFTY_ACRES_IN_PIXELS, 3: 19_999 * FIFTY_ACRES_IN_PIXELS}, unit="e"
    )
    rows += make_tile_rows(
        {12: 20 * FIFTY_ACRES_IN_PIXELS},
        old={12: 19 * FIFTY_ACRES_IN_PIXELS, 23: FIFTY_ACRES_IN_PIXELS},
        unit="d",
    )
    rows += make_tile_rows(
        {43: FIFTY_ACRES_IN_PIXELS - 1, 3: 19_999 * FIFTY_ACRES_IN_PIXELS + 1}, unit="c"
    )
    rows += make_tile_rows(old={23: FIFTY_ACRES_IN_PIXELS}, unit="b") + make_tile_rows(
        {None: None}, unit="a"
    )
    return {"rat_rows": rows}, [
        ("g", 2, 50.0002, 0, 0, "fix", 1),
        ("f", 1, 50, 0, 0, "fix", 2),
        ("e", 0, 0, 1, 0, "inspect", 3),
        ("d", 0, 0, 0, 2, "inspect", 4),
        ("a", 0, 0, 0, 0, "pass", 5),
        ("b", 0, 0, 0, 0, "pass", 6),
        ("c", 0, 0, 0, 0, "pass", 7),
    ]


def flag_hotspot_tiles():
    rows = make_tile_rows({43: None, 23: 7}) + make_tile_rows(
        {43: 20, 143: 20}, number=5
    )
    rows += [
        row
        for tile_number in (4, 3, 2)
        for row in make_tile_rows({43: 20}, number=tile_number)
    ]
    return {"rat_rows": rows, "map_tiles": [(5, COUNTY, 1, 2, None)]}, [
        (*NEW, "ROA", "GRA", 1, "unlikely", 5, 1, 2, 40, 0.4),
        (*NEW, "ROA", "GRA", 2, "unlikely", 2, None, None, 20, 0.2),
        (*NEW, "ROA", "GRA", 3, "unlikely", 3, None, None, 20, 0.2),
        (*NEW, "MAR", "GRA", 1, "invalid", 1, None, None, 7, 1),
    ]


def persistent_flag_tiles():
    old_counts = {23: 4000, 123: 1000, 43: 9000}
    rows = make_tile_rows(
        {23: 4047, 43: 4046, 34: 9999}, old_counts, second={23: None, 34: 9999}
    )
    return {"rat_rows": rows}, [
        (1, COUNTY, "MAR", "GRA", "invalid", 2, 2, 1, 4047, 5000)
    ]


def rule_hit_summary():
    rows = make_tile_rows(
        {23: FIFTY_ACRES_IN_PIXELS, 32: FIFTY_ACRES_IN_PIXELS}, {23: 1}, {23: None}
    )
    rows += make_tile_rows({23: 2 * FIFTY_ACRES_IN_PIXELS, 43: 0}, unit=OTHER_COUNTY)
    return {"rat_rows": rows, "transition_rules": RULES}, [
        (1, "MAR", "GRA", "invalid", "active", 3, 2, 150.0002, 100),
        (2, "GRA", "MAR", "invalid", "overridden", 0, 0, 0, 0),
        (3, "ROA", "GRA", "unlikely", "active", 0, 0, 0, 0),
        (4, "GRA", "WAT", "unlikely", "active", 0, 0, 0, 0),
        (5, None, "WAT", "invalid", "unknown_class", 0, 0, 0, 0),
        (9, "GRA", "MAR", "unlikely", "active", 1, 1, 50, 50),
    ]


def rule_error_rates():
    # Fields: review ID, tile, code, hour, verdict. The latest review applies; the highest ID breaks ties.
    reviews = [(2, 1, 23, 0, " ERROR "), (1, 1, 23, 0, "real"), (5, 1, 123, 0, "error")]
    reviews += [(4, 2, 23, 0, "error"), (3, 2, 23, 1, "Real")]
    reviews += [(6, 3, 23, 0, "error"), (7, 3, 23, 1, None)]
    reviews += [(8, 1, 43, 0, "unsure"), (9, 1, 34, 0, "error")]
    rows = [
        (review_id, tile_number, *NEW, code, hours_after_start(hour), verdict, None)
        for review_id, tile_number, code, hour, verdict in reviews
    ]
    return {"flag_reviews": rows}, [
        ("2024ed", "MAR", "GRA", "invalid", 4, 2, 1, 1, 2 / 3),
        ("2024ed", "ROA", "GRA", "unlikely", 1, 0, 0, 1, None),
    ]


def rule_candidates():
    # A transition in 2 of 300 deliveries is below the 1% threshold; one in 3 deliveries is not.
    rows = [
        row
        for tile_number in range(300)
        for row in make_tile_rows({None: None}, number=tile_number)
    ]
    rows += make_tile_rows({12: 1, 13: 1, 23: 1, 14: 0, 3: 1}) + make_tile_rows(
        {13: 1, 12: None}, number=2
    )
    rows += make_tile_rows([(12, 5), (12, 4), (13, 1)], number=3)
    return {"rat_rows": rows}, [("WAT", "MAR", 2, 2 / 300, 1, 9)]


def transition_outliers():
    # Log2 pixel counts. With median 2.5 and MAD 1.5, the modified z-score is 3.37 for 10 but only 2.92 for 9.
    exponents_by_code = {12: (0, 1, 2, 3, 4, 10), 13: (0, 1, 2, 3, 4, 9)}
    exponents_by_code |= {14: (0, 1, 2, 15), 21: (1, 1, 1, 1, 15)}
    rows = []
    for county_index in range(6):
        counts = {
            code: 2 ** exponents[county_index]
            for code, exponents in exponents_by_code.items()
            if county_index < len(exponents)
        }
        rows += make_tile_rows(
            counts | {3: 2**20 - sum(counts.values()), 999: 7}, unit=f"{county_index}"
        )
    log_rates = [log(2**exponent / (5 * 2**20)) for exponent in (10, 2.5)]
    return {"rat_rows": rows}, [("5", *NEW[1:], "WAT", "MAR", *log_rates, 6, 3.3725)]


def neighbor_outlier_tiles():
    # Tile 1 is not flagged in the old edition (exactly 3x its neighbors' share) or the second period (only two valid neighbors).
    baseline_counts = {12: 16, 3: 112}
    rows = make_tile_rows({12: 49, 3: 79}, {12: 48, 3: 80}, {12: 128})
    rows += make_tile_rows(
        baseline_counts, baseline_counts, baseline_counts, number=2
    ) + make_tile_rows(baseline_counts, baseline_counts, baseline_counts, number=3)
    rows += make_tile_rows(
        baseline_counts, baseline_counts, {3: None}, number=4
    ) + make_tile_rows({12: 128}, number=5)
    tile_coords = [(0, 0), (0, 1), (1, 0), (1, 1), (-2, 0)]
    tiles = [
        (tile_number, COUNTY, *coords, None)
        for tile_number, coords in enumerate(tile_coords, start=1)
    ]
    return {"rat_rows": rows, "map_tiles": tiles}, [(1, *NEW, 0, 0, 3, 49 / 128, 0.125)]


def reversed_transitions():
    rows = make_tile_rows({34: 10}, {34: 9}, {43: 25}) + make_tile_rows(
        {34: 30}, second={43: 4, 143: 6}, number=2
    )
    rows += make_tile_rows({34: 60, 12: 5}, second={43: None, 12: 5}, number=3)
    rows += make_tile_rows(second={43: 9}, number=4)
    return {"rat_rows": rows}, [
        (COUNTY, "2024ed", 2013, 2018, 2021, "GRA", "ROA", 2, 20, 100, 0.2)
    ]


def systematic_edition_differences():
    # The same sign in 8 of 10 differing counties meets the threshold; 9 of 9 is below the minimum sample size.
    old_multipliers = [(1, 1)] * 8 + [(4, 1), (4, 2), (2, 2)]
    rows = make_tile_rows({1: 5}, {12: FIFTY_ACRES_IN_PIXELS}, unit="without change")
    for county_index, (forward, reverse) in enumerate(old_multipliers):
        old_counts = {
            12: forward * FIFTY_ACRES_IN_PIXELS,
            21: reverse * FIFTY_ACRES_IN_PIXELS,
        }
        rows += make_tile_rows(
            {12: 2 * FIFTY_ACRES_IN_PIXELS, 21: 2 * FIFTY_ACRES_IN_PIXELS},
            old_counts,
            unit=f"{county_index}",
        )
    return {"rat_rows": rows, "cover_classes": builders.CLASSES[:2]}, [
        ("WAT", "MAR", 11, 8, 2, 0.25, 3 / 11, True),
        ("MAR", "WAT", 11, 9, 0, 0.25, 2.25 / 11, False),
    ]


def flags_across_editions():
    rows = make_tile_rows(
        {23: FIFTY_ACRES_IN_PIXELS, 43: 1, 32: 0, 12: 9},
        {23: 2 * FIFTY_ACRES_IN_PIXELS, 32: FIFTY_ACRES_IN_PIXELS, 43: None},
        {23: FIFTY_ACRES_IN_PIXELS},
    )
    return {"rat_rows": rows}, [
        (*PERIOD, "MAR", "GRA", "invalid", 100, 50, "kept"),
        (*PERIOD, "GRA", "MAR", "invalid", 50, 0, "resolved"),
        (*PERIOD, "ROA", "GRA", "unlikely", 0, 0.0002, "introduced"),
    ]


def edition_totals_shift():
    rows = make_tile_rows(
        {
            3: 2 * FIFTY_ACRES_IN_PIXELS,
            80: FIFTY_ACRES_IN_PIXELS,
            1: 0,
            999: FIFTY_ACRES_IN_PIXELS,
        },
        {3: 4 * FIFTY_ACRES_IN_PIXELS, 2: None},
        {3: FIFTY_ACRES_IN_PIXELS},
    )
    return {"rat_rows": rows}, [
        (*PERIOD, 2013, "Grass", 200, 150, -50, -0.25),
        (*PERIOD, 2013, "Total Acres", 200, 150, -50, -0.25),
        (*PERIOD, 2018, "Grass", 200, 100, -100, -0.5),
        (*PERIOD, 2018, "Lava", 0, 50, 50, None),
        (*PERIOD, 2018, "Total Acres", 200, 150, -50, -0.25),
    ]


def tile_edition_disagreement():
    rows = make_tile_rows({34: 30, 21: 10}, {34: 20, 12: 5, 21: None}) + make_tile_rows(
        {34: 7}, {3: None}, number=2
    )
    rows += make_tile_rows({34: 7}, {999: 7}, number=3) + make_tile_rows(
        {43: 7, 3: 1}, {143: 7}, number=4
    )
    return {"rat_rows": rows}, [
        (1, *PERIOD, 25, 40, 25, 25 / 65, "MAR", "WAT"),
        (2, *PERIOD, 0, 7, 7, 1, "GRA", "ROA"),
    ]
