"""Test cases for classified pixel counts and accuracy against ground truth."""

from tests.builders import COUNTY, hours_after_start, lookup_rows
from tests.worked import M2_PER_ACRE, NEW, SECOND


def _make_chip(edition: str, year: int, values: list[int], chip_x: int = 0) -> tuple:
    """Build a chip row from ``values``, padded to 1,024 pixels with nodata (0)."""
    return (COUNTY, edition, year, chip_x, 0, values + [0] * (1024 - len(values)))


def rat_from_pixels():
    pixels_by_year = {2013: [2, 2, 3, 0, 99, 1], 2018: [3, 3, 3, 3, 3, 4], 2021: [3]}
    chips = [
        _make_chip("2024ed", year, values) for year, values in pixels_by_year.items()
    ]
    chips += [_make_chip("2024ed", year, [1], chip_x=1) for year in (2013, 2021)]
    labels = {
        123: "Marsh to Grass",
        23: "Marsh to Grass",
        33: "Grass to Grass",
        3: "Grass",
    }
    return {"cover_chips": chips, "change_lookup": lookup_rows(labels)}, [
        (*NEW, "MAR", "GRA", 23, 2),
        (*NEW, "GRA", "GRA", 3, 1),
        (*NEW, "WAT", "ROA", None, 1),
        (*SECOND, "GRA", "GRA", 3, 1),
    ]


def edition_pixel_agreement():
    chips = [
        _make_chip("2022ed", 2013, [2, 2, 2, 3, 0, 4]),
        _make_chip("2024ed", 2013, [2, 2, 3, 3, 1, -7]),
    ]
    chips += [
        _make_chip("2024ed", 2013, [1], chip_x=1),
        _make_chip("2024ed", 2018, [1]),
    ]
    return {"cover_chips": chips}, [
        (COUNTY, 2013, "MAR", "MAR", 2, 2 / 3, 0.75),
        (COUNTY, 2013, "MAR", "GRA", 1, 1 / 3, 0.75),
        (COUNTY, 2013, "GRA", "GRA", 1, 1, 0.75),
    ]


def pixel_trajectories():
    pixels_by_year = {
        2013: [1, 1, 1, 1, 1, 1, 1],
        2018: [1, 1, 2, 1, 2, 2, 0],
        2021: [1, 1, 2, 2, 1, 3, 1],
    }
    chips = [
        _make_chip("2022ed", 2013, [4] * 7),
        *[
            _make_chip("2024ed", *year_and_pixels)
            for year_and_pixels in pixels_by_year.items()
        ],
    ]
    return {"cover_chips": chips, "mapped_years": [(COUNTY, 2013, 2018, 2021)]}, [
        (COUNTY, "WAT", "WAT", "WAT", "stable", 2, 2 / M2_PER_ACRE),
        (COUNTY, "WAT", "MAR", "MAR", "early_change", 1, 1 / M2_PER_ACRE),
        (COUNTY, "WAT", "WAT", "MAR", "late_change", 1, 1 / M2_PER_ACRE),
        (COUNTY, "WAT", "MAR", "WAT", "flip_back", 1, 1 / M2_PER_ACRE),
        (COUNTY, "WAT", "MAR", "GRA", "changed_twice", 1, 1 / M2_PER_ACRE),
    ]


def map_accuracy():
    # Starting at x = -32: 20 Water pixels (4 samples), 6 Marsh pixels (1 sample), 3 Road pixels (unsampled).
    chips = [_make_chip("2024ed", 2013, [1] * 20 + [2] * 6 + [4] * 3, chip_x=-1)]
    valid_samples = [
        (-32, 0, "Water"),
        (-31, 0, "Water"),
        (-30, 1, "Water"),
        (-30, 0, "Road"),
    ]
    valid_samples += [(-29, 0, "Water"), (-29, 0, "Grass"), (-12, 0, "Water")]
    excluded_samples = [(-28, 0, "Water"), (-28, 1, None), (-27, 0, "water")]
    excluded_samples += [(-1, 0, "Road"), (0, 0, "Road")]
    points = [
        (
            point_id,
            COUNTY,
            2013,
            x,
            0,
            "random",
            observed_class,
            hours_after_start(hour),
        )
        for point_id, (x, hour, observed_class) in enumerate(
            valid_samples + excluded_samples
        )
    ]
    points.append((99, COUNTY, 2013, -32, 0, "flagged", "Road", hours_after_start(9)))
    return {"cover_chips": chips, "ground_points": points}, [
        (
            "2024ed",
            2013,
            "Water",
            20 / M2_PER_ACRE,
            4,
            4,
            3,
            0.75,
            0.75,
            15 / M2_PER_ACRE,
            5 / M2_PER_ACRE,
        ),
        (
            "2024ed",
            2013,
            "Marsh",
            6 / M2_PER_ACRE,
            1,
            0,
            0,
            0,
            None,
            6 / M2_PER_ACRE,
            0,
        ),
        (
            "2024ed",
            2013,
            "Grass",
            0,
            0,
            1,
            0,
            None,
            0,
            5 / M2_PER_ACRE,
            5 / M2_PER_ACRE,
        ),
        (
            "2024ed",
            2013,
            "Road",
            3 / M2_PER_ACRE,
            0,
            0,
            0,
            None,
            None,
            3 / M2_PER_ACRE,
            0,
        ),
    ]


def ground_check_transitions():
    # Pixels 0-3 are mapped as Marsh to Grass, pixel 4 is unchanged, and pixel 5 is nodata in 2018.
    pixels_by_year = {2013: [2] * 6, 2018: [3, 3, 3, 3, 2], 2021: [0] * 5 + [1]}
    chips = [
        _make_chip("2024ed", year, values) for year, values in pixels_by_year.items()
    ]
    ground_truth = {
        2013: ["Marsh", "Grass", "Marsh", "Road", "Marsh", "Marsh"],
        2018: ["Grass", "Grass", "Marsh", "Water", "Grass", "Grass"],
        2021: [None] * 5 + ["Water"],
    }
    observations = [
        (year, x, "random", observed_class, 1)
        for year in ground_truth
        for x, observed_class in enumerate(ground_truth[year])
    ]
    observations += [(2013, 0, "random", "Road", 0), (2013, 1, "flagged", "Marsh", 9)]
    observations += [(2013, 0, "flagged", "Marsh", 0), (2018, 0, "flagged", "Grass", 0)]
    points = [
        (
            point_id,
            COUNTY,
            year,
            x,
            0,
            sampling_design,
            observed_class,
            hours_after_start(hour),
        )
        for point_id, (year, x, sampling_design, observed_class, hour) in enumerate(
            observations
        )
    ]
    return {"cover_chips": chips, "ground_points": points}, [
        ("2024ed", "random", "MAR", "GRA", "invalid", 4, 1, 1, 1, 1, 2, 1, 0.25, 0.5),
        ("2024ed", "random", "ROA", "WAT", None, 0, 0, 0, 0, 0, 1, 0, None, 0),
        ("2024ed", "flagged", "MAR", "GRA", "invalid", 1, 1, 0, 0, 0, 1, 0, 1, 0),
    ]
