"""Validate the pixel and region jobs against plain Python reference implementations."""

from collections import Counter, defaultdict
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from covershift.operators import corrections, pixels
from covershift.plans import findings, imagery
from covershift.plans.inputs import Inputs
from covershift.plans.outputs import Outputs
from tests import builders
from tests.builders import (
    COUNTY,
    NEW_FIRST_PERIOD,
    as_dict,
    make_df,
    rat_rows,
    collect_tuples,
    write_tables,
)
from tests.running import configured

MARSH, GRASS, ROAD = 2, 3, 4


@pytest.fixture(scope="module")
def legend(spark):
    return builders.legend(spark)


@pytest.fixture
def many_passes(as_if_large, monkeypatch):
    """Force small regions to span multiple blocks and chunks, simulating a large county."""
    monkeypatch.setattr("covershift.operators.components.BLOCK_GROWTH", 4)
    monkeypatch.setattr("covershift.operators.components.MAX_LINKS_IN_MEMORY", 1)


def flood_fill(cells) -> list[set]:
    unvisited, regions = set(cells), []
    while unvisited:
        region, frontier = set(), {unvisited.pop()}
        while frontier:
            region |= frontier
            offsets = ((1, 0), (-1, 0), (0, 1), (0, -1))
            frontier = {
                (x + dx, y + dy) for x, y in frontier for dx, dy in offsets
            } & unvisited
            unvisited -= frontier
        regions.append(region)
    return regions


def as_chips(maps: dict[tuple, np.ndarray], unit: str = COUNTY) -> list[tuple]:
    return [
        (
            unit,
            *map_key,
            x,
            y,
            image[32 * y : 32 * y + 32, 32 * x : 32 * x + 32].ravel().tolist(),
        )
        for map_key, image in maps.items()
        for y, x in product(range(image.shape[0] // 32), range(image.shape[1] // 32))
    ]


def get_effective_rules(inputs: Inputs) -> dict[tuple, tuple]:
    """Map each rule's (from, to) pixel values to its class abbreviations and severity."""
    classes = {
        name: (value, label)
        for value, name, label in collect_tuples(inputs["cover_classes"])
    }
    return {
        (classes[a][0], classes[b][0]): (classes[a][1], classes[b][1], severity)
        for _, severity, _, a, b in collect_tuples(inputs["transition_rules"])
        if a != b and a in classes and b in classes
    }


def find_flagged_pixels(inputs: Inputs) -> dict[tuple, set]:
    rules = get_effective_rules(inputs)
    series = defaultdict(dict)
    strata = defaultdict(set)
    for unit, edition, year, x, y, values in collect_tuples(inputs["cover_chips"]):
        series[unit, edition].setdefault(year, {})[x, y] = values
    for key, maps in series.items():
        for early, late in pairwise(sorted(maps)):
            for x, y in maps[early].keys() & maps[late].keys():
                for i, pair in enumerate(
                    zip(maps[early][x, y], maps[late][x, y], strict=True)
                ):
                    if pair in rules:
                        coord = 32 * x + i % 32, 32 * y + i // 32
                        strata[*key, early, late, *rules[pair]].add(coord)
    return strata


def check_patches(spark, data_dir: str) -> None:
    expected = []
    for stratum, cells in find_flagged_pixels(Inputs(spark, data_dir)).items():
        for patch in flood_fill(cells):
            xs, ys = zip(*patch, strict=True)
            anchor = min((y, x) for x, y in patch)
            extent = len(patch), min(xs), max(xs), max(ys)
            expected.append((*stratum[:4], *anchor, *stratum[4:], *extent))
    assert (
        collect_tuples(imagery.flagged_patches(spark, data_dir))
        == sorted(expected)
        != []
    )


def check_regions(spark, data_dir: str) -> None:
    inputs = Inputs(spark, data_dir)
    flagged_codes = {
        code for (code,) in collect_tuples(inputs.legend.ruled_codes, "code")
    }
    tile_coords = {
        (tile, unit): (x, y)
        for tile, unit, x, y, _ in collect_tuples(inputs["map_tiles"])
    }
    flagged_counts = Counter()
    flagged_tiles = defaultdict(dict)
    expected = []
    for *delivery_key, code, count, _ in collect_tuples(inputs["rat_rows"]):
        flagged_counts[tuple(delivery_key)] += (count or 0) * (code in flagged_codes)
    for (tile, *raster), total in flagged_counts.items():
        if total >= 4047 and (tile, raster[0]) in tile_coords:
            flagged_tiles[tuple(raster)][tile_coords[tile, raster[0]]] = tile, total
    for raster, tiles in flagged_tiles.items():
        for region in flood_fill(tiles):
            xs, ys = zip(*region, strict=True)
            ids, totals = zip(*(tiles[coord] for coord in region), strict=True)
            extent = min(xs), max(xs), min(ys), max(ys)
            expected.append((*raster, min(ids), len(ids), sum(totals), *extent))
    assert (
        collect_tuples(findings.flagged_tile_regions(spark, data_dir))
        == sorted(expected)
        != []
    )


@pytest.mark.parametrize("check", [check_patches, check_regions])
@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_connected_components_match_flood_fill(spark, request, check, data):
    check(spark, request.getfixturevalue(data))


def test_patch_can_span_many_chips(spark, tmp_path, many_passes):
    early = np.full((64, 32 * 40), ROAD)
    late = np.where(np.random.default_rng(0).random(early.shape) < 0.58, GRASS, ROAD)
    late[31] = GRASS
    chips = as_chips({("2024ed", 2013): early, ("2024ed", 2018): late})
    check_patches(spark, write_tables(tmp_path, cover_chips=chips))


def test_region_can_span_many_blocks(spark, tmp_path, many_passes):
    rng = Random(0)
    coords = [
        coord for coord in product(range(-20, 20), repeat=2) if rng.random() < 0.62
    ]
    rng.shuffle(coords)
    tiles = [(tile, COUNTY, x, y, None) for tile, (x, y) in enumerate(coords)]
    rows = [
        row
        for tile in range(len(tiles))
        for row in rat_rows({23: 4000, 43: 47}, tile=tile)
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        check_regions(spark, write_tables(tmp_path, map_tiles=tiles, rat_rows=rows))


def test_speckle_detection_includes_neighbours_across_chip_corners(spark, legend):
    early = np.full((64, 64), ROAD)
    late = np.full((64, 64), ROAD)
    for x, y in [(31, 31), (32, 32), (31, 5), (0, 6), (10, 10), (63, 63)]:
        late[y, x] = GRASS
    late[10, 11] = MARSH
    chips_df = make_df(
        spark, "cover_chips", as_chips({("e", 2013): early, ("e", 2018): late})
    )
    speckle = collect_tuples(pixels.isolated_change(chips_df, legend.axis))
    assert [row[5:8] for row in speckle] == [("GRA", 6, 4), ("MAR", 1, 1)]


def test_sample_draws_distinct_pixels_per_stratum(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    sample = collect_tuples(imagery.review_point_sample(spark, awkward_dir))
    strata = find_flagged_pixels(inputs)
    sampled = defaultdict(dict)
    for *stratum, rank, severity, size, x, y in sample:
        assert size == len(strata[*stratum, severity])
        sampled[*stratum, severity][x, y] = rank
    for stratum, cells in strata.items():
        assert sampled[stratum].keys() <= cells
        assert sorted(sampled[stratum].values()) == list(
            range(1, min(5, len(cells)) + 1)
        )
    reordered_df = inputs["cover_chips"].repartition(5).sortWithinPartitions("pixels")
    assert (
        collect_tuples(pixels.sample_review_points(reordered_df, inputs.legend))
        == sample
    )
    assert (
        collect_tuples(pixels.sample_review_points(reordered_df, inputs.legend, seed=1))
        != sample
    )


def test_sampling_is_uniform_within_stratum(spark, legend):
    early = np.full((32, 64), ROAD)
    late = np.full((32, 64), ROAD)
    late[0, 13:33] = GRASS
    maps = {("e", 2013): early, ("e", 2018): late}
    chips = [chip for unit in range(400) for chip in as_chips(maps, f"{unit}")]
    sample_df = pixels.sample_review_points(
        make_df(spark, "cover_chips", chips), legend
    )
    draws = Counter(collect_tuples(sample_df, "x"))
    chi2_critical_value = 43.8  # 19 degrees of freedom, alpha = 0.001
    assert len(draws) == 20
    assert sum((n - 100) ** 2 / 100 for n in draws.values()) < chi2_critical_value


def test_corrections_fix_injected_errors(spark, legend):
    rng = np.random.default_rng(0)
    ground_truth = np.kron(
        rng.choice([1, MARSH, GRASS, ROAD], (12, 12)), np.ones((8, 8), int)
    )
    map_keys = [
        ("2022ed", 2013),
        ("2022ed", 2018),
        *[("2024ed", year) for year in (2013, 2018, 2021)],
    ]
    maps = {map_key: ground_truth.copy() for map_key in map_keys}
    injected = {}
    for top, left in product(range(1, 94, 5), repeat=2):
        map_key, size = map_keys[rng.integers(len(map_keys))], rng.choice([1, 1, 2, 3])
        for y, x in product(range(top, top + size), range(left, left + size)):
            if ground_truth[y, x] in (MARSH, GRASS):
                maps[map_key][y, x] = MARSH + GRASS - ground_truth[y, x]
                injected[map_key[0], x, y] = (
                    map_key[1],
                    legend.axis.labels[ground_truth[y, x] - 1],
                )
    proposals_df = corrections.propose_corrections(
        make_df(spark, "cover_chips", as_chips(maps)), legend
    )
    actual = collect_tuples(
        proposals_df, "edition", "x", "y", "fix_year", "proposed_class"
    )
    assert {row[:3] for row in actual} == injected.keys()
    assert sum(injected[row[:3]] == row[3:] for row in actual) >= 0.97 * len(actual)


def test_each_invalid_pixel_gets_one_valid_proposal(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    invalid_pairs = {
        rule[:2]
        for rule in get_effective_rules(inputs).values()
        if rule[2] == "invalid"
    }
    proposals = imagery.propose_pixel_corrections(spark, awkward_dir).collect()
    assert sorted(tuple(p[:6]) for p in proposals) == sorted(
        (*stratum[:4], *coord)
        for stratum, coords in find_flagged_pixels(inputs).items()
        for coord in coords
        if stratum[-1] == "invalid"
    )
    for p in proposals:
        classes = {p.early_year: p.from_class, p.late_year: p.to_class}
        assert classes[p.fix_year] == p.mapped_class
        assert (
            tuple((classes | {p.fix_year: p.proposed_class}).values())
            not in invalid_pairs
        )
        assert 0 < p.confidence <= 1


def test_correction_counts_neighbour_votes_from_adjacent_chip(spark, legend):
    early = np.zeros((32, 64), int)
    late = np.zeros((32, 64), int)
    early[:, 32:] = late[:, 32:] = GRASS
    early[5, 31], late[5, 31] = MARSH, GRASS
    chips = as_chips({NEW_FIRST_PERIOD[:2]: early, NEW_FIRST_PERIOD[::2]: late})
    proposals_df = corrections.propose_corrections(
        make_df(spark, "cover_chips", chips), legend
    )
    assert as_dict(proposals_df, "fix_year", "proposed_class", "neighbor_votes") == {
        (2013, "GRA"): 3
    }


def test_corrections_apply_top_ranked_proposals_and_recompute_counts(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    value_by_label = {label: value for value, _, label in builders.CLASSES}
    before = {
        tuple(chip[:5]): np.array(chip[5])
        for chip in collect_tuples(inputs["cover_chips"])
    }
    after = {key: values.copy() for key, values in before.items()}
    proposals = imagery.propose_pixel_corrections(spark, awkward_dir).collect()
    for p in sorted(proposals, key=lambda p: (p.confidence, -p.early_year)):
        chip = after[p.unit_id, p.edition, p.fix_year, p.x // 32, p.y // 32]
        chip[p.y % 32 * 32 + p.x % 32] = value_by_label[p.proposed_class]
    expected = defaultdict(int)
    periods = pairwise((2013, 2018, 2021))
    for (unit, edition, year, *coord), (early, late) in product(before, periods):
        chip_keys = [(unit, edition, map_year, *coord) for map_year in (early, late)]
        if year == early and chip_keys[1] in before:
            a, b, c, d = (maps[key] for maps in (before, after) for key in chip_keys)
            valid_mask = np.isin(a, range(1, 5)) & np.isin(b, range(1, 5))
            masks = [
                valid_mask,
                a != b,
                a * b == 6,
                (a != c) | (b != d),
                c != d,
                c * d == 6,
            ]
            expected[unit, edition, early, late] += (masks & valid_mask).sum(axis=1)
    for _ in range(2):
        summary = collect_tuples(
            imagery.apply_pixel_corrections(spark, awkward_dir, str(tmp_path))
        )
    assert summary == sorted((*raster, *counts) for raster, counts in expected.items())
    outputs = Outputs(spark, str(tmp_path))
    assert collect_tuples(outputs["corrected_chips"].read()) == [
        (*key, list(after[key])) for key in before
    ]
    n_corrected = sum((before[key] != after[key]).sum() for key in before)
    assert (
        outputs["corrected_pixels"].read().where("old_class != new_class").count()
        == n_corrected
    )


def test_proposal_conflicts_resolve_by_highest_confidence_then_earliest_period(spark):
    columns = (
        "unit_id edition fix_year x y mapped_class early_year confidence proposed_class"
    )
    proposals = [(0, 2013, 0.5, "WAT"), (0, 2018, 0.6, "ROA")]
    proposals += [(1, 2013, 0.5, "WAT"), (1, 2018, 0.5, "ROA")]
    rows = [(COUNTY, "e", 2018, x, 0, "MAR", *proposal) for x, *proposal in proposals]
    resolved_df = corrections.resolve_proposal_conflicts(
        spark.createDataFrame(rows, columns.split())
    )
    assert as_dict(resolved_df, "x", "new_class") == {0: "ROA", 1: "WAT"}
