from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from covershift.functions.area import pixels_to_acres, round_acres
from covershift.operators import editions, matrix, sheets, totals
from covershift.operators.counties import period_pairs
from covershift.operators.legend import ClassAxis, split_labels
from covershift.operators.transitions import county_tables
from covershift.plans.matrices import full_name_matrices
from covershift.settings import Measures
from tests import builders
from tests.builders import (
    LABELS,
    NEW_FIRST_PERIOD,
    OLD_FIRST_PERIOD,
    as_dict,
    make_df,
    rat_rows,
    collect_tuples,
)

FIFTY_ACRES_IN_PIXELS = 202_343


@pytest.fixture(scope="module")
def legend(spark):
    extra_labels = {134: "Grass to Road", 80: "Grass to Lava", 81: None}
    return builders.legend(spark, LABELS | extra_labels)


def compute_matrices(spark, legend, rows, **options):
    tables = county_tables(make_df(spark, "rat_rows", rows), legend)
    return matrix.change_matrices(tables, legend, **options)


def compute_cell_acres(spark, legend, counts, **options) -> dict:
    result_df = compute_matrices(spark, legend, rat_rows(counts), **options)
    return as_dict(result_df, "row_label", "col_label", "acres")


def compute_class_acres(spark, legend, counts) -> dict:
    tables = county_tables(make_df(spark, "rat_rows", rat_rows(counts)), legend)
    return as_dict(
        totals.class_totals(tables, legend), "col_ord", "land_cover", "acres"
    )


def test_codes_sharing_a_class_pair_are_averaged_in_matrix_but_summed_in_totals(
    spark, legend
):
    counts = {34: FIFTY_ACRES_IN_PIXELS, 134: 3 * FIFTY_ACRES_IN_PIXELS}
    assert compute_cell_acres(spark, legend, counts)["GRA", "ROA"] == 100
    assert (
        compute_cell_acres(
            spark, legend, counts, measures=Measures(shared_codes="sum")
        )["GRA", "ROA"]
        == 200
    )
    assert compute_class_acres(spark, legend, counts)[2, "Road"] == approx(200)


def test_mean_includes_zero_counts_and_ignores_nulls(spark, legend):
    assert (
        compute_cell_acres(spark, legend, {34: FIFTY_ACRES_IN_PIXELS, 134: 0})[
            "GRA", "ROA"
        ]
        == 25
    )
    assert (
        compute_cell_acres(spark, legend, {34: FIFTY_ACRES_IN_PIXELS, 134: None})[
            "GRA", "ROA"
        ]
        == 50
    )


def test_marginal_totals_sum_rounded_cells(spark, legend):
    assert (
        compute_cell_acres(spark, legend, {31: 1, 32: 1, 34: 1})["GRA", "Decrease"]
        == 0.0006
    )


@pytest.mark.parametrize(
    "counts", [{3: 9, 33: 9}, {999: 9, None: 9, 81: 9}, {80: 9}, {34: None}]
)
def test_raster_without_usable_change_yields_zero_matrix(spark, legend, counts):
    cells = compute_cell_acres(spark, legend, counts)
    assert list(cells.values()) == [0] * 33
    assert not {("Decrease", "Decrease"), ("Net Change", "Decrease")} & cells.keys()


def test_totals_keep_unconfigured_classes_and_drop_unknown_codes(spark, legend):
    assert compute_class_acres(
        spark, legend, {80: FIFTY_ACRES_IN_PIXELS, 999: 7}
    ) == approx(
        {(1, "Grass"): 50, (1, "Lava"): 0, (1, "Total Acres"): 50}
        | {(2, "Grass"): 0, (2, "Lava"): 50, (2, "Total Acres"): 50}
    )


def test_last_rule_for_class_pair_takes_precedence_and_is_directional(spark):
    rules = [
        (2, "unlikely", "FFEE00", "Road", "Water"),
        (1, "invalid", "CC0000", "Road", "Water"),
    ]
    result_df = compute_matrices(
        spark, builders.legend(spark, rules=rules), rat_rows({41: 1, 14: 1})
    )
    flagged_df = result_df.where("severity IS NOT NULL")
    assert collect_tuples(flagged_df, "row_label", "col_label", "severity") == [
        ("ROA", "WAT", "unlikely")
    ]


def test_rounding_is_exact_at_any_magnitude(spark):
    cases = [
        (base + i, n)
        for base in (0, 10**11, 10**17)
        for i in range(500)
        for n in (1, 3)
    ]
    cases += [(FIFTY_ACRES_IN_PIXELS * odd, 64) for odd in (1, 3, 5)]
    df = spark.createDataFrame(cases, "pixels bigint, n int")
    rounded_df = df.withColumn("e4", round_acres(df.pixels, df.n))
    assert as_dict(rounded_df, "pixels", "n", "e4") == {
        (pixels, n): round(pixels / Fraction("4046.86") / n * 10_000)
        for pixels, n in cases
    }


def test_pixels_to_acres_scales_with_pixel_area(spark):
    area = pixels_to_acres(F.lit(FIFTY_ACRES_IN_PIXELS), pixel_area_m2=900)
    assert spark.range(1).select(area).first()[0] == approx(45_000)


@pytest.mark.parametrize("pixel_area", ["900", "0.36", "0.0929"])
def test_rounding_is_exact_for_any_pixel_area(spark, pixel_area):
    df = spark.range(0, 10**12, 10**9 + 7)
    rounded_df = df.withColumn("e4", round_acres(df.id, F.lit(3), float(pixel_area)))
    for pixels, e4 in collect_tuples(rounded_df):
        assert e4 == round(
            pixels * Fraction(pixel_area) / Fraction("4046.86") / 3 * 10_000
        )


@given(
    st.dictionaries(st.sampled_from(sorted(LABELS)), st.integers(0, 10**10), min_size=1)
)
def test_matrix_reconciles_with_totals(spark, legend, counts):
    cells = compute_cell_acres(spark, legend, counts)
    areas = compute_class_acres(spark, legend, counts)
    labels = legend.axis.labels
    for margin in ("Increase", "Decrease"):
        assert sum(cells[margin, c] for c in labels) == approx(
            cells["Increase", "Decrease"]
        )
    assert areas[1, "Total Acres"] == areas[2, "Total Acres"]
    for name, label in zip(legend.axis.names, labels, strict=True):
        net_change = areas.get((2, name), 0) - areas.get((1, name), 0)
        assert cells["Net Change", label] == approx(net_change, abs=0.0004)


def test_edition_diff_is_zero_when_equal_and_ratio_is_null_without_change(
    spark, legend
):
    rows = rat_rows({34: 5}, NEW_FIRST_PERIOD, "same") + rat_rows(
        {34: 5}, OLD_FIRST_PERIOD, "same"
    )
    rows += rat_rows({3: 5}, NEW_FIRST_PERIOD, "idle") + rat_rows(
        {34: FIFTY_ACRES_IN_PIXELS}, OLD_FIRST_PERIOD, "idle"
    )
    rows += rat_rows({34: 5}, NEW_FIRST_PERIOD, "only")
    diff_df = editions.compare_editions(compute_matrices(spark, legend, rows))
    assert set(collect_tuples(diff_df, "unit_id", "diff_acres", "diff_ratio")) == {
        ("same", 0, 0),
        ("idle", 0, None),
        ("idle", 50, None),
        ("idle", -50, None),
    }


def test_diff_ratio_is_null_for_class_in_only_one_edition(spark, legend):
    reduced_legend = builders.legend(spark, classes=builders.CLASSES[:3])
    new_df = compute_matrices(
        spark, legend, rat_rows({31: FIFTY_ACRES_IN_PIXELS}, NEW_FIRST_PERIOD)
    )
    old_df = compute_matrices(spark, reduced_legend, rat_rows({3: 1}, OLD_FIRST_PERIOD))
    diff_df = editions.compare_editions(new_df.union(old_df))
    ratios = as_dict(diff_df, "row_label", "col_label", "diff_ratio")
    assert (ratios["GRA", "WAT"], ratios["GRA", "ROA"]) == (1, None)


@pytest.mark.parametrize("given_editions", [["a"], ["a", "b", "c"], ["a", "a"], "ab"])
def test_comparison_requires_exactly_two_editions(given_editions):
    with pytest.raises(ValueError, match="exactly two"):
        editions.validate_edition_pair(given_editions)


def test_labels_split_on_first_separator(spark):
    labels = {1: "A to B to C", 2: "A", 3: "A To B", 4: None, 5: "A to ", 6: "A|B"}
    lookup_df = make_df(spark, "change_lookup", builders.lookup_rows(labels))
    assert collect_tuples(
        split_labels(lookup_df), "code", "early_class", "late_class"
    ) == [
        (1, "A", "B to C"),
        (2, "A", None),
        (3, "A To B", None),
        (4, None, None),
        (5, "A", ""),
        (6, "A|B", None),
    ]
    assert as_dict(split_labels(lookup_df, "|"), "code", "late_class")[6] == "B"


def test_class_order_defaults_to_lookup_order(spark):
    labels = {9: "Road to Ice", 1: "Grass", 5: "Road", 2: None}
    assert builders.legend(spark, labels, classes=None).axis.labels == ("Road", "Grass")


@pytest.mark.parametrize("n_classes", [0, 1001])
def test_lookup_supports_any_number_of_classes(spark, tmp_path, n_classes):
    labels = {n: f"c{n} to c{(n + 1) % n_classes}" for n in range(n_classes)} | {
        -1: None
    }
    rows = rat_rows(dict.fromkeys(labels, FIFTY_ACRES_IN_PIXELS))
    lookup = builders.lookup_rows(labels)
    tables_dir = builders.write_tables(tmp_path, change_lookup=lookup, rat_rows=rows)
    result_df = full_name_matrices(spark, tables_dir)
    assert result_df.count() == n_classes**2 + 4 * n_classes + 1
    grand_total_df = result_df.where(
        "row_label = 'Increase' AND col_label = 'Decrease'"
    )
    total_ord = n_classes + 1
    assert collect_tuples(grand_total_df, "row_ord", "col_ord", "acres") == [
        (total_ord, total_ord, 50 * n_classes)
    ]


def test_rejects_ambiguous_class_lists(spark):
    with pytest.raises(ValueError, match="share"):
        ClassAxis.of(make_df(spark, "cover_classes", [(1, "A", "X"), (2, "B", "X")]))
    with pytest.raises(ValueError, match="decrease, sheet"):
        sheets.value_columns(ClassAxis(("A", "B"), ("Sheet", "DECREASE"), (1, 2)))


def test_edition_with_four_years_has_three_periods(spark):
    years_df = spark.createDataFrame(
        [("u", 2010, 2013, 2018, 2021)], ["unit_id", *"abcd"]
    )
    pairs = collect_tuples(
        period_pairs(years_df, {"2026ed": "abcd"}), "early_year", "late_year"
    )
    assert pairs == [(2010, 2013), (2013, 2018), (2018, 2021)]
