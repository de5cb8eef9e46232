"""Validate fitted models and approximate results against brute force and held-out verdicts."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from covershift.models import peers
from covershift.plans import learning
from covershift.plans.inputs import Inputs
from covershift.plans.outputs import Outputs
from covershift.schemas import DELIVERY_KEYS, SCHEMAS
from covershift.sql import build_statement
from tests.builders import as_dict, rat_rows, collect_tuples, write_tables
from tests.comparison import run_sql

CLASS_PAIR_COLUMNS = ["from_class", "to_class"]


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tile_pairs(data_dir) -> pd.DataFrame:
    pairs = run_sql(build_statement("tile_pair_pixels"), data_dir).to_pandas()
    return pairs.assign(
        changed=pairs.pixels * pairs.is_change, state=pairs.unit_id.str[5:7]
    )


def with_region(pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.concat([pdf, pdf.assign(state="ALL")])


def compute_transition_shares(
    tile_pairs: pd.DataFrame, pivot_cols: list[str]
) -> pd.DataFrame:
    new_edition = tile_pairs[tile_pairs.edition == "2024ed"]
    pixels = new_edition.pivot_table(
        "pixels", "unit_id", pivot_cols, "sum", fill_value=0
    )
    return pixels.div(pixels.sum(axis=1), axis=0)


def assert_nearest_peers(result_df, shares: pd.DataFrame, k: int = 5) -> None:
    points = shares.to_numpy()
    row_index = {unit: row for row, unit in enumerate(shares.index)}
    actual = defaultdict(list)
    for unit, rank, peer, distance in collect_tuples(result_df):
        assert peer != unit and rank == len(actual[unit]) + 1
        assert distance == approx(
            np.linalg.norm(points[row_index[unit]] - points[row_index[peer]])
        )
        actual[unit].append((distance, peer))
    for unit, row in row_index.items():
        expected_distances = np.sort(np.linalg.norm(points - points[row], axis=1))[
            1 : k + 1
        ]
        assert [distance for distance, _ in actual[unit]] == approx(
            list(expected_distances)
        )
        assert actual[unit] == sorted(set(actual[unit]))


def test_peers_match_exact_nearest_neighbours(spark, data_dir, tile_pairs):
    assert_nearest_peers(
        learning.similar_counties(spark, data_dir),
        compute_transition_shares(tile_pairs, ["to_class"]),
    )


@pytest.mark.parametrize(("n_counties", "cell_size"), [(1, 8), (4, 1), (900, 16)])
def test_peer_search_across_cells_handles_duplicate_vectors(
    spark, n_counties, cell_size
):
    points = np.random.default_rng(0).dirichlet(np.ones(6), n_counties)
    points[::3] = points[0]
    shares = pd.DataFrame(points, index=[f"unit{n}" for n in range(n_counties)])
    rows = list(zip(shares.index, points.tolist(), strict=True))
    shares_df = spark.createDataFrame(rows, "unit_id string, shares array<double>")
    assert_nearest_peers(peers.nearest_counties(shares_df, cell_size=cell_size), shares)


def test_clusters_are_compact_and_centroids_are_saved(
    spark, data_dir, tile_pairs, tmp_path
):
    profiles = compute_transition_shares(
        tile_pairs[tile_pairs.is_change], CLASS_PAIR_COLUMNS
    )
    result = learning.county_change_clusters(spark, data_dir, str(tmp_path)).toPandas()
    result = result.set_index("unit_id").loc[profiles.index]
    centroids = profiles.groupby(result.cluster_no).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert list(result.distance) == approx(
        list(distances[range(len(result)), result.cluster_no])
    )
    assert (distances.argmin(axis=1) == result.cluster_no).mean() >= 0.9
    assert (result.distance**2).sum() <= 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()
    stored_df = (
        Outputs(spark, str(tmp_path))["cluster_means"].read().where("mean_share > 0")
    )
    expected = {
        (n, *pair): s
        for n, row in centroids.iterrows()
        for pair, s in row.items()
        if s > 0
    }
    assert as_dict(
        stored_df, "cluster_no", *CLASS_PAIR_COLUMNS, "mean_share"
    ) == approx(expected)


@pytest.mark.parametrize("n_profiles", [1, 3, 5])
def test_up_to_k_distinct_profiles_each_get_their_own_cluster(
    spark, tmp_path, n_profiles
):
    sizes = [200, *[1] * (n_profiles - 1)]
    counties = [(profile, i) for profile, size in enumerate(sizes) for i in range(size)]
    rows = [
        r
        for k, c in counties
        for r in rat_rows({12: 10_000, 13: 4**k}, unit=f"{k}-{c}")
    ]
    result_df = learning.county_change_clusters(
        spark, write_tables(tmp_path, rat_rows=rows)
    )
    assert sorted(Counter(collect_tuples(result_df, "cluster_no")).values()) == sorted(
        sizes
    )
    assert max(collect_tuples(result_df, "distance")) == approx((0,))


def test_anomaly_scores_are_mahalanobis_distances(
    spark, data_dir, tile_pairs, tmp_path
):
    tile_stats = tile_pairs.groupby(DELIVERY_KEYS).agg(
        counted=("pixels", "sum"),
        changed=("changed", "sum"),
        largest=("changed", "max"),
        n_pairs=("is_change", "sum"),
    )
    result_df = learning.tile_anomaly_scores(spark, data_dir, str(tmp_path))
    stored = as_dict(
        Outputs(spark, str(tmp_path))["tile_moments"].read(), "edition", "covariance"
    )
    expected = {}
    for edition, features in np.log(tile_stats[tile_stats.changed > 0]).groupby(
        "edition"
    ):
        centered = features - features.mean()
        covariance = features.cov(ddof=0).to_numpy()
        terms = centered * (centered.to_numpy() @ np.linalg.inv(covariance))
        expected |= terms.sum(axis=1).to_dict()
        assert np.array(stored[edition]) == approx(covariance)
    assert as_dict(result_df, *DELIVERY_KEYS, "score") == approx(expected)


def test_singular_covariance_yields_null_scores(spark, tmp_path):
    rows = [r for t in range(1, 30) for r in rat_rows({12: t * t, 13: t % 3}, tile=t)]
    result_df = learning.tile_anomaly_scores(
        spark, write_tables(tmp_path, rat_rows=rows)
    )
    assert collect_tuples(result_df, "score") == [(None,)] * 29


def test_cooccurrence_matches_brute_force_itemset_counts(spark, data_dir, tile_pairs):
    flagged = tile_pairs.dropna(subset="severity")
    items = flagged.assign(item=flagged.from_class + ">" + flagged.to_class)
    baskets = list(items.groupby(DELIVERY_KEYS).item.agg(sorted))
    counts = Counter(
        s for b in baskets for n in range(2, len(b) + 1) for s in combinations(b, n)
    )
    assert collect_tuples(learning.flag_cooccurrence(spark, data_dir)) == sorted(
        (",".join(itemset), len(itemset), n, n / len(baskets))
        for itemset, n in counts.items()
        if 100 * n >= len(baskets)
    )


def test_min_support_threshold_is_inclusive(spark, tmp_path):
    tiles = [{23: 1, 43: int(tile < 7), 31: int(tile < 6)} for tile in range(700)]
    rows = [
        row for tile, counts in enumerate(tiles) for row in rat_rows(counts, tile=tile)
    ]
    result_df = learning.flag_cooccurrence(spark, write_tables(tmp_path, rat_rows=rows))
    assert collect_tuples(result_df) == [("MAR>GRA,ROA>GRA", 2, 7, 0.01)]


def test_verdict_model_predicts_holdout_verdicts_without_leakage(
    spark, medium_dir, tmp_path
):
    inputs = Inputs(spark, medium_dir)
    flag_keys = [*DELIVERY_KEYS, "code"]
    scores_df = learning.flag_verdict_model(spark, medium_dir, f"{tmp_path}/out")
    flagged = (
        run_sql(build_statement("classified_rows"), medium_dir)
        .to_pandas()
        .dropna(subset="severity")
    )
    pixels = flagged.groupby(flag_keys).px.sum()
    assert as_dict(scores_df, *flag_keys, "pixels") == pixels[pixels > 0].to_dict()

    is_holdout = F.col("reviewed_at") >= learning.TRAINING_CUTOFF
    holdout = (
        inputs["flag_reviews"].where(is_holdout).join(scores_df, flag_keys).toPandas()
    )
    labels = holdout.verdict.str.strip().str.lower()
    error_scores, real_scores = (
        holdout.p_error[labels == verdict].to_numpy() for verdict in ("error", "real")
    )
    auc = (np.sign(error_scores[:, None] - real_scores).mean() + 1) / 2
    assert auc >= 0.85
    metrics = Outputs(spark, f"{tmp_path}/out")["verdict_model_quality"].read().first()
    assert (metrics.n_errors, metrics.roc_auc) == (
        len(error_scores),
        approx(auc, abs=1e-3),
    )

    for table in SCHEMAS:
        df = (
            inputs[table].where(~is_holdout)
            if table == "flag_reviews"
            else inputs[table]
        )
        df.write.parquet(f"{tmp_path}/earlier/{table}.parquet")
    train_only_scores_df = learning.flag_verdict_model(spark, f"{tmp_path}/earlier")
    assert as_dict(train_only_scores_df, *flag_keys, "p_error") == approx(
        as_dict(scores_df, *flag_keys, "p_error")
    )


def test_error_probability_defaults_to_half_without_verdicts(spark, tmp_path):
    result_df = learning.flag_verdict_model(
        spark, write_tables(tmp_path, rat_rows=rat_rows({23: 5}))
    )
    assert collect_tuples(result_df, "p_error") == [approx((0.5,))]
