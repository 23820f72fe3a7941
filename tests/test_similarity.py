"""Tests that compare similarity search results with brute-force baselines."""

from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if
from pytest import approx

from candlemill.operators.chart_shapes import compute_chart_shapes, find_nearest_shapes
from candlemill.operators.coarse_vectors import coarsen, iter_candidate_pairs
from candlemill.operators.comovement import (
    find_comovement_groups,
    find_comoving_pairs,
    build_return_vectors,
)
from candlemill.operators.components import find_connected_components
from candlemill.operators.tiles import TILE_KEY, assign_tiles
from candlemill.operators.versions import get_priced_bars
from candlemill.plans import models, models_sql
from candlemill.plans.inputs import read_priced_bars
from tests.building import closes, prices_from_returns, collect_sorted_tuples
from tests.comparing import (
    assert_same_rows,
    load_close_histories,
    load_return_matrix,
    run_sql,
)


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = [f"N{i:03}" for i in np.random.default_rng(0).permutation(150)]
    edges = [
        *pairwise(path_nodes),
        ("z", "a"),
        ("z", "b"),
        ("b", "z"),
        ("alone", "alone"),
    ]
    roots = dict(
        collect_sorted_tuples(
            find_connected_components(
                spark.createDataFrame(edges, "one string, other string")
            )
        )
    )
    assert roots == {
        **{node: "N000" for node in path_nodes if node != "N000"},
        "b": "a",
        "z": "a",
    }


def test_each_query_candidate_pair_is_assigned_to_one_bounded_tile(spark):
    rows = [
        (cell, f"T{n}", is_query)
        for cell, size in enumerate([100, 2])
        for n in range(size)
        for is_query in (True, False)
    ]
    members_df = spark.createDataFrame(
        [*rows, (2, "lonely", True)], "cell int, ticker string, is_query boolean"
    )
    tiled_df = assign_tiles(members_df, tile_size=10)
    tile_counts_df = tiled_df.groupBy(*TILE_KEY).agg(
        count_if("is_query").alias("q"), F.count("*").alias("n")
    )
    assert (
        sum(q * (n - q) for q, n in collect_sorted_tuples(tile_counts_df, "q", "n"))
        == 100 * 100 + 2 * 2
    )
    assert tile_counts_df.where("n > 40 or cell = 2").isEmpty()


@pytest.mark.parametrize("market", ["awkward_market", "wide_market"])
def test_groups_match_reference_sql_with_many_periods_and_tiles(request, spark, market):
    data_dir = request.getfixturevalue(market)
    groups_df = find_comovement_groups(
        read_priced_bars(spark, data_dir),
        tile_size=2 if market == "awkward_market" else 12,
    )
    assert_same_rows(groups_df, run_sql(models_sql.COMOVEMENT_GROUPS, data_dir))


def test_candidate_filter_keeps_all_similar_pairs_and_prunes_most_others(
    spark, wide_market
):
    coarse_vectors = coarsen(
        build_return_vectors(read_priced_bars(spark, wide_market), 0.8, 30)
    ).toArrow()
    returns = (
        load_return_matrix(wide_market)
        .loc[coarse_vectors["ticker"].to_pylist()]
        .to_numpy()
    )
    unit_vectors = returns / np.linalg.norm(returns, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    is_candidate = np.zeros((len(unit_vectors), len(unit_vectors)), bool)
    for pairs in iter_candidate_pairs(coarse_vectors, coarse_vectors, 0.8):
        is_candidate[pairs] = True
    assert (
        is_candidate[similarities >= 0.8].all()
        and similarities[is_candidate].min() > 0.7
    )


def test_lsh_with_low_miss_rate_matches_exact_groups(spark, wide_market):
    groups_df = find_comovement_groups(
        read_priced_bars(spark, wide_market), miss_rate=1e-6
    )
    assert_same_rows(groups_df, run_sql(models_sql.COMOVEMENT_GROUPS, wide_market))


def test_transitively_connected_tickers_form_one_group(spark):
    x_axis, y_axis = np.linalg.qr(np.random.default_rng(1).normal(size=(40, 2))).Q.T
    chain = {
        f"C{step}": prices_from_returns(
            np.cos(step / 2) * x_axis + np.sin(step / 2) * y_axis
        )
        for step in range(7)
    }
    bars_df = get_priced_bars(
        closes(
            spark, **chain, FLAT=[5] * 41, SHORT=chain["C0"][:20], VOID=[None, 0] * 20
        )
    )
    expected = [
        (ticker, "C0", 7, 1 if ticker in ("C0", "C6") else 2) for ticker in chain
    ]
    assert (
        collect_sorted_tuples(find_comovement_groups(bars_df, tile_size=2)) == expected
    )


def test_identical_return_vectors_are_deduplicated_but_all_tickers_are_counted(
    spark, monkeypatch
):
    x_axis, y_axis, z_axis = np.linalg.qr(
        np.random.default_rng(7).normal(size=(40, 3))
    ).Q.T
    specs = {
        "A": (x_axis, 900),
        "B": (np.cos(0.5) * x_axis + np.sin(0.5) * y_axis, 2),
        "C": (z_axis, 3),
        "D": (y_axis, 1),
    }
    histories = {
        f"{prefix}{n}": prices_from_returns(returns)
        for prefix, (returns, count) in specs.items()
        for n in range(count)
    }
    compared_tickers = []

    def spy_coarsen(vectors_df):
        compared_tickers.extend(collect_sorted_tuples(vectors_df, "ticker"))
        return coarsen(vectors_df)

    monkeypatch.setattr("candlemill.operators.comovement.coarsen", spy_coarsen)
    groups = collect_sorted_tuples(
        find_comovement_groups(get_priced_bars(closes(spark, **histories)))
    )
    expected = {
        "A": ("A0", 902, 901),
        "B": ("A0", 902, 901),
        "C": ("C0", 3, 2),
        "D": ("D0", 1, 0),
    }
    assert groups == [(ticker, *expected[ticker[0]]) for ticker in sorted(histories)]
    assert compared_tickers == [("A0",), ("B0",), ("C0",), ("D0",)]


def assert_high_pair_recall(actual, tickers, returns):
    unit_vectors = returns / np.linalg.norm(returns, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    pairs = combinations(range(len(tickers)), 2)
    true_pairs = {
        (tickers[a], tickers[b]): similarities[a, b]
        for a, b in pairs
        if round(similarities[a, b], 9) >= 0.9
    }
    assert len(set(actual)) == len(actual) >= 0.95 * len(true_pairs) > 0
    for ticker_a, ticker_b, similarity in actual:
        assert similarity == approx(true_pairs[ticker_a, ticker_b], abs=1e-9)


def test_finds_pairs_near_similarity_threshold(spark):
    rng = np.random.default_rng(2)
    returns = np.repeat(rng.normal(size=(40, 80)), 5, axis=0) + 0.33 * rng.normal(
        size=(200, 80)
    )
    histories = {
        f"T{i:03}": prices_from_returns(ticker_returns)
        for i, ticker_returns in enumerate(returns)
    }
    bars_df = get_priced_bars(
        closes(
            spark,
            **histories,
            FLAT=[5] * 81,
            SHORT=histories["T000"][:9],
            VOID=[None, -1] * 40,
        )
    )
    assert_high_pair_recall(
        collect_sorted_tuples(find_comoving_pairs(bars_df, tile_size=3)),
        list(histories),
        returns,
    )


def test_large_group_of_identical_series_yields_each_pair_once(spark):
    returns = np.random.default_rng(6).normal(size=(180, 40))
    returns[::3] = returns[0]
    histories = {
        f"T{i:03}": prices_from_returns(ticker_returns)
        for i, ticker_returns in enumerate(returns)
    }
    actual = collect_sorted_tuples(
        find_comoving_pairs(closes(spark, **histories), tile_size=16),
        "ticker_a",
        "ticker_b",
    )
    assert actual == list(combinations(list(histories)[::3], 2))


@pytest.mark.parametrize("market", ["awkward_market", "wide_market"])
def test_approx_comoving_pairs_has_high_recall(request, spark, market):
    data_dir = request.getfixturevalue(market)
    returns = load_return_matrix(data_dir)
    nonzero_returns = returns[returns.any(axis=1)]
    assert_high_pair_recall(
        collect_sorted_tuples(models.approx_comoving_pairs(spark, data_dir)),
        nonzero_returns.index,
        nonzero_returns.to_numpy(),
    )


def assert_near_neighbours(actual, histories):
    charts = {
        ticker: np.array(history[-20:])
        for ticker, history in histories.items()
        if len(history) >= 20
    }
    shapes = {
        ticker: (chart - chart.mean()) / chart.std(ddof=1)
        for ticker, chart in charts.items()
        if np.ptp(chart)
    }
    matrix = np.stack(list(shapes.values()))
    k = min(5, len(shapes) - 1)
    hits = 0
    assert len({row[:2] for row in actual}) == len(actual)
    assert [row[0] for row in actual] == sorted([*shapes] * k)
    kth_distances = {
        ticker: np.sort(np.linalg.norm(matrix - shape, axis=1))[k]
        for ticker, shape in shapes.items()
    }
    for ticker, neighbour, distance in actual:
        assert ticker != neighbour
        assert distance == approx(
            np.linalg.norm(shapes[ticker] - shapes[neighbour]), abs=1e-9
        )
        hits += distance <= kth_distances[ticker] + 1e-9
    assert hits >= 0.95 * len(actual)


def test_nearest_shapes_have_high_recall_with_many_cells_and_duplicates(spark):
    rng = np.random.default_rng(3)
    histories = {f"T{i}": prices_from_returns(rng.normal(size=19)) for i in range(3000)}
    histories |= {f"RAMP{i}": [float(t) for t in range(1, 21)] for i in range(1000)}
    histories |= {"FLAT": [0.1] * 20, "SHORT": [1.0, 2.0]}
    assert_near_neighbours(
        collect_sorted_tuples(
            find_nearest_shapes(
                compute_chart_shapes(closes(spark, **histories)), tile_size=200
            )
        ),
        histories,
    )


def test_search_widens_to_maintain_recall_on_random_noise(spark):
    noise = np.random.default_rng(5).uniform(10, 20, size=(5000, 20))
    histories = {f"T{i}": chart.tolist() for i, chart in enumerate(noise)}
    assert_near_neighbours(
        collect_sorted_tuples(
            find_nearest_shapes(compute_chart_shapes(closes(spark, **histories)))
        ),
        histories,
    )


def test_small_dataset_returns_all_other_tickers_as_neighbours(spark):
    history = prices_from_returns(np.random.default_rng(4).normal(size=25))
    histories = {
        "A": history,
        "TENFOLD": [10 * close for close in history],
        "BACKWARD": history[::-1],
    }
    actual = collect_sorted_tuples(
        find_nearest_shapes(compute_chart_shapes(closes(spark, **histories)))
    )
    assert_near_neighbours(actual, histories)
    assert actual[1] == ("A", "TENFOLD", approx(0, abs=1e-9))


@pytest.mark.parametrize("market", ["awkward_market", "wide_market"])
def test_approx_similar_charts_has_high_recall(request, spark, market):
    data_dir = request.getfixturevalue(market)
    assert_near_neighbours(
        collect_sorted_tuples(models.approx_similar_charts(spark, data_dir)),
        load_close_histories(data_dir),
    )
