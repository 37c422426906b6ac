"""Compare correlation matrices, spanning forests, LSH pairs, factors and exposures with brute-force results."""

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from fxloom.models.factors import (
    BASKET,
    compute_basket_exposures,
    compute_market_factors,
)
from fxloom.operators.changes import get_recent_changes
from fxloom.operators.correlation import compute_bloc_correlations
from fxloom.operators.forest import find_comovement_groups, build_correlation_forest
from fxloom.operators.lockstep import choose_lsh_params, find_similar_pairs
from fxloom.queries import comovement
from fxloom.queries.risk import daily_change
from fxloom.sources.inputs import read_table
from tests.support import (
    CHANGES_SCHEMA,
    RATES_SCHEMA,
    make_df,
    get_test_data_dir,
    collect_sorted,
    make_series,
)


def make_changes_df(spark, changes_by_currency: dict):
    return make_df(
        spark,
        [
            row
            for code, values in changes_by_currency.items()
            for row in make_series(code, values)
        ],
        CHANGES_SCHEMA,
    )


def wide(changes):
    """Pivot changes into a date-by-currency pandas DataFrame, with NaN for missing values."""
    return (
        changes.toArrow()
        .to_pandas()
        .pivot(index="rate_date", columns="currency", values="change_pct")
    )


@pytest.fixture(scope="module")
def market(spark):
    """Return changes and a currency map for a large bloc, a small bloc and a currency with no bloc.

    The large bloc includes duplicate series, constant series, a chain of correlated currencies and missing dates.
    """
    rng = np.random.default_rng(4)
    shocks = rng.normal(size=(26, 90))
    series = {
        f"C{i:02d}": (shocks[i] + shocks[i + 1] + shocks[i + 2]).round(4).tolist()
        for i in rng.permutation(24)
    }
    series["C05"] = [
        value if day % 4 else None for day, value in enumerate(series["C05"])
    ]
    series |= {"C11": series["C11"][:30], "TWIN": series["C03"], "ONE": [1.0]}
    series |= {"PEG": [0.0] * 90, "WILD": [98765.4321] * 90}
    blocs = {"C20": "small", "C21": "small", "C22": "small", "C23": None}
    currency_map = [
        (code, code, False, blocs.get(code, "large")) for code in [*series, "SILENT"]
    ]
    return make_changes_df(spark, series), make_df(spark, currency_map, "currency_map")


@pytest.mark.parametrize("tile_size", [4, 256])
def test_bloc_matrix_has_each_pair_once_for_any_tile_size(market, tile_size):
    pivoted = wide(market[0])
    blocs = dict(collect_sorted(market[1], "currency", "bloc"))
    expected = []
    for a, b in combinations(pivoted.columns, 2):
        overlap = pivoted[[a, b]].dropna()
        if blocs[a] and blocs[a] == blocs[b] and len(overlap):
            corr = (
                round(overlap[a].corr(overlap[b]), 4)
                if overlap.nunique().min() > 1
                else None
            )
            expected.append((a, b, blocs[a], corr, len(overlap)))
    assert collect_sorted(compute_bloc_correlations(*market, tile_size)) == expected


def reference_spanning_forest(matrix, min_correlation):
    """Return the maximum spanning forest's edges and each connected currency's component, using Kruskal's algorithm."""
    edges = [
        row[:4]
        for row in matrix
        if row[4] >= 60 and row[3] is not None and row[3] >= min_correlation
    ]
    components, forest_edges = {}, []
    for edge in sorted(edges, key=lambda edge: (-edge[3], edge[0], edge[1])):
        left, right = (components.get(code, {code}) for code in edge[:2])
        if left != right:
            forest_edges.append(edge)
            components |= dict.fromkeys(left | right, left | right)
    return sorted(forest_edges), components


@pytest.mark.parametrize("tile_size", [6, 256])
def test_forest_and_groups_match_reference_on_single_task_and_distributed_paths(
    market, tile_size
):
    matrix = collect_sorted(compute_bloc_correlations(*market))
    assert (
        collect_sorted(
            build_correlation_forest(*market, tile_size=tile_size).drop("group_code")
        )
        == reference_spanning_forest(matrix, -1)[0]
    )
    components = reference_spanning_forest(matrix, 0.5)[1]
    members = {
        code: components.get(code, {code})
        for (code,) in collect_sorted(market[1], "currency")
    }
    assert max(map(len, members.values())) > 5
    assert collect_sorted(find_comovement_groups(*market, tile_size=tile_size)) == [
        (c, min(g), len(g)) for c, g in members.items()
    ]


def test_correlation_tree_matches_reference_on_sample_data(spark):
    data_dir = get_test_data_dir("sf0.1")
    matrix = collect_sorted(comovement.bloc_correlation_matrix(spark, data_dir))
    assert (
        collect_sorted(comovement.correlation_tree(spark, data_dir))
        == reference_spanning_forest(matrix, -1)[0]
    )


def assert_finds_correlated_pairs(result, changes):
    pivoted = wide(changes).fillna(0)
    pivoted = pivoted.loc[:, (pivoted != 0).sum() >= 30]
    unit_vectors = (pivoted / np.linalg.norm(pivoted, axis=0)).to_numpy()
    cosines = np.triu(unit_vectors.T @ unit_vectors, 1)
    expected = {
        (pivoted.columns[a], pivoted.columns[b]): cosines[a, b]
        for a, b in zip(*np.nonzero(cosines >= 0.9))
    }
    actual = collect_sorted(result)
    assert all(
        expected[a, b] == pytest.approx(similarity, abs=1e-12)
        for a, b, similarity in actual
    )
    assert len({row[:2] for row in actual}) == len(actual) >= 0.97 * len(expected) > 0


def test_finds_similar_pairs_with_many_duplicate_series(spark):
    rng = np.random.default_rng(8)
    base_series = rng.normal(size=(20, 60))
    series = {
        f"F{i}": (base_series[i % 20] + rng.normal(0, 0.3, 60)).round(4)
        for i in range(80)
    }
    series |= {f"COPY{i}": base_series[0].round(4) for i in range(40)}
    changes = make_changes_df(
        spark, series | {"PEG": [0.0] * 60, "SHORT": base_series[0][:29].round(4)}
    )
    assert_finds_correlated_pairs(find_similar_pairs(changes, tile_size=16), changes)


def test_finds_similar_pairs_in_sample_data(spark):
    data_dir = get_test_data_dir("sf0.1")
    changes = get_recent_changes(read_table(spark, data_dir, "daily_rates"), 90)
    assert_finds_correlated_pairs(
        comovement.approx_correlated_pairs(spark, data_dir), changes
    )


def test_lsh_false_positive_rate_decreases_with_currency_count():
    fp_rates = [
        bands / 2**bits
        for bands, bits in (
            choose_lsh_params(10**power, 0.9, 0.005) for power in (3, 6, 9)
        )
    ]
    assert fp_rates[0] < 0.2 and fp_rates[1] < 1e-3 and fp_rates[2] < 1e-5


def test_market_factors_match_numpy_svd(spark):
    rates = read_table(spark, get_test_data_dir("sf0.1"), "daily_rates")
    pivoted = wide(get_recent_changes(rates, 365)).fillna(0)
    pivoted = pivoted.loc[:, pivoted.any()]
    _, singular_values, components = np.linalg.svd(
        (pivoted / np.linalg.norm(pivoted, axis=0)).T, full_matrices=False
    )
    result = collect_sorted(compute_market_factors(rates))
    for index, component in enumerate(components[:3]):
        _, dates, weights, variance_ratios = zip(
            *(row for row in result if row[0] == index + 1)
        )
        assert list(dates) == list(pivoted.index)
        assert weights == pytest.approx(
            component * np.sign(max(component, key=abs)), abs=1e-10
        )
        assert variance_ratios == pytest.approx(
            [singular_values[index] ** 2 / pivoted.shape[1]] * len(dates)
        )


def test_market_factor_count_is_capped_at_matrix_rank(spark):
    rates = (
        make_series("A", [1, 2, 1])
        + make_series("B", [4, 8, 4])
        + make_series("PEG", [3, 3, 3, 3])
    )
    result = collect_sorted(compute_market_factors(make_df(spark, rates, RATES_SCHEMA)))
    assert [row[:2] for row in result] == [
        (1, date(2021, 1, 2) + timedelta(days=i)) for i in range(3)
    ]
    assert [value for row in result for value in row[2:]] == pytest.approx(
        [2 / 5**0.5, 1, -1 / 5**0.5, 1, 0, 1]
    )


def test_basket_exposures_match_least_squares(spark):
    changes = daily_change(spark, get_test_data_dir("sf0.1"))
    pivoted, expected = wide(changes), []
    for code in pivoted.columns.difference(BASKET):
        overlap = pivoted[[*BASKET, code]].dropna()
        if len(overlap) >= 60:
            design = np.c_[np.ones(len(overlap)), overlap[list(BASKET)]]
            target = overlap[code]
            coefficients = np.linalg.lstsq(design, target)[0]
            ss_residual = ((target - design @ coefficients) ** 2).sum()
            ss_total = ((target - target.mean()) ** 2).sum()
            r_squared = 1 - ss_residual / ss_total if target.nunique() > 1 else None
            expected.append(
                pytest.approx((code, len(overlap), *coefficients, r_squared), abs=1e-10)
            )
    assert collect_sorted(compute_basket_exposures(changes)) == expected


@pytest.mark.parametrize(
    "yuan", [lambda series: np.full(70, 0.3), lambda series: series[0] + series[1]]
)
def test_exposures_are_null_for_rank_deficient_basket(spark, yuan):
    series = np.random.default_rng(2).normal(size=(4, 70)).round(4)
    changes = make_changes_df(
        spark,
        dict(zip(["BRL", "EUR", "JPY", "OTHER"], series))
        | {"CNY": yuan(series).round(4)},
    )
    assert collect_sorted(compute_basket_exposures(changes)) == [
        ("OTHER", 70, *[None] * 6)
    ]
