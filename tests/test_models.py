"""Test the statistical models against reference implementations and held-out data."""

import math
import statistics
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from fxloom.models.clusters import SHARE_COLUMNS, assign_risk_clusters
from fxloom.models.forecast import VolatilityForecaster, forecast_origins
from fxloom.models.volatility import (
    ewma_volatility,
    garch_volatility,
    detect_volatility_segments,
)
from fxloom.operators.regimes import with_regime
from fxloom.queries.models import currency_risk_clusters, volatility_forecast
from fxloom.queries.risk import approx_change_quantiles, daily_change
from tests.support import (
    CHANGES_SCHEMA,
    make_df,
    get_test_data_dir,
    collect_sorted,
    make_series,
)

POINTS_SCHEMA = "currency string, flat_share double, up_share double, big_share double"


def generate_noise(seed, *segments):
    rng = np.random.default_rng(seed)
    return [
        round(rng.normal(0, stddev), 4)
        for length, stddev in segments
        for _ in range(length)
    ]


CHANGES_BY_CURRENCY = {
    "CALM": generate_noise(1, (260, 0.4)),
    "STORMY": generate_noise(2, (120, 0.3), (90, 2.5), (130, 0.6)),
    "TYPO": [
        *generate_noise(3, (140, 0.5)),
        99900.0,
        -99.9,
        *generate_noise(4, (140, 0.5)),
    ],
    "PEG": [0.0] * 300,
    "HALF": [0.0, 0.7] * 130,
    "YOUNG": generate_noise(5, (249, 1.0)),
    "ONE": [-1.5],
}


def make_changes_df(spark, changes_by_currency):
    return make_df(
        spark,
        [
            row
            for code in changes_by_currency
            for row in make_series(code, changes_by_currency[code])
        ][::-1],
        CHANGES_SCHEMA,
    )


@pytest.fixture
def changes(spark):
    return make_changes_df(spark, CHANGES_BY_CURRENCY)


def group_by_currency(df):
    groups = defaultdict(list)
    for code, *values in collect_sorted(df):
        groups[code].append(values)
    return groups


def test_ewma_matches_recursive_formula(changes):
    result = group_by_currency(ewma_volatility(changes))
    for code, series in CHANGES_BY_CURRENCY.items():
        variances = [series[0] ** 2]
        for change in series[1:]:
            variances.append(0.94 * variances[-1] + 0.06 * change**2)
        assert [row[1] for row in result[code]] == series
        assert [row[2] for row in result[code]] == pytest.approx(
            np.sqrt(variances), rel=1e-12
        )


def reference_garch(series, alpha, beta):
    long_run_variance = variance = statistics.fmean(change**2 for change in series)
    log_likelihood = 0.0
    for change in series:
        log_likelihood -= 0.5 * (math.log(variance) + change**2 / variance)
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * change**2 + beta * variance
        )
    return log_likelihood, math.sqrt(variance)


def test_garch_likelihood_matches_reference_and_is_no_worse_than_grid_search(changes):
    fits = collect_sorted(garch_volatility(changes))
    assert [fit[0] for fit in fits] == ["CALM", "STORMY", "TYPO"]
    for code, n_days, alpha, beta, *fit_stats in fits:
        assert (
            n_days == len(CHANGES_BY_CURRENCY[code])
            and min(alpha, beta) >= 0
            and alpha + beta <= 0.999
        )
        assert fit_stats == pytest.approx(
            reference_garch(CHANGES_BY_CURRENCY[code], alpha, beta), rel=1e-10
        )
        grid_scores = [
            reference_garch(CHANGES_BY_CURRENCY[code], a / 20, b / 20)[0]
            for a in range(20)
            for b in range(20 - a)
        ]
        assert fit_stats[0] >= max(grid_scores) - 1e-9


def brute_force_segments(series):
    def cost(segment):
        return len(segment) * math.log(
            statistics.fmean(change**2 for change in segment) + 1e-6
        )

    splits = [
        (cost(series[:split]) + cost(series[split:]), split)
        for split in range(60, len(series) - 59)
    ]
    if not splits or cost(series) - min(splits)[0] <= 30:
        return [series]
    return brute_force_segments(series[: min(splits)[1]]) + brute_force_segments(
        series[min(splits)[1] :]
    )


def test_segments_match_exhaustive_search(changes):
    result = group_by_currency(detect_volatility_segments(changes))
    assert len(result["STORMY"]) == 3
    for code, series in CHANGES_BY_CURRENCY.items():
        dates = iter(rate_date for _, rate_date, _ in make_series(code, series))
        for segment_no, (row, segment) in enumerate(
            zip(result[code], brute_force_segments(series), strict=True), 1
        ):
            segment_dates = [next(dates) for _ in segment]
            assert row == [
                segment_no,
                segment_dates[0],
                segment_dates[-1],
                len(segment),
                pytest.approx(np.sqrt(np.mean(np.square(segment)))),
            ]


def test_forecast_origins_are_month_ends_with_full_window(changes):
    result = group_by_currency(forecast_origins(changes))
    for code, series in CHANGES_BY_CURRENCY.items():
        dates = [rate_date for _, rate_date, _ in make_series(code, series)]
        month_ends = [
            i
            for i in range(29, len(series))
            if i + 1 == len(series) or dates[i + 1].day == 1
        ]
        assert [row[0] for row in result[code]] == [dates[end] for end in month_ends]
        for end, (_, past_volatility, next_volatility, label_date, *_) in zip(
            month_ends, result[code]
        ):
            has_label = end + 30 < len(series)
            assert past_volatility == pytest.approx(
                statistics.stdev(series[end - 29 : end + 1])
            )
            assert next_volatility == (
                pytest.approx(statistics.stdev(series[end + 1 : end + 31]))
                if has_label
                else None
            )
            assert label_date == (dates[end + 30] if has_label else None)


def test_forecaster_has_no_lookahead_bias_and_can_be_saved_and_loaded(
    spark, lake, changes
):
    cutoff = date(2021, 7, 1)
    scaled_from_cutoff = {
        code: series[:181] + [9 * change for change in series[181:]]
        for code, series in CHANGES_BY_CURRENCY.items()
    }
    perturbed_df = make_changes_df(spark, scaled_from_cutoff)
    results = []
    for origins in map(forecast_origins, (changes, perturbed_df)):
        model = VolatilityForecaster.train(origins, cutoff)
        pre_cutoff_df = origins.where(f"rate_date < '{cutoff}'").select(
            "currency", "rate_date", model.forecast()
        )
        results.append(
            [*model.weights, *(row[2] for row in collect_sorted(pre_cutoff_df))]
        )
    assert (
        results[0] == pytest.approx(results[1], rel=1e-9)
        and model != VolatilityForecaster()
    )
    model.save(lake)
    assert VolatilityForecaster.load(lake) == model


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_naive_baseline(spark, scale):
    result = volatility_forecast(spark, get_test_data_dir(scale)).toArrow().to_pandas()
    assert np.isfinite(result.forecast).all() and (result.forecast >= 0).all()
    mae = (
        result[["forecast", "past_volatility"]]
        .sub(result.next_volatility, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast < 0.9 * mae.past_volatility


def assert_valid_clusters(result):
    assignments = result.toArrow().to_pandas().sort_values(["big_share", "currency"])
    points = assignments[list(SHARE_COLUMNS)].to_numpy()
    clusters = assignments.groupby("cluster_no")[list(SHARE_COLUMNS)]
    assigned_sq_dist = ((points - clusters.transform("mean").to_numpy()) ** 2).sum(
        axis=1
    )
    nearest_sq_dist = (
        ((points[:, None] - clusters.mean().to_numpy()) ** 2).sum(axis=2).min(axis=1)
    )
    quartiles = [group for group in np.array_split(points, 4) if len(group)]
    assert (
        set(assignments.cluster_no) <= {1, 2, 3, 4}
        and (assigned_sq_dist <= nearest_sq_dist + 1e-15).mean() >= 0.99
    )
    assert (
        assigned_sq_dist.sum()
        <= sum(((group - group.mean(axis=0)) ** 2).sum() for group in quartiles) + 1e-12
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_clusters_converge_and_are_tighter_than_quartiles_on_sample_data(spark, scale):
    result = currency_risk_clusters(spark, get_test_data_dir(scale))
    assert_valid_clusters(result)
    assert result.select("cluster_no").distinct().count() == 4


@pytest.mark.parametrize(
    "points",
    [
        [(1.0, 0.0, 0.0)] * 9,
        [(0.1, 0.5, 0.2), (1.0, 0.0, 0.0)],
        [(0.1, 0.3, 0.7)] * 7 + [(0.0, 1.0, 0.0)],
    ],
)
def test_clustering_handles_few_or_duplicate_points(spark, points):
    rows = [(f"C{i}", *point) for i, point in enumerate(points)]
    assert_valid_clusters(assign_risk_clusters(make_df(spark, rows, POINTS_SCHEMA)))


def test_no_cluster_is_empty_with_many_pegged_currencies(spark):
    points = [(1.0, 0.0, 0.0)] * 60 + [(0.0, 0.5, i / 40) for i in range(1, 41)]
    result = assign_risk_clusters(
        make_df(
            spark, [(f"C{i}", *point) for i, point in enumerate(points)], POINTS_SCHEMA
        )
    )
    assert_valid_clusters(result)
    assert result.select("cluster_no").distinct().count() == 4


def test_approx_quantiles_are_observed_values_within_rank_error(spark):
    data_dir = get_test_data_dir("sf0.1")
    changes_by_regime = (
        with_regime(daily_change(spark, data_dir))
        .toArrow()
        .to_pandas()
        .groupby("regime")
        .change_pct
    )
    result = collect_sorted(approx_change_quantiles(spark, data_dir))
    assert len(result) == 7 * changes_by_regime.ngroups
    for regime, percentile, value, count in result:
        observed = changes_by_regime.get_group(regime)
        assert count == len(observed) and (observed == value).any()
        assert (
            (observed < value).mean() - 0.001
            <= percentile / 100
            <= (observed <= value).mean() + 0.001
        )
