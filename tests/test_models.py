"""Model tests, using pure-Python references where an exact result exists and held-out data otherwise."""

import math
import random
import statistics
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from closemark.layers import silver
from closemark.market.bars import daily_closes
from closemark.models import anomalies, queries
from closemark.models.volume import forecast_volume
from closemark.operators.clipping import sigma_clip
from closemark.quality.completeness import complete_trades
from closemark.snapshot import Snapshot
from tests.builders import make_bar, checked, day, frame, raw_prices, ticket
from tests.helpers import (
    assert_same_rows,
    collect_records,
    collect_rows,
    run_sql,
    run_reference_sql,
)


def reference_sigma_clip(values):
    remaining, iterations = list(values), 0
    while True:
        mean, margin = statistics.mean(remaining), (
            3 * statistics.stdev(remaining) if len(remaining) > 1 else 0.0
        )
        inliers = [value for value in remaining if abs(value - mean) <= margin]
        if len(inliers) == len(remaining):
            return len(values), len(remaining), iterations, mean - margin, mean + margin
        remaining, iterations = inliers, iterations + 1


def reference_garch(returns, alpha, beta):
    long_run_variance = variance = statistics.fmean(value**2 for value in returns)
    log_likelihood = 0.0
    for value in returns:
        log_likelihood -= 0.5 * (math.log(variance) + value**2 / variance)
        variance = (
            (1 - alpha - beta) * long_run_variance + alpha * value**2 + beta * variance
        )
    return long_run_variance, log_likelihood, math.sqrt(variance)


def test_sigma_clip_matches_reference(spark, either_scale):
    rng = random.Random(2)
    groups = {
        None: [rng.gauss(0, 1) for _ in range(200)]
        + [10.0**power for power in range(1, 7)],
        "heavy tails": [rng.gauss(0, 1) / rng.random() for _ in range(150)],
        "equal": [0.1] * 100,
        "equal but one": [0.1] * 90 + [5.0],
        "alone": [1.0],
    }
    df = frame(
        spark,
        "key string, value double",
        [(key, value) for key in groups for value in groups[key]],
    )
    assert_same_rows(
        sigma_clip(df, "key", "value"),
        [(key, *reference_sigma_clip(values)) for key, values in groups.items()],
    )


def test_tolerance_bands_match_reference(spark, any_dir):
    ratios = run_sql(
        any_dir,
        "SELECT t.symbol, list(price / close) FROM trades t JOIN bars b ON t.symbol = b.symbol AND trade_date = date"
        " GROUP BY ALL HAVING count(*) >= 10",
        trades=run_reference_sql(any_dir, "complete_trades"),
        bars=run_reference_sql(any_dir, "daily_bars"),
    )
    expected = [
        (symbol, *reference_sigma_clip(values))
        for symbol, values in collect_rows(ratios)
    ]
    assert_same_rows(queries.price_tolerance_bands(spark, any_dir), expected)


def test_garch_fits_match_reference_and_are_no_worse_than_grid_search(spark, any_dir):
    returns_pdf = (
        run_reference_sql(any_dir, "daily_returns").to_pandas().sort_values("date")
    )
    returns_by_symbol = returns_pdf.groupby("symbol")["daily_return"].agg(list)
    eligible_symbols = [
        symbol
        for symbol, values in returns_by_symbol.items()
        if len(values) >= 60 and any(values)
    ]
    fits = collect_rows(queries.volatility_model(spark, any_dir))
    assert sorted(fit[0] for fit in fits) == eligible_symbols
    for (
        symbol,
        observation_count,
        long_run_variance,
        alpha,
        beta,
        log_likelihood,
        volatility,
    ) in fits:
        returns = returns_by_symbol[symbol]
        assert (
            observation_count == len(returns)
            and min(alpha, beta) >= 0
            and alpha + beta <= 0.99
        )
        assert (long_run_variance, log_likelihood, volatility) == pytest.approx(
            reference_garch(returns, alpha, beta), rel=1e-9
        )
        assert (
            log_likelihood
            >= max(
                reference_garch(returns, a / 20, b / 20)[1]
                for a in range(20)
                for b in range(20 - a)
            )
            - 1e-9
        )


def test_correction_risk_scores_first_versions_in_holdout_period(spark, any_dir):
    expected = run_sql(
        any_dir,
        "SELECT trade_id, EXISTS (FROM trades_raw r WHERE r.trade_id = h.trade_id AND r.version > 1) FROM history h"
        " WHERE version = 1 AND qty IS NOT NULL AND isfinite(price) AND trade_ts >= '2025-11-01'",
        history=run_reference_sql(any_dir, "trade_version_history"),
    )
    scores = collect_rows(queries.correction_risk_model(spark, any_dir))
    assert_same_rows([row[:2] for row in scores], expected)
    assert all(0 <= row[2] <= 1 for row in scores)


def test_correction_risk_meets_auc_and_calibration_targets_and_is_reproducible(
    spark, data_dir
):
    result = queries.correction_risk_model(spark, data_dir).toArrow()
    scores_pdf = result.to_pandas()
    positives = scores_pdf.corrected.sum()
    total = len(scores_pdf)
    rank_sum = scores_pdf.probability.rank()[scores_pdf.corrected].sum()
    roc_auc = (rank_sum - positives * (positives + 1) / 2) / (
        positives * (total - positives)
    )
    assert roc_auc >= 0.70
    assert abs(scores_pdf.probability.mean() - scores_pdf.corrected.mean()) <= 0.03
    assert_same_rows(
        queries.correction_risk_model(spark, data_dir), result, absolute=2e-6
    )


def test_volume_forecast_covers_holdout_period(spark, any_dir):
    expected = run_sql(
        any_dir,
        "SELECT symbol, date, ln(volume), lag(ln(volume)) OVER w FROM bars WHERE volume > 0"
        " WINDOW w AS (PARTITION BY symbol ORDER BY date) QUALIFY row_number() OVER w > 5 AND date >= '2025-11-01'",
        bars=run_reference_sql(any_dir, "daily_bars"),
    )
    forecasts = collect_rows(queries.volume_forecast(spark, any_dir))
    assert_same_rows([row[:4] for row in forecasts], expected)
    assert all(math.isfinite(row[4]) for row in forecasts)


def test_volume_forecast_beats_naive_baseline(spark, data_dir):
    forecasts_pdf = queries.volume_forecast(spark, data_dir).toPandas()
    naive_error = np.linalg.norm(
        forecasts_pdf.previous_log_volume - forecasts_pdf.log_volume
    )
    assert (
        np.linalg.norm(forecasts_pdf.predicted_log_volume - forecasts_pdf.log_volume)
        <= 0.9 * naive_error
    )


def test_volume_forecast_has_no_lookahead_bias(spark, odd_dir):
    bars_df = Snapshot(spark, odd_dir).bars
    perturbed_df = bars_df.withColumn(
        "volume", F.expr("if(date >= '2025-12-01', volume * 100, volume)")
    )
    forecasts = (
        forecast_volume(df, queries.DEFAULT_CUTOFF)
        .where("date <= '2025-12-01'")
        .drop("log_volume")
        for df in (bars_df, perturbed_df)
    )
    assert_same_rows(*forecasts, absolute=2e-6)


@pytest.mark.parametrize(
    "model", [queries.correction_risk_model, queries.volume_forecast]
)
def test_models_fall_back_without_training_data(spark, odd_dir, model):
    rows = collect_rows(model(spark, odd_dir, cutoff=date(2000, 1, 1)))
    assert rows and all(math.isfinite(row[-1]) for row in rows)


def test_segment_features_match_reference(spark, any_dir):
    expected = run_sql(
        any_dir,
        "SELECT symbol, ln(stddev_samp(daily_return)), ln(avg(close * volume) FILTER (volume > 0))"
        " FROM bars LEFT JOIN returns USING (symbol, date) GROUP BY symbol"
        " HAVING count(daily_return) >= 20 AND count(DISTINCT daily_return) > 1 AND max(volume) > 0",
        bars=run_reference_sql(any_dir, "daily_bars"),
        returns=run_reference_sql(any_dir, "daily_returns"),
    )
    assert_same_rows(
        queries.symbol_segments(spark, any_dir)
        .where("segment BETWEEN 1 AND 5")
        .drop("segment"),
        expected,
    )


def test_segments_have_low_within_cluster_variance_and_are_reproducible(
    spark, data_dir
):
    result = queries.symbol_segments(spark, data_dir).toArrow()
    segments_pdf = result.to_pandas()
    features = segments_pdf[["log_volatility", "log_turnover"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(segments_pdf.segment).mean()
    distances = pd.DataFrame(
        {
            segment: ((scaled - centroid) ** 2).sum(axis=1)
            for segment, centroid in centroids.iterrows()
        }
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (distances.idxmin(axis=1) == segments_pdf.segment).mean() >= 0.99
    assert (
        (scaled - centroids.loc[segments_pdf.segment].to_numpy()) ** 2
    ).to_numpy().mean() <= 0.4
    assert_same_rows(queries.symbol_segments(spark, data_dir), result)


def test_injected_anomalies_are_flagged_with_correct_reason(spark, either_scale):
    rng = random.Random(4)
    bars = [
        make_bar(symbol, day_number)
        for symbol in ("AAA.US", "BBB.US", "RARE.US")
        for day_number in range(2, 7)
    ]

    def make_trade(trade_id, book=None, size=100, **overrides):
        defaults = {
            "symbol": rng.choice(["AAA.US", "BBB.US"]),
            "qty": str(round(size * rng.lognormvariate(0, 0.3))),
            "price": str(rng.gauss(100, 0.5)),
            "trade_ts": f"{day(rng.randint(2, 6))} {rng.randint(10, 15)}:00:00",
        }
        return ticket(trade_id, book=book, **defaults | overrides)

    anomalous_trades = [
        make_trade("size", size=100_000),
        make_trade("price", price="130"),
        make_trade("symbol", symbol="RARE.US"),
        make_trade("time", trade_ts=f"{day(7)} 11:00:00"),
    ]
    normal_trades = [make_trade(f"T{n}") for n in range(2000)] + [
        make_trade(f"B{n}", "BLOCKS", 100_000) for n in range(200)
    ]
    trades_df = complete_trades(
        silver.clean_trades(checked(spark, anomalous_trades + normal_trades, bars))
    )
    scores_pdf = (
        anomalies.score_trades(trades_df, daily_closes(raw_prices(spark, bars)))
        .toPandas()
        .set_index("trade_id")
    )
    for feature in anomalies.ANOMALY_FEATURES:
        assert (
            scores_pdf[f"{feature}_score"].idxmax()
            == feature
            == scores_pdf.main_reason[feature]
        )
    assert (
        scores_pdf.unusual[list(anomalies.ANOMALY_FEATURES)].all()
        and scores_pdf.unusual.sum() <= 6
    )


def test_every_complete_trade_has_finite_anomaly_score(spark, any_dir):
    scores = collect_records(queries.trade_anomaly_scores(spark, any_dir))
    assert_same_rows(
        [(row["trade_id"],) for row in scores],
        run_reference_sql(any_dir, "complete_trades").select(["trade_id"]),
    )
    assert all(0 <= row["anomaly_score"] < math.inf for row in scores)
