"""Tests for the models against brute-force reference fits and holdout data."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farelake.functions.periods import Period
from farelake.models import anomalies, queries
from farelake.models.clusters import cluster_profiles, build_hourly_profiles
from farelake.models.duration import predict_durations
from farelake.models.forecast import forecast_month
from farelake.models.limits import compute_sigma_clipped_limits
from farelake.models.tariff import fit_tariffs
from farelake.models.tips import predict_tips, label_tip_outcomes
from farelake.trips.datasets import open_trips
from farelake.trips.rules import filter_plausible_durations
from farelake.trips.schema import PICKUP
from tests.support import (
    assert_close,
    at,
    collect_sorted_tuples,
    make_trip,
    run_stored_sql,
    make_trips_df,
    collect_tuples,
    make_zones_df,
)


def load_lake_trips(data_dir) -> pd.DataFrame:
    return run_stored_sql("farelake.models", "model_inputs", data_dir).to_pandas()


def valid_trips(data_dir) -> pd.DataFrame:
    return load_lake_trips(data_dir).query("is_suspect == False")


def load_valid_duration_trips(data_dir) -> pd.DataFrame:
    return valid_trips(data_dir).query("60 <= seconds <= 10800")


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_limits_match_iterative_sigma_clipping(spark, data_dir):
    expected = []
    for year, trips in load_lake_trips(data_dir).groupby("year"):
        for measure in ("total_amount", "trip_distance"):
            inliers = log_values = np.log(trips[measure][trips[measure] > 0].to_numpy())
            while (
                is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std()
            ).any():
                inliers = inliers[~is_outlier]
            limits = np.exp(inliers.mean() + np.array([-3, 3]) * inliers.std())
            expected.append(
                (year, measure, len(inliers), len(log_values) - len(inliers), *limits)
            )
    assert_close(
        collect_sorted_tuples(queries.data_driven_suspect_limits(spark, data_dir)),
        expected,
    )


def test_sigma_clipping_keeps_constant_and_boundary_values(spark):
    boundary_rows = [make_trip("2023-01-01", trip_distance=0.3)] * 9 + [
        make_trip("2023-01-01", trip_distance=7.7)
    ]
    constant_rows = [make_trip("2024-01-01", trip_distance=0.3, total_amount=-1.0)] * 10
    rows_with_outlier = [*constant_rows, make_trip("2024-01-01", total_amount=None)]
    limits = collect_sorted_tuples(
        compute_sigma_clipped_limits(
            make_trips_df(spark, boundary_rows + rows_with_outlier)
        )
    )
    assert [row[:4] for row in limits] == [
        (2023, "total_amount", 10, 0),
        (2023, "trip_distance", 10, 0),
        (2024, "trip_distance", 10, 1),
    ]
    assert_close([limits[0][4:], limits[2][4:]], [(12.0, 12.0), (0.3, 0.3)])


def test_tariffs_match_least_squares(spark, data_dir):
    expected = []
    for year, trips in (
        load_valid_duration_trips(data_dir)
        .query("ratecode_id == 1 and fare_amount > 0")
        .groupby("year")
    ):
        design = np.column_stack(
            [np.ones(len(trips)), trips.trip_distance, trips.seconds / 60]
        )
        coefs = np.linalg.lstsq(design, trips.fare_amount, rcond=None)[0]
        expected.append(
            (
                year,
                len(trips),
                *coefs,
                np.sqrt(np.mean((design @ coefs - trips.fare_amount) ** 2)),
            )
        )
    assert_close(
        collect_sorted_tuples(queries.fare_tariff_regression(spark, data_dir)), expected
    )


def test_tariff_fit_is_exact_or_null_when_rank_deficient(spark):
    def make_metered_trip(year, miles, minutes):
        fare = round(3 + 2.5 * miles + 0.5 * minutes, 2)
        return make_trip(
            f"{year}-01-01", minutes, trip_distance=miles, fare_amount=fare
        )

    rows = [
        make_metered_trip(2020, 1.1, 7),
        make_metered_trip(2020, 2.3, 5),
        make_metered_trip(2020, 9.7, 31),
    ]
    rows += [
        make_metered_trip(2021, miles, miles * 10) for miles in (0.3, 0.7, 1.1, 1.9)
    ]
    rows += [make_metered_trip(2022, 0.1, minutes) for minutes in (3, 4, 9)] + [
        make_metered_trip(2023, 1.0, 5)
    ]
    null_fits = [
        (year, trip_count, *[None] * 4)
        for year, trip_count in ((2021, 4), (2022, 3), (2023, 1))
    ]
    assert_close(
        collect_sorted_tuples(fit_tariffs(make_trips_df(spark, rows))),
        [(2020, 3, 3.0, 2.5, 0.5, 0.0), *null_fits],
    )


def test_duration_model_scores_every_trip_with_valid_duration(spark, data_dir):
    predictions = to_pandas(queries.trip_duration_model(spark, data_dir))
    assert sorted(predictions.actual_seconds) == sorted(
        load_valid_duration_trips(data_dir).query("year == 2025").seconds
    )
    assert predictions.predicted_seconds.between(60, 10800).all()
    feature_columns = [PICKUP, "pu_location_id", "do_location_id", "trip_distance"]
    assert (
        predictions.groupby(feature_columns, dropna=False).predicted_seconds.nunique()
        == 1
    ).all()


def test_duration_model_beats_median_baseline_on_holdout_year(spark, sample_dir):
    predictions = to_pandas(queries.trip_duration_model(spark, sample_dir))
    median = load_valid_duration_trips(sample_dir).query("year < 2025").seconds.median()
    mae = (predictions.predicted_seconds - predictions.actual_seconds).abs().mean()
    assert mae < 0.4 * (median - predictions.actual_seconds).abs().mean()


def test_models_handle_empty_and_single_row_training_sets(spark):
    trips = make_trips_df(
        spark,
        [
            make_trip("2024-01-01", 20),
            make_trip("2025-01-01", PULocationID=None, RatecodeID=None),
        ],
    )
    for year, seconds, probability in (
        (2024, None, None),
        (2025, pytest.approx(1200), 1.0),
    ):
        train_df = trips.where(F.col("year") < year)
        test_df = trips.where(F.col("year") == year)
        assert collect_tuples(
            predict_durations(
                filter_plausible_durations(train_df),
                filter_plausible_durations(test_df),
            ),
            "predicted_seconds",
        ) == [(seconds,)]
        tip_scores = predict_tips(
            label_tip_outcomes(train_df), label_tip_outcomes(test_df)
        )
        assert collect_tuples(tip_scores, "tip_probability") == [(probability,)]


def test_tip_model_scores_every_card_trip(spark, data_dir):
    tip_scores = to_pandas(queries.card_tip_model(spark, data_dir))
    card_trips = valid_trips(data_dir).query(
        "year == 2025 and payment_type == 1 and fare_amount > 0 and tip_amount.notna()"
    )
    assert (len(tip_scores), tip_scores.tipped.sum()) == (
        len(card_trips),
        (card_trips.tip_amount > 0).sum(),
    )
    assert tip_scores.tip_probability.between(0, 1).all()


def test_tip_model_auc_and_calibration_on_holdout_year(spark, sample_dir):
    tip_scores = to_pandas(queries.card_tip_model(spark, sample_dir))
    n_pos = tip_scores.tipped.sum()
    n_neg = (~tip_scores.tipped).sum()
    auc = (
        tip_scores.tip_probability.rank()[tip_scores.tipped].sum()
        - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc > 0.7
    assert tip_scores.tip_probability.mean() == pytest.approx(
        tip_scores.tipped.mean(), abs=0.02
    )


def test_models_are_robust_to_heavily_duplicated_outlier(spark, sample_dir):
    trips = open_trips(spark, sample_dir).valid_trips()
    busiest_zone = (
        trips.groupBy("pu_location_id")
        .count()
        .orderBy(F.desc("count"))
        .first()
        .pu_location_id
    )
    outlier_df = make_trips_df(
        spark,
        [
            make_trip(
                "2024-06-03 18:00",
                minutes=170,
                PULocationID=busiest_zone,
                tip_amount=0.0,
            )
        ],
    )
    duplicates_df = outlier_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(20_000)))
    ).drop("copy")
    train_df = trips.where("year < 2025").union(duplicates_df)
    test_df = trips.where("year = 2025")

    tip_scores = to_pandas(
        predict_tips(label_tip_outcomes(train_df), label_tip_outcomes(test_df))
    )
    assert tip_scores.tip_probability.mean() == pytest.approx(
        tip_scores.tipped.mean(), abs=0.03
    )
    predictions = to_pandas(
        predict_durations(
            filter_plausible_durations(train_df), filter_plausible_durations(test_df)
        )
    )
    mae = (predictions.predicted_seconds - predictions.seconds).abs().mean()
    assert mae < 0.4 * (predictions.seconds.median() - predictions.seconds).abs().mean()


def test_forecast_includes_actuals_and_baseline_per_zone_and_day(spark, data_dir):
    forecast = to_pandas(queries.zone_demand_forecast(spark, data_dir))
    trips = valid_trips(data_dir)
    counts = trips.groupby(["pu_location_id", trips.pickup.dt.date]).size().to_dict()
    assert len(forecast) == 31 * open_trips(spark, data_dir).zones().count()
    for zone, day, actual, baseline, predicted in forecast.itertuples(index=False):
        lookback_days = [
            past_day
            for weeks in range(1, 14)
            if (past_day := day - timedelta(weeks=weeks)).month < 12
        ][:8]
        assert actual == counts.get((zone, day), 0)
        assert (
            baseline
            == sum(counts.get((zone, past_day), 0) for past_day in lookback_days) / 8
        )
        assert 0 <= predicted < np.inf


def test_forecast_beats_baseline_without_data_leakage(spark, sample_dir):
    source = open_trips(spark, sample_dir)
    forecast = forecast_month(source.valid_trips(), source.zones(), Period(2025, 12))
    squared_errors = forecast.selectExpr(
        "sum(pow(forecast_trips - actual_trips, 2))",
        "sum(pow(baseline_trips - actual_trips, 2))",
    )
    model_error, baseline_error = squared_errors.first()
    assert model_error < 0.95 * baseline_error
    history_only_forecast = forecast_month(
        source.valid_trips().where("year < 2025 OR month < 12"),
        source.zones(),
        Period(2025, 12),
    )
    columns = ("location_id", "pickup_date", "forecast_trips")
    assert [
        row[2] for row in collect_sorted_tuples(history_only_forecast, *columns)
    ] == pytest.approx([row[2] for row in collect_sorted_tuples(forecast, *columns)])


def test_forecast_learns_yearly_seasonality(spark):
    days = pd.date_range("2021-11-01", "2023-12-31").to_pydatetime()
    rows = [make_trip(day) for day in days for _ in range(40 if day.month == 1 else 80)]
    forecast = forecast_month(
        make_trips_df(spark, rows), make_zones_df(spark), Period(2024, 1)
    ).where("location_id = 1")
    pairs = collect_tuples(forecast, "baseline_trips", "forecast_trips")
    assert all(baseline == 80 and 40 < predicted < 45 for baseline, predicted in pairs)


def test_clusters_converge_and_are_no_worse_than_peak_daypart_baseline(spark, data_dir):
    trips = valid_trips(data_dir)
    counts = pd.crosstab(trips.pu_location_id, trips.pickup.dt.hour).reindex(
        columns=range(24), fill_value=0
    )
    counts = counts[counts.sum(axis=1) >= 50]
    result = to_pandas(queries.zone_profile_clusters(spark, data_dir)).sort_values(
        "location_id"
    )
    assert list(zip(result.location_id, result.trips)) == list(
        counts.sum(axis=1).items()
    )
    if result.empty:
        return

    profiles = counts.div(counts.sum(axis=1), axis=0)

    def centroid_distances(labels):
        return np.linalg.norm(
            profiles - profiles.groupby(labels).transform("mean"), axis=1
        )

    labels = result.cluster.to_numpy()
    centroids = profiles.groupby(labels).mean().to_numpy()
    peak_dayparts = counts.to_numpy().reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    assert len(centroids) == 4
    assert (
        result.groupby("cluster").location_id.transform("min") == result.cluster
    ).all()
    assert result.distance.to_numpy() == pytest.approx(centroid_distances(labels))
    assert (
        np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2).min(axis=1)
        > result.distance - 1e-9
    ).all()
    assert (
        np.square(centroid_distances(labels)).sum()
        <= np.square(centroid_distances(peak_dayparts)).sum() + 1e-12
    )


def test_identical_profiles_produce_fewer_clusters(spark):
    hours_by_zone = {
        1: [8, 9, 9],
        2: [8, 9, 9] * 7,
        3: [8, 9, 9] * 2,
        4: [10, 10, 11],
        5: [3],
    }
    rows = [
        make_trip(f"2024-01-01 {hour:02d}:00", PULocationID=zone)
        for zone in hours_by_zone
        for hour in hours_by_zone[zone]
    ]
    clusters = cluster_profiles(
        build_hourly_profiles(make_trips_df(spark, rows), min_trips=3), 4
    )
    assert_close(
        collect_sorted_tuples(clusters),
        [(1, 3, 1, 0.0), (2, 21, 1, 0.0), (3, 6, 1, 0.0), (4, 3, 4, 0.0)],
    )


def test_every_trip_gets_an_anomaly_score(spark, data_dir):
    scored = to_pandas(queries.trip_anomaly_scores(spark, data_dir))
    assert sorted(scored[PICKUP]) == sorted(load_lake_trips(data_dir)[PICKUP])
    assert np.isfinite(scored.anomaly_score).all()
    assert (scored.is_anomaly == scored.anomaly_reason.notna()).all()


def test_injected_meter_faults_within_static_limits_are_flagged_with_reason(spark):
    rng = random.Random(5)

    def make_metered_trip(
        zone, miles, minutes=None, fare=None, overcharge=0.0, passenger_count=1
    ):
        fare = round(3 + 2.5 * miles, 2) if fare is None else fare
        return make_trip(
            at("2024-05-01 09:00") + timedelta(seconds=rng.randrange(3600)),
            4 * miles * rng.uniform(0.8, 1.25) if minutes is None else minutes,
            DOLocationID=zone,
            passenger_count=passenger_count,
            trip_distance=miles,
            fare_amount=fare,
            total_amount=round(fare + 3 + overcharge, 2),
        )

    normal_rows = [
        make_metered_trip(zone, round(miles * rng.uniform(0.9, 1.1), 2))
        for zone, miles in [(2, 1.5), (3, 18.0)] * 300
    ]
    refund_row = normal_rows[0] | {
        name: -normal_rows[0][name]
        for name in ("fare_amount", "tip_amount", "total_amount")
    }
    row_with_nulls = make_trip(
        "2024-05-01 09:00",
        trip_distance=None,
        fare_amount=None,
        total_amount=None,
        DOLocationID=None,
    )
    faulty_rows = [
        make_metered_trip(2, 18.0, passenger_count=2),
        make_metered_trip(3, 18.0, minutes=2, passenger_count=3),
        make_metered_trip(2, 1.5, fare=67.5, passenger_count=4),
        make_metered_trip(2, 1.5, overcharge=40.0, passenger_count=5),
    ]
    trips = make_trips_df(
        spark, [*normal_rows, refund_row, row_with_nulls, *faulty_rows]
    )
    flagged_df = anomalies.score_trips(
        trips, anomalies.fit_peer_baselines(trips, 12), threshold=5.0
    ).where("is_anomaly")
    assert collect_sorted_tuples(
        flagged_df, "passenger_count", "is_suspect", "anomaly_reason"
    ) == [
        (2, False, "distance_for_route"),
        (3, False, "duration_for_distance"),
        (4, False, "fare_for_ride"),
        (5, False, "total_for_charges"),
    ]


def test_only_outliers_are_flagged_on_single_trip_and_unseen_routes(spark):
    rng = random.Random(6)

    def make_metered_trip(origin, destination, miles):
        charges = {
            "fare_amount": round(3 + 2.5 * miles, 2),
            "total_amount": round(6 + 2.5 * miles, 2),
        }
        route = {"PULocationID": origin, "DOLocationID": destination}
        return make_trip(
            "2024-05-01 09:00", 4 * miles, trip_distance=miles, **route, **charges
        )

    rows = [
        make_metered_trip(i % 40, i, round(rng.uniform(1, 3), 2)) for i in range(300)
    ]
    trips = make_trips_df(
        spark,
        [*rows, make_metered_trip(1, 900, 60.0), make_metered_trip(901, 902, 70.0)],
    )
    unseen_trips = make_trips_df(spark, [make_metered_trip(903, 904, 80.0)])
    scored = to_pandas(
        anomalies.score_trips(
            trips.union(unseen_trips),
            anomalies.fit_peer_baselines(trips, 12),
            threshold=5.0,
        )
    )
    assert scored[[signal.name for signal in anomalies.SIGNALS]].notna().all(axis=None)
    assert sorted(scored.trip_distance[scored.is_anomaly]) == [60.0, 70.0, 80.0]


def generate_trips(spark, count, **column_exprs):
    """Return train and test DataFrames with `count` synthetic trips each.

    `column_exprs` maps column names to SQL expressions, which can reference
    `number` (the row index) and `chance` (a pseudo-random value in [0, 1)).
    """
    row_index = F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    trips = make_trips_df(
        spark, [make_trip("2024-01-01"), make_trip("2025-01-01")]
    ).withColumn("number", row_index)
    trips = trips.withColumn(
        "chance", F.expr("pmod(xxhash64(year, number), 1000) / 1000")
    )
    trips = trips.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    return trips.where("year = 2024"), trips.where("year = 2025")


def test_models_stay_accurate_when_one_feature_combination_dominates(spark):
    train_df, test_df = generate_trips(
        spark,
        10_000,
        pu_location_id="if(number < 3000, 1, number % 7)",
        trip_distance="if(number < 3000, 2D, 1D + number % 11)",
        ratecode_id="if(number < 3000, 1, number % 5)",
        tipped="chance < if(number < 3000, 0.97, 0.5)",
        seconds="if(number < 3000, 5000, 200 * (1 + number % 11)) + 100 * chance",
    )
    tip_scores = to_pandas(predict_tips(train_df, test_df))
    predictions = to_pandas(predict_durations(train_df, test_df))
    assert tip_scores.tip_probability.mean() == pytest.approx(
        tip_scores.tipped.mean(), abs=0.015
    )
    mae = (predictions.predicted_seconds - predictions.seconds).abs().mean()
    assert mae < 0.2 * (predictions.seconds.median() - predictions.seconds).abs().mean()


def test_models_learn_per_zone_effects_at_high_cardinality(spark):
    train_df, test_df = generate_trips(
        spark,
        120_000,
        pu_location_id="number % 6000",
        tipped="number % 2 = 0",
        seconds="if(number % 2 = 0, 3000, 300)",
    )
    test_df = test_df.where("number < 6000")
    tip_scores = to_pandas(predict_tips(train_df, test_df))
    predictions = to_pandas(predict_durations(train_df, test_df))
    assert ((tip_scores.tip_probability - tip_scores.tipped).abs() < 0.4).all()
    assert (
        np.log(predictions.predicted_seconds / predictions.seconds).abs() < 0.6
    ).all()
