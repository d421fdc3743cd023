"""Test approximate aggregates and ML predictions against exact values and held-out rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from gridframe.analytics import days, efficiency, markets, profiles
from gridframe.sources.snapshots import require_latest_snapshot
from gridframe.sources.tables import read_table
from tests.tables import (
    INF,
    NAN,
    at,
    to_multiset,
    cells,
    hourly_range,
    link,
    make_reading,
    collect_multiset,
)


@pytest.fixture(scope="module")
def readings(medium_dir):
    return pd.read_parquet(f"{medium_dir}/hourly_series.parquet")


@pytest.fixture(scope="module")
def loads(readings):
    valid = readings[
        (readings.series == "load") & readings.ts.notna() & np.isfinite(readings.amount)
    ]
    deduplicated = valid.sort_values("reading_id").drop_duplicates(
        ["region_code", "ts"]
    )
    return deduplicated.assign(
        day=deduplicated.ts.dt.date, hour=deduplicated.ts.dt.hour
    )


def test_quantile_rank_error_is_within_one_percent(spark, medium_dir, readings):
    groups = (
        readings[np.isfinite(readings.amount)]
        .groupby(["dataset", "series", "region_code"])
        .amount
    )
    sorted_amounts = {key: np.sort(amounts) for key, amounts in groups}
    result = profiles.duration_curve_quantiles(spark, medium_dir).collect()
    assert len(result) == len(sorted_amounts) * len(profiles.PERCENTILES)
    for row in result:
        amounts = sorted_amounts[row[:3]]
        min_rank = np.searchsorted(amounts, row.amount) + 1
        max_rank = np.searchsorted(amounts, row.amount, "right")
        tolerance = 0.01 * len(amounts) + 1
        assert row.reading_count == len(amounts)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= len(amounts) * row.pct / 100
            <= max_rank + tolerance
        )


def test_inventory_estimates_are_within_five_percent(spark, medium_dir, readings):
    groups = dict(list(readings.groupby(["dataset", "series", "file_year"])))
    result = profiles.hourly_inventory_estimate(spark, medium_dir).collect()
    assert len(result) == len(groups)
    for row in result:
        group = groups[row[:3]]
        point_count = len(group[["region_code", "ts"]].dropna().drop_duplicates())
        assert row.reading_count == len(group)
        assert row.region_estimate == pytest.approx(
            group.region_code.nunique(), rel=0.05, abs=2
        )
        assert row.point_estimate == pytest.approx(point_count, rel=0.05, abs=2)


def test_series_coverage_handles_null_timestamps(folder):
    assert collect_multiset(
        profiles.summarise_series_coverage(
            folder.add("hourly_series", [make_reading(None, None, region="")] * 3)
        )
    ) == to_multiset([("demand", "load", 1995, 3, 1, 0)])


def test_lulls_end_at_data_gaps_and_year_boundaries(folder):
    amounts = dict(
        zip(hourly_range("2008-12-31 16:00", 10), [0, 0, 0.1, 0, 0, NAN, 0, 0, 0, 0.5])
    )
    lull_rows = [
        make_reading(ts, amount, dataset="vre") for ts, amount in amounts.items()
    ]
    no_lull_rows = [make_reading("2008-01-01", 0.9, region="B", dataset="vre")]
    result = profiles.compute_yields_and_lulls(
        folder.add("hourly_series", lull_rows + no_lull_rows)
    )
    assert collect_multiset(
        result,
        "region_code",
        "weather_year",
        "hour_count",
        "longest_lull",
        "lull_start",
    ) == to_multiset(
        [
            ("A", 2008, 7, 2, at("2008-12-31 16:00")),
            ("A", 2009, 2, 1, at("2009-01-01")),
            ("B", 2008, 1, 0, None),
        ]
    )


def test_ramps_use_exact_one_hour_lag(folder):
    loads = {
        "01 23:00": 10,
        "01 23:30": 50,
        "02 00:00": 14,
        "02 01:00": 14 + 1e-9,
        "02 03:00": 1,
    }
    readings = [make_reading(f"1995-01-{time}", load) for time, load in loads.items()]
    readings += [
        make_reading(
            f"1995-01-02 0{hour}:00", 0.5, dataset="vre", series="wind-on-existing"
        )
        for hour in (2, 3)
    ]
    capacity_rows = cells(
        "vre_existing", {"gw_2030": 0.01}, item="wind-on-existing", region_code="A"
    )
    result = markets.compute_market_residual_load(
        folder.add("hourly_series", readings),
        folder.add("regional_cells", capacity_rows),
        folder.add("crosswalk", [link("A", "M", population=1, area=1)]),
    )
    expected = [(10, None), (50, None), (14, 4), (14 + 1e-9, 0), (-4, None)]
    assert collect_multiset(result, "residual_mw", "ramp_mw") == to_multiset(expected)


def test_representative_days_explain_most_of_the_variance(
    spark, medium_dir, loads, output_dir
):
    curves = loads.pivot(
        index=["region_code", "day"], columns="hour", values="amount"
    ).dropna()
    result = days.representative_days(spark, medium_dir, output_dir)
    clusters = result.toPandas().set_index(["region_code", "demand_day"]).sort_index()
    assert list(clusters.index) == list(curves.index)
    representative_keys = list(
        zip(clusters.index.get_level_values(0), clusters.representative_day)
    )
    assert list(clusters.loc[representative_keys].representative_day) == list(
        clusters.representative_day
    )
    assert (
        clusters.groupby(["region_code", "representative_day"]).transform("size")
        == clusters.group_days
    ).all()
    assert clusters.groupby("region_code").representative_day.nunique().max() <= 8

    residual_ss = (
        ((curves - curves.loc[representative_keys].to_numpy()) ** 2)
        .sum(axis=1)
        .groupby("region_code")
        .sum()
    )
    total_ss = (
        ((curves - curves.groupby("region_code").transform("mean")) ** 2)
        .sum(axis=1)
        .groupby("region_code")
        .sum()
    )
    has_enough_days = curves.groupby("region_code").size() >= 100
    assert (
        has_enough_days.any()
        and (residual_ss <= 0.2 * total_ss)[has_enough_days].all()
        and residual_ss.sum() <= 0.2 * total_ss.sum()
    )

    snapshot_rows = (
        require_latest_snapshot(spark, output_dir, "representative_days")
        .read("representatives")
        .collect()
    )
    assert sum(row.weight for row in snapshot_rows) == len(curves)
    assert all(row.curve == list(curves.loc[row[:2]]) for row in snapshot_rows)
    repartitioned_result = days.cluster_days(
        read_table(spark, medium_dir, "hourly_series").repartition(5)
    )
    assert collect_multiset(repartitioned_result.drop("curve")) == collect_multiset(
        result
    )


def test_identical_days_form_one_cluster(folder):
    constant_df = folder.add(
        "hourly_series",
        [make_reading(ts, 0) for ts in hourly_range("1995-01-01", 24 * 12 + 23)],
    )
    assert collect_multiset(
        days.cluster_days(constant_df), "representative_day", "group_days"
    ) == {(at("1995-01-01").date(), 12): 12}


def test_gap_fill_outperforms_regional_mean_baseline(
    spark, medium_dir, loads, output_dir
):
    result = days.demand_gap_fill(spark, medium_dir, output_dir).toPandas()
    fillable = loads[loads.groupby(["region_code", "day"]).hour.transform("size") >= 12]
    test_set = fillable[fillable.reading_id % 10 == 0].merge(
        result[result.usage == "test"], on=["region_code", "ts"]
    )
    assert (
        len(test_set)
        == (fillable.reading_id % 10 == 0).sum()
        == (result.usage == "test").sum()
        > 200
    )
    assert (result.usage == "gap").sum() == 24 * fillable.groupby(
        ["region_code", "day"]
    ).ngroups - len(fillable)
    assert np.isfinite(result.predicted).all()

    regional_means = (
        loads[loads.reading_id % 10 != 0].groupby("region_code").amount.mean()
    )
    mae = (test_set.predicted - test_set.amount).abs().mean()
    baseline_mae = (
        (test_set.region_code.map(regional_means) - test_set.amount).abs().mean()
    )
    assert mae <= 0.3 * baseline_mae
    metrics = (
        require_latest_snapshot(spark, output_dir, "demand_gaps")
        .read("accuracy")
        .first()
    )
    assert tuple(metrics) == pytest.approx((len(test_set), mae, baseline_mae))


def test_gap_fill_does_not_leak_test_data(spark, small_dir):
    series_df = read_table(spark, small_dir, "hourly_series")
    perturbed_df = series_df.selectExpr(
        "* EXCEPT (amount)", "IF(reading_id % 10 = 0, amount * 1000, amount) AS amount"
    )
    columns = ("region_code", "ts", "usage", "predicted")
    assert collect_multiset(
        days.impute_hourly_demand(perturbed_df), *columns
    ) == collect_multiset(days.impute_hourly_demand(series_df), *columns)


def test_gap_fill_handles_days_without_usable_training_data(folder):
    timestamps = hourly_range("1995-01-01", 12)
    held_out_rows = [
        make_reading(ts, 5, reading_id=10 * n) for n, ts in enumerate(timestamps)
    ]
    zero_rows = [
        make_reading(ts, 0, region="B", reading_id=10 * n + 1)
        for n, ts in enumerate(timestamps)
    ]
    sparse_rows = [
        make_reading(ts, 1, region="C", reading_id=10 * n + 2)
        for n, ts in enumerate(timestamps[1:])
    ]
    result = days.impute_hourly_demand(
        folder.add("hourly_series", held_out_rows + zero_rows + sparse_rows)
    )
    assert collect_multiset(result, "region_code", "usage", "predicted") == {
        ("A", "test", 0): 12,
        ("A", "gap", 0): 12,
        ("B", "gap", 0): 12,
    }


def test_efficiency_imputation_outperforms_fuel_mean_baseline(
    spark, medium_dir, output_dir
):
    source_plants = pd.read_parquet(f"{medium_dir}/plants.parquet").drop_duplicates(
        "plant_id"
    )
    result = efficiency.plant_efficiency_impute(
        spark, medium_dir, output_dir
    ).toPandas()
    plants = source_plants.merge(result, on="plant_id", validate="1:1")
    is_labelled = (plants.efficiency > 0) & (plants.efficiency <= 1)
    assert len(plants) == len(source_plants) and plants.predicted.between(0, 1).all()
    assert (
        plants.usage
        == np.where(
            is_labelled, np.where(plants.plant_id % 5 == 0, "test", "train"), "imputed"
        )
    ).all()

    train = plants[plants.usage == "train"]
    test = plants[plants.usage == "test"]
    baseline_predictions = test.fuel.map(
        train.groupby("fuel").efficiency.mean()
    ).fillna(train.efficiency.mean())
    mae = (test.predicted - test.efficiency).abs().mean()
    baseline_mae = (baseline_predictions - test.efficiency).abs().mean()
    assert len(test) > 200 and mae <= 0.75 * baseline_mae
    metrics = (
        require_latest_snapshot(spark, output_dir, "plant_efficiencies")
        .read("accuracy")
        .first()
    )
    assert tuple(metrics) == pytest.approx((len(test), mae, baseline_mae))


def test_efficiency_imputation_uses_default_without_training_data_or_features(folder):
    plants = [
        {"plant_id": 5, "efficiency": 0.9},
        {"plant_id": 6, "efficiency": NAN, "capacity_mw": INF, "year_in": 0},
    ]
    result = efficiency.estimate_efficiencies(folder.add("plants", plants))
    assert collect_multiset(result, "usage", "predicted") == to_multiset(
        [("test", 0.4), ("imputed", 0.4)]
    )
