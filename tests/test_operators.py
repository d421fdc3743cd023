from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridframe.functions import numbers
from gridframe.operators.daily import (
    to_daily_rows,
    explode_to_hourly,
    with_previous_day,
)
from gridframe.operators.entities import derive_implied_entities, remove_objects
from gridframe.operators.filters import lenient_filter
from gridframe.operators.joins import fan_out, hierarchical_fallback, nearest_key_join
from gridframe.operators.ordering import add_row_numbers, quantile_blocks, running_total
from gridframe.operators.regrid import crosswalk_links, regrid, regrid_days
from gridframe.operators.reshape import collapse_constant_series, unpivot_periods
from gridframe.operators.sets import upsert
from gridframe.operators.timeseries import (
    align_by_position,
    align_weather_years,
    hourly_calendar,
)
from tests.tables import (
    INF,
    NAN,
    at,
    to_multiset,
    cells,
    link,
    make_reading,
    collect_multiset,
)


def evaluate_expression(spark, data_type, values, expression):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def test_round_half_even_matches_numpy(spark):
    values = [0.25, 0.35, -0.25, 1.005, 2.675, 349.65, -0.04, 1e15 + 0.5]
    for decimals in (1, 2):
        assert evaluate_expression(
            spark, "double", values, numbers.round_half_even("x", decimals)
        ) == list(np.round(values, decimals))


def test_non_finite_numbers_are_treated_as_missing(spark):
    values = [1.5, 0.0, NAN, INF, -INF, None]
    assert evaluate_expression(
        spark, "double", values, numbers.finite_or_null("x")
    ) == [1.5, 0.0, None, None, None, None]
    assert evaluate_expression(
        spark, "double", values, numbers.nonzero_or_null("x")
    ) == [1.5, None, None, None, None, None]
    assert evaluate_expression(spark, "double", values, numbers.is_finite("x")) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_parse_decimal_accepts_only_finite_decimal_strings(spark):
    valid_cases = {" 1.5e-1 ": 0.15, "-3": -3.0, ".5": 0.5, "+2.": 2.0}
    invalid_inputs = ["1,5", "NaN", "Infinity", "1e999", "0x10", "1d", "", "n/a", None]
    assert evaluate_expression(
        spark, "string", [*valid_cases, *invalid_inputs], numbers.parse_decimal("x")
    ) == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_deduplication_keeps_first_valid_reading(folder):
    hour = "1995-01-01 00:00"
    readings_df = folder.add(
        "hourly_series",
        [
            make_reading(hour, NAN),
            make_reading(hour, 2),
            make_reading(hour, 1),
            make_reading(None, 9),
        ],
    )
    assert collect_multiset(
        explode_to_hourly(to_daily_rows(readings_df, ["region_code"])), "ts", "amount"
    ) == to_multiset([(at(hour), 2.0)])


def test_daily_rows_preserve_sub_hourly_timestamps(folder):
    timestamps = [
        "2008-03-30 03:00",
        "2008-03-30 03:30",
        "2008-03-30 23:59:59.000001",
        "1969-12-31 23:30",
    ]
    readings_df = folder.add(
        "hourly_series",
        [make_reading(ts, index) for index, ts in enumerate(timestamps)],
    )
    assert collect_multiset(
        explode_to_hourly(to_daily_rows(readings_df, ["series"])), "amount", "ts"
    ) == to_multiset(enumerate(map(at, timestamps)))


def test_leap_year_alignment_shifts_from_feb_29_and_drops_last_day(folder):
    days = [
        "2008-02-28",
        "2008-02-29",
        "2008-12-30",
        "2008-12-31",
        "2009-12-31",
        "2010-01-01",
    ]
    readings_df = folder.add(
        "hourly_series",
        [make_reading(f"{day} 23:00", index) for index, day in enumerate(days)],
    )
    expected = {0: "2008-02-28", 1: "2008-03-01", 2: "2008-12-31", 4: "2009-12-31"}
    assert collect_multiset(
        align_weather_years(readings_df, [2008, 2009]), "amount", "ts"
    ) == to_multiset((index, at(f"{day} 23:00")) for index, day in expected.items())


def test_hourly_calendar_covers_full_years_and_preserves_weekdays(spark):
    calendar = {row.ts: row for row in hourly_calendar(spark, [2008, 1995]).collect()}
    assert len(calendar) == 2 * 8760
    assert not any((ts.month, ts.day) == (2, 29) for ts in calendar)
    hour_numbers = [
        calendar[at(day)].hour_no for day in ("2008-01-01", "2008-12-30", "2008-12-31")
    ]
    assert hour_numbers == [24, 0, 8592]
    assert all(
        row.hour_no // 24 % 7 == ts.weekday()
        for ts, row in calendar.items()
        if ts.year == 1995
    )


def test_align_by_position_assigns_timestamps_across_blocks(folder):
    """Line numbers start negative and have gaps large enough for the file to span several blocks."""
    rows = [
        make_reading(None, index, file_year=2008, line_no=37 * index - 70_000)
        for index in range(8765)
    ]
    rows[1]["amount"] = NAN
    duplicates = [{**rows[1], "amount": -1}, {**rows[2], "amount": -1}]
    readings_df = folder.add("hourly_series", rows + duplicates)
    ts_by_amount = {
        amount: ts
        for ts, amount in collect_multiset(
            align_by_position(readings_df, ["series"], [2008]), "ts", "amount"
        )
    }
    assert set(ts_by_amount) == set(range(8760)) - {1}
    assert [ts_by_amount[2], ts_by_amount[1416], ts_by_amount[8759]] == [
        at("2008-01-01 02"),
        at("2008-03-01"),
        at("2008-12-31 23"),
    ]


def test_previous_day_is_exactly_one_day_earlier(folder):
    amount_by_time = {"01 00:00": 1, "01 00:30": 2, "02 00:00": 3, "04 00:00": 4}
    readings_df = folder.add(
        "hourly_series",
        [
            make_reading(f"1995-01-{time}", value)
            for time, value in amount_by_time.items()
        ],
    )
    lagged_df = with_previous_day(
        to_daily_rows(readings_df, ["series"]), ["series"], "amounts[0]", "before"
    )
    assert collect_multiset(
        explode_to_hourly(lagged_df), "amount", "before"
    ) == to_multiset([(1, None), (2, None), (3, 1), (4, None)])


def test_regrid_aggregates_and_disaggregates_without_renormalising(spark, folder):
    weights = [
        ("a", "M", 0.25),
        ("b", "M", 0.75),
        ("b", "M", 9.0),
        ("silent", "M", 0.5),
        ("a", "N", NAN),
    ]
    weights += [("c", "X", 0.3), ("c", "Y", 0.7)]
    crosswalk_df = folder.add(
        "crosswalk",
        [link(source, target, area=weight) for source, target, weight in weights],
    )
    values_df = spark.createDataFrame(
        [("a", 10.0), ("b", 20.0), ("c", 100.0)], "region_code string, amount double"
    )
    links_df = crosswalk_links(crosswalk_df, ("zone", "market"))
    expected = [("M", 17.5, 2), ("X", 30.0, 1), ("Y", 70.0, 1)]
    assert collect_multiset(regrid(values_df, links_df, [], "area")) == to_multiset(
        row[:2] for row in expected
    )
    readings_df = folder.add(
        "hourly_series",
        [
            make_reading("1995-01-01 07:00", mw, zone)
            for zone, mw in values_df.collect()
        ],
    )
    hourly_df = explode_to_hourly(
        regrid_days(to_daily_rows(readings_df, ["region_code"]), links_df, [], "area")
    )
    assert collect_multiset(
        hourly_df.selectExpr("target_code", "amount", "source_counts[hour]")
    ) == to_multiset(expected)


def test_fan_out_returns_each_matching_option_once(spark):
    locations_df = spark.range(300).selectExpr(
        "id", "IF(id < 200, 'on', 'off') AS shore"
    )
    options_df = spark.createDataFrame(
        [("on", "a"), ("on", "b"), ("off", "c"), (None, "d")],
        "shore string, name string",
    )
    expected = [
        (location_id, name)
        for location_id in range(300)
        for name in ("ab" if location_id < 200 else "c")
    ]
    assert collect_multiset(
        fan_out(locations_df, options_df, ["id"], ["shore"]), "id", "name"
    ) == to_multiset(expected)


def test_fallback_skips_zero_between_tiers_but_not_within_a_tier(spark):
    locations_df = spark.createDataFrame(
        [(1, "A"), (2, "A"), (3, "A"), (4, "B")], "place int, country string"
    )
    exact_df = spark.createDataFrame([(1, -2.0), (2, 0.0)], "place int, cost double")
    proxy_df = spark.createDataFrame([("A", 7.0)], "country string, cost double")
    national_df = spark.createDataFrame(
        [("A", 5.0), ("B", 0.0)], "country string, cost double"
    )
    costs_df = hierarchical_fallback(
        locations_df, "cost", [[exact_df, proxy_df], [national_df]]
    )
    assert collect_multiset(costs_df, "place", "cost") == to_multiset(
        [(1, -2), (2, 5), (3, 7), (4, None)]
    )


def test_nearest_key_join_matches_brute_force_search(spark):
    rng = random.Random(1)
    lookup_rows = [
        (rng.choice("xy"), rng.randrange(0, 60, 2), rank, float(rank))
        for rank in range(25)
    ]
    join_keys = [(group, code) for group in "xyz" for code in range(-3, 64)]
    result_df = nearest_key_join(
        spark.createDataFrame(join_keys, "kind string, code int"),
        spark.createDataFrame(
            lookup_rows, "kind string, code int, rank int, value double"
        ),
        *(["kind"], "code", "rank", "value"),
    )

    def find_nearest_value(group, code):
        return min(
            ((abs(k - code), value) for g, k, _, value in lookup_rows if g == group),
            default=(0, None),
        )[1]

    assert collect_multiset(result_df) == to_multiset(
        (group, code, find_nearest_value(group, code)) for group, code in join_keys
    )


def test_running_totals_and_row_numbers_match_in_memory_sort(spark):
    keys = sorted(random.Random(2).sample(range(-(10**15), 10**15), 400))
    df = spark.createDataFrame(
        [("hot" if k % 5 else "cold", k, k % 7) for k in keys],
        "g string, k long, v long",
    )
    totals_df = running_total(df, ["g"], "k", quantile_blocks(df, "k"), "v", "so_far")
    hot_group_keys = [key for key in keys if key % 5]
    totals = list(accumulate(key % 7 for key in hot_group_keys))
    expected = ((key, total, totals[-1]) for key, total in zip(hot_group_keys, totals))
    assert collect_multiset(
        totals_df.filter("g = 'hot'"), "k", "so_far", "so_far_total"
    ) == to_multiset(expected)
    assert collect_multiset(add_row_numbers(df, "k", "n"), "n", "k") == to_multiset(
        enumerate(keys, 1)
    )
    assert add_row_numbers(df.filter("v < 0"), "k", "n").isEmpty()


def test_collapses_constant_series_and_drops_incomplete_series(spark):
    series = [
        ("flat", 2.0, 2.0, 2.0),
        ("falling", 2.0, 1.0, 0.0),
        ("free", 0.0, 1.0, 1.0),
        ("gap", 2.0, None, 2.0),
    ]
    df = spark.createDataFrame(
        series, "name string, v2030 double, v2040 double, v2050 double"
    )
    unpivoted_df = unpivot_periods(
        df, ["name"], collapse_constant_series("cost", lambda year: F.col(f"v{year}"))
    )
    assert collect_multiset(unpivoted_df, "name", "period", "amount") == to_multiset(
        [
            ("flat", None, 2),
            ("falling", "y2030", 2),
            ("falling", "y2040", 1),
            ("falling", "y2050", 0),
        ]
    )


@pytest.mark.parametrize(
    ("strict", "expected"), [(False, ["known", "typo", "typo"]), (True, ["known"])]
)
def test_filters_on_absent_values_are_ignored_unless_strict(spark, strict, expected):
    df = spark.createDataFrame(
        [("DE", 1), ("DE", None), ("FR", 2)], "land string, code int"
    )
    requests = {
        "known": {"code": 2},
        "typo": {"land": "DE", "code": 9},
        "disjoint": {"land": "FR", "code": 1},
    }
    assert collect_multiset(
        lenient_filter(df, requests, strict), "request_name"
    ) == to_multiset((name,) for name in expected)


def test_upsert_replaces_all_rows_for_a_key_and_is_null_safe(spark):
    existing_df = spark.createDataFrame(
        [("a", 1), ("a", 2), (None, 3), ("b", 4)], "key string, value int"
    )
    updates_df = spark.createDataFrame(
        [("a", None), (None, 5), ("c", 6)], "key string, value int"
    )
    assert collect_multiset(upsert(existing_df, updates_df, ["key"])) == to_multiset(
        [
            ("a", None, "updated"),
            (None, 5, "updated"),
            ("b", 4, "kept"),
            ("c", 6, "inserted"),
        ]
    )


def test_implied_entities_include_objects_and_region_free_form(spark):
    explicit_entities = [
        ("d", "stock__to_commodity__region", "pile|bio|DE"),
        ("d", "region__commodity__region", "DE|bio|FR"),
    ]
    entities_df = spark.createDataFrame(
        explicit_entities * 2, "dataset string, entity_class string, entity string"
    )
    objects = [
        ("stock", "pile"),
        ("commodity", "bio"),
        ("region", "DE"),
        ("region", "FR"),
    ]
    expected = [
        *(row[1:] for row in explicit_entities),
        *objects,
        ("stock__to_commodity", "pile|bio"),
    ]
    assert collect_multiset(
        derive_implied_entities(entities_df), "entity_class", "entity"
    ) == to_multiset(expected)


def test_remove_objects_matches_on_dimension_and_exact_name(spark):
    removed_rows = [("commodity", "heat"), ("technology__to_commodity", "kiln|heat")]
    retained_rows = [
        ("technology", "heat"),
        ("commodity", "heat-low"),
        ("commodity__to_technology", "coal|heat"),
    ]
    entities_df = spark.createDataFrame(
        removed_rows + retained_rows, "entity_class string, entity string"
    )
    assert collect_multiset(
        remove_objects(entities_df, "commodity", ["heat"])
    ) == to_multiset(retained_rows)
