"""Tests that deduplication shuffles only rows that may have a duplicate key."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridframe.operators.repeats import split_duplicate_candidates
from gridframe.sources.registers import PROFILE_FIELDS, load_ev_profiles
from tests.execution import shuffles_of_writes
from tests.tables import to_multiset, collect_multiset


def test_all_rows_in_a_group_with_a_duplicate_slot_are_candidates(spark):
    df = spark.sql(
        "VALUES ('a', 0), ('a', 63), ('b', 1), ('b', 1), ('b', 2), (NULL, NULL), (NULL, NULL)"
    )
    unique_df, candidates_df = split_duplicate_candidates(df, ["col1"], F.col("col2"))
    assert collect_multiset(unique_df) == to_multiset([("a", 0), ("a", 63)])
    assert collect_multiset(candidates_df) == to_multiset(
        [("b", 1), ("b", 1), ("b", 2), (None, None), (None, None)]
    )


def test_only_profile_hours_near_a_duplicate_are_shuffled(spark, tmp_path, output_dir):
    lines = [
        f"hour,{PROFILE_FIELDS[1].title}",
        *(f"{hour},1" for hour in range(1000)),
        "7,2",
    ]
    (tmp_path / "transport").mkdir()
    (tmp_path / "transport" / "A_car_2030_profile.csv").write_text("\n".join(lines))
    with shuffles_of_writes() as shuffled_row_counts:
        profiles_df = load_ev_profiles(spark, str(tmp_path), output_dir)
    assert collect_multiset(
        profiles_df, "hour_no", "fixed_charge", "complete"
    ) == to_multiset((hour, 1, False) for hour in range(1000))
    assert 0 < max(shuffled_row_counts) <= 32
