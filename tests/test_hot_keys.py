"""Test hot-key salting for skewed joins and early row pruning with Bloom filters."""

from __future__ import annotations

from math import ceil

import pytest
from pyspark.sql import functions as F
from gridframe.operators import bloom
from gridframe.operators.regrid import regrid, join_link_weights
from gridframe.operators.skew import SALTS_PER_TASK, compute_hot_key_salts
from tests.execution import NO_BROADCAST_CONF, largest_partition_share
from tests.tables import to_multiset, choice, region, collect_multiset, rule


@pytest.fixture
def values(spark):
    """Return a skewed DataFrame where region 0 has a third of the rows and 20,000 other regions have two rows each."""
    region_code_expr = "string(IF(id % 3 = 0, 0, id % 30000)) AS region_code"
    return spark.range(60_000, numPartitions=4).selectExpr(
        region_code_expr, "id AS hour", "1D AS amount"
    )


def test_salt_count_is_proportional_to_hot_key_frequency(values, session_settings):
    session_settings({"spark.sql.shuffle.partitions": "50"})
    assert list(compute_hot_key_salts(values, ["region_code"]).values()) == [
        ceil(50 * SALTS_PER_TASK / 3)
    ]
    assert (
        compute_hot_key_salts(values, ["hour"])
        == compute_hot_key_salts(values.limit(0), ["hour"])
        == {}
    )


def test_salted_join_balances_partitions_without_aqe_or_broadcast(
    spark, values, session_settings
):
    session_settings({**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "32"})
    endpoint_exprs = (
        "string(id div 2) AS source_code",
        "id % 2 + IF(id < 2, 0, 2) AS target_code",
    )
    links_df = spark.range(60_000).selectExpr(
        *endpoint_exprs, "0.25D + id % 2 / 2 AS area"
    )
    assert (
        largest_partition_share(
            values.join(links_df, F.col("region_code") == F.col("source_code"))
        )
        > 1 / 3
    )
    assert largest_partition_share(join_link_weights(values, links_df, "area")) < 2 / 32
    assert collect_multiset(regrid(values, links_df, [], "area")) == to_multiset(
        [(0, 5000), (1, 15_000), (2, 10_000), (3, 30_000)]
    )


@pytest.mark.parametrize(
    ("word_bits", "most_strays"), [(bloom.WORD_BITS, 0), (10, 1500), (2, 95_000)]
)
def test_bloom_filter_has_bounded_size_and_no_false_negatives(
    spark, monkeypatch, word_bits, most_strays
):
    monkeypatch.setattr(bloom, "WORD_BITS", word_bits)
    bloom_filter_df = bloom.build_bloom_filter(spark.range(5000), ["id"])
    filtered_df = bloom.filter_might_contain(
        spark.range(100_000), ["id"], bloom_filter_df
    )
    assert bloom_filter_df.count() <= 2**word_bits
    assert (
        filtered_df.filter("id < 5000").count() == 5000
        and filtered_df.filter("id >= 5000").count() <= most_strays
    )
