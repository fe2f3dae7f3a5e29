"""Broadcast gates: a side is marked for broadcast only within its row or byte bound."""

from __future__ import annotations

from pyspark.sql import functions as F

from tramline.operators.joins import broadcast_if_fits, broadcast_if_small


def is_broadcast(df) -> bool:
    return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()


def test_row_bound(spark):
    df = spark.range(10)
    assert is_broadcast(broadcast_if_small(df, 10))
    assert not is_broadcast(broadcast_if_small(df, 9))


def test_byte_bound_counts_array_sizes(spark):
    # Three rows with 1, 2 and 1,000 array entries: 1,003 entries of 8 bytes plus 16 per row.
    df = spark.createDataFrame([(1, [1]), (2, [1, 2]), (3, list(range(1000)))], "k int, a array<bigint>")
    row_bytes = F.lit(16) + F.lit(8) * F.size("a")
    assert is_broadcast(broadcast_if_fits(df, row_bytes, 3 * 16 + 8 * 1003))
    assert not is_broadcast(broadcast_if_fits(df, row_bytes, 3 * 16 + 8 * 1003 - 1))
    assert is_broadcast(broadcast_if_fits(df.where("k > 5"), row_bytes, 0))
