"""Consecutive numbering in a global order, checked against a single-window row_number."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.operators.numbering import number_rows


def _by_window(df, key, ties):
    w = Window.orderBy(F.col(key).asc_nulls_last(), *[F.col(c).asc() for c in ties])
    return df.withColumn("seq", F.row_number().over(w).cast("long"))


def _pairs(df, key, ties):
    return sorted((r["seq"], r[key], *[r[c] for c in ties]) for r in df.collect())


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_numbers_match_a_global_window(spark, buckets):
    rng = random.Random(7)
    # Clustered keys, repeated keys, negative keys and nulls; ties make the order total.
    rows = [(rng.choice([None, -5, 0, 0, 3, 10**6]) if i % 5 == 0 else rng.randint(-50, 50), f"t{i:04d}") for i in range(400)]
    df = spark.createDataFrame(rows, "k long, t string").repartition(5)
    got = number_rows(df, "k", ties=("t",), buckets=buckets)
    assert got.columns == ["seq", "k", "t"]
    assert _pairs(got, "k", ("t",)) == _pairs(_by_window(df, "k", ("t",)), "k", ("t",))
    assert [r.seq for r in got.orderBy("seq").collect()] == list(range(1, 401))


def test_timestamps_nulls_last_and_ties_with_nulls(spark):
    base = dt.datetime(2025, 3, 1)
    rows = [
        (base + dt.timedelta(hours=h), b, c)
        for h, b, c in [(5, "b1", "00002"), (1, "b2", None), (1, "b1", "00001"), (1, None, "00009"), (9, "b1", "00003")]
    ] + [(None, "b1", "00004"), (None, None, "00005")]
    schema = T.StructType([
        T.StructField("ts", T.TimestampType()), T.StructField("b", T.StringType()), T.StructField("c", T.StringType()),
    ])
    df = spark.createDataFrame(rows, schema)
    got = number_rows(df, "ts", ties=("b", "c"), buckets=4)
    assert [(r.b, r.c) for r in got.orderBy("seq").collect()] == [
        (None, "00009"), ("b1", "00001"), ("b2", None), ("b1", "00002"), ("b1", "00003"), (None, "00005"), ("b1", "00004"),
    ]


def test_single_value_empty_and_all_null(spark):
    one = spark.createDataFrame([(7, "a"), (7, "b"), (7, "c")], "k long, t string")
    assert [r.t for r in number_rows(one, "k", ties=("t",)).orderBy("seq").collect()] == ["a", "b", "c"]
    empty = spark.createDataFrame([], "k long, t string")
    assert number_rows(empty, "k").count() == 0
    nulls = spark.createDataFrame([(None, "b"), (None, "a")], "k long, t string")
    assert sorted((r.seq, r.t) for r in number_rows(nulls, "k", ties=("t",)).collect()) == [(1, "a"), (2, "b")]


def test_plan_has_no_single_partition_window_over_rows(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "k")
    plan = number_rows(df, "k")._jdf.queryExecution().executedPlan().toString()
    # The only unpartitioned window is over the per-bucket counts.
    assert "hashpartitioning(_nb" in plan


def test_numbers_per_group_match_a_partitioned_window(spark):
    rng = random.Random(11)
    # One large group, small groups, a null group; keys repeat across groups and within them.
    groups = ["big"] * 300 + [f"g{i % 9}" for i in range(120)] + [None] * 20
    rows = [(g, rng.choice([None, rng.randint(0, 40), 10**9]), f"t{i:04d}") for i, g in enumerate(groups)]
    df = spark.createDataFrame(rows, "g string, k long, t string").repartition(4)
    got = number_rows(df, "k", ties=("t",), by=("g",), buckets=5)
    w = Window.partitionBy("g").orderBy(F.col("k").asc_nulls_last(), F.col("t").asc())
    want = df.withColumn("seq", F.row_number().over(w).cast("long"))

    def key(r):
        return (r.g or "", r.seq, r.k, r.t)

    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))


@pytest.mark.parametrize("by", [(), ("g",)])
def test_fixed_width_buckets_match_a_window(spark, by):
    rng = random.Random(5)
    # Line-number-like keys with gaps, repeats and nulls, spread over many width-7 buckets.
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, rng.randint(0, 200), -3]), f"t{i:03d}") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, k long, t string")
    got = number_rows(df, "k", ties=("t",), by=by, width=7)
    w = Window.partitionBy(*by).orderBy(F.col("k").asc_nulls_last(), F.col("t").asc())
    want = df.withColumn("seq", F.row_number().over(w).cast("long"))

    def key(r):
        return (r.g or "", r.seq, r.k, r.t)

    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))
