"""Consecutive row numbers in a global order, computed without a single-task window.

``row_number()`` over a window with no partition moves every row into one
task. ``number_rows`` gives the same numbers with work spread over buckets of
the ordering key:

1. approximate quantiles of the key, one value per bucket, are fetched once;
2. a row's bucket is the number of quantiles below its key, a monotone function
   of the key, so bucket order agrees with key order;
3. rows are numbered inside their bucket by a window partitioned on it;
4. each bucket's offset is the running count of the buckets before it, from a
   table of one row per bucket (its size is bounded by the bucket count, so it
   is broadcast).

Buckets hold similar numbers of rows wherever the keys lie, so a few keys far
from the others do not crowd the rest into one bucket. Equal keys share a
bucket, so one key value repeated in a large share of the rows stays in one
task; the keys numbered here are positions or times, not categories.

Numbering per group (``by``) works the same way with equal-width buckets of
the group's key range, taken from an aggregation joined back on the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _key_as_double(key: Column, kind: str) -> Column:
    if kind == "timestamp" or kind == "timestamp_ntz":
        return F.unix_micros(key.cast("timestamp")).cast("double")
    if kind == "date":
        return F.unix_date(key).cast("double")
    return key.cast("double")


def number_rows(
    df: DataFrame,
    key: str,
    ties: tuple[str, ...] = (),
    name: str = "seq",
    buckets: int | None = None,
    by: tuple[str, ...] = (),
    width: float | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, ... in the order of ``key`` ascending with nulls last, then ``ties`` ascending.

    ``key`` is a numeric, date or timestamp column. Rows equal in ``key`` and
    every tie column get numbers in an unspecified order among themselves, as
    with ``row_number``. ``buckets`` defaults to four per shuffle partition.
    With ``by``, numbering restarts in each group of those columns (null
    equal to null), like a window partitioned by them: the key range and the
    buckets are then per group, so a group holding a large share of the rows
    is still numbered by many tasks. A fixed bucket ``width`` (in key units)
    replaces the key range, saving the pass that finds it; it suits keys of a
    known spread, such as line numbers.
    """
    spark = df.sparkSession
    nb = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = df.schema[key].dataType.typeName()
    k = _key_as_double(F.col(key), kind)
    if width is not None:
        tagged = df.withColumn(
            "_nb", F.when(k.isNull(), F.lit(2**62)).otherwise(F.floor(k / F.lit(float(width)))).cast("long")
        )
        return _number_in_buckets(df, tagged, key, ties, name, by, bounded=False)
    if by:
        ranges = df.groupBy(*by).agg(F.min(k).alias("_nlo"), F.max(k).alias("_nhi"))
        ranges = ranges.select(*[F.col(c).alias(f"_ng_{c}") for c in by], "_nlo", "_nhi")
        cond = _same(by, "_ng_")
        base = df.join(ranges, cond).drop(*[f"_ng_{c}" for c in by])
        inside = F.coalesce(F.width_bucket(k, F.col("_nlo"), F.col("_nhi") + F.lit(1.0), F.lit(nb)), F.lit(0))
    else:
        base = df
        # At most one value per bucket; fetched, so that every use of the buckets has the same cuts.
        cuts = df.agg(F.percentile_approx(k, [i / nb for i in range(nb)], 10 * nb)).first()[0] or []
        inside = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))).cast("array<double>"), lambda cut: cut < k))
    bucket = F.when(k.isNull(), F.lit(nb + 2)).otherwise(inside)
    tagged = base.withColumn("_nb", bucket.cast("long")).drop("_nlo", "_nhi")
    return _number_in_buckets(df, tagged, key, ties, name, by, bounded=not by)


def _number_in_buckets(
    df: DataFrame, tagged: DataFrame, key: str, ties: tuple[str, ...], name: str, by: tuple[str, ...], bounded: bool
) -> DataFrame:
    """Rows of ``tagged`` (``df`` with an order-preserving bucket ``_nb``) numbered by bucket offsets.

    ``bounded`` says the offsets table has at most one row per bucket of a
    fixed bucket count, so it is broadcast; otherwise adaptive execution
    broadcasts it once its measured size allows.
    """
    # The group as one column that is never null: rows dealt out for the window then meet their offsets where they are.
    group = ["_ng"] if by else []
    if by:
        tagged = tagged.withColumn("_ng", F.struct(*by)).drop(*by)
    counts = tagged.groupBy(*group, "_nb").agg(F.count(F.lit(1)).alias("_nc"))
    before = Window.partitionBy(*group).orderBy("_nb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_nb", F.coalesce(F.sum("_nc").over(before), F.lit(0)).alias("_no"))
    order = [F.col(key).asc_nulls_last(), *[F.col(c).asc() for c in ties]]
    within = Window.partitionBy(*group, "_nb").orderBy(*order)
    numbered = tagged.withColumn("_nr", F.row_number().over(within))
    out = numbered.join(F.broadcast(offsets) if bounded else offsets, [*group, "_nb"])
    columns = [F.col("_ng")[c].alias(c) if c in by else F.col(c) for c in df.columns]
    return out.select((F.col("_no") + F.col("_nr")).cast("long").alias(name), *columns)


def _same(by: tuple[str, ...], prefix: str) -> Column:
    cond = F.lit(True)
    for c in by:
        cond = cond & F.col(c).eqNullSafe(F.col(prefix + c))
    return cond
