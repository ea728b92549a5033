"""Ordered operations that stay parallel when one key holds a large share of the rows.

A plain ``row_number()`` or running ``last()`` over ``Window.partitionBy(key)`` sends every
row of a key to one task. The helpers here split such work by range instead:

* ``number_rows`` numbers rows inside each (group, bucket) and adds per-bucket offsets from
  a small table, so a hot group is spread over many tasks.
* ``fill_forward`` and ``running_max`` cut each group's order axis into buckets, work inside
  each (group, bucket), then carry each bucket's result forward through a small per-bucket
  table. Only that table is ordered per group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    if not keys:
        raise ValueError("join keys required")
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])
    out = left.join(right, cond, "inner")
    for k in keys:
        out = out.drop(right[k])
    return out


def number_rows(df: DataFrame, order: list[str], bucket: Column, group: list[str] | tuple = (),
                name: str = "idx", span: Column | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... per ``group`` in ``order``.

    ``bucket`` cuts each group's order axis into ranges (it must not decrease along
    ``order``, e.g. the day of a timestamp). Rows are numbered inside each (group, bucket),
    which a task holds at once; each bucket then adds the sizes of the group's earlier
    buckets, read from a small per-bucket table. ``group + order`` must identify each row so
    that the numbering is the same whenever a task is re-run. Where buckets grow in number with
    the data, ``span`` (not decreasing along them, e.g. their day) sums sizes per span first, so
    no task orders all buckets.
    """
    group = list(group)
    df = df.withColumn("_bkt", bucket).withColumn("_span", F.lit(0) if span is None else span)
    inside = Window.partitionBy(*group, "_bkt")
    df = (df.withColumn("_local", F.row_number().over(inside.orderBy(*order)))
          .withColumn("_n", F.count(F.lit(1)).over(inside)))
    sizes = df.groupBy(*group, "_span", "_bkt").agg(F.max("_n").alias("_size"))
    before = lambda keys, by: F.coalesce(F.sum("_size").over(
        Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select(*group, "_span", "_bkt", before([*group, "_span"], "_bkt").alias("_before"))
    if span is not None:
        spans = sizes.groupBy(*group, "_span").agg(F.sum("_size").alias("_size")).select(
            *group, "_span", before(group, "_span").alias("_spans_before"))
        offsets = _null_safe_join(offsets, spans, [*group, "_span"]).withColumn("_before", F.col("_before") + F.col("_spans_before"))
    offsets = offsets.select(*group, "_bkt", "_before")
    out = _null_safe_join(df, offsets, [*group, "_bkt"])
    return out.withColumn(name, (F.col("_local") + F.col("_before")).cast("bigint")).drop(
        "_bkt", "_span", "_local", "_n", "_before")


def fill_forward(df: DataFrame, group: list[str] | tuple, order: Column, bucket: Column,
                 columns: dict[str, str]) -> DataFrame:
    """For each ``source -> target`` in ``columns``, ``target`` is the latest non-NULL
    ``source`` at or before this row in ``order`` within ``group`` (NULL before the first).

    ``order`` must be a total order within ``group``; ``bucket`` must not decrease along it.
    Each column is carried independently and without limit.
    """
    group = list(group)
    df = df.withColumn("_ord", order).withColumn("_bkt", bucket)
    inside = Window.partitionBy(*group, "_bkt").orderBy("_ord").rowsBetween(Window.unboundedPreceding, 0)
    for src in columns:
        df = df.withColumn(f"_in_{src}", F.last(F.col(src), ignorenulls=True).over(inside))
    per_bucket = df.groupBy(*group, "_bkt").agg(*[
        F.max_by(F.col(src), F.when(F.col(src).isNotNull(), F.col("_ord"))).alias(f"_last_{src}")
        for src in columns
    ])
    earlier = Window.partitionBy(*group).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*group, "_bkt", *[
        F.last(F.col(f"_last_{src}"), ignorenulls=True).over(earlier).alias(f"_carry_{src}")
        for src in columns
    ])
    out = _null_safe_join(df, carried, [*group, "_bkt"])
    for src, dst in columns.items():
        out = out.withColumn(dst, F.coalesce(F.col(f"_in_{src}"), F.col(f"_carry_{src}")))
    drops = ["_ord", "_bkt"] + [f"_in_{s}" for s in columns] + [f"_carry_{s}" for s in columns]
    return out.drop(*drops)


def running_max(df: DataFrame, group: list[str] | tuple, order: Column, bucket: Column,
                source: str, target: str) -> DataFrame:
    """``target`` is the largest non-NULL ``source`` among rows at or before this one in
    ``order`` within ``group``. ``source`` may be a struct, compared field by field."""
    group = list(group)
    df = df.withColumn("_ord", order).withColumn("_bkt", bucket)
    inside = Window.partitionBy(*group, "_bkt").orderBy("_ord").rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_in", F.max(F.col(source)).over(inside))
    per_bucket = df.groupBy(*group, "_bkt").agg(F.max(F.col(source)).alias("_bmax"))
    earlier = Window.partitionBy(*group).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*group, "_bkt", F.max("_bmax").over(earlier).alias("_carry"))
    out = _null_safe_join(df, carried, [*group, "_bkt"])
    best = F.when(F.col("_carry").isNull(), F.col("_in")).when(F.col("_in").isNull(), F.col("_carry")) \
        .otherwise(F.greatest(F.col("_in"), F.col("_carry")))
    return out.withColumn(target, best).drop("_ord", "_bkt", "_in", "_carry")
