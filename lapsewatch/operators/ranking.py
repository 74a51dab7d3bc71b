"""Exact running totals and ranks without a single-task window.

``Window.partitionBy(<few groups>).orderBy(...)`` sends every row of a group to
one task.  Here rows are range-partitioned on (group, order) so one group spans
many partitions; each partition computes running sums locally, a small table of
per-partition totals gives the offsets, and local sum + offset is the exact
running total.  The partitioned rows are checkpointed first, so recomputation
after a lost executor cannot reassign rows to other partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.session import checkpoint_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def prefix_sums(df: DataFrame, order: list[Column], group: list[str] | None, values: list[str]) -> DataFrame:
    """Adds ``<v>_cum``: inclusive running sum of each column in ``values`` within ``group`` in ``order``.

    Group columns must be non-null.  ``order`` should be unique within a group for a reproducible result.
    """
    group = group or []
    keys = [F.col(g) for g in group] + order
    parts = _checkpoint(df.repartitionByRange(*keys).withColumn("_pid", F.spark_partition_id()))
    w_local = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = parts.select("*", *[F.sum(v).over(w_local).alias(f"_l_{v}") for v in values])
    totals = parts.groupBy("_pid", *group).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    w_prev = (Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))).orderBy("_pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *group, *[F.coalesce(F.sum(f"_t_{v}").over(w_prev), F.lit(0)).alias(f"_o_{v}") for v in values])
    out = local.join(offsets, ["_pid", *group])
    for v in values:
        out = out.withColumn(f"{v}_cum", F.col(f"_l_{v}") + F.col(f"_o_{v}")).drop(f"_l_{v}", f"_o_{v}")
    return out.drop("_pid")


def exact_rank(df: DataFrame, order: list[Column], group: list[str] | None = None, out: str = "rank") -> DataFrame:
    """Adds ``out``: 1-based row number within ``group`` in ``order``."""
    ranked = prefix_sums(df.withColumn("_one", F.lit(1).cast("long")), order, group, ["_one"])
    return ranked.withColumnRenamed("_one_cum", out).drop("_one")
