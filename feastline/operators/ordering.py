"""Ranks and running sums that stay distributed under skew.

A window partitioned by a group key puts each group in one task, and an
unpartitioned window puts the whole table in one task. Both break when one
customer or one booking holds a large share of the rows. These helpers range
partition on (group, order) instead, so a hot group is split over several
tasks, rank or sum inside each partition, and add the offsets contributed by
earlier partitions. The range-partitioned frame is checkpointed to the shared
folder so every branch of the plan agrees on which row sits in which
partition. Only groups that straddle a partition boundary need an
offset; there are at most two per partition, so that table is bounded by the
partition count and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feastline.session import shared_dir

_PID = "_part"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def ordered_scan(
    df: DataFrame,
    order: Sequence[Column],
    group: Sequence[str] = (),
    position: str | None = "position",
    sums: dict[str, Column] | None = None,
    carried: dict[str, Column] | None = None,
    previous: dict[str, Column] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` within ``group`` by ``order``, running sums and earlier values.

    ``order`` must make rows unique within a group (end it with a key).
    ``sums`` maps output names to expressions summed from the first row of the
    group up to and including the current row. ``carried`` names expressions
    whose last non-null value up to the current row is wanted, ``previous``
    those whose last non-null value before it is.
    """
    sums = sums or {}
    carried = carried or {}
    previous = previous or {}
    group = list(group)
    n = _partitions(df, partitions)
    tmp = {name: f"_v_{i}" for i, name in enumerate([*sums, *carried, *previous])}
    wanted = {**sums, **carried, **previous}
    base = df.select("*", *[expr.alias(tmp[name]) for name, expr in wanted.items()])
    # The partition id is pinned by a checkpoint of the range-partitioned
    # frame. Re-running the exchange in each branch is not safe: the optimizer
    # may push a branch's filters below it, which changes the sampled bounds.
    # Pinned, the ranks, the boundary statistics and any re-run after a lost
    # executor all see one partitioning.
    shared_dir(df.sparkSession)
    ranged = (
        base.repartitionByRange(n, *[F.col(g) for g in group], *order)
        .withColumn(_PID, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    # Each partition goes to a task of its own; by hash, several would meet in one.
    apart = ranged.repartitionById(n, F.col(_PID))

    local_w = Window.partitionBy(_PID, *group).orderBy(*order)
    running = Window.partitionBy(_PID, *group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    earlier = running.rowsBetween(Window.unboundedPreceding, -1)
    local = apart.select(
        "*",
        F.row_number().over(local_w).alias("_lpos"),
        *[F.sum(tmp[name]).over(running).alias(f"_l{tmp[name]}") for name in sums],
        *[F.last(tmp[name], ignorenulls=True).over(running).alias(f"_l{tmp[name]}") for name in carried],
        *[F.last(tmp[name], ignorenulls=True).over(earlier).alias(f"_l{tmp[name]}") for name in previous],
    )

    # Groups that may straddle partitions: the first and last group of each one.
    if group:
        gkey = F.struct(*[F.col(g) for g in group])
        edges = ranged.groupBy(_PID).agg(F.min(gkey).alias("_lo"), F.max(gkey).alias("_hi"))
        edge_keys = (
            edges.select(_PID, F.explode(F.array("_lo", "_hi")).alias("_g"))
            .select(_PID, *[F.col(f"_g.{g}").alias(g) for g in group])
            .distinct()
        )
        edge_rows = ranged.join(F.broadcast(edge_keys), on=[_PID, *group], how="left_semi")
    else:
        edge_rows = apart if carried or previous else ranged
    stats = edge_rows.groupBy(_PID, *group).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(tmp[name]).alias(f"_s{tmp[name]}") for name in sums]
    )
    held = [tmp[name] for name in (*carried, *previous)]
    if held:
        # What each partition hands on: its groups' last non-null values.
        ends = edge_rows.select(
            _PID,
            *group,
            F.row_number().over(local_w).alias("_lpos"),
            *[F.last(t, ignorenulls=True).over(running).alias(f"_e{t}") for t in held],
        )
        ends = ends.groupBy(_PID, *group).agg(*[F.max_by(f"_e{t}", "_lpos").alias(f"_e{t}") for t in held])
        stats = stats.join(F.broadcast(ends), on=[_PID, *group], how="left")
    before = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        _PID,
        *group,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.sum(f"_s{tmp[name]}").over(before).alias(f"_off{tmp[name]}") for name in sums],
        *[F.last(f"_e{t}", ignorenulls=True).over(before).alias(f"_off{t}") for t in held],
    )
    joined = local.join(F.broadcast(offsets), on=[_PID, *group], how="left")
    out_cols = [F.col(c) for c in df.columns]
    if position:
        out_cols.append((F.coalesce(F.col("_off_n"), F.lit(0)) + F.col("_lpos")).cast("bigint").alias(position))
    for name in sums:
        t = tmp[name]
        out_cols.append(
            F.when(F.col(f"_off{t}").isNull(), F.col(f"_l{t}")).otherwise(F.col(f"_off{t}") + F.col(f"_l{t}")).alias(name)
        )
    for name in (*carried, *previous):
        out_cols.append(F.coalesce(f"_l{tmp[name]}", f"_off{tmp[name]}").alias(name))
    return joined.select(*out_cols)


# Width of the seq buckets used to number new rows; a bucket holds at most
# this many distinct values of the leading key.
KEY_BUCKET = 1 << 17


def dense_keys(
    df: DataFrame,
    order: Sequence[Column],
    start: Column | int,
    name: str,
    partitions: int | None = None,
    bucket_width: int = KEY_BUCKET,
) -> DataFrame:
    """Number rows start+1, start+2, ... in ``order``, the same on every layout.

    ``order`` must begin with an ascending integer column (such as ``seq``)
    and make rows unique. Rows are numbered inside fixed-width buckets of that
    column, which a plain hash exchange spreads over the tasks, and each
    bucket adds the row counts of the buckets before it. The bucket-count
    table has one row per non-empty bucket. ``start`` is usually the current
    maximum key, as a literal or as a column attached beforehand.
    """
    lead = order[0]
    bucket = F.floor(lead / F.lit(bucket_width)).cast("bigint")
    b = df.withColumn("_bucket", bucket)
    local = b.withColumn("_lrank", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    start_col = F.lit(start) if isinstance(start, int) else start
    joined = local.join(offsets, "_bucket", "inner")
    return joined.withColumn(name, (start_col + F.col("_off") + F.col("_lrank")).cast("bigint")).drop(
        "_bucket", "_lrank", "_off"
    )
