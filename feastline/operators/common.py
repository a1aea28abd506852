"""Join helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feastline.session import run_dir, shared_dir

# Null join keys all hash to one partition; they are spread over this many
# values of a side key instead, none of which can match.
NULL_SPREAD = 4096


def lookup(
    left: DataFrame,
    key: str,
    right: DataFrame,
    right_key: str,
    columns: dict[str, str],
    how: str = "left",
) -> DataFrame:
    """Join ``right``'s columns (renamed per ``columns``) onto ``left`` by key.

    ``right`` must be unique on ``right_key``. Rows whose key is null keep
    their place in a left join with null lookups, but are spread over many
    partitions instead of piling into one: the join runs on (key, lane), where
    a null key gets a lane from its row's hash and the right side only ever
    has lane 0.
    """
    hashable = [f.name for f in left.schema.fields if f.dataType.typeName() not in ("variant", "map")]
    lane = F.when(F.col(key).isNull(), (F.abs(F.xxhash64(*hashable)) % NULL_SPREAD) + 1).otherwise(F.lit(0))
    l = left.withColumn("_lane", lane.cast("int")).withColumn("_lk", F.col(key))
    r = right.select(
        F.col(right_key).alias("_rk"), F.lit(0).alias("_rlane"), *[F.col(a).alias(b) for a, b in columns.items()]
    )
    joined = l.join(r, (F.col("_lk") == F.col("_rk")) & (F.col("_lane") == F.col("_rlane")), how)
    return joined.drop("_lane", "_lk", "_rk", "_rlane")


def stored(df: DataFrame) -> DataFrame:
    """Write a frame that is small as a rule below the shared folder and read it back.

    The planner then knows its true size: joins with it move no other rows while
    it is small, and shuffle as usual when it is not.
    """
    path = run_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def named_rows(df: DataFrame, key: str, others: DataFrame, other_key: str, columns: list[str]) -> DataFrame:
    """The rows of ``others`` that ``key`` names somewhere in ``df``, stored.

    For references to few rows of a large table, as bookings name their handlers:
    a handler of many bookings then does not gather them in one task.
    """
    keys = stored(df.select(F.col(key).alias(other_key)).where(F.col(other_key).isNotNull()).distinct())
    return stored(others.select(other_key, *columns).join(keys, other_key, "left_semi"))


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (a global aggregate) to every row.

    The frame becomes one scalar subquery of a struct: it is computed once and
    its value is inlined into the projection, with no join.
    """
    value = scalars.select(F.struct(*scalars.columns).alias("_s")).scalar()
    return df.withColumn("_s", value).select(*df.columns, *[F.col(f"_s.{c}").alias(c) for c in scalars.columns])


def zero_money(c: Column, type_: str = "decimal(20,2)") -> Column:
    return F.coalesce(c, F.lit(0).cast(type_))


def latest_per(df: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """The row with the highest ``order`` value per key.

    A ``max_by`` aggregate combines partially on the map side, so a key named
    by a large share of the rows still costs one small row per task.
    """
    others = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_last"))
    return latest.select(key, *[F.col(f"_last.{c}").alias(c) for c in others])


def pin(df: DataFrame) -> DataFrame:
    """Materialise a frame that several outputs read, in the shared checkpoint folder.

    Each later write then starts from the pinned rows instead of re-running
    the checks that produced them, and a lost executor re-reads them rather
    than recomputing the lineage.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
