"""The start-up job: every table present under the current schema, seeded and backfilled."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from feastline.operators.catalog import backfill_images
from feastline.plans.accounts import evolve_users
from feastline.plans.catalog import seed_if_empty
from feastline.plans.store import SnapshotStore
from feastline.schema import SCHEMAS, STATE_TABLES, USERS_ADDED_COLUMNS
from feastline.sources.tables import check_schema, table_path

SEED_TIME = dt.datetime(2024, 1, 1, 0, 0, 0)

# Default catalog loaded into an empty catalog: (category id, name, description).
SEED_CATEGORIES = [
    (1, "Set Menus", "Priced per guest, with service"),
    (2, "Live Stations", "Cooked or mixed in front of the guests"),
    (3, "Venue Styling", "Flowers, lights and backdrops"),
]

# Default services: (service id, category id, name, base price, unit).
SEED_SERVICES = [
    (1, 1, "Garden Lunch Menu", "650.00", "head"),
    (2, 1, "Three-Course Dinner Menu", "980.00", "head"),
    (3, 1, "Vegetarian Menu", "590.00", "head"),
    (4, 2, "Charcoal Grill Station", "7200.00", "set"),
    (5, 2, "Coffee Bar with Barista", "6400.00", "set"),
    (6, 3, "Entrance Arch", "4100.00", "piece"),
    (7, 3, "String Lights, Whole Hall", "5300.00", "package"),
    (8, 3, "Table Flowers", "275.00", "piece"),
]

# Default accounts loaded into an empty users table: (user id, first, last, role).
SEED_USERS = [
    (1, "System", "Admin", "admin"),
    (2, "Front", "Desk", "staff"),
    (3, "Kitchen", "Lead", "staff"),
]


def default_seeds(spark: SparkSession) -> dict[str, DataFrame]:
    cats = spark.createDataFrame(
        [(i, n, d, True, SEED_TIME) for i, n, d in SEED_CATEGORIES], SCHEMAS["service_categories"]
    )
    svcs = spark.createDataFrame(
        [(i, c, n, None, Decimal(p), u, None, True, SEED_TIME) for i, c, n, p, u in SEED_SERVICES], SCHEMAS["services"]
    )
    users = spark.createDataFrame(
        [
            (i, None, f, None, l, "Other", 30, "0000000000", f"{r}{i}@example.invalid", "", r, "active", None,
             SEED_TIME, SEED_TIME)
            for i, f, l, r in SEED_USERS
        ],
        SCHEMAS["users"],
    )
    return {"service_categories": cats, "services": svcs, "users": users}


def read_or_empty(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table under its current schema; missing tables come back empty, old users evolve."""
    path = table_path(base, name)
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], SCHEMAS[name])
    check_schema(name, stored.schema)
    if name == "users" and any(c not in stored.columns for c in USERS_ADDED_COLUMNS):
        present = [f for f in SCHEMAS["users"].fields if f.name in stored.columns]
        from pyspark.sql.types import StructType

        return evolve_users(spark.read.schema(StructType(present)).parquet(path))
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def startup_tables(spark: SparkSession, base: str, seeds: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    tables = {name: read_or_empty(spark, base, name) for name in STATE_TABLES}
    tables = seed_if_empty(tables, seeds or default_seeds(spark))
    tables["services"] = backfill_images(tables["services"])
    return tables


def startup_init(spark: SparkSession, base: str, store_root: str, batch_id: int = 1) -> DataFrame:
    """Create missing tables, evolve users, seed empty tables, backfill images, publish."""
    tables = startup_tables(spark, base)
    store = SnapshotStore(spark, store_root, None)
    if batch_id in store.published_batches():
        return store.counts()
    return store.publish(batch_id, tables)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        one = df.groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").alias("rows"))
        out = one if out is None else out.unionByName(one)
    return out
