"""Start-up over an incomplete lake: missing tables, old users schema, empty catalog."""

import os

from pyspark.sql import functions as F

from feastline.plans import startup
from feastline.plans.store import SnapshotStore
from feastline.schema import SCHEMAS, STATE_TABLES


def test_startup_creates_evolves_seeds_and_backfills(spark, sf_small, tmp_path):
    base = str(tmp_path / "lake")
    os.makedirs(base)
    users = spark.read.parquet(os.path.join(sf_small, "users.parquet"))
    # An old users file: no middlename, no customer_no.
    users.drop("middlename", "customer_no").write.parquet(os.path.join(base, "users.parquet"))
    bookings = spark.read.parquet(os.path.join(sf_small, "bookings.parquet"))
    bookings.write.parquet(os.path.join(base, "bookings.parquet"))
    # An empty catalog: both categories and services are seeded.
    spark.createDataFrame([], SCHEMAS["service_categories"]).write.parquet(
        os.path.join(base, "service_categories.parquet")
    )
    root = str(tmp_path / "store")
    counts = {r.table_name: r.rows for r in startup.startup_init(spark, base, root).collect()}
    assert set(counts) == set(STATE_TABLES)
    assert counts["users"] == users.count() and counts["bookings"] == bookings.count()
    assert counts["service_categories"] == len(startup.SEED_CATEGORIES)
    assert counts["services"] == len(startup.SEED_SERVICES)
    assert counts["payments"] == 0
    store = SnapshotStore(spark, root)
    svc = store.read("services")
    assert svc.where(F.col("image_url").isNull() | (F.col("image_url") == "")).count() == 0
    u = store.read("users")
    assert u.where(F.col("middlename").isNotNull() | F.col("customer_no").isNotNull()).count() == 0
    again = {r.table_name: r.rows for r in startup.startup_init(spark, base, root).collect()}
    assert again == counts
