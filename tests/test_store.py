"""Snapshot store: batches publish atomically, retries are no-ops, old snapshots stay readable."""

import datetime as dt
from decimal import Decimal

from feastline.plans.store import SnapshotStore
from feastline.schema import SCHEMAS

T0 = dt.datetime(2026, 7, 1)


def _payments(spark, ids):
    rows = [(i, 1, Decimal("10.00"), "cash", "", 2, T0) for i in ids]
    return spark.createDataFrame(rows, SCHEMAS["payments"])


def _categories(spark, names):
    rows = [(i, n, None, True, T0) for i, n in enumerate(names, start=1)]
    return spark.createDataFrame(rows, SCHEMAS["service_categories"])


def test_batches_switch_readers_at_once_and_repeat_is_noop(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "lake"))
    store.publish(1, {"service_categories": _categories(spark, ["A", "B"])}, {"payments": _payments(spark, [1, 2])})
    before = store.current_paths()
    old_reader = spark.read.schema(SCHEMAS["service_categories"]).parquet(*before["service_categories"])
    store.publish(2, {"service_categories": _categories(spark, ["A", "B", "C"])}, {"payments": _payments(spark, [2, 3])})
    assert store.read("service_categories").count() == 3
    # Key 2 was already stored, so only key 3 is appended.
    assert sorted(r.payment_id for r in store.read("payments").collect()) == [1, 2, 3]
    # The previous snapshot's files are untouched.
    assert old_reader.count() == 2
    # Publishing batch 2 again changes nothing.
    store.publish(2, {"service_categories": _categories(spark, ["X"])}, {"payments": _payments(spark, [9])})
    assert store.read("service_categories").count() == 3
    assert sorted(r.payment_id for r in store.read("payments").collect()) == [1, 2, 3]
    assert store.published_batches() == [1, 2]
