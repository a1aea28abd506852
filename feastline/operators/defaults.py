"""Declared column defaults for inserts that omit columns.

An insert may leave out columns with a declared default; they are filled
here, and creation times take the command's time. ``touch_updated`` moves
``updated_at`` only when some value in the row really changes.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feastline.schema import SCHEMAS

# Declared defaults per table and column.
DEFAULTS: dict[str, dict[str, object]] = {
    "users": {"role": "customer", "account_status": "active"},
    "service_categories": {"is_active": True},
    "services": {"base_price": Decimal("0.00"), "unit": "package", "is_active": True},
    "bookings": {"status": "pending", "total_amount": Decimal("0.00")},
    "booking_items": {"quantity": 1},
    "payments": {"payment_method": "cash"},
    "notifications": {"is_read": False},
}

# Columns that default to the command's time.
TIME_COLUMNS: dict[str, list[str]] = {
    "users": ["created_at", "updated_at"],
    "verification_logs": ["action_date"],
    "service_categories": ["created_at"],
    "services": ["created_at"],
    "bookings": ["created_at", "updated_at"],
    "payments": ["payment_date"],
    "notifications": ["created_at"],
}


def apply_defaults(rows: DataFrame, name: str, ts: dt.datetime | Column) -> DataFrame:
    """Fill the columns ``rows`` lacks: declared defaults, the command time, else null."""
    t = ts if isinstance(ts, Column) else F.lit(ts).cast("timestamp_ntz")
    out = rows
    for f in SCHEMAS[name].fields:
        if f.name in out.columns:
            continue
        if f.name in TIME_COLUMNS.get(name, []):
            out = out.withColumn(f.name, t.cast(f.dataType))
        elif f.name in DEFAULTS.get(name, {}):
            out = out.withColumn(f.name, F.lit(DEFAULTS[name][f.name]).cast(f.dataType))
        else:
            out = out.withColumn(f.name, F.lit(None).cast(f.dataType))
    return out.select(*SCHEMAS[name].fieldNames())


def touch_updated(before: DataFrame, after: DataFrame, key: str, ts: Column) -> DataFrame:
    """``after`` with updated_at set to ``ts`` only on rows whose values changed."""
    cols = [c for c in after.columns if c not in (key, "updated_at")]
    b = before.select(key, *[F.col(c).alias(f"_b_{c}") for c in cols])
    j = after.join(b, key, "left")
    changed = None
    for c in cols:
        d = ~F.col(c).eqNullSafe(F.col(f"_b_{c}"))
        changed = d if changed is None else (changed | d)
    return j.withColumn("updated_at", F.when(changed, ts).otherwise(F.col("updated_at"))).select(*after.columns)
