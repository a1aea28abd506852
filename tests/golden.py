"""A small catering business whose reports are worked out by hand in the tests.

All names, emails, phone numbers and amounts are made up for the test.
"""

import datetime as dt
import os
from decimal import Decimal as D

from feastline.schema import SCHEMAS


def _day(month, day, hour=9, minute=0):
    return dt.datetime(2025, month, day, hour, minute)


USERS = [
    # user_id, customer_no, role, status, created_by, created_at
    (1, None, "admin", "active", None, _day(1, 6)),
    (10, None, "staff", "active", None, _day(1, 7)),
    (11, None, "staff", "inactive", None, _day(1, 7)),
    (20, "CUST-2025-0020", "customer", "verified", None, _day(3, 10)),
    (21, "EXPO-7", "customer", "verified", 10, _day(4, 1)),
    (22, "CUST-2025-0022", "customer", "pending", 11, _day(4, 5)),
    (23, "CUST-2025-0023", "customer", "pending", None, _day(4, 6)),
    (24, "CUST-2025-0024", "customer", "rejected", 10, _day(4, 7)),
]

BOOKINGS = [
    (101, 20, 10, "Reunion", dt.date(2025, 6, 14), "Garden", 120, "completed", D("18400.00"), _day(5, 1)),
    (102, 21, None, "Launch", dt.date(2025, 7, 3), "Loft", 45, "pending", D("3960.00"), _day(5, 2)),
    (103, 20, 11, "Dinner", dt.date(2025, 7, 3), "Terrace", 16, "cancelled", D("0.00"), _day(5, 3)),
    (104, 21, 10, "Workshop", dt.date(2025, 7, 3), "Studio", 30, "confirmed", D("7125.50"), _day(5, 3)),
]

ITEMS = [
    (1, 101, 31, 2, D("6200.00"), D("12400.00")),
    (2, 101, 33, 120, D("50.00"), D("6000.00")),
    (3, 102, 32, 3, D("1320.00"), D("3960.00")),
    (4, 104, 31, 1, D("6200.00"), D("6200.00")),
    (5, 104, 34, 5, D("185.10"), D("925.50")),
]

PAYMENTS = [
    (1, 101, D("10000.00"), "card", "R-1", 10, _day(5, 10)),
    (2, 101, D("9000.00"), "cash", "", 10, _day(5, 20)),
    (3, 104, D("1500.25"), "gcash", "R-3", 11, _day(5, 20)),
]

# (service_id, category_id, name, price)
SERVICES = [
    (31, 5, "Paella Station", D("6200.00")),
    (32, 5, "fruit Wall", D("1320.00")),
    (33, 6, "Bamboo Stool", D("55.00")),
    (34, 6, "Arch Lamp", D("185.10")),
    (35, 6, "Zinc Bar", D("900.00")),
]


def write_sample(spark, base):
    """Write the sample's eight tables below ``base`` and return it."""
    start = _day(1, 5)
    rows = {
        "users": [
            (u, no, f"Given{u}", None, f"Family{u}", "Other", 20 + u, f"0900-{u:07d}", f"person{u}@example.test", "",
             role, status, by, at, at)
            for u, no, role, status, by, at in USERS
        ],
        "bookings": [b + (b[-1],) for b in BOOKINGS],
        "booking_items": ITEMS,
        "payments": PAYMENTS,
        "verification_logs": [
            (1, 21, 1, "rejected", "unclear photo", _day(4, 2)),
            (2, 21, 1, "approved", "", _day(4, 3)),
            (3, 24, 1, "rejected", "", _day(4, 8)),
        ],
        "notifications": [
            (n, 1, f'New customer account "Given{u} Family{u}" awaiting verification.', n == 1, at)
            for n, (u, _, role, _, _, at) in enumerate(USERS, start=1) if role == "customer"
        ],
        "service_categories": [(5, "Food", None, True, start), (6, "Furniture", "", True, start)],
        "services": [(s, c, name, None, price, "set", "", True, start) for s, c, name, price in SERVICES],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base
