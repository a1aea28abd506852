"""Declared schemas, domains and references of the booking tables.

Every table has a fixed schema; nothing is inferred from files. The constraint
metadata here (required columns, enum domains, maximum lengths, unique columns,
references and their delete rules) drives the integrity jobs and the readers.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
WIDE_MONEY = T.DecimalType(20, 2)
BALANCE = T.DecimalType(21, 2)
TS = T.TimestampNTZType()


def _struct(cols: list[tuple[str, T.DataType, bool]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in cols])


# (column, type, nullable) per table; the first column is the primary key.
TABLE_COLUMNS: dict[str, list[tuple[str, T.DataType, bool]]] = {
    "users": [
        ("user_id", T.LongType(), False),
        ("customer_no", T.StringType(), True),
        ("firstname", T.StringType(), False),
        ("middlename", T.StringType(), True),
        ("lastname", T.StringType(), False),
        ("gender", T.StringType(), False),
        ("age", T.IntegerType(), False),
        ("contact_number", T.StringType(), False),
        ("email", T.StringType(), False),
        ("password", T.StringType(), False),
        ("role", T.StringType(), False),
        ("account_status", T.StringType(), False),
        ("created_by", T.LongType(), True),
        ("created_at", TS, False),
        ("updated_at", TS, False),
    ],
    "verification_logs": [
        ("log_id", T.LongType(), False),
        ("user_id", T.LongType(), False),
        ("reviewed_by", T.LongType(), False),
        ("action", T.StringType(), False),
        ("remarks", T.StringType(), True),
        ("action_date", TS, False),
    ],
    "service_categories": [
        ("category_id", T.LongType(), False),
        ("category_name", T.StringType(), False),
        ("description", T.StringType(), True),
        ("is_active", T.BooleanType(), True),
        ("created_at", TS, False),
    ],
    "services": [
        ("service_id", T.LongType(), False),
        ("category_id", T.LongType(), False),
        ("service_name", T.StringType(), False),
        ("description", T.StringType(), True),
        ("base_price", MONEY, False),
        ("unit", T.StringType(), True),
        ("image_url", T.StringType(), True),
        ("is_active", T.BooleanType(), True),
        ("created_at", TS, False),
    ],
    "bookings": [
        ("booking_id", T.LongType(), False),
        ("customer_id", T.LongType(), False),
        ("handled_by", T.LongType(), True),
        ("event_type", T.StringType(), False),
        ("event_date", T.DateType(), False),
        ("venue_address", T.StringType(), False),
        ("guest_count", T.IntegerType(), False),
        ("status", T.StringType(), False),
        ("total_amount", MONEY, False),
        ("created_at", TS, False),
        ("updated_at", TS, False),
    ],
    "booking_items": [
        ("item_id", T.LongType(), False),
        ("booking_id", T.LongType(), False),
        ("service_id", T.LongType(), False),
        ("quantity", T.IntegerType(), False),
        ("unit_price", MONEY, False),
        ("subtotal", MONEY, False),
    ],
    "payments": [
        ("payment_id", T.LongType(), False),
        ("booking_id", T.LongType(), False),
        ("amount_paid", MONEY, False),
        ("payment_method", T.StringType(), False),
        ("reference_no", T.StringType(), True),
        ("recorded_by", T.LongType(), False),
        ("payment_date", TS, False),
    ],
    "notifications": [
        ("notification_id", T.LongType(), False),
        ("user_id", T.LongType(), False),
        ("message", T.StringType(), False),
        ("is_read", T.BooleanType(), True),
        ("created_at", TS, False),
    ],
}

STATE_TABLES: list[str] = list(TABLE_COLUMNS)

SCHEMAS: dict[str, T.StructType] = {name: _struct(cols) for name, cols in TABLE_COLUMNS.items()}

PRIMARY_KEY: dict[str, str] = {name: cols[0][0] for name, cols in TABLE_COLUMNS.items()}

# Tables that are only ever inserted into.
APPEND_ONLY = ("verification_logs", "payments", "notifications")

# Columns added by the current users schema; older files lack them.
USERS_ADDED_COLUMNS = ("customer_no", "middlename")

REQUESTS_SCHEMA = _struct(
    [
        ("seq", T.LongType(), False),
        ("ts", TS, False),
        ("actor_id", T.LongType(), True),
        ("kind", T.StringType(), False),
        ("body", T.StringType(), False),
    ]
)

# Enum domains; comparison is exact.
GENDERS = ["Male", "Female", "Other"]
ROLES = ["customer", "staff", "admin"]
ACCOUNT_STATUSES = ["pending", "verified", "rejected", "active", "inactive"]
ACTIONS = ["approved", "rejected"]
BOOKING_STATUSES = ["pending", "confirmed", "preparing", "on_the_way", "completed", "cancelled"]
PAYMENT_METHODS = ["cash", "gcash", "bank_transfer", "card"]

ENUMS: dict[tuple[str, str], list[str]] = {
    ("users", "gender"): GENDERS,
    ("users", "role"): ROLES,
    ("users", "account_status"): ACCOUNT_STATUSES,
    ("verification_logs", "action"): ACTIONS,
    ("bookings", "status"): BOOKING_STATUSES,
    ("payments", "payment_method"): PAYMENT_METHODS,
}

# Maximum number of characters per text column.
MAX_LENGTH: dict[tuple[str, str], int] = {
    ("users", "customer_no"): 20,
    ("users", "firstname"): 50,
    ("users", "middlename"): 50,
    ("users", "lastname"): 50,
    ("users", "contact_number"): 20,
    ("users", "email"): 100,
    ("users", "password"): 255,
    ("verification_logs", "remarks"): 255,
    ("service_categories", "category_name"): 100,
    ("service_categories", "description"): 255,
    ("services", "service_name"): 150,
    ("services", "description"): 500,
    ("services", "unit"): 30,
    ("services", "image_url"): 255,
    ("bookings", "event_type"): 100,
    ("bookings", "venue_address"): 255,
    ("payments", "reference_no"): 100,
    ("notifications", "message"): 255,
}

# Unique columns besides the primary keys; text ones compare folded.
UNIQUE_TEXT: list[tuple[str, str]] = [
    ("users", "email"),
    ("users", "customer_no"),
    ("service_categories", "category_name"),
]

# (table, column, parent table, parent key, on delete)
REFERENCES: list[tuple[str, str, str, str, str]] = [
    ("verification_logs", "user_id", "users", "user_id", "cascade"),
    ("verification_logs", "reviewed_by", "users", "user_id", "cascade"),
    ("bookings", "customer_id", "users", "user_id", "cascade"),
    ("bookings", "handled_by", "users", "user_id", "set_null"),
    ("payments", "recorded_by", "users", "user_id", "cascade"),
    ("notifications", "user_id", "users", "user_id", "cascade"),
    ("users", "created_by", "users", "user_id", "set_null"),
    ("services", "category_id", "service_categories", "category_id", "cascade"),
    ("booking_items", "booking_id", "bookings", "booking_id", "cascade"),
    ("payments", "booking_id", "bookings", "booking_id", "cascade"),
    ("booking_items", "service_id", "services", "service_id", "cascade"),
]

# Request kinds of the raw request log.
KINDS = [
    "login",
    "register",
    "staff_create_customer",
    "admin_create_user",
    "verify_customer",
    "set_account_status",
    "update_profile",
    "create_category",
    "create_service",
    "update_service",
    "create_booking",
    "add_booking_item",
    "update_booking_status",
    "record_payment",
]

PUBLIC_KINDS = ["login", "register"]

# Roles allowed to issue each non-public kind.
KIND_ROLES: dict[str, list[str]] = {
    "update_profile": ["customer"],
    "create_booking": ["customer"],
    "staff_create_customer": ["staff", "admin"],
    "update_booking_status": ["staff", "admin"],
    "record_payment": ["staff", "admin"],
    "add_booking_item": ["staff", "admin"],
    "admin_create_user": ["admin"],
    "verify_customer": ["admin"],
    "set_account_status": ["admin"],
    "create_category": ["admin"],
    "create_service": ["admin"],
    "update_service": ["admin"],
}

REQUIRED_COLUMNS: dict[str, list[str]] = {
    name: [n for n, _, nullable in cols if not nullable] for name, cols in TABLE_COLUMNS.items()
}

PUBLIC_USER_COLUMNS = [
    "user_id",
    "customer_no",
    "firstname",
    "middlename",
    "lastname",
    "gender",
    "age",
    "contact_number",
    "email",
    "role",
    "account_status",
    "created_at",
]
