"""Reads over bookings: lists, detail headers, lines and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feastline.operators.common import lookup, named_rows
from feastline.operators.ordering import ordered_scan

BOOKING_COLUMNS = [
    "booking_id", "customer_id", "handled_by", "event_type", "event_date", "venue_address",
    "guest_count", "status", "total_amount", "created_at", "updated_at",
]
def newest_bookings():
    return [F.col("created_at").desc(), F.col("booking_id").desc()]
def newest_payments():
    return [F.col("payment_date").desc(), F.col("payment_id").desc()]
PAYMENT_COLUMNS = [
    "payment_id", "booking_id", "amount_paid", "payment_method", "reference_no", "recorded_by", "payment_date",
]


def _with_customer(bookings: DataFrame, users: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Inner join to the booking's customer; bookings of missing users drop out."""
    cust = users.select(F.col("user_id").alias("customer_id"), *[F.col(a).alias(b) for a, b in columns.items()])
    return bookings.join(cust, "customer_id", "inner")


def _with_handler(df: DataFrame, bookings: DataFrame, users: DataFrame) -> DataFrame:
    """Names of the handlers, who are few; ``bookings`` holds all that ``df`` may name."""
    staff = named_rows(bookings, "handled_by", users, "user_id", ["firstname", "lastname"])
    return lookup(df, "handled_by", staff, "user_id", {"firstname": "staff_firstname", "lastname": "staff_lastname"})


def booking_list(bookings: DataFrame, users: DataFrame, viewer: int | None = None) -> DataFrame:
    """All bookings with customer name and phone and the handler's name, newest first.

    With ``viewer`` set to a customer's id, only that customer's bookings.
    """
    b = bookings.select(*BOOKING_COLUMNS)
    if viewer is not None:
        b = b.where(F.col("customer_id") == F.lit(viewer))
    b = _with_customer(
        b,
        users,
        {"firstname": "customer_firstname", "lastname": "customer_lastname", "contact_number": "contact_number"},
    )
    b = _with_handler(b, bookings, users)
    ranked = ordered_scan(b, newest_bookings())
    return ranked.select(
        "position",
        *BOOKING_COLUMNS,
        "customer_firstname", "customer_lastname", "contact_number", "staff_firstname", "staff_lastname",
    )


def booking_header(bookings: DataFrame, users: DataFrame) -> DataFrame:
    """Header of each booking's detail page; bookings of missing customers give no row."""
    b = _with_customer(
        bookings.select(*BOOKING_COLUMNS),
        users,
        {
            "firstname": "customer_firstname",
            "lastname": "customer_lastname",
            "email": "customer_email",
            "contact_number": "customer_contact",
        },
    )
    b = _with_handler(b, bookings, users)
    return b.select(
        *BOOKING_COLUMNS,
        "customer_firstname", "customer_lastname", "customer_email", "customer_contact",
        "staff_firstname", "staff_lastname",
    )


def named_lines(items: DataFrame, services: DataFrame) -> DataFrame:
    """Stored lines with the service's current name and unit.

    The catalog is small and does not grow with bookings, so the planner's
    size check broadcasts it; a hot service then costs no shuffle skew.
    """
    svc = services.select("service_id", "service_name", "unit")
    return items.select("item_id", "booking_id", "service_id", "quantity", "unit_price", "subtotal").join(
        svc, "service_id", "inner"
    )


def booking_lines(items: DataFrame, services: DataFrame) -> DataFrame:
    """Stored lines with the service's current name and unit, by item_id within the booking."""
    ranked = ordered_scan(named_lines(items, services), [F.col("item_id")], group=["booking_id"])
    return ranked.select(
        "item_id", "booking_id", F.col("position").cast("int"), "service_id", "quantity", "unit_price", "subtotal", "service_name", "unit"
    )


def named_payments(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Payments with the name of who recorded them; few people record many payments."""
    rec = named_rows(payments, "recorded_by", users, "user_id", ["firstname", "lastname"]).select(
        F.col("user_id").alias("recorded_by"),
        F.col("firstname").alias("recorded_by_firstname"),
        F.col("lastname").alias("recorded_by_lastname"),
    )
    return payments.select(*PAYMENT_COLUMNS).join(rec, "recorded_by", "inner")


def booking_payments(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Payments with the recorder's name, newest first within each booking."""
    ranked = ordered_scan(named_payments(payments, users), newest_payments(), group=["booking_id"])
    return ranked.select(
        "payment_id", "booking_id", F.col("position").cast("int"), *PAYMENT_COLUMNS[2:], "recorded_by_firstname", "recorded_by_lastname"
    )


def payment_list(payments: DataFrame, bookings: DataFrame, users: DataFrame, viewer: int | None = None) -> DataFrame:
    """Every payment with its event, customer and recorder, newest first.

    With ``viewer`` set to a customer's id, only payments on that customer's
    bookings; this is a filter, not an access control.
    """
    rec = users.select(
        F.col("user_id").alias("recorded_by"),
        F.col("firstname").alias("recorded_by_firstname"),
        F.col("lastname").alias("recorded_by_lastname"),
    )
    bk_rows = bookings.select("booking_id", "customer_id", "event_type", "event_date")
    if viewer is not None:
        bk_rows = bk_rows.where(F.col("customer_id") == F.lit(viewer))
    bk = _with_customer(
        bk_rows,
        users,
        {"firstname": "customer_firstname", "lastname": "customer_lastname"},
    ).drop("customer_id")
    p = payments.select(*PAYMENT_COLUMNS).join(bk, "booking_id", "inner").join(rec, "recorded_by", "inner")
    ranked = ordered_scan(p, newest_payments())
    return ranked.select(
        "position",
        *PAYMENT_COLUMNS,
        "event_type", "event_date", "customer_firstname", "customer_lastname",
        "recorded_by_firstname", "recorded_by_lastname",
    )


CUSTOMER_BOOKING_COLUMNS = [
    "booking_id", "event_type", "event_date", "venue_address", "guest_count", "status", "total_amount", "created_at",
]


def customer_bookings(bookings: DataFrame) -> DataFrame:
    """Each customer's bookings, newest first, ranked within the customer."""
    b = bookings.select("customer_id", *CUSTOMER_BOOKING_COLUMNS)
    ranked = ordered_scan(b, newest_bookings(), group=["customer_id"])
    return ranked.select("customer_id", "position", *CUSTOMER_BOOKING_COLUMNS)


# Reference SQL (DuckDB dialect) for the results above.
BOOKING_LIST_SQL = """
select row_number() over (order by b.created_at desc, b.booking_id desc)::bigint as position,
       b.booking_id, b.customer_id, b.handled_by, b.event_type, b.event_date, b.venue_address, b.guest_count,
       b.status, b.total_amount, b.created_at, b.updated_at,
       c.firstname as customer_firstname, c.lastname as customer_lastname, c.contact_number,
       s.firstname as staff_firstname, s.lastname as staff_lastname
from bookings b join users c on c.user_id = b.customer_id left join users s on s.user_id = b.handled_by
"""

BOOKING_HEADER_SQL = """
select b.booking_id, b.customer_id, b.handled_by, b.event_type, b.event_date, b.venue_address, b.guest_count,
       b.status, b.total_amount, b.created_at, b.updated_at,
       c.firstname as customer_firstname, c.lastname as customer_lastname, c.email as customer_email,
       c.contact_number as customer_contact, s.firstname as staff_firstname, s.lastname as staff_lastname
from bookings b join users c on c.user_id = b.customer_id left join users s on s.user_id = b.handled_by
"""

BOOKING_LINES_SQL = """
select i.item_id, i.booking_id, row_number() over (partition by i.booking_id order by i.item_id)::int as position,
       i.service_id, i.quantity, i.unit_price, i.subtotal, s.service_name, s.unit
from booking_items i join services s on s.service_id = i.service_id
"""

BOOKING_PAYMENTS_SQL = """
select p.payment_id, p.booking_id,
       row_number() over (partition by p.booking_id order by p.payment_date desc, p.payment_id desc)::int as position,
       p.amount_paid, p.payment_method, p.reference_no, p.recorded_by, p.payment_date,
       u.firstname as recorded_by_firstname, u.lastname as recorded_by_lastname
from payments p join users u on u.user_id = p.recorded_by
"""

PAYMENT_LIST_SQL = """
select row_number() over (order by p.payment_date desc, p.payment_id desc)::bigint as position,
       p.payment_id, p.booking_id, p.amount_paid, p.payment_method, p.reference_no, p.recorded_by, p.payment_date,
       b.event_type, b.event_date, c.firstname as customer_firstname, c.lastname as customer_lastname,
       r.firstname as recorded_by_firstname, r.lastname as recorded_by_lastname
from payments p join bookings b on b.booking_id = p.booking_id join users c on c.user_id = b.customer_id
join users r on r.user_id = p.recorded_by
"""

CUSTOMER_BOOKINGS_SQL = """
select customer_id,
       row_number() over (partition by customer_id order by created_at desc, booking_id desc)::int as position,
       booking_id, event_type, event_date, venue_address, guest_count, status, total_amount, created_at
from bookings
"""
