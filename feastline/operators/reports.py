"""Counters, top-k lists and the nested dashboards.

Global counters are one-row aggregates, partial on the map side. The top-k
lists run as a distributed take-ordered (each task keeps its own k best), and
the dashboards attach those k rows to every row through a broadcast of a
one-row frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feastline.operators.bookings import CUSTOMER_BOOKING_COLUMNS
from feastline.operators.common import with_scalars, zero_money
from feastline.operators.ledger import customer_total_spent
from feastline.schema import WIDE_MONEY


def admin_summary(users: DataFrame, bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Pending customer accounts, pending and completed bookings, all money received."""
    u = users.agg(
        F.count_if((F.col("role") == "customer") & (F.col("account_status") == "pending"))
        .cast("bigint")
        .alias("pending_verifications")
    )
    b = bookings.agg(
        F.count_if(F.col("status") == "pending").cast("bigint").alias("pending_bookings"),
        F.count_if(F.col("status") == "completed").cast("bigint").alias("completed_bookings"),
    )
    p = payments.agg(zero_money(F.sum("amount_paid").cast(WIDE_MONEY)).alias("total_revenue"))
    return with_scalars(with_scalars(u, b), p).select(
        "pending_verifications", "pending_bookings", "completed_bookings", "total_revenue"
    )


def staff_counters(users: DataFrame, bookings: DataFrame) -> DataFrame:
    """For each staff member or admin: all pending customers, and the bookings
    they handle plus every unassigned booking."""
    staff = users.where(F.col("role").isin("staff", "admin")).select(F.col("user_id").alias("staff_id"))
    handled = bookings.where(F.col("handled_by").isNotNull()).groupBy(F.col("handled_by").alias("staff_id")).agg(
        F.count(F.lit(1)).alias("_handled")
    )
    scalars = with_scalars(
        users.agg(
            F.count_if((F.col("role") == "customer") & (F.col("account_status") == "pending"))
            .cast("bigint")
            .alias("pending_accounts")
        ),
        bookings.agg(F.count_if(F.col("handled_by").isNull()).cast("bigint").alias("_unassigned")),
    )
    out = with_scalars(staff.join(handled, "staff_id", "left"), scalars)
    return out.select(
        "staff_id",
        "pending_accounts",
        (F.coalesce(F.col("_handled"), F.lit(0)) + F.col("_unassigned")).cast("bigint").alias("assigned_bookings"),
    )


def _top_k(df: DataFrame, order, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("position", F.row_number().over(w))


def recent_bookings(bookings: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """The k newest bookings of customers that exist, with the customer's name."""
    known = bookings.join(users.select(F.col("user_id").alias("customer_id")), "customer_id", "left_semi")
    top = _top_k(
        known.select(
            "booking_id", "customer_id", "handled_by", "event_type", "event_date", "status", "total_amount",
            "created_at",
        ),
        [F.col("created_at").desc(), F.col("booking_id").desc()],
        k,
    )
    names = users.select(F.col("user_id").alias("customer_id"), "firstname", "lastname")
    return F.broadcast(top).join(names, "customer_id", "inner").select(
        "position", "booking_id", "customer_id", "handled_by", "event_type", "event_date", "status",
        "total_amount", "created_at", "firstname", "lastname",
    )


CLOSED_STATUSES = ["completed", "cancelled"]


def upcoming_events(bookings: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The k open bookings with the earliest event dates, past dates included."""
    open_ = bookings.where(~F.col("status").isin(CLOSED_STATUSES))
    known = open_.join(users.select(F.col("user_id").alias("customer_id")), "customer_id", "left_semi")
    top = _top_k(
        known.select(
            "booking_id", "customer_id", "handled_by", "event_type", "event_date", "venue_address", "status",
            "total_amount",
        ),
        [F.col("event_date").asc(), F.col("booking_id").asc()],
        k,
    )
    names = users.select(F.col("user_id").alias("customer_id"), "firstname", "lastname", "contact_number")
    return F.broadcast(top).join(names, "customer_id", "inner").select(
        "position", "booking_id", "customer_id", "handled_by", "event_type", "event_date", "venue_address",
        "status", "total_amount", "firstname", "lastname", "contact_number",
    )


def _ordered_array(df: DataFrame, fields: list[str], name: str) -> DataFrame:
    """One row holding ``df``'s rows as an array of structs in position order."""
    item = F.struct("position", *fields)
    return df.agg(F.sort_array(F.collect_list(item)).alias("_items")).select(
        F.transform("_items", lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias(name)
    )


def admin_dashboard(users: DataFrame, bookings: DataFrame, payments: DataFrame, k: int = 5) -> DataFrame:
    """One row: the summary counters as a struct and the k newest bookings."""
    summary = admin_summary(users, bookings, payments).select(
        F.struct("pending_verifications", "pending_bookings", "completed_bookings", "total_revenue").alias("summary")
    )
    recent = _ordered_array(
        recent_bookings(bookings, users, k),
        ["booking_id", "customer_id", "status", "total_amount", "created_at", "firstname", "lastname"],
        "recent_bookings",
    )
    return with_scalars(summary, recent)


def staff_dashboard(users: DataFrame, bookings: DataFrame, k: int = 10) -> DataFrame:
    """Each staff or admin's counters plus the shared list of upcoming events."""
    upcoming = _ordered_array(
        upcoming_events(bookings, users, k),
        ["booking_id", "customer_id", "event_type", "event_date", "status", "firstname", "lastname", "contact_number"],
        "upcoming_events",
    )
    return with_scalars(staff_counters(users, bookings), upcoming)


CUSTOMER_BOOKING_ITEM = "array<struct<booking_id:bigint,event_type:string,event_date:date,venue_address:string,guest_count:int,status:string,total_amount:decimal(10,2),created_at:timestamp_ntz>>"


def customer_dashboard(users: DataFrame, bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Each customer's bookings nested newest first, and the total they have paid.

    The array of a customer is built with a partial collect on the map side;
    a customer's whole list still ends in one row, as the dashboard requires.
    """
    item = F.struct(
        "created_at", "booking_id", *[c for c in CUSTOMER_BOOKING_COLUMNS if c not in ("booking_id", "created_at")]
    )
    nested = bookings.groupBy("customer_id").agg(F.sort_array(F.collect_list(item), asc=False).alias("_items"))
    spent = customer_total_spent(users, bookings, payments)
    joined = spent.join(nested, "customer_id", "left")
    arr = F.transform("_items", lambda x: F.struct(*[x[f].alias(f) for f in CUSTOMER_BOOKING_COLUMNS]))
    return joined.select(
        "customer_id",
        F.coalesce(arr, F.array().cast(CUSTOMER_BOOKING_ITEM)).alias("bookings"),
        "total_spent",
    )


# Reference SQL (DuckDB dialect) for the flat results above.
ADMIN_SUMMARY_SQL = """
select (select count(*) from users where role = 'customer' and account_status = 'pending')::bigint as pending_verifications,
       (select count(*) from bookings where status = 'pending')::bigint as pending_bookings,
       (select count(*) from bookings where status = 'completed')::bigint as completed_bookings,
       (select coalesce(sum(amount_paid), 0) from payments)::decimal(20,2) as total_revenue
"""

STAFF_COUNTERS_SQL = """
select u.user_id as staff_id,
       (select count(*) from users where role = 'customer' and account_status = 'pending')::bigint as pending_accounts,
       (select count(*) from bookings b where b.handled_by = u.user_id or b.handled_by is null)::bigint as assigned_bookings
from users u where u.role in ('staff', 'admin')
"""

RECENT_BOOKINGS_SQL = """
select row_number() over (order by b.created_at desc, b.booking_id desc)::int as position,
       b.booking_id, b.customer_id, b.handled_by, b.event_type, b.event_date, b.status, b.total_amount,
       b.created_at, u.firstname, u.lastname
from bookings b join users u on u.user_id = b.customer_id
order by b.created_at desc, b.booking_id desc limit 5
"""

UPCOMING_EVENTS_SQL = """
select row_number() over (order by b.event_date, b.booking_id)::int as position,
       b.booking_id, b.customer_id, b.handled_by, b.event_type, b.event_date, b.venue_address, b.status,
       b.total_amount, u.firstname, u.lastname, u.contact_number
from bookings b join users u on u.user_id = b.customer_id
where b.status not in ('completed', 'cancelled')
order by b.event_date, b.booking_id limit 10
"""


def booking_detail(bookings: DataFrame, users: DataFrame, items: DataFrame, services: DataFrame,
                   payments: DataFrame, viewer: int | None = None) -> DataFrame:
    """Each booking's detail page: header, lines and payments nested, paid and floored balance.

    With ``viewer`` set to a customer's id, only that customer's bookings.

    Lines and payments are collected per booking separately, then joined to the
    header, so neither multiplies the other; missing children are empty arrays.
    """
    from feastline.operators.bookings import booking_header, named_lines, named_payments
    from feastline.operators.ledger import booking_balance

    if viewer is not None:
        bookings = bookings.where(F.col("customer_id") == F.lit(viewer))
    header = booking_header(bookings, users)
    line_fields = ["item_id", "service_id", "service_name", "unit", "quantity", "unit_price", "subtotal"]
    pay_fields = ["payment_id", "amount_paid", "payment_method", "reference_no", "recorded_by", "payment_date",
                  "recorded_by_firstname", "recorded_by_lastname"]
    # Each array is sorted by its leading fields: lines by item, payments from the newest.
    lines = named_lines(items, services).groupBy("booking_id").agg(
        F.sort_array(F.collect_list(F.struct(*line_fields))).alias("_l")
    )
    newest = F.struct(F.col("payment_date").alias("_date"), *pay_fields)
    pays = named_payments(payments, users).groupBy("booking_id").agg(
        F.sort_array(F.collect_list(newest), asc=False).alias("_p")
    )
    bal = booking_balance(bookings, payments)
    j = header.join(lines, "booking_id", "left").join(pays, "booking_id", "left").join(bal, "booking_id", "left")
    larr = F.transform("_l", lambda x: F.struct(*[x[f].alias(f) for f in line_fields]))
    parr = F.transform("_p", lambda x: F.struct(*[x[f].alias(f) for f in pay_fields]))
    ltype = "array<struct<item_id:bigint,service_id:bigint,service_name:string,unit:string,quantity:int,unit_price:decimal(10,2),subtotal:decimal(10,2)>>"
    ptype = "array<struct<payment_id:bigint,amount_paid:decimal(10,2),payment_method:string,reference_no:string,recorded_by:bigint,payment_date:timestamp_ntz,recorded_by_firstname:string,recorded_by_lastname:string>>"
    return j.select(
        *header.columns,
        F.coalesce(larr, F.array().cast(ltype)).alias("items"),
        F.coalesce(parr, F.array().cast(ptype)).alias("payments"),
        "total_paid",
        "balance",
    )

CUSTOMER_DASHBOARD_SQL = """
with spent as (
  select b.customer_id, sum(p.amount_paid) as s from payments p join bookings b on b.booking_id = p.booking_id
  group by 1
), nested as (
  select customer_id,
         list({'booking_id': booking_id, 'event_type': event_type, 'event_date': event_date,
               'venue_address': venue_address, 'guest_count': guest_count, 'status': status,
               'total_amount': total_amount, 'created_at': created_at}
              order by created_at desc, booking_id desc) as bookings
  from bookings group by 1
)
select u.user_id as customer_id, coalesce(n.bookings, []) as bookings,
       coalesce(s.s, 0)::decimal(20,2) as total_spent
from users u left join nested n on n.customer_id = u.user_id left join spent s on s.customer_id = u.user_id
where u.role = 'customer'
"""

STAFF_DASHBOARD_SQL = """
with up as (
  select b.booking_id, b.customer_id, b.event_type, b.event_date, b.status, u.firstname, u.lastname, u.contact_number
  from bookings b join users u on u.user_id = b.customer_id
  where b.status not in ('completed', 'cancelled')
  order by b.event_date, b.booking_id limit 10
), arr as (
  select coalesce(list({'booking_id': booking_id, 'customer_id': customer_id, 'event_type': event_type,
                        'event_date': event_date, 'status': status, 'firstname': firstname, 'lastname': lastname,
                        'contact_number': contact_number} order by event_date, booking_id), []) as upcoming_events
  from up
)
select u.user_id as staff_id,
       (select count(*) from users where role = 'customer' and account_status = 'pending')::bigint as pending_accounts,
       (select count(*) from bookings b where b.handled_by = u.user_id or b.handled_by is null)::bigint
         as assigned_bookings,
       (select upcoming_events from arr) as upcoming_events
from users u where u.role in ('staff', 'admin')
"""

ADMIN_DASHBOARD_SQL = """
with recent as (
  select b.booking_id, b.customer_id, b.status, b.total_amount, b.created_at, u.firstname, u.lastname
  from bookings b join users u on u.user_id = b.customer_id
  order by b.created_at desc, b.booking_id desc limit 5
)
select {'pending_verifications': (select count(*) from users where role = 'customer' and account_status = 'pending'),
        'pending_bookings': (select count(*) from bookings where status = 'pending'),
        'completed_bookings': (select count(*) from bookings where status = 'completed'),
        'total_revenue': (select coalesce(sum(amount_paid), 0) from payments)::decimal(20,2)} as summary,
       coalesce((select list({'booking_id': booking_id, 'customer_id': customer_id, 'status': status,
                              'total_amount': total_amount, 'created_at': created_at, 'firstname': firstname,
                              'lastname': lastname} order by created_at desc, booking_id desc) from recent), [])
         as recent_bookings
"""

BOOKING_DETAIL_SQL = """
with lines as (
  select i.booking_id,
         list({'item_id': i.item_id, 'service_id': i.service_id, 'service_name': s.service_name, 'unit': s.unit,
               'quantity': i.quantity, 'unit_price': i.unit_price, 'subtotal': i.subtotal} order by i.item_id) as items
  from booking_items i join services s on s.service_id = i.service_id group by 1
), pays as (
  select p.booking_id,
         list({'payment_id': p.payment_id, 'amount_paid': p.amount_paid, 'payment_method': p.payment_method,
               'reference_no': p.reference_no, 'recorded_by': p.recorded_by, 'payment_date': p.payment_date,
               'recorded_by_firstname': u.firstname, 'recorded_by_lastname': u.lastname}
              order by p.payment_date desc, p.payment_id desc) as payments
  from payments p join users u on u.user_id = p.recorded_by group by 1
), paid as (select booking_id, sum(amount_paid) as t from payments group by 1)
select b.booking_id, b.customer_id, b.handled_by, b.event_type, b.event_date, b.venue_address, b.guest_count,
       b.status, b.total_amount, b.created_at, b.updated_at,
       c.firstname as customer_firstname, c.lastname as customer_lastname, c.email as customer_email,
       c.contact_number as customer_contact, h.firstname as staff_firstname, h.lastname as staff_lastname,
       coalesce(l.items, []) as items, coalesce(p.payments, []) as payments,
       coalesce(t.t, 0)::decimal(20,2) as total_paid,
       greatest(b.total_amount - coalesce(t.t, 0), 0)::decimal(21,2) as balance
from bookings b join users c on c.user_id = b.customer_id left join users h on h.user_id = b.handled_by
left join lines l on l.booking_id = b.booking_id left join pays p on p.booking_id = b.booking_id
left join paid t on t.booking_id = b.booking_id
"""
