"""Booking totals, balances and receipts.

Lines and payments are each aggregated per booking before they meet the
bookings table, so neither multiplies the other, and the aggregation is
partial on the map side, so a booking with many lines or payments costs no
more than its share of one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feastline.operators.common import zero_money
from feastline.operators.ordering import ordered_scan
from feastline.schema import BALANCE, WIDE_MONEY


def line_totals(items: DataFrame) -> DataFrame:
    """booking_id, lines_total (sum of subtotals), lines (row count)."""
    return items.groupBy("booking_id").agg(
        F.sum("subtotal").cast(WIDE_MONEY).alias("lines_total"), F.count(F.lit(1)).alias("lines")
    )


def paid_totals(payments: DataFrame) -> DataFrame:
    """booking_id, total_paid (sum of amount_paid over every payment row)."""
    return payments.groupBy("booking_id").agg(F.sum("amount_paid").cast(WIDE_MONEY).alias("total_paid"))


def booking_totals(bookings: DataFrame, items: DataFrame) -> DataFrame:
    """Every booking's total recomputed from its lines; 0.00 with none."""
    return (
        bookings.select("booking_id")
        .join(line_totals(items), "booking_id", "left")
        .select("booking_id", zero_money(F.col("lines_total")).alias("total_amount"))
    )


def payment_ledger(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Stored total minus all payments; negative when overpaid."""
    return (
        bookings.select("booking_id", "total_amount")
        .join(paid_totals(payments), "booking_id", "left")
        .select(
            "booking_id",
            "total_amount",
            zero_money(F.col("total_paid")).alias("total_paid"),
        )
        .withColumn("balance", (F.col("total_amount") - F.col("total_paid")).cast(BALANCE))
    )


def booking_balance(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """The detail page's balance: the signed ledger balance floored at zero."""
    led = payment_ledger(bookings, payments)
    return led.select(
        "booking_id",
        "total_paid",
        F.greatest(F.col("balance"), F.lit(0).cast(BALANCE)).cast(BALANCE).alias("balance"),
    )


def running_ledger(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """The receipt of each stored payment: paid so far (by payment_id) and balance."""
    pays = payments.select("payment_id", "booking_id", "amount_paid").join(
        bookings.select("booking_id", "total_amount"), "booking_id", "inner"
    )
    scanned = ordered_scan(
        pays,
        order=[F.col("payment_id")],
        group=["booking_id"],
        position=None,
        sums={"total_paid": F.col("amount_paid")},
    )
    return scanned.select(
        "payment_id",
        "booking_id",
        "total_amount",
        F.col("total_paid").cast(WIDE_MONEY).alias("total_paid"),
        (F.col("total_amount") - F.col("total_paid")).cast(BALANCE).alias("balance"),
    )


def booking_reconciliation(bookings: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Audit each booking: stored total vs. lines, money received, both balances."""
    out = (
        bookings.select("booking_id", F.col("total_amount").alias("stored_total"))
        .join(line_totals(items), "booking_id", "left")
        .join(paid_totals(payments), "booking_id", "left")
        .select(
            "booking_id",
            "stored_total",
            zero_money(F.col("lines_total")).alias("lines_total"),
            F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
            zero_money(F.col("total_paid")).alias("total_paid"),
        )
    )
    balance = (F.col("stored_total") - F.col("total_paid")).cast(BALANCE)
    return out.select(
        "*",
        balance.alias("balance"),
        F.greatest(balance, F.lit(0).cast(BALANCE)).cast(BALANCE).alias("floored_balance"),
        (F.col("stored_total") != F.col("lines_total")).alias("stale"),
    )


AGE_BANDS = [("not_yet", None, 0), ("days_30", 1, 30), ("days_60", 31, 60), ("days_90", 61, 90), ("older", 91, None)]


def receivables_aging(users: DataFrame, bookings: DataFrame, payments: DataFrame, today: str) -> DataFrame:
    """What each customer owes on bookings not cancelled, by the days since the event."""
    owed = booking_balance(bookings, payments).where(F.col("balance") > 0).select("booking_id", "balance")
    due = bookings.where(F.col("status") != "cancelled").join(owed, "booking_id")
    age = F.datediff(F.lit(today).cast("date"), F.col("event_date"))

    def band(low: int | None, high: int | None):
        inside = (F.lit(True) if low is None else age >= low) & (F.lit(True) if high is None else age <= high)
        return zero_money(F.sum(F.when(inside, F.col("balance")))).cast(WIDE_MONEY)

    sums = due.groupBy("customer_id").agg(
        *[band(low, high).alias(name) for name, low, high in AGE_BANDS],
        F.sum("balance").cast(WIDE_MONEY).alias("total_due"),
    )
    people = users.select(F.col("user_id").alias("customer_id"), "firstname", "lastname", "contact_number")
    return sums.join(people, "customer_id", "left").select(
        "customer_id", "firstname", "lastname", "contact_number", *[name for name, _, _ in AGE_BANDS], "total_due"
    )


RECEIVABLES_AGING_SQL = """
with paid as (select booking_id, sum(amount_paid) as paid from payments group by 1),
due as (
  select b.customer_id, b.total_amount - coalesce(p.paid, 0) as balance, date '2026-07-01' - b.event_date as days
  from bookings b left join paid p on p.booking_id = b.booking_id where b.status <> 'cancelled'
)
select d.customer_id, u.firstname, u.lastname, u.contact_number,
       coalesce(sum(balance) filter (days <= 0), 0)::decimal(20,2) as not_yet,
       coalesce(sum(balance) filter (days between 1 and 30), 0)::decimal(20,2) as days_30,
       coalesce(sum(balance) filter (days between 31 and 60), 0)::decimal(20,2) as days_60,
       coalesce(sum(balance) filter (days between 61 and 90), 0)::decimal(20,2) as days_90,
       coalesce(sum(balance) filter (days > 90), 0)::decimal(20,2) as older,
       sum(balance)::decimal(20,2) as total_due
from due d left join users u on u.user_id = d.customer_id
where balance > 0
group by all
"""


def customer_total_spent(users: DataFrame, bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Money paid on each customer's bookings, any status; 0.00 with none."""
    per_customer = (
        paid_totals(payments)
        .join(bookings.select("booking_id", "customer_id"), "booking_id", "inner")
        .groupBy("customer_id")
        .agg(F.sum("total_paid").cast(WIDE_MONEY).alias("total_spent"))
    )
    customers = users.where(F.col("role") == "customer").select(F.col("user_id").alias("customer_id"))
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id", zero_money(F.col("total_spent")).alias("total_spent")
    )


# Reference SQL (DuckDB dialect) for the results above, over tables registered
# as views under their names.
BOOKING_TOTALS_SQL = """
select b.booking_id, coalesce(sum(i.subtotal), 0)::decimal(20,2) as total_amount
from bookings b left join booking_items i on i.booking_id = b.booking_id
group by b.booking_id
"""

PAYMENT_LEDGER_SQL = """
select b.booking_id, b.total_amount, coalesce(p.paid, 0)::decimal(20,2) as total_paid,
       (b.total_amount - coalesce(p.paid, 0))::decimal(21,2) as balance
from bookings b
left join (select booking_id, sum(amount_paid) as paid from payments group by 1) p on p.booking_id = b.booking_id
"""

BOOKING_BALANCE_SQL = """
select b.booking_id, coalesce(p.paid, 0)::decimal(20,2) as total_paid,
       greatest(b.total_amount - coalesce(p.paid, 0), 0)::decimal(21,2) as balance
from bookings b
left join (select booking_id, sum(amount_paid) as paid from payments group by 1) p on p.booking_id = b.booking_id
"""

RUNNING_LEDGER_SQL = """
select p.payment_id, p.booking_id, b.total_amount,
       sum(p.amount_paid) over (partition by p.booking_id order by p.payment_id
                                rows between unbounded preceding and current row)::decimal(20,2) as total_paid,
       (b.total_amount - sum(p.amount_paid) over (partition by p.booking_id order by p.payment_id
                                rows between unbounded preceding and current row))::decimal(21,2) as balance
from payments p join bookings b on b.booking_id = p.booking_id
"""

BOOKING_RECONCILIATION_SQL = """
with l as (select booking_id, sum(subtotal) as t, count(*) as n from booking_items group by 1),
     p as (select booking_id, sum(amount_paid) as paid from payments group by 1)
select b.booking_id, b.total_amount as stored_total, coalesce(l.t, 0)::decimal(20,2) as lines_total,
       coalesce(l.n, 0)::bigint as lines, coalesce(p.paid, 0)::decimal(20,2) as total_paid,
       (b.total_amount - coalesce(p.paid, 0))::decimal(21,2) as balance,
       greatest(b.total_amount - coalesce(p.paid, 0), 0)::decimal(21,2) as floored_balance,
       b.total_amount <> coalesce(l.t, 0) as stale
from bookings b left join l on l.booking_id = b.booking_id left join p on p.booking_id = b.booking_id
"""

CUSTOMER_TOTAL_SPENT_SQL = """
select u.user_id as customer_id, coalesce(s.spent, 0)::decimal(20,2) as total_spent
from users u
left join (select b.customer_id, sum(p.amount_paid) as spent
           from payments p join bookings b on b.booking_id = p.booking_id group by 1) s
  on s.customer_id = u.user_id
where u.role = 'customer'
"""
