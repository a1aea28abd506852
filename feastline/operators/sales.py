"""What is sold: by month, category and service, by event date, and together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feastline.operators.reports import CLOSED_STATUSES
from feastline.schema import WIDE_MONEY


def lines_per_service(items: DataFrame) -> DataFrame:
    """One row per booking and service: its quantity and sales over all lines."""
    return items.groupBy("booking_id", "service_id").agg(
        F.sum("quantity").alias("quantity"), F.sum("subtotal").alias("sales")
    )


def sales_report(bookings: DataFrame, items: DataFrame, services: DataFrame) -> DataFrame:
    """Sales of bookings that are not cancelled, at four levels.

    Level 0 is everything, 1 a month, 2 a month and category, 3 a month,
    category and service; columns a level does not group by are null. Lines of
    unknown services count under a category of null, which ``level`` keeps
    apart from a subtotal. ``bookings`` counts different bookings, so it does
    not add up over levels.
    """
    held = bookings.where(F.col("status") != "cancelled").select(
        "booking_id", F.trunc("event_date", "month").alias("month")
    )
    lines = (
        lines_per_service(items)
        .join(held, "booking_id")
        .join(services.select("service_id", "category_id"), "service_id", "left")
    )
    report = lines.rollup("month", "category_id", "service_id").agg(
        (F.lit(3) - F.grouping("month") - F.grouping("category_id") - F.grouping("service_id")).cast("int").alias("level"),
        F.count_distinct("booking_id").alias("bookings"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("sales").cast(WIDE_MONEY).alias("sales"),
    )
    # With no lines at all there is no total either.
    return report.where(F.col("bookings") > 0).select(
        "level", "month", "category_id", "service_id", "bookings", "quantity", "sales"
    )


def event_prep_list(bookings: DataFrame, items: DataFrame, services: DataFrame) -> DataFrame:
    """What to prepare per event date: every service's quantity and guests over all open bookings."""
    open_ = bookings.where(~F.col("status").isin(CLOSED_STATUSES)).select("booking_id", "event_date", "guest_count")
    totals = (
        lines_per_service(items)
        .join(open_, "booking_id")
        .groupBy("event_date", "service_id")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.sum("guest_count").cast("bigint").alias("guests"),
        )
    )
    return totals.join(services.select("service_id", "service_name", "unit"), "service_id", "left").select(
        "event_date", "service_id", "service_name", "unit", "bookings", "quantity", "guests"
    )


def services_booked_together(items: DataFrame) -> DataFrame:
    """How often two services share a booking, and how much more often than by chance (``lift``).

    A booking's services fit in one row, since the catalog does not grow with
    the bookings. Pairs are counted within each task before they are shuffled,
    so a service found in most bookings makes no task larger than others.
    """
    baskets = items.groupBy("booking_id").agg(F.sort_array(F.collect_set("service_id")).alias("held"))
    alone = baskets.select(F.explode("held").alias("service_id")).groupBy("service_id").agg(
        F.count(F.lit(1)).alias("bookings")
    )
    pairs = (
        baskets.select("held", F.posexplode("held").alias("place", "service_id"))
        .select("service_id", F.explode(F.slice("held", F.col("place") + 2, F.size("held"))).alias("other_service_id"))
        .groupBy("service_id", "other_service_id")
        .agg(F.count(F.lit(1)).alias("together"))
    )
    others = alone.select(F.col("service_id").alias("other_service_id"), F.col("bookings").alias("other_bookings"))
    all_bookings = items.agg(F.count_distinct("booking_id")).scalar()
    chance = F.col("bookings").cast("double") * F.col("other_bookings")
    return pairs.join(alone, "service_id").join(others, "other_service_id").select(
        "service_id", "other_service_id", "together", "bookings", "other_bookings",
        (F.col("together") * all_bookings.cast("double") / chance).alias("lift"),
    )


# Reference SQL (DuckDB dialect) for the results above.
SALES_REPORT_SQL = """
select (3 - grouping(month) - grouping(category_id) - grouping(service_id))::int as level, month, category_id, service_id,
       count(distinct booking_id) as bookings, sum(quantity)::bigint as quantity, sum(subtotal)::decimal(20,2) as sales
from (
  select i.*, s.category_id, date_trunc('month', b.event_date)::date as month
  from booking_items i join bookings b on b.booking_id = i.booking_id and b.status <> 'cancelled'
  left join services s on s.service_id = i.service_id
)
group by rollup (month, category_id, service_id)
having count(*) > 0
"""

EVENT_PREP_LIST_SQL = """
with held as (
  select b.event_date, i.service_id, b.booking_id, max(b.guest_count) as guests, sum(i.quantity) as quantity
  from booking_items i join bookings b on b.booking_id = i.booking_id and b.status not in ('completed', 'cancelled')
  group by all
)
select h.event_date, h.service_id, s.service_name, s.unit, count(*) as bookings, sum(quantity)::bigint as quantity,
       sum(guests)::bigint as guests
from held h left join services s on s.service_id = h.service_id
group by all
"""

SERVICES_BOOKED_TOGETHER_SQL = """
with held as (select distinct booking_id, service_id from booking_items),
alone as (select service_id, count(*) as n from held group by 1)
select a.service_id, b.service_id as other_service_id, count(*) as together, x.n as bookings, y.n as other_bookings,
       count(*) * (select count(distinct booking_id) from booking_items)::double / (x.n::double * y.n) as lift
from held a join held b on a.booking_id = b.booking_id and a.service_id < b.service_id
join alone x on x.service_id = a.service_id join alone y on y.service_id = b.service_id
group by all
"""
