"""Things entered twice: accounts of one person, and payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feastline.functions.text import fold
from feastline.operators.common import pin
from feastline.operators.ordering import ordered_scan


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected ``links`` (a, b); connected nodes share a root.

    In each pass every node joins its lowest neighbour, by an order drawn anew
    for the pass, and links between what is left go on to the next. So about
    half the nodes go each time, also along a chain, and no node's links are
    ever gathered in one place. The passes are then retraced to the roots.
    """
    passes: list[DataFrame] = []
    links = pin(links.where(F.col("a") != F.col("b")).distinct())
    while not links.isEmpty():
        def drawn(c: str, seed: int = len(passes)):
            return F.struct(F.xxhash64(F.col(c), F.lit(seed)).alias("rank"), F.col(c).alias("node"))

        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = ends.groupBy("a").agg(F.min(drawn("b")).alias("next"))
        step = pin(lowest.select(F.col("a").alias("node"), F.least(drawn("a"), "next")["node"].alias("root")))
        passes.append(step)
        a, b = (step.select(F.col("node").alias(c), F.col("root").alias(f"_{c}")) for c in ("a", "b"))
        moved = links.join(a, "a").join(b, "b").select(F.col("_a").alias("a"), F.col("_b").alias("b"))
        links = pin(moved.where(F.col("a") != F.col("b")).distinct())
    if not passes:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = passes.pop()
    while passes:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("_root"))
        roots = pin(passes.pop().join(later, "root", "left").select("node", F.coalesce("_root", "root").alias("root")))
    return roots


def plain_number(number: str) -> Column:
    """A phone number's digits in the local form: a leading 63 becomes 0."""
    return F.regexp_replace(F.regexp_replace(number, "[^0-9]", ""), "^63", "0")


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """Customers that share an email or phone number, directly or through others, by group.

    Every account is linked to the first one with its email and the first one
    with its number, so a number that very many accounts share gives each of
    them one link. ``group_id`` is the group's lowest user_id.
    """
    customers = users.where(F.col("role") == "customer")
    held = [
        customers.select("user_id", F.lit(kind).alias("kind"), value.alias("value"))
        for kind, value in (("email", fold("email")), ("number", plain_number("contact_number")))
    ]
    held = held[0].unionByName(held[1]).where(F.col("value") != "")
    first = held.groupBy("kind", "value").agg(F.min("user_id").alias("a"))
    groups = connected_groups(held.join(first, ["kind", "value"]).select("a", F.col("user_id").alias("b")))
    sizes = groups.groupBy("root").agg(F.min("node").alias("group_id"), F.count(F.lit(1)).alias("accounts"))
    return groups.join(sizes, "root").select(F.col("node").alias("user_id"), "group_id", "accounts")


def double_payments(payments: DataFrame, gap: str = "10 minutes") -> DataFrame:
    """Payments that repeat an alike one made at most ``gap`` before, with the first of their row.

    Alike payments have equal booking, amount, method and reference (blanks
    around it and null aside). Alikes are compared along one ordered scan, so a
    booking with very many of them is spread over several tasks.
    """
    alike = F.struct("booking_id", "amount_paid", "payment_method", F.coalesce(F.trim("reference_no"), F.lit("")))
    order = [F.col("payment_date"), F.col("payment_id")]
    scanned = ordered_scan(
        payments.select("payment_id", "booking_id", "amount_paid", "payment_date", alike.alias("_alike")),
        order, ["_alike"], position=None, previous={"_before": F.struct("payment_date", "payment_id")},
    )
    close = F.col("payment_date") <= F.col("_before.payment_date") + F.expr(f"interval {gap}")
    repeats = pin(scanned.where(close))
    # A row of repeats starts behind a payment that is none itself.
    chained = repeats.select(F.col("payment_id").alias("_id"), F.lit(True).alias("_chained"))
    marked = repeats.join(chained, F.col("_before.payment_id") == F.col("_id"), "left")
    start = F.when(F.col("_chained").isNull(), F.col("_before.payment_id"))
    return ordered_scan(marked, order, ["_alike"], position=None, carried={"first_payment_id": start}).select(
        "payment_id", "first_payment_id", "booking_id", "amount_paid", "payment_date"
    )


# Reference SQL (DuckDB dialect) for the repeated payments.
DOUBLE_PAYMENTS_SQL = """
with alike as (
  select *, coalesce(trim(reference_no, ' '), '') as ref from payments
), marked as (
  select *, coalesce(payment_date - lag(payment_date) over w <= interval 10 minutes, false) as again
  from alike window w as (partition by booking_id, amount_paid, payment_method, ref order by payment_date, payment_id)
), led as (
  select *, last_value(case when not again then payment_id end ignore nulls) over (
           partition by booking_id, amount_paid, payment_method, ref order by payment_date, payment_id) as first_id
  from marked
)
select payment_id, first_id as first_payment_id, booking_id, amount_paid, payment_date from led where again
"""
