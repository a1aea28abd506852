"""The raw request log: one row per request, JSON bodies parsed once.

Redelivered copies share a ``seq`` and are dropped first (a map-side partial
aggregate, so a request delivered many times costs little). Bodies are parsed
into Spark variants; requests of an unknown kind or whose body is not a JSON
object are quarantined with a reason. Field values are not judged here.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feastline.functions import json as J
from feastline.schema import KINDS

# Body fields per kind, as the clients send them.
KIND_FIELDS: dict[str, list[str]] = {
    "login": ["email", "password"],
    "register": [
        "firstname", "middlename", "lastname", "gender", "age", "contact_number", "email", "customer_no", "password",
    ],
    "staff_create_customer": [
        "firstname", "middlename", "lastname", "gender", "age", "contact_number", "email", "customer_no", "password",
    ],
    "admin_create_user": [
        "firstname", "middlename", "lastname", "gender", "age", "contact_number", "email", "role", "password",
    ],
    "verify_customer": ["user_id", "action", "remarks", "password"],
    "set_account_status": ["user_id", "account_status"],
    "update_profile": ["firstname", "middlename", "lastname", "gender", "age", "contact_number", "password"],
    "create_category": ["category_name", "description"],
    "create_service": ["category_id", "service_name", "description", "base_price", "unit", "image_url"],
    "update_service": [
        "service_id", "category_id", "service_name", "description", "base_price", "unit", "image_url", "is_active",
    ],
    "create_booking": ["event_type", "event_date", "venue_address", "guest_count", "items"],
    "add_booking_item": ["booking_id", "service_id", "quantity"],
    "update_booking_status": ["booking_id", "status"],
    "record_payment": ["booking_id", "amount_paid", "payment_method", "reference_no"],
}

ITEM_TYPE = "array<struct<position:int,service_id:string,service_id_type:string,quantity:string,quantity_type:string>>"


def dedupe(raw: DataFrame) -> DataFrame:
    """One row per seq; redelivered copies are equal, so any one stands for all.

    Their kind is part of the key, so that a job's filter by kind reaches the scan.
    """
    return raw.dropDuplicates(["seq", "kind"])


def ingest(raw: DataFrame) -> DataFrame:
    """seq, ts, actor_id, kind, body, v (parsed body), accepted, reason."""
    one = dedupe(raw)
    v = J.parse_body(F.col("body"))
    parsed = one.select("seq", "ts", "actor_id", "kind", "body", v.alias("v"))
    known = F.col("kind").isin(KINDS)
    reason = F.when(~known, F.lit("unknown_kind")).when(~J.is_object(F.col("v")), F.lit("malformed_body"))
    return parsed.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def ingest_report(raw: DataFrame) -> DataFrame:
    """The per-request outcome of ingestion, without the bodies."""
    return ingest(raw).select("seq", "ts", "actor_id", "kind", "accepted", "reason")


def accepted(ingested: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """Requests that parsed, optionally of the given kinds only."""
    out = ingested.where(F.col("accepted"))
    if kinds:
        out = out.where(F.col("kind").isin(kinds))
    return out


def items(v: Column) -> Column:
    """The ``items`` array as structs of text and JSON type, with 1-based positions."""
    arr = F.try_variant_get(v, "$.items", "array<variant>")
    return F.transform(
        arr,
        lambda x, i: F.struct(
            (i + 1).cast("int").alias("position"),
            F.try_variant_get(x, "$.service_id", "string").alias("service_id"),
            F.schema_of_variant(F.try_variant_get(x, "$.service_id", "variant")).alias("service_id_type"),
            F.try_variant_get(x, "$.quantity", "string").alias("quantity"),
            F.schema_of_variant(F.try_variant_get(x, "$.quantity", "variant")).alias("quantity_type"),
        ),
    )


def typed_commands(ingested: DataFrame, kind: str) -> DataFrame:
    """Accepted requests of one kind as a typed table.

    Every field is kept as text (``<field>``) with its JSON type
    (``<field>_type``, null when absent); ``items`` becomes an array of
    structs. The raw body is kept so nothing is lost.
    """
    rows = accepted(ingested, [kind])
    cols = [F.col("seq"), F.col("ts"), F.col("actor_id"), F.col("kind")]
    for f in KIND_FIELDS[kind]:
        if f == "items":
            cols.append(items(F.col("v")).alias("items"))
        else:
            cols.append(J.text(F.col("v"), f).alias(f))
        cols.append(J.jtype(F.col("v"), f).alias(f"{f}_type"))
    cols.append(F.col("body"))
    return rows.select(*cols)


def write_ingested(ingested: DataFrame, out_dir: str) -> dict[str, str]:
    """Write one typed command table per kind and the quarantined requests.

    Returns the folder of each written table.
    """
    from feastline.plans.parallel import run_all

    paths = {}
    writes = []
    for kind in KINDS:
        p = os.path.join(out_dir, "commands", kind)
        typed = typed_commands(ingested, kind)
        writes.append(lambda typed=typed, p=p: typed.write.mode("errorifexists").parquet(p))
        paths[kind] = p
    q = os.path.join(out_dir, "quarantine")
    held = ingested.where(~F.col("accepted")).select("seq", "ts", "actor_id", "kind", "body", "reason")
    writes.append(lambda: held.write.mode("errorifexists").parquet(q))
    paths["quarantine"] = q
    run_all(writes)
    return paths


def outcomes(ingested: DataFrame, rejects: DataFrame) -> DataFrame:
    """seq, kind, accepted, reason for every request, given those that jobs refused."""
    first = rejects.groupBy("seq").agg(F.min("reason").alias("_rej"))
    j = ingested.select("seq", "kind", "accepted", "reason").join(first, "seq", "left")
    reason = F.coalesce(F.col("reason"), F.col("_rej"))
    return j.select("seq", "kind", reason.isNull().alias("accepted"), reason.alias("reason"))


# Reference SQL (DuckDB dialect) for the ingestion report.
INGEST_REQUESTS_SQL = """
with one as (select distinct seq, ts, actor_id, kind, body from api_requests)
select seq, ts, actor_id, kind,
       case when kind not in ('login', 'register', 'staff_create_customer', 'admin_create_user', 'verify_customer',
                              'set_account_status', 'update_profile', 'create_category', 'create_service',
                              'update_service', 'create_booking', 'add_booking_item', 'update_booking_status',
                              'record_payment') then false
            when not coalesce(case when json_valid(body) then json_type(body) = 'OBJECT' end, false) then false
            else true end as accepted,
       case when kind not in ('login', 'register', 'staff_create_customer', 'admin_create_user', 'verify_customer',
                              'set_account_status', 'update_profile', 'create_category', 'create_service',
                              'update_service', 'create_booking', 'add_booking_item', 'update_booking_status',
                              'record_payment') then 'unknown_kind'
            when not coalesce(case when json_valid(body) then json_type(body) = 'OBJECT' end, false) then 'malformed_body' end as reason
from one
"""
