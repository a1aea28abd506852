"""Ready-made jobs over a folder of tables.

Each function takes a SparkSession and a folder holding the tables as
``<name>.parquet`` and returns the job's result as a DataFrame. Jobs that
change tables also publish their output below the session's shared folder
(``spark.checkpoint.dir``) and return rows read from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feastline.operators import catalog, duplicates, integrity, ledger, reports, sales
from feastline.operators import bookings as booking_reads
from feastline.operators.common import pin
from feastline.plans import accounts as account_jobs
from feastline.plans import checks, sharing, startup
from feastline.plans.replay import replay
from feastline.plans.store import BatchResult, SnapshotStore, publish_result
from feastline.schema import STATE_TABLES
from feastline.session import run_dir
from feastline.sources import json_out
from feastline.sources import requests as request_log
from feastline.sources.tables import Tables
from feastline.sources.tables import load_tables as _load_tables


def booking_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger.booking_totals(t.bookings, t.booking_items)


def payment_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger.payment_ledger(t.bookings, t.payments)


def booking_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger.booking_balance(t.bookings, t.payments)


def running_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger.running_ledger(t.bookings, t.payments)


def booking_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger.booking_reconciliation(t.bookings, t.booking_items, t.payments)


def receivables_aging(spark: SparkSession, tables_dir: str, today: str = "2026-07-01") -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger.receivables_aging(t.users, t.bookings, t.payments, today)


def sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sales.sales_report(t.bookings, t.booking_items, t.services)


def event_prep_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sales.event_prep_list(t.bookings, t.booking_items, t.services)


def services_booked_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.services_booked_together(Tables(spark, tables_dir).booking_items)


def duplicate_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates.duplicate_accounts(Tables(spark, tables_dir).users)


def double_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates.double_payments(Tables(spark, tables_dir).payments)


def shareable_copy(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Write a copy of all tables without personal data; return its users.

    Copies made with one secret can be joined with each other. Without one, a
    fresh secret is drawn and forgotten.
    """
    import os
    import secrets

    from feastline.plans.parallel import run_all

    secret = secret or secrets.token_hex(32)
    out = run_dir(spark, "shareable_copy")
    copies = {n: sharing.shareable(n, df, secret) for n, df in _state(spark, tables_dir).items()}
    run_all([lambda n=n, df=df: df.write.parquet(os.path.join(out, f"{n}.parquet")) for n, df in copies.items()])
    return Tables(spark, out).users


def customer_total_spent(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger.customer_total_spent(t.users, t.bookings, t.payments)


# --- accounts -------------------------------------------------------------


# --- bookings -------------------------------------------------------------
def booking_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return booking_reads.booking_list(t.bookings, t.users)


def booking_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return booking_reads.booking_header(t.bookings, t.users)


def booking_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return booking_reads.booking_lines(t.booking_items, t.services)


def booking_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return booking_reads.booking_payments(t.payments, t.users)


def payment_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return booking_reads.payment_list(t.payments, t.bookings, t.users)


def customer_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return booking_reads.customer_bookings(Tables(spark, tables_dir).bookings)


# --- catalog --------------------------------------------------------------
def category_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.category_list(Tables(spark, tables_dir).service_categories)


def service_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return catalog.service_list(t.services, t.service_categories)


def active_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return catalog.active_catalog(t.services, t.service_categories)


def catalog_grouped(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return catalog.catalog_grouped(t.services, t.service_categories)


def keyword_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.keyword_image(Tables(spark, tables_dir).services)


# --- reports --------------------------------------------------------------
def admin_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.admin_summary(t.users, t.bookings, t.payments)


def staff_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.staff_counters(t.users, t.bookings)


def recent_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.recent_bookings(t.bookings, t.users)


def upcoming_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.upcoming_events(t.bookings, t.users)


def admin_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.admin_dashboard(t.users, t.bookings, t.payments)


def staff_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.staff_dashboard(t.users, t.bookings)


def customer_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.customer_dashboard(t.users, t.bookings, t.payments)


# --- request log ----------------------------------------------------------


def _ingested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_log.ingest(Tables(spark, tables_dir).api_requests)


def ingest_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the log, write typed per-kind commands and the quarantine, report per seq."""
    from feastline.session import run_dir

    ing = _ingested(spark, tables_dir)
    out = run_dir(spark, "ingest_requests")
    request_log.write_ingested(ing, out)
    return ing.select("seq", "ts", "actor_id", "kind", "accepted", "reason")


def authorize_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    auth = checks.authorize(request_log.accepted(request_log.ingest(t.api_requests)), t.users)
    out = auth.select("seq", "kind", "actor_role", "allowed", F.col("auth_reason").alias("reason"))
    refused = out.where(~F.col("allowed")).select("seq", "kind", "reason")
    return _publish(spark, tables_dir, "authorize_requests", BatchResult(output=out, rejects=refused))


def validate_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.validate_accounts(request_log.accepted(_ingested(spark, tables_dir)))


def validate_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.validate_commands(request_log.accepted(_ingested(spark, tables_dir)))


def normalize_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.normalize_fields(request_log.accepted(_ingested(spark, tables_dir)))


# --- batch jobs that change tables --------------------------------------------


def _publish(spark: SparkSession, tables_dir: str, name: str, result: BatchResult, batch_id: int = 1) -> DataFrame:
    store = SnapshotStore(spark, run_dir(spark, name), tables_dir)
    return publish_result(store, batch_id, result, name)


def register_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    res = account_jobs.register_customers(request_log.ingest(t.api_requests), t.users, t.notifications)
    return _publish(spark, tables_dir, "register_customers", res)


def create_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    res = account_jobs.create_users(request_log.ingest(t.api_requests), t.users, t.notifications)
    return _publish(spark, tables_dir, "create_users", res)


def notify_admins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications for every customer account created by the log's requests."""
    t = Tables(spark, tables_dir)
    ing = request_log.ingest(t.api_requests)
    created = account_jobs.created_accounts(ing, t.users)
    new_customers = created.where(F.col("reason").isNull() & (F.col("role") == "customer")).select(
        "seq", "ts", F.try_variant_get("v", "$.firstname", "string").alias("firstname"),
        F.try_variant_get("v", "$.lastname", "string").alias("lastname"),
    )
    notes = account_jobs.notify_admins(new_customers, t.users, t.notifications)
    res = BatchResult(output=notes, appends={"notifications": notes.drop("seq")})
    return _publish(spark, tables_dir, "notify_admins", res)


def unused_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    cand = account_jobs.account_candidates(request_log.ingest(t.api_requests), t.users)
    return account_jobs.unused_emails(cand, t.users)


def verify_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    res = account_jobs.verify_customers(request_log.ingest(t.api_requests), t.users, t.verification_logs)
    return _publish(spark, tables_dir, "verify_customers", res)


def set_account_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    res = account_jobs.set_account_status(request_log.ingest(t.api_requests), t.users)
    return _publish(spark, tables_dir, "set_account_status", res)


def update_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    res = account_jobs.update_profiles(request_log.ingest(t.api_requests), t.users)
    return _publish(spark, tables_dir, "update_profiles", res)


def last_write_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    res = account_jobs.last_write_wins(request_log.ingest(t.api_requests), t.users)
    return _publish(spark, tables_dir, "last_write_wins", res)


def resolve_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return account_jobs.resolve_logins(request_log.ingest(t.api_requests), t.users)


def customer_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_jobs.customer_numbers(Tables(spark, tables_dir).users)


def backfill_customer_no(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    filled = account_jobs.backfill_customer_no(t.users)
    res = BatchResult(output=filled.select("user_id", "customer_no", "role", "created_at"), tables={"users": filled})
    return _publish(spark, tables_dir, "backfill_customer_no", res)


def backfill_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    filled = catalog.backfill_images(t.services)
    res = BatchResult(output=filled.select("service_id", "service_name", "image_url"), tables={"services": filled})
    return _publish(spark, tables_dir, "backfill_images", res)


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking ids for the log's create_booking requests, above the current maximum."""
    from feastline.operators.common import with_scalars
    from feastline.operators.ordering import dense_keys

    t = Tables(spark, tables_dir)
    seqs = request_log.dedupe(t.api_requests).where(F.col("kind") == "create_booking").select("seq")
    start = t.bookings.agg(F.coalesce(F.max("booking_id"), F.lit(0)).cast("bigint").alias("_max"))
    return dense_keys(with_scalars(seqs, start), [F.col("seq")], F.col("_max"), "booking_id").select(
        "seq", "booking_id"
    )


ASSIGN_IDS_SQL = """
with seqs as (select distinct seq from api_requests where kind = 'create_booking')
select seq, ((select coalesce(max(booking_id), 0) from bookings) + row_number() over (order by seq))::bigint as booking_id
from seqs
"""


def account_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's statuses over the log; writes how each login fared at its time."""
    import os

    t = Tables(spark, tables_dir)
    ing = request_log.ingest(t.api_requests)
    known = account_jobs.all_accounts(account_jobs.accounts_of_log(ing, t.users), t.users)
    out = run_dir(spark, "account_status_history")
    account_jobs.account_status_history(ing, known).write.parquet(os.path.join(out, "periods"))
    periods = spark.read.parquet(os.path.join(out, "periods"))
    account_jobs.logins_as_of(ing, known, periods).write.parquet(os.path.join(out, "logins"))
    return periods


# --- integrity ------------------------------------------------------------


def _state(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, tables_dir)
    return {name: t[name] for name in STATE_TABLES}


def check_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_domains(_state(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_unique(_state(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_foreign_keys(_state(spark, tables_dir))


def integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.integrity_report(_state(spark, tables_dir))


def quarantine_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each table's clean and quarantined rows; report the counts."""
    import os

    from feastline.operators.common import with_scalars
    from feastline.plans.parallel import run_all

    tables = _state(spark, tables_dir)
    out = run_dir(spark, "quarantine_tables")
    writes = []
    split = run_all([lambda name=name: integrity.quarantine(tables, name) for name in STATE_TABLES])
    for name, (clean, held) in zip(STATE_TABLES, split, strict=True):
        writes.append(lambda clean=clean, name=name: clean.write.parquet(os.path.join(out, "clean", name)))
        writes.append(lambda held=held, name=name: held.write.parquet(os.path.join(out, "quarantined", name)))
    run_all(writes)
    result = None
    for name in STATE_TABLES:
        c = spark.read.parquet(os.path.join(out, "clean", name)).agg(F.count(F.lit(1)).alias("clean_rows"))
        q = spark.read.parquet(os.path.join(out, "quarantined", name)).agg(F.count(F.lit(1)).alias("quarantined_rows"))
        one = with_scalars(c, q).select(F.lit(name).alias("table_name"), "clean_rows", "quarantined_rows")
        result = one if result is None else result.unionByName(one)
    return result


def cascade_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete rejected customers with their dependants; publish one snapshot; report counts."""
    tables = _state(spark, tables_dir)
    doomed = tables["users"].where((F.col("role") == "customer") & (F.col("account_status") == "rejected")).select("user_id")
    after = integrity.cascade_delete(tables, doomed)
    store = SnapshotStore(spark, run_dir(spark, "cascade_delete"), tables_dir)
    return store.publish(1, after)


# --- lake jobs --------------------------------------------------------------


def load_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_tables(spark, tables_dir)


def publish_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the tables as one batch (twice: the repeat is a no-op) and report what readers see."""
    from feastline.schema import APPEND_ONLY

    tables = _state(spark, tables_dir)
    store = SnapshotStore(spark, run_dir(spark, "publish_snapshot"), None)
    replaced = {k: v for k, v in tables.items() if k not in APPEND_ONLY}
    appended = {k: v for k, v in tables.items() if k in APPEND_ONLY}
    store.publish(1, replaced, appended)
    return store.publish(1, replaced, appended)


def startup_init(spark: SparkSession, tables_dir: str) -> DataFrame:
    return startup.startup_init(spark, tables_dir, run_dir(spark, "startup_init"))


def booking_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.booking_detail(t.bookings, t.users, t.booking_items, t.services, t.payments)


def export_json_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each booking's detail as a JSON document and return (booking_id, json)."""
    import os

    docs = json_out.to_documents(booking_detail(spark, tables_dir), "booking_id")
    out = os.path.join(run_dir(spark, "export_json_results"), "documents")
    docs.write.parquet(out)
    written = spark.read.parquet(out)
    json_out.write_documents(written, out + "_text")
    return written


def replay_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the whole log in seq order, publish the end state with each request's outcome, and count its rows."""
    import os

    t = Tables(spark, tables_dir)
    out = run_dir(spark, "replay_requests")
    # Bodies are parsed by now; every step reads the log again, so their text is left behind.
    ing = pin(request_log.ingest(t.api_requests).drop("body"))
    end = replay(ing, _state(spark, tables_dir))
    request_log.outcomes(ing, end.rejects).write.parquet(os.path.join(out, "outcomes"))
    return SnapshotStore(spark, out, tables_dir).publish(1, end.tables, end.appends)
