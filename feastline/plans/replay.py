"""The request log applied in seq order, one request at a time, as set operations.

A request meets the tables as earlier requests left them: prices and roles as
they stood at its seq, and rows that an earlier request made. Rows that can
be named by later requests are made first, each marked with its request;
changes are then resolved by seq, and prices are looked up in the services'
history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feastline.operators.common import pin
from feastline.plans import accounts as A
from feastline.plans import bookings as B
from feastline.plans import catalog as C
from feastline.plans.parallel import run_all
from feastline.plans.store import BatchResult


@dataclass
class EndState:
    """What a replay leaves: replaced tables, appended rows, and the refused requests."""

    tables: dict[str, DataFrame]
    appends: dict[str, DataFrame]
    rejects: DataFrame


def replay(ingested: DataFrame, tables: dict[str, DataFrame]) -> EndState:
    """Apply every request of the log to the eight tables.

    Steps that do not read each other run side by side, since most keep only a part of the cluster busy.
    """
    users = tables["users"]

    def accounts_made() -> tuple[DataFrame, DataFrame]:
        created = A.accounts_of_log(ingested, users)
        return created, A.all_accounts(created, users)

    def services_made() -> tuple[C.CatalogOverLog, DataFrame]:
        catalog = C.catalog_over_log(ingested, tables["services"], tables["service_categories"], users)
        return catalog, pin(catalog.versions)

    (created, everyone), (catalog, versions) = run_all([accounts_made, services_made])
    made = A.creation_result(created, users, tables["notifications"], ["seq", "user_id"])
    # Checked once: reviews, switches, edits, the periods of each status and the final accounts all read them.
    asked = A.account_requests(ingested, everyone)

    def logins_refused() -> DataFrame:
        statuses = pin(A.account_status_history(ingested, everyone, asked))
        logins = A.logins_as_of(ingested, everyone, statuses)
        refused = F.when(F.col("user_id").isNull(), F.lit("unknown_email")).otherwise(F.lit("not_allowed"))
        return logins.where(~F.col("allowed")).select("seq", refused.alias("reason"))

    def bookings_made() -> tuple[BatchResult, DataFrame]:
        # Priced at the versions in force.
        booked = B.create_bookings(ingested, everyone, versions, tables["bookings"], tables["booking_items"])
        makers = booked.output.select("booking_id", F.col("seq").alias("made_by"))
        # Only new bookings are joined with their requests and pinned; the stored ones stay where they lie.
        new = pin(booked.appends["bookings"].join(makers, "booking_id"))
        return booked, tables["bookings"].withColumn("made_by", F.lit(None).cast("bigint")).unionByName(new)

    reviewed, logins, (booked, bookings) = run_all([
        lambda: A.verify_customers(ingested, everyone, tables["verification_logs"], asked), logins_refused, bookings_made,
    ])
    lines = booked.after("booking_items", tables["booking_items"])
    extended, moved, paid = run_all([
        lambda: B.add_booking_items(ingested, everyone, versions, bookings, lines),
        lambda: B.update_booking_status(ingested, everyone, bookings),
        lambda: B.record_payments(ingested, everyone, bookings, tables["payments"]),
    ])

    refusals = logins
    switched, edited = A.set_account_status(ingested, everyone, asked), A.update_profiles(ingested, everyone, asked)
    for r in [*(x.rejects for x in (made, reviewed, switched, edited, booked, extended, moved, paid)), *catalog.rejects]:
        refusals = refusals.unionByName(r)
    return EndState(
        tables={
            "users": A.merge_user_changes(ingested, everyone, asked),
            "service_categories": catalog.categories,
            "services": catalog.services,
            "bookings": B.merge_booking_changes(bookings, extended.changes, moved.changes),
        },
        appends={
            "booking_items": booked.appends["booking_items"].unionByName(extended.appends["booking_items"]),
            "notifications": made.appends["notifications"],
            "verification_logs": reviewed.appends["verification_logs"],
            "payments": paid.appends["payments"],
        },
        rejects=refusals,
    )
