"""Laws tying nested and derived results back to their flat sources."""

import json
import os
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from feastline import queries as Q


def _flat(rows, key, field, cols):
    out = []
    for r in rows:
        for pos, item in enumerate(r[field], start=1):
            out.append((r[key], pos, *[item[c] for c in cols]))
    return sorted(out)


def test_catalog_grouped_flattens_to_active_catalog(spark, sf_mid):
    cols = ["service_id", "service_name", "service_description", "base_price", "unit", "image_url"]
    nested = Q.catalog_grouped(spark, sf_mid).collect()
    assert all(len(r.services) > 0 for r in nested)
    flat = Q.active_catalog(spark, sf_mid).collect()
    ranked = {}
    for r in sorted(flat, key=lambda r: r.position):
        ranked.setdefault(r.category_id, []).append(r)
    want = sorted((k, i, *[x[c] for c in cols]) for k, v in ranked.items() for i, x in enumerate(v, start=1))
    assert _flat(nested, "category_id", "services", cols) == want


def test_customer_dashboard_nests_customer_bookings(spark, sf_mid):
    cols = ["booking_id", "event_type", "status", "total_amount", "created_at"]
    dash = Q.customer_dashboard(spark, sf_mid).collect()
    flat = Q.customer_bookings(spark, sf_mid).collect()
    customers = {r.customer_id for r in dash}
    want = sorted((r.customer_id, r.position, *[r[c] for c in cols]) for r in flat if r.customer_id in customers)
    assert _flat(dash, "customer_id", "bookings", cols) == want
    spent = {r.customer_id: r.total_spent for r in Q.customer_total_spent(spark, sf_mid).collect()}
    assert {r.customer_id: r.total_spent for r in dash} == spent


def test_dashboards_repeat_their_lists(spark, sf_mid):
    admin = Q.admin_dashboard(spark, sf_mid).collect()
    assert len(admin) == 1
    summary = Q.admin_summary(spark, sf_mid).collect()[0]
    assert tuple(admin[0].summary) == tuple(summary)
    recent = sorted(Q.recent_bookings(spark, sf_mid).collect(), key=lambda r: r.position)
    assert [r.booking_id for r in admin[0].recent_bookings] == [r.booking_id for r in recent]
    staff = Q.staff_dashboard(spark, sf_mid).collect()
    counters = {r.staff_id: tuple(r) for r in Q.staff_counters(spark, sf_mid).collect()}
    upcoming = [r.booking_id for r in sorted(Q.upcoming_events(spark, sf_mid).collect(), key=lambda r: r.position)]
    assert {r.staff_id: (r.staff_id, r.pending_accounts, r.assigned_bookings) for r in staff} == counters
    assert all([e.booking_id for e in r.upcoming_events] == upcoming for r in staff)


def test_json_export_round_trips(spark, sf_small):
    docs = {r.booking_id: json.loads(r.json, parse_float=Decimal) for r in Q.export_json_results(spark, sf_small).collect()}
    detail = Q.booking_detail(spark, sf_small).collect()
    assert set(docs) == {r.booking_id for r in detail}
    for r in detail:
        d = docs[r.booking_id]
        assert set(d) == set(r.asDict())
        assert d["handled_by"] == r.handled_by
        assert Decimal(str(d["total_amount"])) == r.total_amount
        assert d["event_date"] == r.event_date.isoformat()
        assert [i["item_id"] for i in d["items"]] == [i.item_id for i in r.items]
        assert [p["payment_id"] for p in d["payments"]] == [p.payment_id for p in r.payments]


def test_integrity_report_counts_the_checks(spark, sf_mid):
    rep = {(r.table_name, r.column_name, r.rule): r.violations for r in Q.integrity_report(spark, sf_mid).collect()}
    dom = Q.check_domains(spark, sf_mid).groupBy("table_name", "column_name", "rule").count().collect()
    for r in dom:
        assert rep[(r.table_name, r.column_name, r.rule)] == r["count"]
    fk = Q.check_foreign_keys(spark, sf_mid).groupBy("reference").count().collect()
    for r in fk:
        t, c = r.reference.split(".")
        assert rep[(t, c, "foreign_key")] == r["count"]
    stale = Q.booking_reconciliation(spark, sf_mid).where(F.col("stale")).count()
    assert rep.get(("bookings", "total_amount", "stale_total"), 0) == stale


def test_backfill_images_is_idempotent(spark, sf_mid):
    from feastline.operators import catalog
    from feastline.sources.tables import Tables

    svc = Tables(spark, sf_mid).services
    once = catalog.backfill_images(svc)
    twice = catalog.backfill_images(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.where(F.col("image_url").isNull() | (F.col("image_url") == "")).count() == 0
    assert once.count() == svc.count()
