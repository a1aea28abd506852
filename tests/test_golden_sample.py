"""A small, hand-checked booking business and the values each report must give.

All names, emails and phone numbers below are made up for the test.
"""

import os
from decimal import Decimal as D

from feastline import queries as Q
from feastline.schema import SCHEMAS


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_totals_and_balances(spark, sample):
    tot = _by(Q.booking_totals(spark, sample), "booking_id")
    assert {k: v.total_amount for k, v in tot.items()} == {
        101: D("18400.00"), 102: D("3960.00"), 103: D("0.00"), 104: D("7125.50")
    }
    led = _by(Q.payment_ledger(spark, sample), "booking_id")
    assert {k: v.balance for k, v in led.items()} == {
        101: D("-600.00"), 102: D("3960.00"), 103: D("0.00"), 104: D("5625.25")
    }


def test_customer_spend_and_admin_summary(spark, sample):
    spent = _by(Q.customer_total_spent(spark, sample), "customer_id")
    assert {k: v.total_spent for k, v in spent.items()} == {
        20: D("19000.00"), 21: D("1500.25"), 22: D("0.00"), 23: D("0.00"), 24: D("0.00")
    }
    s = Q.admin_summary(spark, sample).collect()[0]
    assert (s.pending_verifications, s.pending_bookings, s.completed_bookings, s.total_revenue) == (2, 1, 1, D("20500.25"))


def test_staff_counters_count_unassigned_for_everyone(spark, sample):
    c = _by(Q.staff_counters(spark, sample), "staff_id")
    assert {k: (v.pending_accounts, v.assigned_bookings) for k, v in c.items()} == {1: (2, 1), 10: (2, 3), 11: (2, 2)}


def test_catalog_grouped_orders_by_name(spark, sample):
    g = _by(Q.catalog_grouped(spark, sample), "category_id")
    assert {k: [s.service_id for s in v.services] for k, v in g.items()} == {5: [32, 31], 6: [34, 33, 35]}


def test_booking_and_payment_lists(spark, sample):
    bl = sorted(Q.booking_list(spark, sample).collect(), key=lambda r: r.position)
    assert [r.booking_id for r in bl] == [104, 103, 102, 101]
    pl = sorted(Q.payment_list(spark, sample).collect(), key=lambda r: r.position)
    assert [r.payment_id for r in pl] == [3, 2, 1]


def test_top_lists_break_ties_by_key(spark, sample):
    recent = sorted(Q.recent_bookings(spark, sample).collect(), key=lambda r: r.position)
    assert [r.booking_id for r in recent] == [104, 103, 102, 101]
    upcoming = sorted(Q.upcoming_events(spark, sample).collect(), key=lambda r: r.position)
    assert [r.booking_id for r in upcoming] == [102, 104]


def test_detail_sums_lines_and_payments_separately(spark, sample):
    d = _by(Q.booking_detail(spark, sample), "booking_id")
    assert len(d[101].items) == 2 and len(d[101].payments) == 2
    assert (d[101].total_amount, d[101].total_paid, d[101].balance) == (D("18400.00"), D("19000.00"), D("0.00"))
    assert d[102].payments == [] and d[103].items == []


def test_integrity_is_clean(spark, sample):
    assert Q.check_domains(spark, sample).count() == 0
    assert Q.check_unique(spark, sample).count() == 0
    assert Q.check_foreign_keys(spark, sample).count() == 0


def test_empty_tables_give_one_summary_row_of_zeros(spark, tmp_path):
    base = str(tmp_path)
    for name in ("users", "bookings", "payments"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(os.path.join(base, f"{name}.parquet"))
    rows = Q.admin_summary(spark, base).collect()
    assert [tuple(r) for r in rows] == [(0, 0, 0, D("0.00"))]
    dash = Q.admin_dashboard(spark, base).collect()
    assert len(dash) == 1 and dash[0].recent_bookings == []


def test_viewer_filters_lists_to_one_customer(spark, sample):
    from feastline.operators import bookings as B
    from feastline.operators import reports as R
    from feastline.sources.tables import Tables

    t = Tables(spark, sample)
    assert {r.booking_id for r in B.booking_list(t.bookings, t.users, viewer=21).collect()} == {102, 104}
    assert [r.payment_id for r in B.payment_list(t.payments, t.bookings, t.users, viewer=21).collect()] == [3]
    detail = R.booking_detail(t.bookings, t.users, t.booking_items, t.services, t.payments, viewer=20).collect()
    assert {r.booking_id for r in detail} == {101, 103}
