"""Laws and worked examples for the batch jobs, lookups and streams."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feastline import queries as Q
from feastline.operators import ledger
from feastline.sources.tables import Tables


def test_running_ledger_last_row_is_the_ledger(spark, sf_mid):
    t = Tables(spark, sf_mid)
    run = ledger.running_ledger(t.bookings, t.payments)
    last = run.groupBy("booking_id").agg(F.max_by(F.struct("total_paid", "balance"), "payment_id").alias("x"))
    led = ledger.payment_ledger(t.bookings, t.payments).join(t.payments.select("booking_id").distinct(), "booking_id")
    a = sorted((r.booking_id, r.x.total_paid, r.x.balance) for r in last.collect())
    b = sorted((r.booking_id, r.total_paid, r.balance) for r in led.collect())
    assert a == b


def test_balance_is_floored_ledger(spark, sf_mid):
    t = Tables(spark, sf_mid)
    led = {r.booking_id: r.balance for r in ledger.payment_ledger(t.bookings, t.payments).collect()}
    bal = {r.booking_id: r.balance for r in ledger.booking_balance(t.bookings, t.payments).collect()}
    assert all(bal[k] == max(v, Decimal("0")) for k, v in led.items())


def test_ingest_one_row_per_seq(spark, sf_mid):
    t = Tables(spark, sf_mid)
    out = Q.ingest_requests(spark, sf_mid)
    assert out.count() == t.api_requests.select("seq").distinct().count()
    assert out.where(F.col("accepted") & F.col("reason").isNotNull()).count() == 0


def test_assign_ids_dense_above_max(spark, sf_small):
    t = Tables(spark, sf_small)
    top = t.bookings.agg(F.max("booking_id")).first()[0]
    rows = sorted(Q.assign_ids(spark, sf_small).collect())
    assert [r.booking_id for r in rows] == list(range(top + 1, top + 1 + len(rows)))


def test_register_customers_ids_and_numbers(spark, sf_small):
    t = Tables(spark, sf_small)
    top = t.users.agg(F.max("user_id")).first()[0]
    out = Q.register_customers(spark, sf_small).collect()
    ids = sorted(r.user_id for r in out)
    assert all(i > top for i in ids) and len(set(ids)) == len(ids)
    folded = [r.email.lower().rstrip(" ") for r in out]
    assert len(folded) == len(set(folded))
    assert all(r.customer_no for r in out)


def test_quarantine_counts_add_up(spark, sf_small):
    counts = {r.table_name: r for r in Q.quarantine_tables(spark, sf_small).collect()}
    loaded = {r.table_name: r.rows for r in Q.load_tables(spark, sf_small).collect()}
    for name, n in loaded.items():
        assert counts[name].clean_rows + counts[name].quarantined_rows == n


def test_cascade_leaves_no_reference_to_removed_users(spark, sf_small):
    from feastline.operators import integrity
    from feastline.schema import STATE_TABLES

    t = Tables(spark, sf_small)
    tables = {n: t[n] for n in STATE_TABLES}
    doomed = tables["users"].where((F.col("role") == "customer") & (F.col("account_status") == "rejected"))
    after = integrity.cascade_delete(tables, doomed.select("user_id"))
    gone = {r.user_id for r in doomed.collect()}
    fk = integrity.check_foreign_keys(after).collect()
    assert not [r for r in fk if r.value in gone]


def test_publish_twice_is_a_no_op(spark, sf_small):
    first = sorted(Q.publish_snapshot(spark, sf_small).collect())
    loaded = sorted(Q.load_tables(spark, sf_small).collect())
    assert first == loaded


def test_schema_mismatch_is_refused(spark, tmp_path):
    from feastline.sources.tables import SchemaMismatch, read_table

    p = str(tmp_path / "bookings.parquet")
    spark.createDataFrame([(1, "x")], "booking_id long, customer_id string").write.parquet(p)
    with pytest.raises(SchemaMismatch):
        read_table(spark, p, "bookings")


def test_odd_tables_do_not_break_reads(spark, odd_dir):
    for job in [Q.payment_ledger, Q.booking_list, Q.customer_dashboard, Q.check_unique, Q.integrity_report]:
        job(spark, odd_dir).collect()


def test_ingest_writes_typed_commands_and_quarantine(spark, sf_small, tmp_path):
    from feastline.sources import requests as R

    t = Tables(spark, sf_small)
    ing = R.ingest(t.api_requests)
    paths = R.write_ingested(ing, str(tmp_path / "ingest"))
    booking = spark.read.parquet(paths["create_booking"])
    item = booking.schema["items"].dataType.elementType
    assert [f.name for f in item.fields] == ["position", "service_id", "service_id_type", "quantity", "quantity_type"]
    assert booking.count() == ing.where("accepted and kind = 'create_booking'").count()
    held = spark.read.parquet(paths["quarantine"])
    assert held.count() == ing.where("not accepted").count()
    assert held.where(F.col("reason").isNull()).count() == 0
