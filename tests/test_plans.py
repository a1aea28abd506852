"""Plan checks: no Python in the data path, filters and pruning reach the scans."""

import pytest
from pyspark.sql import functions as F

from feastline import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    plan = _plan(Q.customer_total_spent(spark, sf_small))
    assert "EqualTo(role,customer)" in plan
    assert "ReadSchema: struct<user_id:bigint,role:string>" in plan


def test_a_job_reads_only_its_kinds_of_requests(spark, sf_small):
    assert "EqualTo(kind,login)" in _plan(Q.resolve_logins(spark, sf_small))


def _people_and_bookings(spark):
    """Five thousand users of whom two handle all bookings."""
    from feastline.schema import SCHEMAS

    def rows(name, n, **columns):
        df = spark.range(1, n + 1)
        return df.select(*[
            (columns[f.name] if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields
        ])

    users = rows("users", 5000, user_id=F.col("id"), firstname=F.concat(F.lit("n"), "id"), email=F.concat(F.lit("e"), "id"))
    bookings = rows("bookings", 1000, booking_id=F.col("id"), customer_id=F.col("id"), handled_by=F.col("id") % 2 + 1)
    return users, bookings


@pytest.fixture
def small_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_bookings_are_not_gathered_by_handler(spark, small_broadcasts):
    from feastline.operators.bookings import booking_header

    users, bookings = _people_and_bookings(spark)
    header = booking_header(bookings, users)
    plan = _plan(header)
    # One join moves the bookings, the one with their customers.
    assert plan.count("SortMergeJoin") == 1 and plan.count("BroadcastHashJoin") == 1
    assert header.where("staff_firstname = concat('n', handled_by)").count() == 1000


def test_rows_stay_in_place_while_few_are_quarantined(spark, small_broadcasts):
    from feastline.operators.integrity import flag_rows

    users, bookings = _people_and_bookings(spark)
    # One booking names a customer who does not exist.
    bookings = bookings.withColumn("customer_id", F.when(F.col("booking_id") == 7, 9999).otherwise(F.col("customer_id")).cast("bigint"))
    flagged = flag_rows({"users": users, "bookings": bookings}, "bookings")
    assert "SortMergeJoin" not in _plan(flagged)
    assert [r.booking_id for r in flagged.where("array_contains(reasons, 'foreign_key:customer_id')").collect()] == [7]


def test_listed_bookings_are_not_gathered_by_handler(spark, small_broadcasts):
    from feastline.operators import bookings as reads

    users, bookings = _people_and_bookings(spark)
    named = reads._with_handler(bookings, bookings, users)
    assert "SortMergeJoin" not in _plan(named)
    listed = reads.booking_list(bookings, users)
    assert listed.where("staff_firstname = concat('n', handled_by)").count() == 1000
