"""Sales reports, repeated entries and the shareable copy, against reference SQL and plain Python."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feastline import queries as Q
from feastline.operators import duplicates, ledger, sales
from feastline.plans.sharing import REPLACED
from feastline.schema import SCHEMAS
from feastline.sources.tables import Tables
from tests.oracle import assert_same

REPORTS = [
    (Q.sales_report, sales.SALES_REPORT_SQL),
    (Q.event_prep_list, sales.EVENT_PREP_LIST_SQL),
    (Q.receivables_aging, ledger.RECEIVABLES_AGING_SQL),
    (Q.double_payments, duplicates.DOUBLE_PAYMENTS_SQL),
]


@pytest.mark.parametrize("query, sql", REPORTS, ids=[q.__name__ for q, _ in REPORTS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_reference_sql(spark, query, sql, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(query(spark, tables), tables, sql)


def test_services_booked_together_matches_plain_count(spark, sf_small):
    baskets = {}
    for r in Tables(spark, sf_small).booking_items.collect():
        baskets.setdefault(r.booking_id, set()).add(r.service_id)
    alone = Counter(s for b in baskets.values() for s in b)
    pairs = Counter((s, o) for b in baskets.values() for s in b for o in b if s < o)
    got = {(r.service_id, r.other_service_id): r for r in Q.services_booked_together(spark, sf_small).collect()}
    assert {k: r.together for k, r in got.items()} == pairs
    for (s, o), r in got.items():
        assert (r.bookings, r.other_bookings) == (alone[s], alone[o])
        assert r.lift == pytest.approx(pairs[s, o] * len(baskets) / alone[s] / alone[o])


def _groups(rows):
    """Plain union-find over (user_id, email, number)."""
    parent = {u: u for u, _, _ in rows}

    def find(u):
        while parent[u] != u:
            parent[u] = u = parent[parent[u]]
        return u

    first = {}
    for u, email, number in rows:
        digits = "".join(c for c in number if c in "0123456789")
        digits = "0" + digits[2:] if digits.startswith("63") else digits
        for key in (("e", email.lower().rstrip(" ")), ("n", digits)):
            if key[1]:
                a, b = find(first.setdefault(key, u)), find(u)
                parent[max(a, b)] = min(a, b)
    size = Counter(find(u) for u in parent)
    return {u: (find(u), size[find(u)]) for u in parent if size[find(u)] > 1}


def test_duplicate_accounts_match_union_find(spark, sf_mid):
    users = Tables(spark, sf_mid).users.where("role = 'customer'").select("user_id", "email", "contact_number").collect()
    got = {r.user_id: (r.group_id, r.accounts) for r in Q.duplicate_accounts(spark, sf_mid).collect()}
    assert got == _groups([tuple(r) for r in users]) and got


def test_long_chains_and_shared_numbers_form_one_group(spark):
    # Made-up accounts: 1,000 in a chain of shared emails and numbers in turn, 3,000 with one number, one with nothing.
    chain = [(7919 * i % 1009 + 10, f"E{(i + 1) // 2}@x.test ", f"+63 9{i // 2:06d}") for i in range(1000)]
    crowd = [(5000 + i, "", "(09) 55" if i % 2 else "63955") for i in range(3000)]
    rows = chain + crowd + [(9000, "", "n/a")]
    users = spark.createDataFrame([(*r, "customer") for r in rows], "user_id long, email string, contact_number string, role string")
    got = {r.user_id: (r.group_id, r.accounts) for r in duplicates.duplicate_accounts(users).collect()}
    assert got == _groups(rows) and set(got.values()) == {(10, 1000), (5000, 3000)}
    assert duplicates.duplicate_accounts(users.limit(0)).count() == 0


def test_repeated_payments_point_to_the_first_of_their_row(spark):
    start = dt.datetime(2026, 1, 1)
    seconds = [0, 60, 120, 720, 1321, 1921]  # the third gap is exactly ten minutes, the fourth a second more
    rows = [(i, 1, Decimal("5.00"), "cash", " " * (i % 2) or None, 2, start + dt.timedelta(seconds=s))
            for i, s in enumerate(seconds, start=1)]
    rows.append((9, 1, Decimal("5.00"), "card", "", 2, start))
    got = duplicates.double_payments(spark.createDataFrame(rows, SCHEMAS["payments"])).collect()
    assert {r.payment_id: r.first_payment_id for r in got} == {2: 1, 3: 1, 4: 1, 6: 5}


def test_shareable_copy_keeps_joins_and_hides_people(spark, sf_small):
    before = Tables(spark, sf_small).users
    copy = Q.shareable_copy(spark, sf_small, secret="made up")
    folder = os.path.dirname(copy.inputFiles()[0].removeprefix("file://")).rsplit("/", 1)[0]
    assert sorted(Q.check_foreign_keys(spark, folder).collect()) == sorted(Q.check_foreign_keys(spark, sf_small).collect())
    both = before.alias("a").join(copy.alias("b"), "user_id").collect()
    assert len(both) == before.count()
    width = len(before.columns) - 1
    names = [c for c in before.columns if c != "user_id"]
    for column in REPLACED:
        i = 1 + names.index(column)
        pairs = {(r[i], r[i + width]) for r in both}
        if column == "email":
            pairs = {(a.lower().rstrip(" "), b) for a, b in pairs}
        assert len({a for a, _ in pairs}) == len({b for _, b in pairs}) == len(pairs)
        assert all(a == b if a in (None, "") else a != b and b for a, b in pairs)
    assert Q.shareable_copy(spark, sf_small, secret="made up").exceptAll(copy).isEmpty()
    domains = Q.check_domains(spark, folder)
    assert domains.where(F.col("column_name").isin(REPLACED)).isEmpty()
    assert Tables(spark, folder).notifications.where("message <> ''").isEmpty()
