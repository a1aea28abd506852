"""The whole log against a plain-Python service that answers one request at a time."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from feastline.plans.accounts import accounts_of_log, all_accounts, logins_as_of
from feastline.plans.replay import replay
from feastline.schema import  STATE_TABLES
from feastline.sources.requests import ingest
from feastline.sources.tables import Tables

CENT = Decimal("0.01")


def test_account_requests_are_checked_once(spark, sf_mid, monkeypatch):
    from feastline.plans import accounts

    checked = []
    for name in ("review_requests", "status_requests", "profile_requests"):
        check_all = getattr(accounts, name)
        monkeypatch.setattr(accounts, name, lambda *a, name=name, check_all=check_all: checked.append(name) or check_all(*a))
    t = Tables(spark, sf_mid)
    # The first requests are enough: the number of checks does not depend on the log.
    end = replay(ingest(t.api_requests.where("seq < 200")).checkpoint(), {name: getattr(t, name) for name in STATE_TABLES})
    assert end.tables["users"].count() >= t.users.count()
    assert sorted(checked) == ["profile_requests", "review_requests", "status_requests"]


@pytest.mark.parametrize("amount, stored", [
    ("0.00000000001", Decimal("0.00")), ("0.00499999999996", Decimal("0.00")), ("1e28", None), ("1500.555", Decimal("1500.56")),
])
def test_amounts_are_judged_by_their_digits_and_rounded_once(spark, amount, stored):
    from feastline.functions.numbers import above_zero, leading_number, to_money

    number = leading_number(F.lit(amount))
    r = spark.range(1).select(above_zero(number).alias("a"), to_money(number).alias("m")).first()
    assert r.a and r.m == stored
