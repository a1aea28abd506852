"""Checks every request passes before it touches a table.

Each check returns one row per request with a verdict and the reason of the
first failed rule, so rejects carry stable, explainable reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feastline.functions import json as J
from feastline.functions.numbers import above_zero, leading_int, leading_number, to_money
from feastline.functions.text import strip_ws
from feastline.operators.common import lookup
from feastline.schema import ACTIONS, BOOKING_STATUSES, GENDERS, KIND_ROLES, PUBLIC_KINDS



def _b(v: Column | None) -> Column:
    """The parsed body column unless another is given."""
    return F.col("v") if v is None else v


def first_failure(rules: list[tuple[Column, str]]) -> Column:
    """The reason of the first rule whose condition (a failure) holds, else null."""
    expr = None
    for cond, reason in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def existing(
    requests: DataFrame, key: str, table: DataFrame, table_key: str, columns: dict[str, str], found: str | None = None
) -> DataFrame:
    """Attach ``columns`` (renamed) of the row that ``key`` names, null where there is none.

    A table may say in ``made_by`` which request made each row; such a row
    exists only for later requests. ``found`` names a column that is true
    where the row exists and null elsewhere.
    """
    wanted = {**columns}
    if found:
        table = table.withColumn("_found", F.lit(True))
        wanted["_found"] = found
    if "made_by" not in table.columns:
        return lookup(requests, key, table, table_key, wanted)
    joined = lookup(requests, key, table, table_key, {**wanted, "made_by": "_made_by"})
    there = F.col("_made_by").isNull() | (F.col("_made_by") < F.col("seq"))
    held = [F.when(there, F.col(c)).alias(c) for c in wanted.values()]
    return joined.select(*requests.columns, *held)


def with_actor_role(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Attach ``actor_role``, the actor's role, null for no or unknown actor."""
    return existing(requests, "actor_id", users, "user_id", {"role": "actor_role"})


def _allowed_roles(kind: Column) -> Column:
    pairs = []
    for k, roles in KIND_ROLES.items():
        pairs += [F.lit(k), F.array(*[F.lit(r) for r in roles])]
    return F.create_map(*pairs)[kind]


def authorize(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Add actor_role, allowed and reason ('no_actor' or 'forbidden')."""
    r = with_actor_role(requests, users)
    public = F.col("kind").isin(PUBLIC_KINDS)
    role_ok = F.coalesce(F.array_contains(_allowed_roles(F.col("kind")), F.col("actor_role")), F.lit(False))
    reason = F.when(public, F.lit(None)).when(F.col("actor_role").isNull(), F.lit("no_actor")).when(
        ~role_ok, F.lit("forbidden")
    )
    return r.withColumn("auth_reason", reason.cast("string")).withColumn("allowed", F.col("auth_reason").isNull())


ACCOUNT_KINDS = ["register", "staff_create_customer", "admin_create_user", "update_profile"]
CREATING_KINDS = ["register", "staff_create_customer", "admin_create_user"]
IDENTITY = ["firstname", "lastname", "gender", "age", "contact_number"]


def resolved_role(v: Column | None = None) -> Column:
    """Role of an admin-created account: 'customer' as sent, anything else staff."""
    return F.when(J.text(_b(v), "role") == "customer", F.lit("customer")).otherwise(F.lit("staff"))


def account_rules(kind: Column, v: Column | None = None) -> list[tuple[Column, str]]:
    missing_identity = None
    for f in IDENTITY:
        m = J.is_missing(_b(v), f)
        missing_identity = m if missing_identity is None else (missing_identity | m)
    register_zero_age = (kind == "register") & J.is_missing(_b(v), "age", zero_missing=True)
    email_missing = kind.isin(CREATING_KINDS) & J.is_missing(_b(v), "email")
    staff_password = (kind == "admin_create_user") & (resolved_role(v) == "staff") & J.is_missing(_b(v), "password")
    age = leading_int(J.text(_b(v), "age"))
    bad_age = age.isNull() | ((kind != "admin_create_user") & ((age < 1) | (age > 120)))
    bad_gender = ~F.coalesce(J.text(_b(v), "gender").isin(GENDERS), F.lit(False))
    return [
        (missing_identity | register_zero_age | email_missing | staff_password, "missing_field"),
        (bad_age, "bad_age"),
        (bad_gender, "bad_gender"),
    ]


def validate_accounts(requests: DataFrame) -> DataFrame:
    """seq, kind, valid, reason, age_value for account requests."""
    r = requests.where(F.col("kind").isin(ACCOUNT_KINDS))
    reason = first_failure(account_rules(F.col("kind")))
    return r.select(
        "seq",
        "kind",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        leading_int(J.text(_b(None), "age")).alias("age_value"),
    )


def _missing0(f: str, v: Column | None = None) -> Column:
    return J.is_missing(_b(v), f, zero_missing=True)


def _any_missing(fields: list[str], v: Column | None = None) -> Column:
    out = None
    for f in fields:
        m = _missing0(f, _b(v))
        out = m if out is None else (out | m)
    return out


def command_rules(v: Column | None = None) -> dict[str, list[tuple[Column, str]]]:
    """Per kind, the rules of a non-account request in evaluation order (failure, reason)."""
    items_t = J.jtype(_b(v), "items")
    items_empty = items_t.isNull() | ~items_t.startswith("ARRAY<") | (
        F.size(F.try_variant_get(_b(v), "$.items", "array<variant>")) < 1
    )
    amount = leading_number(J.text(_b(v), "amount_paid"))
    return {
        "verify_customer": [
            (_missing0("user_id", v), "missing_field"),
            (~F.coalesce(J.text(_b(v), "action").isin(ACTIONS), F.lit(False)), "bad_action"),
        ],
        "set_account_status": [(_any_missing(["user_id", "account_status"], v), "missing_field")],
        "create_booking": [
            (_any_missing(["event_type", "event_date", "venue_address", "guest_count"], v) | items_empty,
             "missing_field"),
        ],
        "update_booking_status": [
            (~F.coalesce(J.text(_b(v), "status").isin(BOOKING_STATUSES), F.lit(False)), "bad_status"),
        ],
        "record_payment": [
            (_any_missing(["booking_id", "payment_method"], v), "missing_field"),
            (~F.coalesce(above_zero(amount), F.lit(False)), "bad_amount"),
        ],
        "create_category": [(_missing0("category_name", v), "missing_field")],
        "create_service": [
            (_any_missing(["category_id", "service_name"], v) | ~J.has_key(_b(v), "base_price"), "missing_field"),
        ],
        "add_booking_item": [(_any_missing(["booking_id", "service_id", "quantity"], v), "missing_field")],
        "update_service": [],
    }


def command_reason(kind: Column, v: Column | None = None) -> Column:
    """The first failed rule of the request's own kind; each row evaluates only those rules."""
    expr = None
    for k, rules in command_rules(v).items():
        if not rules:
            continue
        r = first_failure(rules)
        expr = F.when(kind == k, r) if expr is None else expr.when(kind == k, r)
    return expr


COMMAND_KINDS = [
    "verify_customer", "set_account_status", "create_booking", "update_booking_status", "record_payment",
    "create_category", "create_service", "add_booking_item", "update_service",
]


def validate_commands(requests: DataFrame) -> DataFrame:
    """seq, kind, valid, reason for the non-account requests (login excluded)."""
    r = requests.where(F.col("kind").isin(COMMAND_KINDS))
    reason = command_reason(F.col("kind"))
    return r.select("seq", "kind", reason.isNull().alias("valid"), reason.alias("reason"))


def normalized_columns(kind: Column, v: Column | None = None) -> list[Column]:
    """Typed field values: leading numbers, rounded money, trimmed names, defaults."""
    first = J.text(_b(v), "firstname")
    middle = J.text(_b(v), "middlename")
    unit = J.text(_b(v), "unit")
    return [
        leading_int(J.text(_b(v), "age")).alias("age"),
        leading_int(J.text(_b(v), "guest_count")).alias("guest_count"),
        to_money(leading_number(J.text(_b(v), "amount_paid"))).alias("amount_paid"),
        F.when(kind == "update_profile", strip_ws(first)).otherwise(first).alias("firstname"),
        F.when(middle != "", middle).alias("middlename"),
        F.coalesce(F.when(J.text(_b(v), "reference_no") != "", J.text(_b(v), "reference_no")), F.lit("")).alias(
            "reference_no"
        ),
        F.coalesce(F.when(J.text(_b(v), "remarks") != "", J.text(_b(v), "remarks")), F.lit("")).alias("remarks"),
        F.when(kind == "create_service", F.coalesce(F.when(unit != "", unit), F.lit("package")))
        .otherwise(unit)
        .alias("unit"),
    ]


def normalize_fields(requests: DataFrame) -> DataFrame:
    """seq, kind and the normalised fields of every accepted request but logins."""
    r = requests.where(F.col("kind") != "login")
    return r.select("seq", "kind", *normalized_columns(F.col("kind")))


# Reference SQL (DuckDB dialect) for the authorization report.
AUTHORIZE_REQUESTS_SQL = """
with reqs as (
  select distinct seq, kind, actor_id, body from api_requests
  where kind in ('login', 'register', 'staff_create_customer', 'admin_create_user', 'verify_customer',
                 'set_account_status', 'update_profile', 'create_category', 'create_service', 'update_service',
                 'create_booking', 'add_booking_item', 'update_booking_status', 'record_payment')
    and coalesce(case when json_valid(body) then json_type(body) = 'OBJECT' end, false)
), roles as (
  select r.seq, r.kind, u.role as actor_role from reqs r left join users u on u.user_id = r.actor_id
), verdict as (
  select seq, kind, actor_role,
         case when kind in ('login', 'register') then null
              when actor_role is null then 'no_actor'
              when kind in ('update_profile', 'create_booking') and actor_role <> 'customer' then 'forbidden'
              when kind in ('staff_create_customer', 'update_booking_status', 'record_payment', 'add_booking_item')
                   and actor_role not in ('staff', 'admin') then 'forbidden'
              when kind in ('admin_create_user', 'verify_customer', 'set_account_status', 'create_category',
                            'create_service', 'update_service') and actor_role <> 'admin' then 'forbidden'
         end as reason
  from roles
)
select seq, kind, actor_role, reason is null as allowed, reason from verdict
"""


def _field_columns_sql(names: list[str]) -> str:
    cols = []
    for f in names:
        cols.append(f"json_extract_string(case when json_valid(body) then body end, '$.{f}') as s_{f}")
        cols.append(f"json_type(case when json_valid(body) then body end, '$.{f}') as t_{f}")
    return ",\n         ".join(cols)


def _missing_sql(f: str, zero: bool) -> str:
    base = f"(s_{f} is null or s_{f} = ''"
    if zero:
        base += f" or (t_{f} in ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') and try_cast(s_{f} as double) = 0)"
    return base + ")"


_ACCEPTED_SQL = """
  from (select distinct seq, kind, body from api_requests) r
  where coalesce(case when json_valid(body) then json_type(body) = 'OBJECT' end, false)
"""

_COMMAND_FIELDS = [
    "user_id", "action", "account_status", "event_type", "event_date", "venue_address", "guest_count", "items",
    "status", "booking_id", "payment_method", "amount_paid", "category_name", "category_id", "service_name",
    "base_price", "service_id", "quantity",
]
_ACCOUNT_FIELDS = ["firstname", "lastname", "gender", "age", "contact_number", "email", "password", "role"]
_LEAD_INT_SQL = "try_cast(nullif(regexp_extract(s_age, '^\\s*([+-]?\\d+)', 1), '') as integer)"
_LEAD_DEC_SQL = (
    "try_cast(nullif(regexp_extract(s_amount_paid, '^\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?)', 1), '') as double)"
)


def _validate_commands_sql() -> str:
    def m0(f: str) -> str:
        return _missing_sql(f, True)

    return f"""
with f as (
  select seq, kind,
         {_field_columns_sql(_COMMAND_FIELDS)},
         case when json_valid(body) and json_type(case when json_valid(body) then body end, '$.items') = 'ARRAY'
              then json_array_length(case when json_valid(body) then body end, '$.items') end as n_items
  {_ACCEPTED_SQL}
    and kind in ('verify_customer', 'set_account_status', 'create_booking', 'update_booking_status', 'record_payment',
                 'create_category', 'create_service', 'add_booking_item', 'update_service')
), v as (
  select seq, kind, case
    when kind = 'verify_customer' and {m0('user_id')} then 'missing_field'
    when kind = 'verify_customer' and coalesce(s_action not in ('approved', 'rejected'), true) then 'bad_action'
    when kind = 'set_account_status' and ({m0('user_id')} or {m0('account_status')}) then 'missing_field'
    when kind = 'create_booking' and ({m0('event_type')} or {m0('event_date')} or {m0('venue_address')}
         or {m0('guest_count')} or coalesce(n_items, 0) < 1) then 'missing_field'
    when kind = 'update_booking_status' and coalesce(s_status not in
         ('pending', 'confirmed', 'preparing', 'on_the_way', 'completed', 'cancelled'), true) then 'bad_status'
    when kind = 'record_payment' and ({m0('booking_id')} or {m0('payment_method')}) then 'missing_field'
    when kind = 'record_payment' and coalesce({_LEAD_DEC_SQL} <= 0, true) then 'bad_amount'
    when kind = 'create_category' and {m0('category_name')} then 'missing_field'
    when kind = 'create_service' and ({m0('category_id')} or {m0('service_name')} or t_base_price is null)
         then 'missing_field'
    when kind = 'add_booking_item' and ({m0('booking_id')} or {m0('service_id')} or {m0('quantity')})
         then 'missing_field'
  end as reason
  from f
)
select seq, kind, reason is null as valid, reason from v
"""


def _validate_accounts_sql() -> str:
    def miss(f: str) -> str:
        return _missing_sql(f, False)

    identity = " or ".join(miss(f) for f in ["firstname", "lastname", "gender", "age", "contact_number"])
    return f"""
with f as (
  select seq, kind, {_field_columns_sql(_ACCOUNT_FIELDS)}
  {_ACCEPTED_SQL}
    and kind in ('register', 'staff_create_customer', 'admin_create_user', 'update_profile')
), v as (
  select seq, kind, {_LEAD_INT_SQL} as age_value, case
    when {identity}
         or (kind = 'register' and {_missing_sql('age', True)})
         or (kind <> 'update_profile' and {miss('email')})
         or (kind = 'admin_create_user' and coalesce(s_role, '') <> 'customer' and {miss('password')})
         then 'missing_field'
    when {_LEAD_INT_SQL} is null
         or (kind <> 'admin_create_user' and ({_LEAD_INT_SQL} < 1 or {_LEAD_INT_SQL} > 120)) then 'bad_age'
    when coalesce(s_gender not in ('Male', 'Female', 'Other'), true) then 'bad_gender'
  end as reason
  from f
)
select seq, kind, reason is null as valid, reason, age_value from v
"""


VALIDATE_COMMANDS_SQL = _validate_commands_sql()
VALIDATE_ACCOUNTS_SQL = _validate_accounts_sql()


def _normalize_fields_sql() -> str:
    names = ["age", "guest_count", "amount_paid", "firstname", "middlename", "reference_no", "remarks", "unit"]
    lead_int = "try_cast(nullif(regexp_extract(s_{0}, '^\\s*([+-]?\\d+)', 1), '') as integer)"
    lead_dec = (
        "try_cast(nullif(regexp_extract(s_amount_paid, '^\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?)', 1), '')"
        " as decimal(38,2))"
    )
    return f"""
with f as (
  select seq, kind, {_field_columns_sql(names)}
  {_ACCEPTED_SQL}
    and kind in ('register', 'staff_create_customer', 'admin_create_user', 'verify_customer', 'set_account_status',
                 'update_profile', 'create_category', 'create_service', 'update_service', 'create_booking',
                 'add_booking_item', 'update_booking_status', 'record_payment')
)
select seq, kind,
       {lead_int.format('age')} as age,
       {lead_int.format('guest_count')} as guest_count,
       case when abs(round({lead_dec}, 2)) < 100000000 then round({lead_dec}, 2)::decimal(10,2) end as amount_paid,
       case when kind = 'update_profile' then regexp_replace(s_firstname, '^\\s+|\\s+$', '', 'g')
            else s_firstname end as firstname,
       nullif(s_middlename, '') as middlename,
       coalesce(nullif(s_reference_no, ''), '') as reference_no,
       coalesce(nullif(s_remarks, ''), '') as remarks,
       case when kind = 'create_service' then coalesce(nullif(s_unit, ''), 'package') else s_unit end as unit
from f
"""


NORMALIZE_FIELDS_SQL = _normalize_fields_sql()
