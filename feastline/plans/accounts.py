"""Account jobs: registration, admin-created users, review, status, profiles.

Each job takes the current tables and the ingested requests (see
``feastline.sources.requests``), checks every request in rule order, and
returns a BatchResult: the report rows, the replaced or appended tables, and
``rejects(seq, reason)``. A batch sees the tables as they stood at its start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feastline.functions import json as J
from feastline.functions.ids import customer_number
from feastline.functions.numbers import leading_int, leading_long
from feastline.functions.text import fold, strip_ws
from feastline.operators.accounts import eligibility_columns
from feastline.operators.common import latest_per, pin, with_scalars
from feastline.operators.history import as_of, periods
from feastline.operators.ordering import dense_keys
from feastline.plans import checks
from feastline.plans.parallel import run_all
from feastline.plans.store import BatchResult
from feastline.schema import ACCOUNT_STATUSES, GENDERS, SCHEMAS, TS
from feastline.sources.requests import accepted

USER_COLUMNS = SCHEMAS["users"].fieldNames()


def _rejects(df: DataFrame) -> DataFrame:
    return df.where(F.col("reason").isNotNull()).select("seq", "reason")


def _max_key(df: DataFrame, key: str, alias: str) -> DataFrame:
    return df.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias(alias))


# --- emails -----------------------------------------------------------------
def account_candidates(ingested: DataFrame, users: DataFrame) -> DataFrame:
    """Account-creating requests with their authorization and validation reason."""
    reqs = accepted(ingested, checks.CREATING_KINDS)
    auth = checks.authorize(reqs, users)
    reason = F.coalesce(F.col("auth_reason"), checks.first_failure(checks.account_rules(F.col("kind"))))
    return auth.withColumn("reason", reason).withColumn("folded_email", fold(J.text(F.col("v"), "email")))


def unused_emails(candidates: DataFrame, users: DataFrame) -> DataFrame:
    """seq, folded_email, taken for requests that passed authorization and validation.

    Taken: some user holds the folded email, or a lower seq claims it first.
    """
    ok = candidates.where(F.col("reason").isNull()).select("seq", "folded_email")
    first = ok.groupBy("folded_email").agg(F.min("seq").alias("_first"))
    held = users.select(fold("email").alias("folded_email")).distinct().withColumn("_held", F.lit(True))
    out = ok.join(first, "folded_email", "left").join(held, "folded_email", "left")
    taken = F.coalesce(F.col("_held"), F.lit(False)) | (F.col("seq") != F.col("_first"))
    return out.select("seq", "folded_email", taken.alias("taken"))


def creation_outcome(
    ingested: DataFrame, users: DataFrame, kinds: list[str] | None = None, actors: DataFrame | None = None
) -> DataFrame:
    """Every account-creating request with its final reject reason (null when accepted)
    and the user_id given to the accepted ones in seq order.

    Requests of all kinds compete for emails and customer numbers; with ``kinds``,
    only those are returned, and they alone are numbered. ``actors`` are the
    accounts that may act, if others than ``users``.
    """
    # Pinned once: first claims of emails, of customer numbers and the outcome all read the checked requests.
    cand = pin(account_candidates(ingested, users if actors is None else actors))
    emails = unused_emails(cand, users).select("seq", "taken")
    c = cand.join(emails, "seq", "left")
    reason = F.coalesce(F.col("reason"), F.when(F.col("taken"), F.lit("email_taken")))
    c = c.withColumn("reason", reason)
    # A supplied customer number may not repeat a stored one, nor an earlier request's.
    supplied = J.text(F.col("v"), "customer_no")
    c = c.withColumn("_supplied", F.when((F.col("kind") != "admin_create_user") & (supplied != ""), supplied))
    stored_nos = users.where(F.col("customer_no").isNotNull()).select(F.col("customer_no").alias("_supplied")).distinct()
    stored_nos = stored_nos.withColumn("_no_held", F.lit(True))
    first_no = (
        c.where(F.col("reason").isNull() & F.col("_supplied").isNotNull())
        .groupBy("_supplied")
        .agg(F.min("seq").alias("_no_first"))
    )
    c = c.join(stored_nos, "_supplied", "left").join(first_no, "_supplied", "left")
    no_taken = F.col("_supplied").isNotNull() & (
        F.coalesce(F.col("_no_held"), F.lit(False)) | (F.col("seq") != F.col("_no_first"))
    )
    c = c.withColumn("reason", F.coalesce(F.col("reason"), F.when(no_taken, F.lit("customer_no_taken"))))
    # Pinned once: both the accepted and the rejected branches read it.
    c = pin(c if kinds is None else c.where(F.col("kind").isin(kinds)))
    ok = with_scalars(c.where(F.col("reason").isNull()), _max_key(users, "user_id", "_max_user"))
    numbered = dense_keys(ok, [F.col("seq")], F.col("_max_user"), "user_id")
    return numbered.unionByName(c.where(F.col("reason").isNotNull()), allowMissingColumns=True)


def _new_user_rows(acc: DataFrame, *more: Column) -> DataFrame:
    """users rows for accepted creation requests (role and status already set), with ``more`` columns."""
    password = J.text(F.col("v"), "password")
    middle = J.text(F.col("v"), "middlename")
    return acc.select(
        "user_id",
        F.col("customer_no"),
        J.text(F.col("v"), "firstname").alias("firstname"),
        F.when(middle != "", middle).alias("middlename"),
        J.text(F.col("v"), "lastname").alias("lastname"),
        J.text(F.col("v"), "gender").alias("gender"),
        leading_int(J.text(F.col("v"), "age")).alias("age"),
        J.text(F.col("v"), "contact_number").alias("contact_number"),
        J.text(F.col("v"), "email").alias("email"),
        F.coalesce(F.when(password != "", password), F.lit("")).alias("password"),
        F.col("role"),
        F.col("account_status"),
        F.col("created_by").cast("bigint"),
        F.col("ts").cast(TS).alias("created_at"),
        F.col("ts").cast(TS).alias("updated_at"),
        *more,
    )


def notify_admins(new_customers: DataFrame, users: DataFrame, notifications: DataFrame) -> DataFrame:
    """One notification per new customer and admin, numbered by (seq, admin id).

    Every new customer is paired with every admin, as the review queue needs.
    The admins' ids travel as one sorted array in a scalar subquery and are
    exploded next to each customer, so the customers never move.
    """
    admin_ids = users.where(F.col("role") == "admin").agg(F.array_sort(F.collect_set("user_id")).alias("ids"))
    pairs = new_customers.select(
        "seq", "ts", "firstname", "lastname", F.explode(admin_ids.scalar()).alias("user_id")
    )
    msg = F.concat(F.lit('New customer account "'), F.col("firstname"), F.lit(" "), F.col("lastname"),
                   F.lit('" awaiting verification.'))
    rows = with_scalars(
        pairs.select("seq", "user_id", msg.alias("message"), F.col("ts").alias("created_at")),
        _max_key(notifications, "notification_id", "_max_n"),
    )
    numbered = dense_keys(rows, [F.col("seq"), F.col("user_id")], F.col("_max_n"), "notification_id")
    return numbered.select(
        "notification_id", "seq", "user_id", "message", F.lit(False).alias("is_read"), F.col("created_at").cast(TS)
    )


def created_accounts(
    ingested: DataFrame, users: DataFrame, kinds: list[str] | None = None, actors: DataFrame | None = None
) -> DataFrame:
    """Every account-creating request with its outcome, role, status, creator and number."""
    out = creation_outcome(ingested, users, kinds, actors)
    role = F.when(F.col("kind") == "admin_create_user", checks.resolved_role()).otherwise(F.lit("customer"))
    status = (
        F.when(F.col("kind") != "admin_create_user", F.lit("pending"))
        .when(role == "customer", F.lit("verified"))
        .otherwise(F.lit("active"))
    )
    creator = F.when(F.col("kind") == "register", F.lit(None)).when(role == "staff", F.lit(None)).otherwise(
        F.col("actor_id")
    )
    return out.withColumn("role", role).withColumn("account_status", status).withColumn(
        "created_by", creator.cast("bigint")
    ).withColumn(
        "customer_no",
        F.when(role == "customer", customer_number(F.col("user_id"), F.col("ts"), F.col("_supplied"))),
    )


def accounts_of_log(ingested: DataFrame, users: DataFrame) -> DataFrame:
    """``created_accounts`` of all kinds, applied one at a time: new staff may create customers in turn.

    Whom new staff create can move later ids, and so who acts. What is settled
    grows by at least one acting account each time, and hardly any log has one.
    """
    created = pin(created_accounts(ingested, users, checks.CREATING_KINDS))
    asked = accepted(ingested, ["staff_create_customer"]).select(F.col("actor_id").alias("user_id"), F.col("seq").alias("_at"))

    def acting_staff() -> DataFrame:
        staff = created.where(F.col("reason").isNull() & (F.col("role") == "staff"))
        acting = staff.join(asked, "user_id").where(F.col("_at") > F.col("seq"))
        return pin(acting.select("user_id", "role", F.col("seq").alias("made_by")).distinct())

    settled, staff = None, acting_staff()
    while not staff.isEmpty() and (settled is None or not staff.exceptAll(settled).isEmpty()
                                   or not settled.exceptAll(staff).isEmpty()):
        actors = users.select("user_id", "role", F.lit(None).cast("bigint").alias("made_by")).unionByName(staff)
        created = pin(created_accounts(ingested, users, checks.CREATING_KINDS, actors))
        settled, staff = staff, acting_staff()
    return created


def _creation_result(ingested, users, notifications, kinds: list[str], report: list[str]) -> BatchResult:
    # Pinned once: the report, the new users, the notifications and the rejects all read it.
    return creation_result(pin(created_accounts(ingested, users, kinds)), users, notifications, report)


def creation_result(created: DataFrame, users: DataFrame, notifications: DataFrame, report: list[str]) -> BatchResult:
    """The new accounts and notifications of ``created_accounts``."""
    acc = created.where(F.col("reason").isNull())
    new_users = _new_user_rows(acc)
    customers = acc.where(F.col("role") == "customer").select(
        "seq", "ts", J.text(F.col("v"), "firstname").alias("firstname"), J.text(F.col("v"), "lastname").alias("lastname")
    )
    notes = notify_admins(customers, users, notifications)
    out = acc.select(*[J.text(F.col("v"), "email").alias("email") if c == "email" else F.col(c) for c in report])
    return BatchResult(
        output=out,
        appends={"users": new_users, "notifications": notes.drop("seq")},
        rejects=_rejects(created),
    )


def register_customers(ingested: DataFrame, users: DataFrame, notifications: DataFrame) -> BatchResult:
    """Insert pending customers from self-registration and staff requests, numbered,
    and notify every admin."""
    return _creation_result(
        ingested, users, notifications, ["register", "staff_create_customer"],
        ["seq", "user_id", "email", "customer_no", "created_by"],
    )


def create_users(ingested: DataFrame, users: DataFrame, notifications: DataFrame) -> BatchResult:
    """Admin-created accounts: active staff, or verified, numbered customers."""
    return _creation_result(
        ingested, users, notifications, ["admin_create_user"],
        ["seq", "user_id", "role", "account_status", "customer_no", "created_by"],
    )


# --- review and status --------------------------------------------------------
def _targets(reqs: DataFrame, users: DataFrame) -> DataFrame:
    """Attach the target user's role (``target_role``) by the body's user_id."""
    r = reqs.withColumn("target_id", leading_long(J.text(F.col("v"), "user_id")))
    return checks.existing(r, "target_id", users, "user_id", {"role": "target_role"}, found="_exists")


def review_requests(ingested: DataFrame, users: DataFrame) -> DataFrame:
    """verify_customer requests with their reject reason and target."""
    reqs = checks.authorize(accepted(ingested, ["verify_customer"]), users)
    reqs = _targets(reqs, users)
    action = J.text(F.col("v"), "action")
    reason = F.coalesce(
        F.col("auth_reason"),
        checks.first_failure(
            [
                (F.col("target_id").isNull() | (F.col("target_id") == 0), "missing_field"),
                (~F.coalesce(action.isin("approved", "rejected"), F.lit(False)), "bad_action"),
                (F.col("_exists").isNull(), "unknown_user"),
            ]
        ),
    )
    return pin(reqs.withColumn("reason", reason))


def verify_customers(
    ingested: DataFrame, users: DataFrame, logs: DataFrame, asked: AccountRequests | None = None
) -> BatchResult:
    """Log every accepted review; the latest per customer sets verified or rejected."""
    reqs = asked.reviews if asked else review_requests(ingested, users)
    action = J.text(F.col("v"), "action")
    ok = with_scalars(reqs.where(F.col("reason").isNull()), _max_key(logs, "log_id", "_max_log"))
    numbered = dense_keys(ok, [F.col("seq")], F.col("_max_log"), "log_id")
    new_logs = numbered.select(
        "log_id",
        F.col("target_id").alias("user_id"),
        F.col("actor_id").alias("reviewed_by"),
        action.alias("action"),
        F.coalesce(J.text(F.col("v"), "remarks"), F.lit("")).alias("remarks"),
        F.col("ts").cast(TS).alias("action_date"),
    )
    new_logs = pin(new_logs)
    reviews = ok.where(F.col("target_role") == "customer").select(
        "seq", "ts", "target_id", action.alias("action"), J.text(F.col("v"), "password").alias("new_password")
    )
    # A later review without a password leaves the one that an earlier approval set.
    given = reviews.where((F.col("action") == "approved") & (F.col("new_password") != ""))
    passwords = latest_per(given.select("seq", "target_id", "new_password"), "target_id").drop("seq")
    decisions = latest_per(reviews.drop("new_password"), "target_id").join(passwords, "target_id", "left")
    updated = apply_user_changes(
        users,
        decisions.select(
            F.col("target_id").alias("user_id"),
            F.when(F.col("action") == "approved", F.lit("verified")).otherwise(F.lit("rejected")).alias("account_status"),
            F.col("new_password").alias("password"),
            "ts",
        ),
    )
    return BatchResult(
        output=new_logs,
        tables={"users": updated},
        appends={"verification_logs": new_logs},
        rejects=_rejects(reqs),
    )


def apply_user_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Overwrite users' columns from ``changes`` (one row per user_id; null keeps).

    ``updated_at`` moves to the change's ``ts`` only when some value really changes.
    """
    cols = [c for c in changes.columns if c not in ("user_id", "ts")]
    ch = changes.select("user_id", *[F.col(c).alias(f"_new_{c}") for c in cols], F.col("ts").alias("_ts"))
    j = users.select(*USER_COLUMNS).join(ch, "user_id", "left")
    changed = None
    out = []
    for c in USER_COLUMNS:
        if c in cols:
            new = F.coalesce(F.col(f"_new_{c}"), F.col(c))
            diff = ~new.eqNullSafe(F.col(c))
            changed = diff if changed is None else (changed | diff)
            out.append(new.alias(c))
        elif c == "updated_at":
            out.append(None)
        else:
            out.append(F.col(c))
    upd = F.when(F.coalesce(changed, F.lit(False)), F.col("_ts").cast(TS)).otherwise(F.col("updated_at"))
    out = [upd.alias("updated_at") if o is None else o for o in out]
    return j.select(*out)


def status_requests(ingested: DataFrame, users: DataFrame) -> DataFrame:
    """set_account_status requests with their reject reason and target."""
    reqs = _targets(checks.authorize(accepted(ingested, ["set_account_status"]), users), users)
    status = J.text(F.col("v"), "account_status")
    reason = F.coalesce(
        F.col("auth_reason"),
        checks.first_failure(
            [
                (F.col("target_id").isNull() | J.is_missing(F.col("v"), "account_status"), "missing_field"),
                (~F.coalesce(status.isin(ACCOUNT_STATUSES), F.lit(False)), "bad_status"),
                (F.col("_exists").isNull(), "unknown_user"),
            ]
        ),
    )
    return pin(reqs.withColumn("reason", reason).withColumn("new_status", status))


def set_account_status(ingested: DataFrame, users: DataFrame, asked: AccountRequests | None = None) -> BatchResult:
    """Set (not toggle) account statuses; the latest valid request per user wins."""
    reqs = asked.statuses if asked else status_requests(ingested, users)
    latest = latest_per(reqs.where(F.col("reason").isNull()), "target_id").select(
        F.col("target_id").alias("user_id"), F.col("new_status").alias("account_status"), "ts"
    )
    updated = apply_user_changes(users, latest)
    out = updated.join(latest.select("user_id"), "user_id", "left_semi").select("user_id", "account_status", "updated_at")
    return BatchResult(output=out, tables={"users": updated}, rejects=_rejects(reqs))


def profile_requests(ingested: DataFrame, users: DataFrame) -> DataFrame:
    """update_profile requests with their reject reason and normalised fields."""
    reqs = checks.authorize(accepted(ingested, ["update_profile"]), users)
    age = leading_int(J.text(F.col("v"), "age"))
    missing = None
    for f in ["firstname", "lastname", "gender", "contact_number", "age"]:
        m = J.is_missing(F.col("v"), f)
        missing = m if missing is None else (missing | m)
    reason = F.coalesce(
        F.col("auth_reason"),
        checks.first_failure(
            [
                (missing, "missing_field"),
                (age.isNull() | (age < 1) | (age > 120), "bad_age"),
                (~F.coalesce(J.text(F.col("v"), "gender").isin(GENDERS), F.lit(False)), "bad_gender"),
            ]
        ),
    )
    middle = strip_ws(J.text(F.col("v"), "middlename"))
    password = J.text(F.col("v"), "password")
    return pin(reqs.withColumn("reason", reason).select(
        "seq", "ts", "actor_id", "reason",
        strip_ws(J.text(F.col("v"), "firstname")).alias("firstname"),
        F.when(middle != "", middle).alias("middlename"),
        strip_ws(J.text(F.col("v"), "lastname")).alias("lastname"),
        J.text(F.col("v"), "gender").alias("gender"),
        age.alias("age"),
        strip_ws(J.text(F.col("v"), "contact_number")).alias("contact_number"),
        F.when(password != "", password).alias("password"),
    ))


@dataclass
class AccountRequests:
    """Checked requests that change accounts, for jobs that read them several times."""

    reviews: DataFrame
    statuses: DataFrame
    profiles: DataFrame


def account_requests(ingested: DataFrame, users: DataFrame) -> AccountRequests:
    """Check every review, status and profile request once, all three kinds side by side."""
    return AccountRequests(*run_all([
        lambda: review_requests(ingested, users),
        lambda: status_requests(ingested, users),
        lambda: profile_requests(ingested, users),
    ]))


PROFILE_COLUMNS = ["firstname", "middlename", "lastname", "gender", "age", "contact_number"]


def update_profiles(ingested: DataFrame, users: DataFrame, asked: AccountRequests | None = None) -> BatchResult:
    """Customers' own profile edits; the latest valid request per customer wins."""
    reqs = asked.profiles if asked else profile_requests(ingested, users)
    valid = reqs.where(F.col("reason").isNull())
    # A later edit without a password leaves the one that an earlier edit set.
    passwords = latest_per(valid.where(F.col("password").isNotNull()).select("seq", "actor_id", "password"), "actor_id")
    latest = latest_per(valid.drop("password"), "actor_id").join(passwords.drop("seq"), "actor_id", "left")
    latest = latest.withColumnRenamed("actor_id", "user_id")
    out = latest.select("user_id", *PROFILE_COLUMNS)
    ch = latest.select("user_id", *PROFILE_COLUMNS, "password", "ts")
    # A missing middle name clears it, so it is replaced rather than kept.
    updated = _replace_profile(users, ch)
    return BatchResult(output=out, tables={"users": updated}, rejects=_rejects(reqs))


def _replace_profile(users: DataFrame, ch: DataFrame) -> DataFrame:
    c = ch.select("user_id", *[F.col(x).alias(f"_p_{x}") for x in PROFILE_COLUMNS + ["password", "ts"]],
                  F.lit(True).alias("_hit"))
    j = users.select(*USER_COLUMNS).join(c, "user_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    cols = []
    changed = None
    for col in USER_COLUMNS:
        if col in PROFILE_COLUMNS:
            new = F.when(hit, F.col(f"_p_{col}")).otherwise(F.col(col))
        elif col == "password":
            new = F.coalesce(F.col("_p_password"), F.col("password"))
        else:
            cols.append(F.col(col))
            continue
        d = ~new.eqNullSafe(F.col(col))
        changed = d if changed is None else (changed | d)
        cols.append(new.alias(col))
    out = j.select(*cols, F.col("_p_ts"), changed.alias("_changed"))
    return out.withColumn(
        "updated_at", F.when(F.col("_changed"), F.col("_p_ts").cast(TS)).otherwise(F.col("updated_at"))
    ).select(*USER_COLUMNS)


def last_write_wins(ingested: DataFrame, users: DataFrame, asked: AccountRequests | None = None) -> BatchResult:
    """Merge status, review and profile requests into users at once, per user and column."""
    asked = asked or account_requests(ingested, users)
    st = asked.statuses.where(F.col("reason").isNull()).select(
        "seq", F.col("target_id").alias("user_id"), F.col("new_status").alias("status")
    )
    approved = J.text(F.col("v"), "action") == "approved"
    rv = accepted_reviews(asked.reviews).select(
        "seq", F.col("target_id").alias("user_id"),
        F.when(approved, F.lit("verified")).otherwise(F.lit("rejected")).alias("status"),
    )
    status = latest_per(st.unionByName(rv), "user_id").select("user_id", F.col("status").alias("_status"))
    prof = latest_per(asked.profiles.where(F.col("reason").isNull()), "actor_id").select(
        F.col("actor_id").alias("user_id"), *[F.col(c).alias(f"_p_{c}") for c in PROFILE_COLUMNS], F.lit(True).alias("_hit")
    )
    j = users.join(status, "user_id", "left").join(prof, "user_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    new = {"account_status": F.coalesce(F.col("_status"), F.col("account_status"))}
    new |= {c: F.when(hit, F.col(f"_p_{c}")).otherwise(F.col(c)) for c in PROFILE_COLUMNS}
    merged = j.select(*[new[c].alias(c) if c in new else F.col(c) for c in USER_COLUMNS])
    return BatchResult(output=merged.select("user_id", "account_status", *PROFILE_COLUMNS), tables={"users": merged})


def accepted_reviews(reviews: DataFrame) -> DataFrame:
    """Accepted reviews of customers; those of other accounts are logged but change nothing."""
    return reviews.where(F.col("reason").isNull() & (F.col("target_role") == "customer"))


# --- logins -------------------------------------------------------------------
def login_requests(ingested: DataFrame) -> DataFrame:
    return accepted(ingested, ["login"]).select("seq", J.text(F.col("v"), "email").alias("email"))


def resolve_logins(ingested: DataFrame, users: DataFrame) -> DataFrame:
    """Per login request: the account by folded email (lowest id) and whether it may sign in."""
    logins = login_requests(ingested).withColumn("folded_email", fold("email"))
    allowed, reason = eligibility_columns(F.col("role"), F.col("account_status"))
    accounts = (
        users.select(fold("email").alias("folded_email"), "user_id", "role", "account_status")
        .groupBy("folded_email")
        .agg(F.min_by(F.struct("user_id", "role", "account_status"), F.col("user_id")).alias("_u"))
        .select("folded_email", "_u.*")
        .select("folded_email", "user_id", allowed.alias("allowed"), reason.alias("reason"))
    )
    j = logins.join(accounts, "folded_email", "left")
    return j.select(
        "seq",
        "user_id",
        F.when(F.col("user_id").isNull(), F.lit(False)).otherwise(F.col("allowed")).alias("allowed"),
        F.when(F.col("user_id").isNull(), F.lit("unknown_email")).otherwise(F.col("reason")).alias("reason"),
    )


def all_accounts(created: DataFrame, users: DataFrame) -> DataFrame:
    """Stored accounts and those of accepted creation requests, with ``made_by``, the request (null: stored)."""
    # Only new accounts are pinned; the stored ones are read where they lie, by the columns that a step needs.
    made = pin(_new_user_rows(created.where(F.col("reason").isNull()), F.col("seq").alias("made_by")))
    return users.select(*USER_COLUMNS, F.lit(None).cast("bigint").alias("made_by")).unionByName(made)


def account_status_history(
    ingested: DataFrame, accounts: DataFrame, asked: AccountRequests | None = None
) -> DataFrame:
    """The periods of unchanged status of ``accounts`` (see ``all_accounts``), and whether they may sign in."""
    first = accounts.select("user_id", F.col("made_by").alias("seq"), "role", "account_status")
    reviews = accepted_reviews(asked.reviews if asked else review_requests(ingested, accounts))
    approved = J.text(F.col("v"), "action") == "approved"
    reviewed = reviews.select(
        F.col("target_id").alias("user_id"), "seq", F.col("target_role").alias("role"),
        F.when(approved, F.lit("verified")).otherwise(F.lit("rejected")).alias("account_status"),
    )
    settings = asked.statuses if asked else status_requests(ingested, accounts)
    settings = settings.where(F.col("reason").isNull()).select(
        F.col("target_id").alias("user_id"), "seq", F.col("target_role").alias("role"),
        F.col("new_status").alias("account_status"),
    )
    changes = first.unionByName(reviewed).unionByName(settings)
    allowed, _ = eligibility_columns(F.col("role"), F.col("account_status"))
    spans = periods(changes, "user_id", ["role", "account_status"], "period")
    return spans.select("user_id", "period", "from_seq", "to_seq", "account_status", allowed.alias("allowed"))


def logins_as_of(ingested: DataFrame, accounts: DataFrame, history: DataFrame) -> DataFrame:
    """Per login request: its account and whether that might sign in when the request arrived."""
    owners = accounts.groupBy(fold("email").alias("folded_email")).agg(
        F.min("user_id").alias("user_id"), F.min_by("made_by", "user_id").alias("made_by")
    )
    logins = login_requests(ingested).select("seq", fold("email").alias("folded_email"))
    found = checks.existing(logins, "folded_email", owners, "folded_email", {"user_id": "user_id"})
    judged = as_of(found.select("seq", "user_id"), "user_id", history, {"allowed": "allowed"})
    return judged.select("seq", "user_id", F.coalesce("allowed", F.lit(False)).alias("allowed"))


# --- maintenance ----------------------------------------------------------------
def backfill_customer_no(users: DataFrame) -> DataFrame:
    """Number customers whose number is null from creation year and id; idempotent."""
    fill = (F.col("role") == "customer") & F.col("customer_no").isNull()
    return users.withColumn(
        "customer_no", F.when(fill, customer_number(F.col("user_id"), F.col("created_at"))).otherwise(F.col("customer_no"))
    )


def evolve_users(legacy_or_current: DataFrame) -> DataFrame:
    """Bring a users table to the current schema: missing columns become null."""
    df = legacy_or_current
    for c in SCHEMAS["users"].fields:
        if c.name not in df.columns:
            df = df.withColumn(c.name, F.lit(None).cast(c.dataType))
    return df.select(*USER_COLUMNS)


def evolve_union(frames: list[DataFrame]) -> DataFrame:
    """Union users tables written under older and current schemas."""
    out = None
    for f in frames:
        e = evolve_users(f)
        out = e if out is None else out.unionByName(e)
    return out


def customer_numbers(users: DataFrame) -> DataFrame:
    """The number each customer should carry: a non-empty stored one, else a made one."""
    return users.where(F.col("role") == "customer").select(
        "user_id", customer_number(F.col("user_id"), F.col("created_at"), F.col("customer_no")).alias("customer_no")
    )




def create_accounts(ingested: DataFrame, users: DataFrame, notifications: DataFrame) -> BatchResult:
    """All account-creating kinds at once, on one shared id sequence."""
    return _creation_result(
        ingested, users, notifications, checks.CREATING_KINDS, ["seq", "user_id", "role", "account_status"]
    )


# Reference SQL (DuckDB dialect) for the numbering jobs.
CUSTOMER_NUMBER_SQL = """
select user_id,
       case when customer_no is not null and customer_no <> '' then customer_no
            else 'CUST-' || year(created_at) || '-' || case when user_id < 1000 then lpad(user_id::varchar, 4, '0')
                                                             else user_id::varchar end end as customer_no
from users where role = 'customer'
"""

BACKFILL_CUSTOMER_NO_SQL = """
select user_id,
       case when role = 'customer' and customer_no is null
            then 'CUST-' || year(created_at) || '-' || case when user_id < 1000 then lpad(user_id::varchar, 4, '0')
                                                            else user_id::varchar end
            else customer_no end as customer_no,
       role, created_at
from users
"""

RESOLVE_LOGINS_SQL = """
with logins as (
  select distinct seq, (case when json_valid(body) then json_extract_string(body, '$.email') end) as email from api_requests
  where kind = 'login' and coalesce(case when json_valid(body) then json_type(body) = 'OBJECT' end, false)
), accounts as (
  select rtrim(lower(email), ' ') as folded, min(user_id) as user_id from users group by 1
)
select l.seq, a.user_id,
       case when a.user_id is null then false
            else not (u.role = 'customer' and u.account_status in ('pending', 'rejected', 'inactive')) end as allowed,
       case when a.user_id is null then 'unknown_email'
            when u.role = 'customer' and u.account_status in ('pending', 'rejected', 'inactive') then u.account_status
       end as reason
from logins l left join accounts a on a.folded = rtrim(lower(l.email), ' ')
left join users u on u.user_id = a.user_id
"""


def merge_user_changes(ingested: DataFrame, users: DataFrame, asked: AccountRequests | None = None) -> DataFrame:
    """users after every accepted review, status and profile request, merged by seq.

    Per user and column the highest-seq request that sets it wins, as applying
    the requests one at a time would give: account_status from status requests
    and customer reviews, the profile columns from profile edits, the password
    from approvals or profile edits that carry one. ``updated_at`` moves to
    the time of the user's latest accepted change when some value differs.
    """
    asked = asked or account_requests(ingested, users)
    merged = last_write_wins(ingested, users, asked).tables["users"]
    approved = J.text(F.col("v"), "action") == "approved"
    new_pw = J.text(F.col("v"), "password")
    reviews = accepted_reviews(asked.reviews).select("seq", "ts", F.col("target_id").alias("user_id"),
                                             F.when(approved & (new_pw != ""), new_pw).alias("pw"))
    statuses = asked.statuses.where(F.col("reason").isNull()).select(
        "seq", "ts", F.col("target_id").alias("user_id"), F.lit(None).cast("string").alias("pw")
    )
    profiles = asked.profiles.where(F.col("reason").isNull()).select(
        "seq", "ts", F.col("actor_id").alias("user_id"), F.col("password").alias("pw")
    )
    changes = reviews.unionByName(statuses).unionByName(profiles)
    last_pw = latest_per(changes.where(F.col("pw").isNotNull()).select("user_id", "seq", "pw"), "user_id")
    last_ts = changes.groupBy("user_id").agg(F.max_by("ts", "seq").alias("_ts"))
    j = (
        merged.join(last_pw.select("user_id", F.col("pw").alias("_pw")), "user_id", "left")
        .join(last_ts, "user_id", "left")
        .join(users.select("user_id", *[F.col(c).alias(f"_o_{c}") for c in USER_COLUMNS if c != "user_id"]),
              "user_id", "left")
    )
    new_pw_col = F.coalesce(F.col("_pw"), F.col("password"))
    changed = None
    for c in ["account_status", *PROFILE_COLUMNS, "password"]:
        cur = new_pw_col if c == "password" else F.col(c)
        d = ~cur.eqNullSafe(F.col(f"_o_{c}"))
        changed = d if changed is None else (changed | d)
    upd = F.when(F.coalesce(changed, F.lit(False)), F.col("_ts").cast(TS)).otherwise(F.col("updated_at"))
    return j.select(
        *[new_pw_col.alias(c) if c == "password" else upd.alias(c) if c == "updated_at" else F.col(c)
          for c in USER_COLUMNS]
    )

UNUSED_EMAILS_SQL = f"""
with acc as ({checks.VALIDATE_ACCOUNTS_SQL}),
auth as ({checks.AUTHORIZE_REQUESTS_SQL}),
req as (
  select distinct seq, body from api_requests
  where kind in ('register', 'staff_create_customer', 'admin_create_user')
),
ok as (
  select r.seq, rtrim(lower(case when json_valid(r.body) then json_extract_string(r.body, '$.email') end), ' ')
           as folded_email
  from req r join acc a on a.seq = r.seq join auth z on z.seq = r.seq
  where a.valid and z.allowed
),
held as (select distinct rtrim(lower(email), ' ') as f from users)
select o.seq, o.folded_email,
       (o.folded_email in (select f from held))
       or exists (select 1 from ok p where p.folded_email = o.folded_email and p.seq < o.seq) as taken
from ok o
"""

_CREATION_CTE = f"""
with acc as ({checks.VALIDATE_ACCOUNTS_SQL}),
auth as ({checks.AUTHORIZE_REQUESTS_SQL}),
req as (
  select distinct seq, ts, actor_id, kind, case when json_valid(body) then body end as body from api_requests
  where kind in ('register', 'staff_create_customer', 'admin_create_user')
),
ok as (
  select r.*, rtrim(lower(json_extract_string(r.body, '$.email')), ' ') as folded_email,
         case when r.kind <> 'admin_create_user' then nullif(json_extract_string(r.body, '$.customer_no'), '') end
           as supplied
  from req r join acc a on a.seq = r.seq join auth z on z.seq = r.seq
  where a.valid and z.allowed
),
free as (
  select * from ok o
  where o.folded_email not in (select rtrim(lower(email), ' ') from users)
    and not exists (select 1 from ok p where p.folded_email = o.folded_email and p.seq < o.seq)
),
numbered as (
  select f.*, (select max(user_id) from users) + row_number() over (partition by f.kind = 'admin_create_user' order by f.seq) as user_id,
         case when f.kind = 'admin_create_user' and coalesce(json_extract_string(f.body, '$.role'), '') <> 'customer'
              then 'staff' else 'customer' end as role
  from free f
  where f.supplied is null
     or (f.supplied not in (select customer_no from users where customer_no is not null)
         and not exists (select 1 from free p where p.supplied = f.supplied and p.seq < f.seq))
),
made as (
  select *,
         case when role = 'customer' then coalesce(supplied, 'CUST-' || year(ts) || '-' ||
              case when user_id < 1000 then lpad(user_id::varchar, 4, '0') else user_id::varchar end) end
           as customer_no,
         case when kind = 'register' or role = 'staff' then null else actor_id end as created_by
  from numbered
)
"""

REGISTER_CUSTOMERS_SQL = _CREATION_CTE + """
select seq, user_id::bigint as user_id, json_extract_string(body, '$.email') as email, customer_no,
       created_by::bigint as created_by
from made where kind in ('register', 'staff_create_customer')
"""

CREATE_USERS_SQL = _CREATION_CTE + """
select seq, user_id::bigint as user_id, role,
       case when role = 'customer' then 'verified' else 'active' end as account_status, customer_no,
       created_by::bigint as created_by
from made where kind = 'admin_create_user'
"""

_LEAD_LONG = "try_cast(nullif(regexp_extract(json_extract_string(r.body, '$.{0}'), '^\\s*([+-]?\\d+)', 1), '') as bigint)"

SET_ACCOUNT_STATUS_SQL = f"""
with auth as ({checks.AUTHORIZE_REQUESTS_SQL}),
r as (
  select distinct a.seq, q.ts, case when json_valid(q.body) then q.body end as body
  from auth a join api_requests q on q.seq = a.seq
  where a.kind = 'set_account_status' and a.allowed
),
v as (
  select seq, ts, {_LEAD_LONG.format('user_id')} as user_id, json_extract_string(body, '$.account_status') as st from r
),
ok as (
  select v.* from v join users u on u.user_id = v.user_id
  where st in ('pending', 'verified', 'rejected', 'active', 'inactive')
),
last as (select * from ok qualify row_number() over (partition by user_id order by seq desc) = 1)
select l.user_id, l.st as account_status,
       case when l.st is distinct from u.account_status then l.ts else u.updated_at end as updated_at
from last l join users u on u.user_id = l.user_id
"""

VERIFY_CUSTOMERS_SQL = f"""
with auth as ({checks.AUTHORIZE_REQUESTS_SQL}),
r as (
  select distinct a.seq, q.ts, q.actor_id, case when json_valid(q.body) then q.body end as body
  from auth a join api_requests q on q.seq = a.seq
  where a.kind = 'verify_customer' and a.allowed
),
v as (
  select seq, ts, actor_id, {_LEAD_LONG.format('user_id')} as user_id,
         json_extract_string(body, '$.action') as action, json_extract_string(body, '$.remarks') as remarks
  from r
),
ok as (
  select v.* from v where user_id is not null and user_id <> 0 and action in ('approved', 'rejected')
    and user_id in (select user_id from users)
)
select ((select max(log_id) from verification_logs) + row_number() over (order by seq))::bigint as log_id,
       user_id, actor_id as reviewed_by, action, coalesce(remarks, '') as remarks, ts as action_date
from ok
"""

UPDATE_PROFILES_SQL = f"""
with auth as ({checks.AUTHORIZE_REQUESTS_SQL}),
r as (
  select distinct a.seq, q.actor_id, case when json_valid(q.body) then q.body end as body
  from auth a join api_requests q on q.seq = a.seq
  where a.kind = 'update_profile' and a.allowed
),
v as (
  select seq, actor_id,
         json_extract_string(body, '$.firstname') as fn, json_extract_string(body, '$.middlename') as mn,
         json_extract_string(body, '$.lastname') as ln, json_extract_string(body, '$.gender') as g,
         json_extract_string(body, '$.age') as age, json_extract_string(body, '$.contact_number') as cn,
         {_LEAD_LONG.format('age')} as age_value
  from r
),
ok as (
  select * from v
  where coalesce(fn, '') <> '' and coalesce(ln, '') <> '' and coalesce(g, '') <> '' and coalesce(cn, '') <> ''
    and coalesce(age, '') <> '' and age_value between 1 and 120 and g in ('Male', 'Female', 'Other')
),
last as (select * from ok qualify row_number() over (partition by actor_id order by seq desc) = 1)
select actor_id as user_id,
       regexp_replace(fn, '^\\s+|\\s+$', '', 'g') as firstname,
       nullif(regexp_replace(coalesce(mn, ''), '^\\s+|\\s+$', '', 'g'), '') as middlename,
       regexp_replace(ln, '^\\s+|\\s+$', '', 'g') as lastname,
       g as gender, age_value::integer as age,
       regexp_replace(cn, '^\\s+|\\s+$', '', 'g') as contact_number
from last
"""

NOTIFY_ADMINS_SQL = _CREATION_CTE + """
select ((select max(notification_id) from notifications)
        + row_number() over (order by m.seq, a.user_id))::bigint as notification_id,
       m.seq, a.user_id,
       'New customer account "' || json_extract_string(m.body, '$.firstname') || ' '
         || json_extract_string(m.body, '$.lastname') || '" awaiting verification.' as message,
       false as is_read, m.ts as created_at
from made m, (select user_id from users where role = 'admin') a
where m.role = 'customer'
"""

LAST_WRITE_WINS_SQL = f"""
with auth as ({checks.AUTHORIZE_REQUESTS_SQL}),
r as (
  select distinct a.seq, a.kind, q.actor_id, case when json_valid(q.body) then q.body end as body
  from auth a join api_requests q on q.seq = a.seq
  where a.kind in ('set_account_status', 'verify_customer') and a.allowed
),
st as (
  select seq, {_LEAD_LONG.format('user_id')} as user_id, json_extract_string(body, '$.account_status') as s
  from r where kind = 'set_account_status'
),
rv as (
  select seq, {_LEAD_LONG.format('user_id')} as user_id, json_extract_string(body, '$.action') as action
  from r where kind = 'verify_customer'
),
changes as (
  select seq, user_id, s from st
  where s in ('pending', 'verified', 'rejected', 'active', 'inactive') and user_id in (select user_id from users)
  union all
  select seq, user_id, case when action = 'approved' then 'verified' else 'rejected' end from rv
  where user_id <> 0 and action in ('approved', 'rejected')
    and user_id in (select user_id from users where role = 'customer')
),
last_status as (select * from changes qualify row_number() over (partition by user_id order by seq desc) = 1),
prof as ({UPDATE_PROFILES_SQL})
select u.user_id, coalesce(s.s, u.account_status) as account_status,
       case when p.user_id is null then u.firstname else p.firstname end as firstname,
       case when p.user_id is null then u.middlename else p.middlename end as middlename,
       case when p.user_id is null then u.lastname else p.lastname end as lastname,
       case when p.user_id is null then u.gender else p.gender end as gender,
       case when p.user_id is null then u.age else p.age end as age,
       case when p.user_id is null then u.contact_number else p.contact_number end as contact_number
from users u left join last_status s on s.user_id = u.user_id left join prof p on p.user_id = u.user_id
"""
