"""Integrity rules the schema declares but Parquet does not enforce.

Each check is one pass per table: required columns, enum domains and length
limits are evaluated together per row and exploded into violations; repeated
unique values come from one aggregate per column; dangling references from one
anti join per reference. Quarantine flags every row with all its reasons
without dropping or capping anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feastline.functions.text import fold
from feastline.operators.common import lookup, stored
from feastline.operators.ledger import booking_totals
from feastline.schema import ENUMS, MAX_LENGTH, PRIMARY_KEY, REFERENCES, REQUIRED_COLUMNS, SCHEMAS, STATE_TABLES, UNIQUE_TEXT


def _domain_rules(name: str) -> list[tuple[str, str, Column]]:
    """(column, rule, violated?) for one table's required, enum and length rules."""
    rules = []
    for c in SCHEMAS[name].fieldNames():
        if c in REQUIRED_COLUMNS[name]:
            rules.append((c, "null", F.col(c).isNull()))
        if (name, c) in ENUMS:
            rules.append((c, "enum", F.col(c).isNotNull() & ~F.col(c).isin(ENUMS[(name, c)])))
        if (name, c) in MAX_LENGTH:
            rules.append((c, "length", F.coalesce(F.length(c) > MAX_LENGTH[(name, c)], F.lit(False))))
    return rules


def _domain_reasons(name: str) -> Column:
    """Array of 'rule:column' for the rules a row breaks."""
    return F.array_compact(F.array(*[F.when(v, F.lit(f"{r}:{c}")) for c, r, v in _domain_rules(name)]))


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_key, column_name, rule for every broken domain rule."""
    out = None
    for name in STATE_TABLES:
        key = PRIMARY_KEY[name]
        viol = F.array_compact(
            F.array(*[F.when(v, F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"))) for c, r, v in _domain_rules(name)])
        )
        one = tables[name].select(F.col(key).cast("bigint").alias("row_key"), F.explode(viol).alias("_v")).select(
            F.lit(name).alias("table_name"), "row_key", "_v.column_name", "_v.rule"
        )
        out = one if out is None else out.unionByName(one)
    return out


def _unique_columns(name: str) -> list[tuple[str, Column]]:
    cols = [(PRIMARY_KEY[name], F.col(PRIMARY_KEY[name]).cast("string"))]
    cols += [(c, fold(c)) for t, c in UNIQUE_TEXT if t == name]
    return cols


def duplicate_values(tables: dict[str, DataFrame], name: str, column: str, value: Column) -> DataFrame:
    """Compared values held by more than one row of a unique column; nulls never clash."""
    return (
        tables[name].select(value.alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, value, rows for repeated unique values."""
    out = None
    for name in STATE_TABLES:
        for column, value in _unique_columns(name):
            one = duplicate_values(tables, name, column, value).select(
                F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "value", F.col("rows").cast("bigint")
            )
            out = one if out is None else out.unionByName(one)
    return out


def dangling(tables: dict[str, DataFrame], table: str, column: str, parent: str, parent_key: str) -> DataFrame:
    """Rows of ``table`` whose non-null ``column`` names no ``parent`` row."""
    keys = tables[parent].select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull()).distinct()
    child = tables[table].where(F.col(column).isNotNull())
    return child.join(keys, column, "left_anti")


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """reference, row_key, value for every dangling reference; null references pass."""
    out = None
    for table, column, parent, parent_key, _ in REFERENCES:
        one = dangling(tables, table, column, parent, parent_key).select(
            F.lit(f"{table}.{column}").alias("reference"),
            F.col(PRIMARY_KEY[table]).cast("bigint").alias("row_key"),
            F.col(column).cast("bigint").alias("value"),
        )
        out = one if out is None else out.unionByName(one)
    return out


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts per (table_name, column_name, rule), clean combinations omitted."""
    dom = check_domains(tables).groupBy("table_name", "column_name", "rule").agg(
        F.count(F.lit(1)).alias("violations")
    )
    uni = check_unique(tables).groupBy("table_name", "column_name").agg(F.sum("rows").alias("violations")).select(
        "table_name", "column_name", F.lit("unique").alias("rule"), "violations"
    )
    fk = (
        check_foreign_keys(tables)
        .groupBy("reference")
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(
            F.split("reference", r"\.")[0].alias("table_name"),
            F.split("reference", r"\.")[1].alias("column_name"),
            F.lit("foreign_key").alias("rule"),
            "violations",
        )
    )
    totals = booking_totals(tables["bookings"], tables["booking_items"]).withColumnRenamed("total_amount", "_lines")
    stale = (
        tables["bookings"].select("booking_id", "total_amount").join(totals, "booking_id", "inner")
        .where(F.col("total_amount") != F.col("_lines"))
        .groupBy()
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("bookings").alias("table_name"), F.lit("total_amount").alias("column_name"),
                F.lit("stale_total").alias("rule"), "violations")
    )
    out = dom.unionByName(uni).unionByName(fk).unionByName(stale)
    return out.where(F.col("violations") > 0).select(
        "table_name", "column_name", "rule", F.col("violations").cast("bigint")
    )


def flag_rows(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """The table's rows with ``reasons``: every rule the row breaks (empty when clean).

    Repeated and dangling values are found from their columns alone and stored, so
    the rows themselves need not move as long as these values are few.
    """
    df = tables[name].withColumn("reasons", _domain_reasons(name))
    for column, value in _unique_columns(name):
        dup = stored(duplicate_values(tables, name, column, value).select(
            F.col("value").alias(f"_dup_{column}"), F.lit(True).alias(f"_hit_{column}")
        ))
        df = lookup(df.withColumn("_value", value), "_value", dup, f"_dup_{column}", {f"_hit_{column}": f"_hit_{column}"})
        df = df.withColumn(
            "reasons",
            F.when(F.col(f"_hit_{column}"), F.array_append("reasons", F.lit(f"unique:{column}"))).otherwise(F.col("reasons")),
        ).drop("_value", f"_hit_{column}")
    for table, column, parent, parent_key, _ in REFERENCES:
        if table != name:
            continue
        named = tables[table].select(F.col(column).alias(f"_fk_{column}")).where(F.col(f"_fk_{column}").isNotNull()).distinct()
        keys = tables[parent].select(F.col(parent_key).alias(f"_fk_{column}"))
        missing = stored(named.join(keys, f"_fk_{column}", "left_anti").withColumn(f"_fk_hit_{column}", F.lit(True)))
        df = lookup(df, column, missing, f"_fk_{column}", {f"_fk_hit_{column}": f"_fk_hit_{column}"})
        bad = F.col(f"_fk_hit_{column}")
        df = df.withColumn(
            "reasons", F.when(bad, F.array_append("reasons", F.lit(f"foreign_key:{column}"))).otherwise(F.col("reasons"))
        ).drop(f"_fk_hit_{column}")
    return df


def quarantine(tables: dict[str, DataFrame], name: str) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with their reasons) of one table."""
    flagged = flag_rows(tables, name)
    cols = SCHEMAS[name].fieldNames()
    clean = flagged.where(F.size("reasons") == 0).select(*cols)
    held = flagged.where(F.size("reasons") > 0).select(*cols, "reasons")
    return clean, held


def quarantine_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, clean_rows, quarantined_rows for every table."""
    out = None
    for name in STATE_TABLES:
        flagged = flag_rows(tables, name)
        one = flagged.agg(
            F.count_if(F.size("reasons") == 0).cast("bigint").alias("clean_rows"),
            F.count_if(F.size("reasons") > 0).cast("bigint").alias("quarantined_rows"),
        ).select(F.lit(name).alias("table_name"), "clean_rows", "quarantined_rows")
        out = one if out is None else out.unionByName(one)
    return out


def cascade_delete(tables: dict[str, DataFrame], doomed_users: DataFrame) -> dict[str, DataFrame]:
    """Remove users and, transitively, what depends on them; null set-null references.

    ``doomed_users`` has one column, ``user_id``. Catalog tables are unchanged
    and stored totals are not recomputed.
    """
    gone = doomed_users.select("user_id").distinct()
    out = dict(tables)

    def drop_by(df: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
        return df.join(keys.select(F.col(key).alias(column)), column, "left_anti")

    def null_by(df: DataFrame, column: str) -> DataFrame:
        j = lookup(df, column, gone.withColumn("_gone", F.lit(True)), "user_id", {"_gone": "_gone"})
        return j.select(
            *[F.when(F.col("_gone"), F.lit(None).cast("bigint")).otherwise(F.col(c)).alias(c) if c == column else F.col(c)
              for c in df.columns]
        )

    users = drop_by(tables["users"], "user_id", gone, "user_id")
    out["users"] = null_by(users, "created_by")
    logs = drop_by(tables["verification_logs"], "user_id", gone, "user_id")
    out["verification_logs"] = drop_by(logs, "reviewed_by", gone, "user_id")
    out["notifications"] = drop_by(tables["notifications"], "user_id", gone, "user_id")
    bookings = drop_by(tables["bookings"], "customer_id", gone, "user_id")
    removed_bookings = tables["bookings"].join(gone.select(F.col("user_id").alias("customer_id")), "customer_id", "left_semi").select("booking_id")
    out["bookings"] = null_by(bookings, "handled_by")
    out["booking_items"] = drop_by(tables["booking_items"], "booking_id", removed_bookings, "booking_id")
    pays = drop_by(tables["payments"], "booking_id", removed_bookings, "booking_id")
    out["payments"] = drop_by(pays, "recorded_by", gone, "user_id")
    return out


def _domains_sql() -> str:
    parts = []
    for name in STATE_TABLES:
        key = PRIMARY_KEY[name]
        for c in SCHEMAS[name].fieldNames():
            if c in REQUIRED_COLUMNS[name]:
                parts.append(f"select '{name}' as table_name, {key}::bigint as row_key, '{c}' as column_name, "
                             f"'null' as rule from {name} where {c} is null")
            if (name, c) in ENUMS:
                domain = ", ".join(f"'{v}'" for v in ENUMS[(name, c)])
                parts.append(f"select '{name}', {key}::bigint, '{c}', 'enum' from {name} "
                             f"where {c} is not null and {c} not in ({domain})")
            if (name, c) in MAX_LENGTH:
                parts.append(f"select '{name}', {key}::bigint, '{c}', 'length' from {name} "
                             f"where length({c}) > {MAX_LENGTH[(name, c)]}")
    return "\nunion all\n".join(parts)


def _unique_sql() -> str:
    parts = []
    for name in STATE_TABLES:
        key = PRIMARY_KEY[name]
        parts.append(f"select '{name}' as table_name, '{key}' as column_name, {key}::varchar as value, "
                     f"count(*)::bigint as rows from {name} where {key} is not null group by 3 having count(*) > 1")
        for t, c in UNIQUE_TEXT:
            if t == name:
                parts.append(f"select '{name}', '{c}', rtrim(lower({c}), ' '), count(*)::bigint from {name} "
                             f"where {c} is not null group by 3 having count(*) > 1")
    return "\nunion all\n".join(parts)


def _foreign_keys_sql() -> str:
    parts = []
    for table, column, parent, parent_key, _ in REFERENCES:
        parts.append(
            f"select '{table}.{column}' as reference, c.{PRIMARY_KEY[table]}::bigint as row_key, "
            f"c.{column}::bigint as value from {table} c where c.{column} is not null and not exists "
            f"(select 1 from {parent} p where p.{parent_key} = c.{column})"
        )
    return "\nunion all\n".join(parts)


# Reference SQL (DuckDB dialect), generated from the same constraint metadata.
CHECK_DOMAINS_SQL = _domains_sql()
CHECK_UNIQUE_SQL = _unique_sql()
CHECK_FOREIGN_KEYS_SQL = _foreign_keys_sql()

INTEGRITY_REPORT_SQL = f"""
with d as ({CHECK_DOMAINS_SQL}),
u as ({CHECK_UNIQUE_SQL}),
f as ({CHECK_FOREIGN_KEYS_SQL}),
stale as (
  select count(*)::bigint as n from bookings b
  left join (select booking_id, sum(subtotal) as t from booking_items group by 1) i on i.booking_id = b.booking_id
  where b.total_amount <> coalesce(i.t, 0)
)
select table_name, column_name, rule, count(*)::bigint as violations from d group by 1, 2, 3
union all
select table_name, column_name, 'unique', sum(rows)::bigint from u group by 1, 2
union all
select split_part(reference, '.', 1), split_part(reference, '.', 2), 'foreign_key', count(*)::bigint from f
group by 1, 2
union all
select 'bookings', 'total_amount', 'stale_total', n from stale where n > 0
"""

CASCADE_DELETE_SQL = """
with gone as (select user_id from users where role = 'customer' and account_status = 'rejected'),
dropped as (select booking_id from bookings b where exists (select 1 from gone g where g.user_id = b.customer_id))
select 'users' as table_name, count(*)::bigint as rows from users x
  where not exists (select 1 from gone g where g.user_id = x.user_id)
union all select 'verification_logs', count(*) from verification_logs x
  where not exists (select 1 from gone g where g.user_id = x.user_id or g.user_id = x.reviewed_by)
union all select 'service_categories', count(*) from service_categories
union all select 'services', count(*) from services
union all select 'bookings', count(*) from bookings x
  where not exists (select 1 from gone g where g.user_id = x.customer_id)
union all select 'booking_items', count(*) from booking_items x
  where not exists (select 1 from dropped d where d.booking_id = x.booking_id)
union all select 'payments', count(*) from payments x
  where not exists (select 1 from dropped d where d.booking_id = x.booking_id)
    and not exists (select 1 from gone g where g.user_id = x.recorded_by)
union all select 'notifications', count(*) from notifications x
  where not exists (select 1 from gone g where g.user_id = x.user_id)
"""


def _quarantine_sql() -> str:
    parts = []
    for name in STATE_TABLES:
        conds = []
        for c in SCHEMAS[name].fieldNames():
            if c in REQUIRED_COLUMNS[name]:
                conds.append(f"x.{c} is null")
            if (name, c) in ENUMS:
                domain = ", ".join(f"'{v}'" for v in ENUMS[(name, c)])
                conds.append(f"(x.{c} is not null and x.{c} not in ({domain}))")
            if (name, c) in MAX_LENGTH:
                conds.append(f"coalesce(length(x.{c}) > {MAX_LENGTH[(name, c)]}, false)")
        key = PRIMARY_KEY[name]
        conds.append(f"x.{key} in (select {key} from {name} where {key} is not null group by 1 having count(*) > 1)")
        for t, c in UNIQUE_TEXT:
            if t == name:
                conds.append(
                    f"rtrim(lower(x.{c}), ' ') in (select rtrim(lower({c}), ' ') from {name} where {c} is not null "
                    f"group by 1 having count(*) > 1)"
                )
        for table, column, parent, parent_key, _ in REFERENCES:
            if table == name:
                conds.append(
                    f"(x.{column} is not null and not exists (select 1 from {parent} p where p.{parent_key} = x.{column}))"
                )
        flag = " or ".join(conds)
        parts.append(
            f"select '{name}' as table_name, count(*) filter (where not coalesce({flag}, false))::bigint as clean_rows, "
            f"count(*) filter (where coalesce({flag}, false))::bigint as quarantined_rows from {name} x"
        )
    return "\nunion all\n".join(parts)


QUARANTINE_TABLES_SQL = _quarantine_sql()
