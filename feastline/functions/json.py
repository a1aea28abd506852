"""Field access on JSON request bodies held as Spark variants.

A body is parsed once with ``try_parse_json``. Field values are read back as
text (numbers rendered in decimal, strings unquoted with escapes decoded), and
the JSON type is kept alongside where the rules depend on it, for example to
tell the number 0 from the string "0".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_body(body: Column | str) -> Column:
    """Variant of the body; null when it is not valid JSON."""
    body = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(body)


def is_object(v: Column) -> Column:
    """True when the parsed body is a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def _path(key: str) -> str:
    return f"$.{key}"


def text(v: Column, key: str) -> Column:
    """The field as text; null when absent or JSON null."""
    return F.try_variant_get(v, _path(key), "string")


def jtype(v: Column, key: str) -> Column:
    """The field's JSON type: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    VOID (JSON null), OBJECT<...> or ARRAY<...>; null when the key is absent."""
    return F.schema_of_variant(F.try_variant_get(v, _path(key), "variant"))


def has_key(v: Column, key: str) -> Column:
    """True when the key is present, whatever its value (JSON null included)."""
    return jtype(v, key).isNotNull()


def is_number_type(t: Column) -> Column:
    return t.startswith("BIGINT") | t.startswith("DECIMAL") | t.startswith("DOUBLE") | t.startswith(
        "INT"
    ) | t.startswith("FLOAT")


def is_missing(v: Column, key: str, zero_missing: bool = False) -> Column:
    """Missing: absent, JSON null or ''; with ``zero_missing`` also numeric 0."""
    t = text(v, key)
    missing = t.isNull() | (t == "")
    if zero_missing:
        num_zero = is_number_type(jtype(v, key)) & (t.try_cast("double") == 0)
        missing = missing | F.coalesce(num_zero, F.lit(False))
    return missing


def truthy(v: Column, key: str) -> Column:
    """JavaScript truthiness: JSON true, a non-zero number or a non-empty string.

    Absent, null, false, 0 and '' are false; objects and arrays are true.
    """
    t = jtype(v, key)
    s = text(v, key)
    return (
        F.when(t.isNull() | (t == "VOID"), F.lit(False))
        .when(t == "BOOLEAN", s == "true")
        .when(is_number_type(t), F.coalesce(s.try_cast("double") != 0, F.lit(False)))
        .when(t == "STRING", s != "")
        .otherwise(F.lit(True))
    )
