"""A copy of the tables that may leave the business: no names, contact details or free text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feastline.functions.text import fold

REPLACED = ["customer_no", "firstname", "middlename", "lastname", "contact_number", "email"]

# Free text that may name people or places, per table.
EMPTIED = {
    "users": ["password"],
    "bookings": ["venue_address"],
    "verification_logs": ["remarks"],
    "payments": ["reference_no"],
    "notifications": ["message"],
}


def invented(value: Column, secret: str, column: str) -> Column:
    """Twenty letters and digits that stand for a value of a column.

    They come from a keyed hash of 96 bits, so different values practically
    never meet, the letters survive folding, and nobody can look for a likely
    original without the secret. Null and '' stay.
    """
    inner = F.sha2(F.concat(F.lit(f"{secret}\n{column}\n"), value), 256)
    digest = F.sha2(F.concat(F.lit(secret), inner), 256)
    parts = [F.lpad(F.lower(F.conv(F.substring(digest, at, 12), 16, 36)), 10, "0") for at in (1, 13)]
    return F.when(value == "", value).otherwise(F.concat(*parts))


def shareable(name: str, table: DataFrame, secret: str) -> DataFrame:
    """A table with its people made up and its free text emptied; keys, numbers and dates stay."""
    new: dict[str, Column] = {c: F.when(F.col(c).isNotNull(), F.lit("")) for c in EMPTIED.get(name, [])}
    if name == "users":
        new |= {c: invented(F.col(c), secret, c) for c in REPLACED}
        email = invented(fold("email"), secret, "email")
        new["email"] = F.when(email == "", email).otherwise(F.concat(email, F.lit("@example.invalid")))
    return table.select(*[new[c].alias(c) if c in new else F.col(c) for c in table.columns])
