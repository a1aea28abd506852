"""Bulk export to and import from a relational database over JDBC.

Reads are split into parallel slices by primary-key range; the bounds come
from the key's min and max in the database, so sparse and very large keys
are covered and no row falls between slices. Values are cast back to the
lake schemas on import.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feastline.schema import PRIMARY_KEY, SCHEMAS


def export_table(df: DataFrame, url: str, name: str, properties: dict[str, str] | None = None) -> None:
    """Replace the database table ``name`` with ``df``'s rows."""
    df.select(*SCHEMAS[name].fieldNames()).write.mode("overwrite").jdbc(url, name, properties=properties or {})


def import_table(spark: SparkSession, url: str, name: str, slices: int,
                 properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table in ``slices`` parallel key ranges and cast it to the lake schema."""
    props = properties or {}
    key = PRIMARY_KEY[name]
    bounds = spark.read.jdbc(url, f"(select min({key}) lo, max({key}) hi from {name}) b", properties=props).first()
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, name, properties=props)
    else:
        df = spark.read.jdbc(
            url, name, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
            numPartitions=slices, properties=props,
        )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
