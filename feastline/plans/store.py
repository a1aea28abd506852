"""Snapshot publishing: one batch's outcome becomes visible all at once.

Layout below a root folder:

* ``<table>/batch=<id>/`` holds a table's new snapshot, or only the rows that
  the batch added to it;
* ``_manifests/batch=<id>/`` lists, per table, the folders that make it up.

Readers follow the manifest with the highest batch id, so they see either the
previous or the new state of every table. Writing the manifest is the commit
point; a batch id that already has a manifest is not published again, which
makes retries of a batch harmless. Files being read are never overwritten:
each batch writes new folders.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from feastline.plans.parallel import run_all
from feastline.schema import PRIMARY_KEY, SCHEMAS, STATE_TABLES
from feastline.sources.tables import table_path

MANIFEST_SCHEMA = "table_name string, paths array<string>"


@dataclass
class BatchResult:
    """What a batch job produced: its report, replaced tables, appended rows, rejects."""

    output: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    appends: dict[str, DataFrame] = field(default_factory=dict)
    rejects: DataFrame | None = None
    # Per changed row its key, its new values, and the seq and ts of the request that set them.
    changes: DataFrame | None = None

    def after(self, name: str, before: DataFrame) -> DataFrame:
        """A table as the job leaves it, given how it was before."""
        whole = self.tables.get(name, before)
        return whole.unionByName(self.appends[name], allowMissingColumns=True) if name in self.appends else whole


class SnapshotStore:
    """The state tables of one lake folder, versioned by batch id."""

    def __init__(self, spark: SparkSession, root: str, base_dir: str | None = None):
        self.spark = spark
        self.root = root
        self.base_dir = base_dir
        self._known: tuple[list[int], dict[str, list[str]]] | None = None

    def _manifests(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA + ", batch long").json(os.path.join(self.root, "_manifests"))
        except AnalysisException:
            return None

    def _load(self) -> tuple[list[int], dict[str, list[str]]]:
        """Published batch ids and the latest manifest, read once per publish."""
        if self._known is None:
            m = self._manifests()
            paths = {t: [table_path(self.base_dir, t)] for t in STATE_TABLES} if self.base_dir else {}
            batches: list[int] = []
            if m is not None:
                rows = m.collect()
                batches = sorted({r["batch"] for r in rows})
                if batches:
                    for r in rows:
                        if r["batch"] == batches[-1]:
                            paths[r["table_name"]] = list(r["paths"])
            self._known = (batches, paths)
        return self._known

    def published_batches(self) -> list[int]:
        return list(self._load()[0])

    def current_paths(self) -> dict[str, list[str]]:
        return dict(self._load()[1])

    def read(self, name: str) -> DataFrame:
        paths = self.current_paths().get(name)
        if not paths:
            return self.spark.createDataFrame([], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(*paths)

    def publish(self, batch_id: int, tables: dict[str, DataFrame], appends: dict[str, DataFrame] | None = None) -> DataFrame:
        """Write a batch's tables and switch readers to them; no-op for a published id.

        ``tables`` replace whole tables; ``appends`` add a folder of new rows to
        the folders already stored, skipping rows whose key is stored.
        """
        appends = appends or {}
        if batch_id in self.published_batches():
            return self.counts()
        self._known = None
        current = self.current_paths()
        new_paths = dict(current)
        writes = []
        for name, df in tables.items():
            target = os.path.join(self.root, name, f"batch={batch_id}")
            out = df.select(*SCHEMAS[name].fieldNames())
            writes.append(lambda out=out, target=target: out.write.mode("overwrite").parquet(target))
            new_paths[name] = [target]
        for name, df in appends.items():
            key = PRIMARY_KEY[name]
            rows = df.select(*SCHEMAS[name].fieldNames())
            # New keys sit above the stored ones except when a batch is retried,
            # so only stored keys from the batch's smallest key up can clash;
            # the bound lets Parquet statistics skip the older row groups.
            low = rows.agg(F.min(key).alias("lo")).scalar()
            stored = self.read(name).select(key).where(F.col(key) >= low)
            delta = rows.join(stored, key, "left_anti")
            target = os.path.join(self.root, name, f"batch={batch_id}")
            writes.append(lambda delta=delta, target=target: delta.write.mode("overwrite").parquet(target))
            new_paths[name] = list(current.get(name, [])) + [target]
        # Table folders first, all side by side; the manifest last, as the commit point.
        run_all(writes)
        manifest = self.spark.createDataFrame(
            [(name, paths) for name, paths in sorted(new_paths.items())], MANIFEST_SCHEMA
        )
        manifest.coalesce(1).write.mode("overwrite").json(os.path.join(self.root, "_manifests", f"batch={batch_id}"))
        self._known = None
        return self.counts()

    def counts(self) -> DataFrame:
        """(table_name, rows) of what readers see now."""
        out = None
        paths = self.current_paths()
        for name in STATE_TABLES:
            if name not in paths:
                continue
            one = self.read(name).groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").alias("rows"))
            out = one if out is None else out.unionByName(one)
        return out


def publish_result(store: SnapshotStore, batch_id: int, result: BatchResult, name: str) -> DataFrame:
    """Publish a job's tables, write its rejects and report, and return the report as written."""
    spark = store.spark
    base = os.path.join(store.root, "_results", name, f"batch={batch_id}")
    out = os.path.join(base, "output")
    side = [lambda: result.output.write.mode("overwrite").parquet(out)]
    if result.rejects is not None:
        side.append(lambda: result.rejects.write.mode("overwrite").parquet(os.path.join(base, "rejects")))
    run_all(side)
    store.publish(batch_id, result.tables, result.appends)
    return spark.read.parquet(out)
