"""Exactly-once table state for ``foreachBatch`` streaming jobs.

A micro-batch writes each table it changes to fresh folders, then commits by
writing a manifest that maps every table to its Parquet folders. The manifest
folder is named after the batch id, so:

* readers always see the tables of the newest fully committed batch;
* a batch replayed after a failure first checks the newest commit and does
  nothing if it was already applied (no double counting);
* a batch that died half-way leaves only unreferenced folders behind.

A table is either a list of folders (a small table replaced whole holds one;
``append`` adds one per call) or a set of *slots*: disjoint parts keyed by a
slot value such as an event date or a hash bucket. Replacing slots rewrites
only the slots a batch touched and keeps the folders of all others, so the
manifest stays bounded by the number of slots however long a stream runs.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liveviews.sources.store import list_children, path_exists

COMMITS = "_commits"
SLOT = "__slot"
NULL_SLOT = "__HIVE_DEFAULT_PARTITION__"


def _commit_order(name: str) -> tuple[int, int]:
    batch, sub = name.split("-")[0].split(".")
    return int(batch), int(sub)


class BatchStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifest: dict | None = None
        self._last: int | None = None
        self._sub = 0
        self._pending: dict = {}
        self._token = uuid.uuid4().hex[:8]
        self._cached: list[DataFrame] = []

    # --- frames of one batch -------------------------------------------------
    def cached(self, df: DataFrame) -> DataFrame:
        """``df`` kept in executor storage until :meth:`release`."""
        self._cached.append(df.persist())
        return df

    def release(self) -> None:
        """Free the frames that the current batch kept."""
        for df in self._cached:
            df.unpersist()
        self._cached = []

    # --- reading -----------------------------------------------------------
    def _load(self) -> None:
        commits = [c for c in list_children(self.spark, f"{self.root}/{COMMITS}") if "-" in c]
        commits = [c for c in commits if path_exists(self.spark, f"{self.root}/{COMMITS}/{c}/_SUCCESS")]
        if not commits:
            self._manifest, self._last, self._sub = {}, -1, 0
            return
        newest = max(commits, key=_commit_order)
        text = self.spark.read.text(f"{self.root}/{COMMITS}/{newest}").first()[0]
        self._manifest = json.loads(text)
        self._last, self._sub = _commit_order(newest)

    @property
    def last_batch(self) -> int:
        if self._last is None:
            self._load()
        return self._last

    def manifest(self) -> dict:
        if self._manifest is None:
            self._load()
        return self._manifest

    def _entry(self, table: str):
        return self._pending.get(table, self.manifest().get(table))

    def paths(self, table: str, slots: Iterable[str] | None = None) -> list[str]:
        entry = self._entry(table)
        if entry is None:
            return []
        if isinstance(entry, dict):
            if slots is None:
                return list(entry.values())
            return [entry[s] for s in slots if s in entry]
        return list(entry)

    def slots(self, table: str) -> list[str]:
        entry = self._entry(table)
        return list(entry) if isinstance(entry, dict) else []

    def read(self, table: str, schema: T.StructType | None = None, slots: Iterable[str] | None = None) -> DataFrame | None:
        paths = self.paths(table, slots)
        if not paths:
            if slots is not None and schema is not None and self._entry(table) is not None:
                return self.spark.createDataFrame([], schema)
            return None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)

    # --- writing -----------------------------------------------------------
    def _new_path(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/b={batch_id:012d}-{uuid.uuid4().hex[:12]}"

    def replace(self, table: str, df: DataFrame, batch_id: int) -> None:
        path = self._new_path(table, batch_id)
        df.write.mode("error").parquet(path)
        self._pending[table] = [path]

    def append(self, table: str, df: DataFrame, batch_id: int) -> None:
        path = self._new_path(table, batch_id)
        df.write.mode("error").parquet(path)
        self._pending[table] = self.paths(table) + [path]

    def replace_slots(self, table: str, df: DataFrame, slot: F.Column, touched: Iterable[str], batch_id: int) -> None:
        """Rewrite the slots listed in ``touched`` with the rows of ``df`` in
        them (``slot`` computes a row's slot); other slots keep their folders.
        A touched slot left without rows disappears."""
        touched = set(touched)
        path = self._new_path(table, batch_id)
        # Rebalancing by slot lets adaptive execution write few files per slot:
        # small slots are coalesced, a very large slot is split across tasks.
        slotted = df.withColumn(SLOT, slot.cast("string")).hint("rebalance", SLOT)
        slotted.write.mode("error").partitionBy(SLOT).parquet(path)
        written = {
            name.split("=", 1)[1]: f"{path}/{name}"
            for name in list_children(self.spark, path)
            if name.startswith(f"{SLOT}=")
        }
        entry = self._entry(table)
        kept = {s: p for s, p in (entry.items() if isinstance(entry, dict) else []) if s not in touched and s not in written}
        kept.update(written)
        self._pending[table] = kept

    def commit(self, batch_id: int) -> None:
        """Publish the pending tables as the state after ``batch_id``.

        Committing again for the last batch id (a refresh between batches)
        stacks a newer commit on the same batch id.
        """
        sub = self._sub + 1 if batch_id == self.last_batch else 0
        manifest = dict(self.manifest())
        manifest.update(self._pending)
        marker = f"{self.root}/{COMMITS}/{batch_id:012d}.{sub:06d}-{self._token}"
        self.spark.createDataFrame([(json.dumps(manifest),)], "m string").coalesce(1).write.mode("error").text(marker)
        self._manifest, self._last, self._sub, self._pending = manifest, batch_id, sub, {}


def slot_value(value) -> str:
    """Slot name of a Python value as Spark writes it in a partition folder."""
    return NULL_SLOT if value is None else str(value)
