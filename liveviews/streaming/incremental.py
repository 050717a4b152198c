"""Incremental maintenance of stored tables inside ``foreachBatch``.

The current rows of an event table are stored in day slots (by event date).
A micro-batch is upserted by rewriting only the days that gain, lose or
change a row; the rows it changed (old and new versions) then drive which
parts of each view are recomputed:

* views keyed by time (hours, windows, days) are recomputed for whole touched
  days, reading only the days of current rows they depend on;
* views keyed by something else (page, product, session, sensor) recompute
  the affected groups from the current rows of those groups and replace them
  in hash-bucket slots.

Collected to the driver are only lists of touched slot names (days or
buckets), never rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liveviews.sources.current import latest_versions
from liveviews.streaming.batch_store import BatchStore, slot_value

HASH_BUCKETS = 32


def day_slot(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c).cast("string")


def bucket_slot(keys: Sequence[str], buckets: int = HASH_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("string")


def distinct_slots(df: DataFrame, slot: Column) -> list[str]:
    return sorted(slot_value(r[0]) for r in df.select(slot.alias("s")).distinct().collect())


def neighbour_days(days: Sequence[str], before: int = 0, after: int = 0) -> list[str]:
    """Days widened by ``before`` / ``after`` days (the NULL slot is kept as is)."""
    out = set()
    for d in days:
        try:
            base = date.fromisoformat(d)
        except ValueError:
            out.add(d)
            continue
        for k in range(-before, after + 1):
            out.add((base + timedelta(days=k)).isoformat())
    return sorted(out)


def upsert_by_day(
    store: BatchStore, table: str, schema: T.StructType, key: str, time_col: str, batch: DataFrame, batch_id: int
) -> DataFrame:
    """Merge ``batch`` into the day-slotted latest-version table. Returns the
    new winning versions and the stored versions they replaced."""
    slot = day_slot(time_col)
    incoming = store.cached(latest_versions(batch, key))
    if store.read(table, schema) is None:
        store.replace_slots(table, incoming, slot, distinct_slots(incoming, slot), batch_id)
        return incoming, incoming.limit(0)
    stored = store.read(table, schema)
    # Locate stored versions of the incoming keys with a key-and-time scan only.
    hit_slots = distinct_slots(stored.select(key, time_col).join(incoming.select(key), key, "left_semi"), slot)
    old = (
        store.read(table, schema, slots=hit_slots).join(incoming.select(key), key, "left_semi")
        if hit_slots
        else None
    )
    if old is None:
        changed_new, changed_old = incoming, incoming.limit(0)
    else:
        winners = latest_versions(old.unionByName(incoming), key)
        changed_new = winners.join(old.select(key, "arrival_time"), [key, "arrival_time"], "left_anti")
        changed_old = old.join(changed_new.select(key), key, "left_semi")
    changed_new, changed_old = store.cached(changed_new), store.cached(changed_old)
    touched = sorted(set(distinct_slots(changed_new, slot)) | set(distinct_slots(changed_old, slot)))
    if touched:
        content = store.read(table, schema, slots=touched)
        content = content.join(changed_new.select(key), key, "left_anti").unionByName(changed_new)
        store.replace_slots(table, content, slot, touched, batch_id)
    return changed_new, changed_old


def apply_count_deltas(
    store: BatchStore,
    table: str,
    keys: Sequence[str],
    added: DataFrame,
    removed: DataFrame,
    counts: dict[str, Column],
    batch_id: int,
    slot_keys: Sequence[str] | None = None,
) -> None:
    """Maintain retractable counts per group: each added row counts +1 and each
    removed row -1 in every count whose condition it meets. ``counts`` maps a
    count column to its row condition; the first one must hold for every row,
    and a group disappears when it reaches 0."""
    def signed(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(*keys, *[F.when(cond, F.lit(sign)).otherwise(F.lit(0)).cast("long").alias(c) for c, cond in counts.items()])

    delta = signed(added, 1).unionByName(signed(removed, -1))
    delta = delta.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts]).persist()
    affected = delta.select(*keys)
    old = store.read(table, slots=distinct_slots(affected, bucket_slot(slot_keys or keys)))
    both = delta if old is None else delta.unionByName(old.join(affected, _same_keys(old, affected, keys), "left_semi"))
    merged = both.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in counts])
    first = next(iter(counts))
    refresh_groups(store, table, affected, keys, merged.filter(F.col(first) > 0), batch_id, slot_keys)
    delta.unpersist()


def append_to_slots(store: BatchStore, table: str, rows: DataFrame, slot: Column, batch_id: int) -> None:
    """Add ``rows`` to a slotted append-only table, rewriting only the slots
    that receive rows; the table keeps one folder per slot however many
    batches it has seen."""
    rows = rows.persist()
    touched = distinct_slots(rows, slot)
    if touched:
        old = store.read(table, slots=touched)
        content = rows if old is None else old.unionByName(rows)
        store.replace_slots(table, content, slot, touched, batch_id)
    rows.unpersist()


def add_to_counts(
    store: BatchStore, table: str, keys: Sequence[str], delta: DataFrame, count: str, slot: Column, batch_id: int
) -> None:
    """Add ``delta`` counts to a slotted count table, rewriting touched slots."""
    delta = delta.persist()
    touched = distinct_slots(delta, slot)
    if touched:
        old = store.read(table, slots=touched)
        both = delta if old is None else old.select(*keys, count).unionByName(delta.select(*keys, count))
        summed = both.groupBy(*keys).agg(F.sum(count).cast("long").alias(count))
        store.replace_slots(table, summed, slot, touched, batch_id)
    delta.unpersist()


def refresh_days(
    store: BatchStore,
    table: str,
    days: Sequence[str],
    recompute: Callable[[list[str]], DataFrame],
    slot: Column,
    batch_id: int,
) -> None:
    """Recompute whole day slots of a view; ``recompute(days)`` returns its
    rows for at least those days (others are dropped)."""
    days = sorted(set(days))
    if not days:
        return
    rows = recompute(days)
    rows = rows.filter(F.coalesce(slot, F.lit(slot_value(None))).isin(days))
    store.replace_slots(table, rows, slot, days, batch_id)


def refresh_groups(
    store: BatchStore,
    table: str,
    affected: DataFrame,
    keys: Sequence[str],
    recomputed: DataFrame,
    batch_id: int,
    slot_keys: Sequence[str] | None = None,
) -> None:
    """Replace the groups listed in ``affected`` (key columns) in a hash-slotted
    view with ``recomputed``; groups that no longer have rows disappear. Slots
    hash ``slot_keys`` (default: all keys), which must be a subset of keys."""
    slot = bucket_slot(slot_keys or keys)
    affected = affected.persist()
    touched = distinct_slots(affected, slot)
    if touched:
        fresh = recomputed.join(affected, _same_keys(recomputed, affected, keys), "left_semi")
        old = store.read(table, slots=touched)
        if old is not None:
            fresh = old.join(affected, _same_keys(old, affected, keys), "left_anti").unionByName(fresh)
        store.replace_slots(table, fresh, slot, touched, batch_id)
    affected.unpersist()


def _same_keys(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> list[Column]:
    return [a[k].eqNullSafe(b[k]) for k in keys]


def rows_of_groups(current: DataFrame, affected: DataFrame, keys: Sequence[str], key_exprs: dict[str, Column] | None = None) -> DataFrame:
    """Current rows belonging to the affected groups (NULL keys match NULL)."""
    exprs = key_exprs or {}
    keyed = current.select("*", *[exprs.get(k, F.col(k)).alias(f"__g_{k}") for k in keys])
    cond = [keyed[f"__g_{k}"].eqNullSafe(affected[k]) for k in keys]
    return keyed.join(affected, cond, "left_semi").drop(*[f"__g_{k}" for k in keys])


def maintain_group_activity(
    store: BatchStore,
    name: str,
    group_keys: Sequence[str],
    members: Sequence[str],
    time_col: str,
    added: DataFrame,
    removed: DataFrame,
    touched_days: Sequence[str],
    current_days: Callable[[list[str]], DataFrame],
    batch_id: int,
) -> DataFrame:
    """Keep, per group, its row count, first and last time and exact distinct
    counts of each member column, without scanning all current rows.

    State: ``<name>_days`` holds rows, first and last time per group and day
    (recomputed for touched days only); ``<name>_<member>`` holds retractable
    row counts per group and member, slotted by the group. Returns one row per
    group touched by this batch: group keys, ``rows``, ``first``, ``last`` and
    ``distinct_<member>`` for each member."""
    day = F.to_date(time_col)
    days_table = f"{name}_days"
    refresh_days(
        store,
        days_table,
        list(touched_days),
        lambda d: current_days(d)
        .groupBy(*group_keys, day.alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.min(time_col).alias("first"), F.max(time_col).alias("last")),
        F.col("day").cast("string"),
        batch_id,
    )
    touched = store.cached(added.select(*group_keys).union(removed.select(*group_keys)).distinct())
    for member in members:
        has = F.col(member).isNotNull()
        apply_count_deltas(
            store, f"{name}_{member}", [*group_keys, member], added.filter(has), removed.filter(has),
            {"n": F.lit(True)}, batch_id, slot_keys=group_keys,
        )
    per_day = store.read(days_table)
    if per_day is None:  # no group has had a row yet
        never = F.lit(None).cast("timestamp_ntz")
        counts = {"rows": F.lit(0).cast("long"), "first": never, "last": never}
        counts.update({f"distinct_{member}": F.lit(0).cast("long") for member in members})
        return touched.withColumns(counts)
    totals = per_day.join(touched, _same_keys(per_day, touched, group_keys), "left_semi").groupBy(*group_keys).agg(
        F.sum("rows").cast("long").alias("rows"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    slots = distinct_slots(touched, bucket_slot(group_keys))
    for member in members:
        held = store.read(f"{name}_{member}", slots=slots)
        if held is None:
            counts = totals.select(*group_keys).withColumn(f"distinct_{member}", F.lit(0).cast("long"))
        else:
            counts = held.join(touched, _same_keys(held, touched, group_keys), "left_semi").groupBy(*group_keys).agg(
                F.count(F.lit(1)).alias(f"distinct_{member}")
            )
        totals = totals.join(counts, _same_keys(totals, counts, group_keys), "left").select(
            *[totals[k] for k in group_keys],
            *[totals[c] for c in totals.columns if c not in group_keys],
            F.coalesce(counts[f"distinct_{member}"], F.lit(0)).cast("long").alias(f"distinct_{member}"),
        )
    return store.cached(totals)
