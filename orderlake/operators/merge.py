"""Merges on stored tables: the type-2 customer history and the keyed fact upsert.

Both are pure functions from the prior state and a source to the new state;
the caller commits the result as a new load. Each merge is one shuffle on its
key: rows whose key is NULL can never match, so they bypass the join instead
of piling up in the one partition that NULL hashes to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.session import stored

HISTORY_COLUMNS = (
    "customer_id",
    "customer_city",
    "customer_state",
    "start_date",
    "end_date",
    "is_current",
)


class AmbiguousMergeError(RuntimeError):
    """A stored row matches two or more source rows."""


def scd2_merge(
    dim: DataFrame,
    snapshot: DataFrame,
    run_date,
    keys: Sequence[str] = ("customer_id",),
    tracked: Sequence[str] = ("customer_city", "customer_state"),
    reopen: str = "next_run",
    null_safe: bool = False,
) -> DataFrame:
    """Merge one snapshot into a type-2 history.

    Current rows are matched to the snapshot by key. A changed current row is
    closed: ``end_date`` becomes ``run_date`` and ``is_current`` false, its
    values kept. Snapshot keys with no current row get a new current row
    opened on ``run_date``. With ``reopen='same_run'`` a changed key also gets
    its successor in this run; with ``'next_run'`` it has no current row until
    a later snapshot holds it. Closed rows and keys missing from the snapshot
    pass through; nothing is deleted.
    """
    if reopen not in ("next_run", "same_run"):
        raise ValueError(f"reopen must be 'next_run' or 'same_run', not {reopen!r}")
    closed = dim.where(~F.col("is_current"))
    t = dim.where(F.col("is_current")).alias("t")
    s = snapshot.select(*keys, *tracked).alias("s")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "full_outer")
    t_present = F.col(f"t.{keys[0]}").isNotNull()
    s_present = F.col(f"s.{keys[0]}").isNotNull()
    tcols = {c: F.col(f"t.{c}") for c in (*keys, *tracked)}
    scols = {c: F.col(f"s.{c}") for c in (*keys, *tracked)}
    changed = F.when(t_present & s_present, attributes_changed(tcols, scols, tracked, null_safe)).otherwise(
        F.lit(False)
    )
    date = F.lit(run_date).cast("date")
    kept = F.struct(
        *[tcols[k].alias(k) for k in keys],
        *[tcols[c].alias(c) for c in tracked],
        F.col("t.start_date").alias("start_date"),
        F.when(changed, date).otherwise(F.col("t.end_date")).alias("end_date"),
        F.when(changed, F.lit(False)).otherwise(F.col("t.is_current")).alias("is_current"),
    )
    opened = F.struct(
        *[scols[k].alias(k) for k in keys],
        *[scols[c].alias(c) for c in tracked],
        date.alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("is_current"),
    )
    insert = s_present & (~t_present | (changed if reopen == "same_run" else F.lit(False)))
    rows = F.array(F.when(t_present, kept), F.when(insert, opened))
    merged = j.select(F.explode(rows).alias("r")).where(F.col("r").isNotNull()).select("r.*")
    return closed.select(*merged.columns).unionByName(merged)


def attributes_changed(tcols, scols, tracked: Sequence[str], null_safe: bool = False) -> Column:
    """True when a tracked attribute differs between stored and snapshot columns.

    Without ``null_safe`` this is ``t.a <> s.a OR ...`` in three-valued logic,
    so a change to or from NULL counts only when another attribute differs; a
    NULL result is no change. With ``null_safe`` NULL against a value differs.
    """
    cond = None
    for c in tracked:
        diff = ~tcols[c].eqNullSafe(scols[c]) if null_safe else tcols[c] != scols[c]
        cond = diff if cond is None else cond | diff
    return F.coalesce(cond, F.lit(False))


def _keys_present(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def ambiguous_keys(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source keys that occur in two or more source rows and match a stored row.

    The repeated keys are stored first. Mostly they are few, and Spark then looks the
    target's rows up in them without moving the target.
    """
    repeated = (
        source.where(_keys_present(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    repeated = stored(repeated, "repeated-keys")
    found = target.where(_keys_present(keys)).select(*keys).join(repeated, list(keys), "left_semi").distinct()
    return found.join(repeated, list(keys))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keyed merge: matched stored rows take the source row's values, unmatched
    stored rows stay, and source rows matching no stored row are inserted.

    Keys match with SQL ``=``, so a NULL key never matches and such a source
    row is inserted every time. Every stored row matched by one source row is
    updated, duplicates included. The caller must first make sure that no
    stored row matches two or more source rows (:func:`ambiguous_keys`).

    One full outer join on the keys gives all three cases, so each side is
    shuffled once. The source side is chosen by a presence marker, not by
    ``coalesce``, so a NULL in the source overwrites a stored value.
    """
    return upsert_with_change(target, source, keys).select(*target.columns)


def upsert_with_change(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """:func:`upsert` with a column ``change``: each row is kept, updated or inserted."""
    cols = target.columns
    keyed = _keys_present(keys)
    t = target.where(keyed).alias("t")
    s = source.select(*cols).where(keyed).alias("s")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    from_source = F.col(f"s.{keys[0]}").isNotNull()
    stored_before = F.col(f"t.{keys[0]}").isNotNull()
    change = F.when(from_source & stored_before, "updated").when(from_source, "inserted").otherwise("kept")
    merged = t.join(s, cond, "full_outer").select(
        *[F.when(from_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols], change.alias("change")
    )
    return (
        merged.unionByName(target.where(~keyed).withColumn("change", F.lit("kept")))
        .unionByName(source.select(*cols).where(~keyed).withColumn("change", F.lit("inserted")))
    )


def split_by_match(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``target`` that a source row may match, and those that none can match.

    The second part needs no merge, so it never has to move. Matches are found by a hash of
    the keys, which is all that moves of each row. Keys that share a hash only bring the
    first part a row more.
    """
    matched = (
        source.where(_keys_present(keys))
        .select(F.xxhash64(*[F.col(k).try_cast(target.schema[k].dataType) for k in keys]).alias("_key"))
        .distinct()
        .join(target.select(F.xxhash64(*keys).alias("_key")), "_key", "left_semi")
    )
    # Stored, because few keys match as a rule, and Spark then looks them up where the rows are.
    matched = stored(matched, "matched-keys")
    hashed = target.withColumn("_key", F.xxhash64(*keys))
    return hashed.join(matched, "_key", "left_semi").drop("_key"), hashed.join(matched, "_key", "left_anti").drop("_key")


def merge_or_fail(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """:func:`upsert` after checking that the match is unambiguous; raises otherwise."""
    check_unambiguous(target, source, keys)
    matched, others = split_by_match(target, source, keys)
    return upsert(matched, source, keys).unionByName(others)


def check_unambiguous(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> None:
    """Raise when a stored row matches several source rows."""
    bad = ambiguous_keys(target, source, keys)
    if not bad.isEmpty():
        sample = [tuple(r) for r in bad.limit(3).collect()]
        raise AmbiguousMergeError(
            f"stored rows match several source rows for keys {list(keys)}, e.g. {sample}"
        )
