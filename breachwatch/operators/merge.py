"""Keyed reductions and merges (upserts) of whole tables.

Both are hash aggregations or joins on the key, so they partition by key and
run map-side partial aggregation first: a key repeated millions of times is
reduced inside each input task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The whole row with the greatest ``order`` tuple for each key.

    ``max_by`` over a struct is a declarative aggregate with partial
    aggregation, unlike a ``row_number`` window, which would sort every row of
    a hot key inside one task.  Ties on ``order`` must not occur between
    different rows (exact copies are harmless).
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_key = F.struct(*[F.col(c) for c in order])
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*[F.col(c) for c in rest]), order_key).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]))


def merge_into(target: DataFrame, updates: DataFrame, keys: Sequence[str],
               keep_from_target: Sequence[str] = (), insert_values: dict | None = None) -> DataFrame:
    """Upsert ``updates`` (one row per key) into ``target``.

    New keys are inserted.  On a match every column that ``updates`` supplies
    replaces the stored value, NULLs included; a presence marker decides, not
    ``coalesce``.  Columns in ``keep_from_target`` (audit columns) keep the
    stored value on a match and take ``insert_values[col]`` (a Column over the
    update row) for new keys.  Target columns the updates do not supply keep
    their value, and are NULL for new keys.  Keys compare as exact values and
    are never NULL (the write gates refuse NULL keys).

    The plan never shuffles the stored rows for a small batch: stored rows
    are left-joined to the updates, which adaptive execution broadcasts when
    their measured size is small, and new keys are found by an anti join
    against the stored key column only.
    """
    keys = list(keys)
    insert_values = insert_values or {}
    u_cols = [c for c in updates.columns if c not in keys]
    u = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in u_cols],
                       *[v.alias(f"_i_{c}") for c, v in insert_values.items()],
                       F.lit(True).alias("_in_u"))
    matched = F.coalesce(F.col("_in_u"), F.lit(False))
    kept = []
    for c in target.columns:
        if c in u_cols and c not in keys and c not in keep_from_target:
            kept.append(F.when(matched, F.col(f"_u_{c}")).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c))
        else:
            kept.append(F.col(c))
    stored = target.join(u, keys, "left").select(*kept)
    fresh = u.join(target.select(*keys), keys, "left_anti")
    inserted = []
    for c in target.columns:
        dtype = target.schema[c].dataType
        if c in keys:
            inserted.append(F.col(c))
        elif c in keep_from_target:
            value = F.col(f"_i_{c}") if c in insert_values else F.lit(None)
            inserted.append(value.cast(dtype).alias(c))
        elif c in u_cols:
            inserted.append(F.col(f"_u_{c}").cast(dtype).alias(c))
        else:
            inserted.append(F.lit(None).cast(dtype).alias(c))
    return stored.unionByName(fresh.select(*inserted))


def merge_newer(target: DataFrame, updates: DataFrame, keys: Sequence[str], order: Sequence[str],
                keep_from_target: Sequence[str] = (), insert_values: dict | None = None,
                base_flag: str = "_base") -> DataFrame:
    """Upsert that applies an update only when its ``order`` tuple is newer.

    ``target`` and ``updates`` both carry the ``order`` columns; a stored row
    whose order is NULL (loaded before any landing) is always replaced.  The
    target's boolean ``base_flag`` column marks rows of the stored table the
    stream started from: ``keep_from_target`` columns keep their value on
    those, while on rows a landing inserted they follow the newest landing's
    ``insert_values`` - as if all landings had been merged at once.
    Applying the same updates twice, or applying batches out of order, gives
    the same table - which makes a stream of merges safe to replay.

    Both tables are read and shuffled once, and not at all if they are already
    partitioned alike by ``keys``, as in ``TableStore.merge``.
    """
    keys = list(keys)
    insert_values = insert_values or {}
    u_cols = [c for c in updates.columns if c not in keys]
    u = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in u_cols],
                       *[v.alias(f"_i_{c}") for c, v in insert_values.items()],
                       F.struct(*[F.col(c) for c in order]).alias("_u_order"), F.lit(True).alias("_in_u"))
    matched = F.coalesce(F.col("_in_u"), F.lit(False))
    t_order = F.struct(*[F.col(c) for c in order])
    apply = matched & (F.col(order[0]).isNull() | (F.col("_u_order") > t_order))
    from_base = F.coalesce(F.col(base_flag), F.lit(False)) if base_flag in target.columns else F.lit(False)
    merged = []
    for c in target.columns:
        dtype = target.schema[c].dataType
        if c in keys:
            merged.append(F.col(c))
        elif c == base_flag:
            merged.append(from_base.alias(c))
        elif c in keep_from_target:
            new_val = F.col(f"_i_{c}") if c in insert_values else F.lit(None)
            merged.append(F.when(from_base, F.col(c)).when(apply, new_val).otherwise(F.col(c)).cast(dtype).alias(c))
        elif c in u_cols:
            merged.append(F.when(apply, F.col(f"_u_{c}")).otherwise(F.col(c)).cast(dtype).alias(c))
        else:
            merged.append(F.col(c))
    # One join serves changed and new keys: a new key meets no stored row, so its order is NULL and the update applies.
    return target.join(u, keys, "full").select(*merged)
