"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key.

    Catalyst plans ``<=>`` as an ordinary hash or sort-merge equi-join, so
    NULL groups (such as an unknown location) join without a cross product.
    For outer joins the kept key is the non-NULL side's value.
    """
    l_alias, r_alias = "_l", "_r"
    lft, rgt = left.alias(l_alias), right.alias(r_alias)
    cond = [F.col(f"{l_alias}.{k}").eqNullSafe(F.col(f"{r_alias}.{k}")) for k in keys]
    joined = lft.join(rgt, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    key_cols = [
        (F.coalesce(F.col(f"{l_alias}.{k}"), F.col(f"{r_alias}.{k}")) if how in ("full", "outer", "full_outer", "right", "right_outer")
         else F.col(f"{l_alias}.{k}")).alias(k)
        for k in keys
    ]
    rest_l = [F.col(f"{l_alias}.{c}") for c in left.columns if c not in keys]
    rest_r = [F.col(f"{r_alias}.{c}") for c in right.columns if c not in keys]
    return joined.select(*key_cols, *rest_l, *rest_r)
