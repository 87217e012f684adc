"""Pairing recomputed summary rows with stored ones.

Rows pair on their full key with NULL equal to NULL. Measures are compared
after rounding to two decimals, with a stored NaN read as NULL and two NULLs
equal. ``orders_count`` is not among the tracked measures by default.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.measures import stored_2dp
from paytally.sinks.store import null_safe_on

_DOUBLE_MEASURES = {"amount_sum", "success_amount_sum", "reject_amount_sum", "avg_close_time"}


def _rounded(col: str, m: str):
    return stored_2dp(col) if m in _DOUBLE_MEASURES else F.col(col)


def pairs(new: DataFrame, old: DataFrame, key, tracked) -> DataFrame:
    """One row per (new, old) pair with the same key: key columns, then each
    tracked measure as ``<m>_new`` and ``<m>_old``, rounded."""
    n = new.select(*[F.col(k).alias(f"_n_{k}") for k in key], *[F.col(m).alias(f"_nv_{m}") for m in tracked])
    o = old.select(*key, *[F.col(m).alias(f"_ov_{m}") for m in tracked])
    cond = reduce(lambda a, b: a & b, [o[k].eqNullSafe(n[f"_n_{k}"]) for k in key])
    j = o.join(n, cond, "inner")
    cols = [F.col(k) for k in key]
    for m in tracked:
        cols += [_rounded(f"_nv_{m}", m).alias(f"{m}_new"), _rounded(f"_ov_{m}", m).alias(f"{m}_old")]
    return j.select(*cols)


def differing(p: DataFrame, tracked) -> DataFrame:
    diff = reduce(lambda a, b: a | b,
                  [~F.col(f"{m}_new").eqNullSafe(F.col(f"{m}_old")) for m in tracked])
    return p.where(diff)


def changed_rows(new: DataFrame, old: DataFrame, key, tracked) -> DataFrame:
    """New rows whose key pairs with at least one stored row that differs."""
    keys = differing(pairs(new, old, key, tracked), tracked).select(*key).distinct()
    return new.join(keys, null_safe_on(new, keys, key), "left_semi")


def one_sided_keys(new: DataFrame, old: DataFrame, key) -> DataFrame:
    """Keys only among the new rows ('new_only') or only stored ('stored_only')."""
    nk = new.select(*key).distinct()
    ok = old.select(*key).distinct()
    a = nk.join(ok, null_safe_on(nk, ok, key), "left_anti").withColumn("side", F.lit("new_only"))
    b = ok.join(nk, null_safe_on(ok, nk, key), "left_anti").withColumn("side", F.lit("stored_only"))
    return a.unionByName(b)
