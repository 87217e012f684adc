"""Checks over facts and stored summaries: invariants, orphans, duplicates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally import schemas
from paytally.config import Settings
from paytally.operators.joins import left_join_spread_nulls, small


def orphan_ids(facts: DataFrame, table_name: str, targets: dict[str, DataFrame], settings: Settings) -> DataFrame:
    """Non-NULL references of ``facts`` to rows that don't exist, with the number of distinct facts carrying each.

    ``targets``: for each reference column the table whose ``id`` it names. One pass over the facts
    checks all columns; only missing references are aggregated."""
    rows = facts.select("id", *targets)
    for column, target in targets.items():
        known = small(target.select(F.col("id").alias(f"_{column}")).distinct(), settings.broadcast_max_rows)
        rows = left_join_spread_nulls(rows, known, column, f"_{column}", "id", settings.salt_buckets)
    missing = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.when(F.col(f"_{c}").isNull(), F.col(c)).cast("long").alias("missing_id"))
                        for c in targets])
    return (rows.select("id", F.inline(missing)).where(F.col("missing_id").isNotNull())
            .groupBy("column_name", "missing_id").agg(F.count_distinct("id").alias("rows"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "missing_id", "rows"))


def duplicate_keys(stored: DataFrame) -> DataFrame:
    """Payment-summary keys held by two or more stored rows.

    ``identical`` compares each measure's min and max (NaN equals NaN) and its
    non-NULL count, so no group is ever collected."""
    keys = ("granularity", "order_type") + schemas.PAYMENT_KEY
    aggs = [F.count(F.lit(1)).alias("copies")]
    same: list[Column] = []
    for i, m in enumerate(schemas.PAYMENT_MEASURES):
        aggs += [F.min(m).alias(f"_lo{i}"), F.max(m).alias(f"_hi{i}"), F.count(m).alias(f"_n{i}")]
        same.append(F.col(f"_lo{i}").eqNullSafe(F.col(f"_hi{i}"))
                    & ((F.col(f"_n{i}") == 0) | (F.col(f"_n{i}") == F.col("copies"))))
    g = stored.groupBy(*keys).agg(*aggs).where(F.col("copies") >= 2)
    return g.select(*keys, "copies", reduce(lambda a, b: a & b, same).alias("identical"))


def summary_violations(payments: DataFrame, cards: DataFrame) -> DataFrame:
    """Counts of stored rows breaking each writer invariant."""
    def split_bad(df):
        return F.abs(F.col("success_amount_sum") + F.col("reject_amount_sum")
                     - F.col("amount_sum")) > 0.01

    def n(cond: Column) -> Column:
        return F.count_if(F.coalesce(cond, F.lit(False)))

    gs, ge = F.col("date_start"), F.col("date_end")
    bad_bucket = (((F.col("granularity") == "D") & (ge != gs))
                  | ((F.col("granularity") == "W") & ((F.dayofweek(gs) != 2) | (ge != F.date_add(gs, 6))))
                  | ((F.col("granularity") == "M") & ((F.dayofmonth(gs) != 1) | (ge != F.last_day(gs)))))
    p = payments.agg(
        n(F.col("success_orders_count") > F.col("orders_count")).alias("success_gt_orders"),
        n(F.col("user_count") > F.col("orders_count")).alias("users_gt_orders"),
        n(split_bad(payments)).alias("split_mismatch"),
        n(F.isnan("avg_close_time")).alias("nan_average"),
        n((F.col("order_type") == "payout")
          & ((F.col("user_count") != 0) | ~F.col("cluster").eqNullSafe(F.lit("-")))).alias("payout_with_users"),
        n(bad_bucket).alias("bad_bucket"))
    c = cards.agg(
        n(F.col("success_orders_count") > F.col("orders_count")).alias("success_gt_orders"),
        F.lit(0).cast("long").alias("users_gt_orders"),
        n(split_bad(cards)).alias("split_mismatch"),
        n(F.isnan("avg_close_time")).alias("nan_average"),
        F.lit(0).cast("long").alias("payout_with_users"),
        F.lit(0).cast("long").alias("bad_bucket"))
    both = p.unionByName(c).agg(*[F.sum(x).alias(x) for x in p.columns])
    names = p.columns
    stack = "stack({}, {}) as (check, violations)".format(
        len(names), ", ".join(f"'{x}', `{x}`" for x in names))
    return both.selectExpr(stack).select("check", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))
