"""The salted hot-key join returns exactly what a plain left join returns."""

import os

from paytally.config import DEFAULTS
from paytally.operators import payers
from paytally.operators.joins import left_join_hot, left_join_spread_nulls, materialize, saved, working_tables


def test_left_join_hot_matches_plain_join(spark):
    # One key holds a third of the rows, some keys are NULL, some unmatched.
    left = spark.createDataFrame(
        [(i, 7 if i % 3 == 0 else (None if i % 11 == 0 else i % 40)) for i in range(600)],
        "rid long, k long")
    right = spark.createDataFrame([(k, k * 10) for k in range(0, 35)], "k long, v long")
    hot = spark.createDataFrame([(7, 8), (3, 2)], "k long, _buckets int")
    got = left_join_hot(left, right, "k", "rid", hot, 8)
    want = left.join(right, "k", "left")
    assert sorted(got.select("rid", "k", "v").collect()) == sorted(want.select("rid", "k", "v").collect())


def test_attach_history_with_low_hot_threshold(spark):
    facts = spark.createDataFrame([(i, 1 if i < 50 else (None if i % 7 == 0 else i)) for i in range(120)],
                                  "order_id long, payer_id long")
    counts = spark.createDataFrame([(1, 50), (60, 1), (61, 3), (62, 12)], "payer_id long, orders_count long")
    s = DEFAULTS.with_(hot_payer_min_orders=2, hot_payers=2, salt_buckets=5, rows_per_salt=10)
    got = {r.order_id: (r.orders_count, r.cluster) for r in payers.attach_history(facts, counts, s).collect()}
    assert len(got) == 120
    assert got[0] == (50, "10+") and got[60] == (1, "1") and got[61] == (3, "3 - 5")
    assert got[63] == (None, "-") and got[70] == (None, "-")


def test_spread_nulls_join(spark):
    left = spark.createDataFrame([(i, None if i % 2 else i // 2) for i in range(40)], "rid long, fk long")
    right = spark.createDataFrame([(i, f"r{i}") for i in range(0, 10)], "id long, v string")
    got = left_join_spread_nulls(left, right, "fk", "id", "rid", 4)
    want = left.join(right, left.fk == right.id, "left")
    assert sorted(got.select("rid", "v").collect()) == sorted(want.select("rid", "v").collect())


def test_working_tables_are_removed_and_results_stay(spark):
    def there(path):
        return os.path.exists(path.removeprefix("file:"))
    before = saved(spark.range(3))
    with working_tables(spark) as keep:
        first = saved(spark.range(4))
        with working_tables(spark) as keep_inside:
            second = saved(spark.range(5))
            inside = keep_inside(spark.read.parquet(second))
        assert there(first) and not there(second) and inside.count() == 5
        result = keep(materialize(inside))
    assert there(before) and not there(first) and result.count() == 5
    assert not there(inside.inputFiles()[0]) and there(saved(spark.range(1)))
