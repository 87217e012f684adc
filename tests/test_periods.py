"""Calendar rules: buckets, windows, repaired dates and rounding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paytally.functions import measures, periods
from paytally.functions.time import day_range_utc, parse_day

D = dt.date


def test_buckets():
    assert periods.bucket_of(D(2025, 8, 3), "W") == (D(2025, 7, 28), D(2025, 8, 3))
    assert periods.bucket_of(D(2024, 2, 10), "M") == (D(2024, 2, 1), D(2024, 2, 29))
    assert periods.widen(D(2025, 8, 1), D(2025, 8, 31), "W") == (D(2025, 7, 28), D(2025, 8, 31))


def test_update_windows():
    assert periods.update_window(D(2025, 8, 31), "D") == (D(2025, 7, 31), D(2025, 8, 31))
    assert periods.update_window(D(2025, 8, 31), "W") == (D(2025, 7, 28), D(2025, 8, 31))
    assert periods.update_window(D(2025, 8, 31), "M") == (D(2025, 8, 1), D(2025, 8, 31))
    assert periods.update_window(D(2025, 3, 31), "D") == (D(2025, 2, 28), D(2025, 3, 31))


def test_whole_buckets_between():
    assert periods.whole_buckets_between(D(2025, 8, 24), D(2025, 8, 31), "D") == (D(2025, 8, 25), D(2025, 8, 31))
    assert periods.whole_buckets_between(D(2025, 8, 24), D(2025, 8, 31), "W") == (D(2025, 8, 25), D(2025, 8, 31))
    assert periods.whole_buckets_between(D(2025, 8, 31), D(2025, 8, 31), "M") is None
    assert periods.whole_buckets_between(D(2025, 2, 28), D(2025, 8, 30), "M") == (D(2025, 3, 1), D(2025, 7, 31))
    assert periods.whole_buckets_between(D(2025, 8, 20), D(2025, 8, 30), "W") is None


def test_unknown_granularity_raises():
    with pytest.raises(ValueError):
        periods.update_window(D(2025, 8, 31), "Q")


def test_unparseable_bound_raises():
    with pytest.raises(ValueError):
        day_range_utc("2025-13-01", "2025-08-31", "Europe/Moscow")
    assert parse_day(" 2025-08-01") == D(2025, 8, 1)


def test_column_windows_match_scalars(spark):
    hs = [D(2025, 8, 31), D(2025, 3, 31), D(2025, 8, 24), D(2024, 2, 29), D(2025, 1, 5)]
    df = spark.createDataFrame([(h, g) for h in hs for g in "DWM"], "h date, g string")
    lo, hi = periods.update_window_cols("h", "g")
    for r in df.select("h", "g", lo.alias("lo"), hi.alias("hi")).collect():
        assert (r.lo, r.hi) == periods.update_window(r.h, r.g)


def test_repair_dates(spark):
    cases = {"2025-02-31": D(2025, 2, 28), "2024-02-30": D(2024, 2, 29), "2025-02-00": D(2025, 2, 28),
             "2025-2-3": D(2025, 2, 3), "2025-13-01": None, " 2025-08-15": D(2025, 8, 31),
             "01-04-2025": D(1, 4, 30), "2025-08-15T00:00:00": None, "": None, None: None,
             "not a date": None, "2025-08-01": D(2025, 8, 1), "2025- 08 -3": D(2025, 8, 31)}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", periods.repair_date("s").alias("d")).collect()}
    assert got == cases


def test_period_bounds(spark):
    df = spark.createDataFrame([(D(2025, 8, 1), g) for g in ("D", "W", "M", "d", None)], "s date, g string")
    lo, hi = periods.period_bounds("s", F.col("g"))
    got = {r.g: (r.lo, r.hi) for r in df.select("g", lo.alias("lo"), hi.alias("hi")).collect()}
    assert got == {"D": (D(2025, 8, 1), D(2025, 8, 2)), "W": (D(2025, 7, 28), D(2025, 8, 4)),
                   "M": (D(2025, 8, 1), D(2025, 9, 1)), "d": (None, None), None: (None, None)}


def test_upload_windows(spark):
    df = spark.createDataFrame([("summary", g, D(2025, 9, 3)) for g in "DWM"] + [("card", "W", D(2025, 9, 3))],
                               "job string, g string, a date")
    lo, hi = periods.upload_window_cols("a", "g", "job")
    got = {(r.job, r.g): (r.lo, r.hi) for r in df.select("job", "g", lo.alias("lo"), hi.alias("hi")).collect()}
    assert got[("summary", "D")] == (D(2025, 9, 3), D(2025, 9, 3))
    assert got[("summary", "W")] == (D(2025, 8, 25), D(2025, 8, 31))
    assert got[("summary", "M")] == (D(2025, 8, 1), D(2025, 8, 31))
    assert got[("card", "W")] == (D(2025, 9, 3), D(2025, 9, 3))


def test_cluster_labels(spark):
    vals = [0, 1, 2, 3, 5, 6, 10, 11, None]
    df = spark.createDataFrame([(v,) for v in vals], "n long")
    got = [r.c for r in df.select(measures.cluster_label("n").alias("c")).collect()]
    assert got == [None, "1", "2", "3 - 5", "3 - 5", "6 - 10", "6 - 10", "10+", None]


def test_stored_rounding(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,), (0.575,), (float("nan"),)], "x double")
    got = [r.y for r in df.select(measures.stored_2dp("x").alias("y")).collect()]
    assert got == [0.12, 1.01, 0.55, 0.57, None]
