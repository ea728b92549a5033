"""Values that look right but are not: none may end a run."""

from pyspark.sql import functions as F

from newsflow.functions.lines import NUMBER_PATTERN
from newsflow.functions.timecols import slot_ts
from newsflow.operators.profiles import fill_sentinel
from newsflow.sources.messages import wall_time
from newsflow.sources.tables import MEASURES


def test_impossible_times_are_null(spark):
    df = spark.createDataFrame([("20241399000000", "2024-13-45 00:00:00"), ("20240304001500", "2024-03-04 00:15:00")], "a string, b string")
    rows = df.select(slot_ts(F.col("a")).alias("a"), wall_time(F.col("b")).alias("b")).collect()
    assert tuple(rows[0]) == (None, None)
    assert rows[1]["a"] == rows[1]["b"] and str(rows[1]["a"]) == "2024-03-04 00:15:00"


def test_only_decimal_numbers_are_numbers(spark):
    texts = {"1.5": True, "-2": True, "1e3": True, ".5": True, "1.5d": False, "2f": False, "0x1p3": False, "n/a": False, "": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.col("t").rlike(NUMBER_PATTERN).alias("ok")).collect()
    assert {r["t"]: r["ok"] for r in rows} == texts


def test_sentinel_replaces_null_but_not_nan(spark):
    df = spark.createDataFrame([(None, float("nan"))], "x double, y double").select(
        *[F.col("x" if i % 2 else "y").alias(c) for i, c in enumerate(MEASURES)])
    row = fill_sentinel(df).first()
    assert [v == -1.0 for v in row] == [bool(i % 2) for i in range(len(MEASURES))]
