"""Profiles and previews of the stored tones, counts and estimates, and the plot cache."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.sources.tables import MEASURES


def hourly_profile(tones: DataFrame) -> DataFrame:
    """Article count and mean tone by hour of day of ``dt``."""
    return tones.groupBy(F.hour("dt").alias("hour")).agg(F.count(F.lit(1)).alias("articles"),
                                                          F.avg("tone").alias("mean_tone"))


def country_volume(tones: DataFrame) -> DataFrame:
    """Stored rows per (peer, country), largest first (ties by peer, then country)."""
    return (tones.groupBy("peer", "country").agg(F.count(F.lit(1)).alias("articles"))
            .orderBy(F.col("articles").desc(), "peer", "country"))


def ingest_progress(tones: DataFrame) -> DataFrame:
    """Per write time: rows and exact distinct peers."""
    return tones.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("peer").alias("peers"))


def newest(df: DataFrame, n: int, by: str = "seq_id") -> DataFrame:
    """The ``n`` rows with the highest ``by``, newest first (a top-n: each task keeps n rows)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return df.orderBy(F.col(by).desc()).limit(n)


def peer_country_map(counts: DataFrame, n: int = 1000) -> DataFrame:
    """Distinct (peer, country) among the ``n`` newest stored counts."""
    return newest(counts, n).select("peer", "country").distinct()


def history_window(estimates: DataFrame, start, end) -> DataFrame:
    """Rows whose date of ``dt`` lies in ``[start, end]`` (dates, times or columns; times in
    the bounds are ignored), ascending by epoch with NULL epochs last."""
    lo = F.to_date(start if isinstance(start, Column) else F.lit(start))
    hi = F.to_date(end if isinstance(end, Column) else F.lit(end))
    # The date test as a time range (midnight of the first day up to midnight after the last),
    # which reaches the Parquet scan when the bounds are values.
    after = F.col("dt") >= lo.cast("timestamp_ntz")
    before = F.col("dt") < F.date_add(hi, 1).cast("timestamp_ntz")
    return (estimates.where(after & before)
            .orderBy(F.col("epoch").asc_nulls_last(), "seq_id"))


def fill_sentinel(df: DataFrame, value: float = -1.0) -> DataFrame:
    """NULL measures (state, avg, sum, max, min, count) shown as ``value``; other columns unchanged."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in MEASURES})


def plot_cache_rows(estimates: DataFrame, n: int = 50000, network: int = 0) -> DataFrame:
    """The newest ``n`` rows of ``network`` by ``seq_id``, measures filled with -1."""
    return fill_sentinel(newest(estimates.where(F.col("network") == F.lit(network)), n))


def country_hours(counts: DataFrame) -> DataFrame:
    """``country, hour, slots, articles, mean_articles``: each country's articles by hour of the day, over all slots
    in which any country has a count; a country without a row in a slot had none there."""
    rows = counts.where(F.col("epoch").isNotNull()).withColumn("hour", F.pmod(F.floor(F.col("epoch") / 3600), F.lit(24)).cast("int"))
    # at most 24 hours, so they fit one value
    slots = rows.groupBy("hour").agg(F.count_distinct("epoch").alias("slots")).select(F.collect_list(F.struct("hour", "slots"))).scalar()
    per_hour = rows.groupBy("country", "hour").agg(F.sum("event_count").alias("articles"))
    per_country = per_hour.groupBy("country").agg(F.map_from_entries(F.collect_list(F.struct("hour", "articles"))).alias("by_hour"))
    return per_country.select("country", "by_hour", F.inline(slots)).withColumn(
        "articles", F.coalesce(F.try_element_at("by_hour", F.col("hour")), F.lit(0))).select(
            "country", "hour", "slots", "articles", (F.col("articles") / F.col("slots")).alias("mean_articles"))
