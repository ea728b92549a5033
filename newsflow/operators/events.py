"""The older event export: backfill, incremental fetch, newest event per country, profile, purge.

The event path lists 29 countries: the 28 peer countries plus DK. Its peer numbers are not
fixed: a country's peer is its dense rank among the codes present in each result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


EXTRA_EVENT_COUNTRIES = ["DK"]  # listed for events in addition to the peer countries

OUTPUT = ["globaleventid", "sqldate", "country", "tone", "peer"]


def event_countries(peers: DataFrame) -> DataFrame:
    """The event path's country list: the peer countries plus DK (one column ``country``)."""
    extra = peers.sparkSession.createDataFrame([(c,) for c in EXTRA_EVENT_COUNTRIES], "country string")
    return peers.select("country").unionByName(extra).distinct()


def _listed(events: DataFrame, peers: DataFrame) -> DataFrame:
    # A few dozen codes; adaptive execution broadcasts them.
    codes = event_countries(peers).withColumnRenamed("country", "actiongeo_countrycode")
    return events.join(codes, "actiongeo_countrycode", "left_semi")


def rank_peers(rows: DataFrame) -> DataFrame:
    """Peer = dense rank of the country among the countries present in ``rows``.

    The sorted countries (one per listed code) are one value, and a rank is a place in it."""
    present = rows.select(F.sort_array(F.collect_set("country"))).scalar()
    return rows.withColumn("peer", F.array_position(present, F.col("country")).cast("int"))


def _shape(events: DataFrame) -> DataFrame:
    return events.select("globaleventid", "sqldate", F.col("actiongeo_countrycode").alias("country"),
                         F.col("avgtone").alias("tone"))


def backfill_events(events: DataFrame, peers: DataFrame, date_lb: int | None = None,
                    date_ub: int | None = None) -> DataFrame:
    """Listed-country events with ``date_lb <= sqldate <= date_ub`` (either bound optional),
    with peer numbers, ordered by event id."""
    rows = events
    if date_lb is not None:
        rows = rows.where(F.col("sqldate") >= F.lit(date_lb))
    if date_ub is not None:
        rows = rows.where(F.col("sqldate") <= F.lit(date_ub))
    return rank_peers(_shape(_listed(rows, peers))).select(*OUTPUT).orderBy("globaleventid")


def fetch_bound(lb: int | None, stored_max: int | None) -> int:
    """Lower id bound of an incremental fetch: ``lb``, else the stored maximum + 1, else 1."""
    if lb is not None:
        return lb
    if stored_max is not None:
        return stored_max + 1
    return 1


def incremental_events(events: DataFrame, peers: DataFrame, lb: int | None = None,
                       stored_max: int | None = None) -> DataFrame:
    """Listed-country events with ``globaleventid >= bound``, with peer numbers."""
    bound = fetch_bound(lb, stored_max)
    rows = events.where(F.col("globaleventid") >= F.lit(bound))
    return rank_peers(_shape(_listed(rows, peers))).select(*OUTPUT)


def latest_per_country(rows: DataFrame) -> DataFrame:
    """Rows holding their country's highest event id; ties are all kept.

    The per-country maximum is an aggregate (combined map-side), then a semi join, so a
    country with most of the events does not land in one task."""
    top = rows.groupBy("country").agg(F.max("globaleventid").alias("globaleventid"))
    return rows.join(top, ["country", "globaleventid"], "left_semi").select(*rows.columns)


def country_profile(events: DataFrame) -> DataFrame:
    """Per country code as written: tone range and mean, latest dates and id, row count."""
    return events.where(F.col("actiongeo_countrycode").isNotNull()).groupBy(
        F.col("actiongeo_countrycode").alias("country")).agg(
        F.min("avgtone").alias("min_tone"), F.max("avgtone").alias("max_tone"), F.avg("avgtone").alias("mean_tone"),
        F.max("dateadded").alias("max_dateadded"), F.max("sqldate").alias("max_sqldate"),
        F.max("globaleventid").alias("max_globaleventid"), F.count(F.lit(1)).alias("rows"))


def purge_events(events: DataFrame, ids: DataFrame | list[int] | None) -> DataFrame:
    """The event table after removing ``ids`` (a list, or a DataFrame with ``globaleventid``);
    ``None`` removes every row. Ids not in the table are ignored."""
    if ids is None:
        return events.limit(0)
    if isinstance(ids, DataFrame):
        return events.join(ids.select("globaleventid").distinct(), "globaleventid", "left_anti").select(*events.columns)
    return events.where(~F.col("globaleventid").isin(list(ids)))
