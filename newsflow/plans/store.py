"""Jobs that store what they read: counts, verdicts and events, each once however often they run.

Each takes the folder of its tables as ``root`` (a new one under ``spark.checkpoint.dir`` by default). Run again on
the same folder, a job adds only what is new; stopped on the way, it goes on where its last commit ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators import counts as C
from newsflow.operators import ingest as I
from newsflow.operators.events import latest_per_country
from newsflow.plans import events as V
from newsflow.plans.ingest import kept_lines
from newsflow.session import scratch_path
from newsflow.sinks.facts import append_with_seq_id
from newsflow.sinks.reports import delivered
from newsflow.sinks.tables import read_current
from newsflow.sources.tables import read_table

DATES_PER_COMMIT = 180


def _quarantine(spark: SparkSession, tables_dir: str, root: str) -> None:
    lines, peers = read_table(spark, tables_dir, "news_lines"), read_table(spark, tables_dir, "peer_countries")
    delivered(spark, I.quarantine(I.verdicts(lines, peers)), f"{root}/rejected", ["file", "line_no"])


def store_country_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Articles per file and country, from the counts table at ``root/counts`` after the files not yet in it were
    counted; its rows carry a rising ``seq_id``. ``root/rejected`` receives rejected lines with reason and text."""
    root = root or scratch_path(spark, "counts")
    _quarantine(spark, tables_dir, root)
    counts = C.batch_counts(kept_lines(spark, tables_dir))
    append_with_seq_id(spark, counts, f"{root}/counts", ["file"], ["dt", "file", "country"], F.to_date("dt"))
    return read_current(spark, f"{root}/counts").select(counts.columns)


def classify_and_quarantine(spark: SparkSession, tables_dir: str, root: str | None = None, strict: bool = False) -> DataFrame:
    """Every line with its verdict and reason; ``root/rejected`` receives the rejected ones. With ``strict``, the
    first rejected line ends the run instead."""
    lines, peers = read_table(spark, tables_dir, "news_lines"), read_table(spark, tables_dir, "peer_countries")
    if not strict:
        _quarantine(spark, tables_dir, root or scratch_path(spark, "verdicts"))
    return I.classify_lines(lines, peers, strict=strict)


def backfill_events(spark: SparkSession, tables_dir: str, date_lb: int | None = None, date_ub: int | None = None, root: str | None = None) -> DataFrame:
    """Listed countries' events in a date range (all dates by default), by event id, after those not yet in the event
    table at ``root`` were stored with a rising ``seq_id``, a range of dates in each commit."""
    root = root or scratch_path(spark, "event-store")
    if date_lb is None or date_ub is None:
        first, last = read_table(spark, tables_dir, "event_records").agg(F.min("sqldate"), F.max("sqldate")).first()
        date_lb, date_ub = date_lb or first, date_ub or last
    fetched = V.event_backfill(spark, tables_dir, date_lb, date_ub)
    if date_lb is not None:
        V.store_backfill_events(spark, tables_dir, root, date_lb, date_ub, DATES_PER_COMMIT)
    return fetched


def fetch_new_events(spark: SparkSession, tables_dir: str, lb: int | None = None, root: str | None = None) -> DataFrame:
    """Listed countries' events newer than those in the event table at ``root``, which receives them."""
    return V.store_incremental_events(spark, tables_dir, root or scratch_path(spark, "event-store"), lb)


def announce_latest_events(spark: SparkSession, tables_dir: str, lb: int | None = None, stored_max: int | None = None, root: str | None = None) -> DataFrame:
    """Each listed country's newest fetched event, after the update feed at ``root`` received a message for each."""
    V.publish_event_updates(spark, tables_dir, lb, stored_max, root=root)
    return latest_per_country(V.event_incremental(spark, tables_dir, lb, stored_max))
