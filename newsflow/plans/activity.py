"""The whole measurement: raw article files to country states and their network total."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators import counts as C
from newsflow.operators import ingest as I
from newsflow.operators import quantize as Q
from newsflow.plans.ingest import BATCH_COUNTS_BODY, KEPT_LINES_SQL, kept_lines
from newsflow.plans.quantize import quantize_sql
from newsflow.session import checkpoint_root, scratch_path
from newsflow.sinks.reports import delivered
from newsflow.sources.tables import read_table


def measure_news_activity(spark: SparkSession, tables_dir: str, n: int = Q.COUNT_BLOCK, k: int = Q.LEVELS, root: str | None = None) -> DataFrame:
    """Per 15-minute slot: its articles, how many countries have a state, the sum of those states, and their ratio.

    Under ``root`` (a fresh folder by default), ``rejected`` receives rejected lines with reason and text, and
    ``counts`` the articles per file and country, each file once; the states come from those counts."""
    checkpoint_root(spark)
    root = root or scratch_path(spark, "activity")
    lines, peers = read_table(spark, tables_dir, "news_lines"), read_table(spark, tables_dir, "peer_countries")
    delivered(spark, I.quarantine(I.verdicts(lines, peers)), f"{root}/rejected", ["file", "line_no"])
    counts = delivered(spark, C.batch_counts(kept_lines(spark, tables_dir)), f"{root}/counts", ["file"])
    slots = counts.groupBy("peer", "epoch").agg(F.sum("event_count").cast("double").alias("value"))
    states = Q.measure_slots(slots, n, k).checkpoint(eager=True)  # read by several branches below
    totals = counts.groupBy("epoch").agg(F.sum("event_count").alias("articles"))
    current = Q.current_states(states, totals, states.select(F.collect_set("peer")).scalar())
    measured = current.groupBy("epoch").agg(F.count("state").alias("countries"), F.sum("state").alias("measured"))
    return totals.join(measured, "epoch", "left").select(
        "epoch", "articles", F.coalesce("countries", F.lit(0)).alias("countries"), "measured", (F.col("measured") / F.col("articles")).alias("ratio"))


MEASURE_NEWS_ACTIVITY_SQL = KEPT_LINES_SQL.replace("parsed", "fields") + BATCH_COUNTS_BODY + quantize_sql(
    "SELECT peer, epoch AS o1, 0 AS o2, 0 AS o3, epoch AS received_ts, NULL AS gkgrecordid, "
    "CAST(sum(event_count) AS DOUBLE) AS value FROM batch_counts GROUP BY peer, epoch", Q.COUNT_BLOCK, Q.LEVELS) + """
, totals AS (SELECT epoch, sum(event_count)::BIGINT AS articles FROM batch_counts GROUP BY epoch)
, current AS (
  SELECT t.epoch, q.peer, arg_max(q.state, q.obs) AS state FROM totals t JOIN quantized q ON q.received_ts <= t.epoch GROUP BY t.epoch, q.peer
)
SELECT t.epoch, any_value(articles) AS articles, count(state) AS countries, sum(state) AS measured, sum(state) / any_value(articles) AS ratio
FROM totals t LEFT JOIN current c ON c.epoch = t.epoch GROUP BY t.epoch
"""
