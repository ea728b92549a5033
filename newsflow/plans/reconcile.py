"""Report jobs over the peers' estimates and the stored counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators import reconcile as R
from newsflow.session import scratch_path
from newsflow.sinks.reports import replace_table
from newsflow.sinks.tables import read_current
from newsflow.sources.tables import read_table

NETWORK = 0
ROWS = 50000
STEP = 900


def _sample(spark: SparkSession, tables_dir: str, network: int = NETWORK, rows: int = ROWS) -> DataFrame:
    return R.estimate_tail(read_table(spark, tables_dir, "peer_estimates"), network, rows)


def estimate_tail(spark: SparkSession, tables_dir: str, network: int = NETWORK, rows: int = ROWS) -> DataFrame:
    """A network's newest estimate rows by sequence-id range, as the daily report reads them."""
    return _sample(spark, tables_dir, network, rows)


def estimate_tail_as_of(spark: SparkSession, tables_dir: str, network: int = NETWORK, rows: int = ROWS,
                        last_epoch: int | None = None) -> DataFrame:
    """A network's estimate rows from an id range anchored at ``last_epoch`` (default: one day
    before the newest epoch), with no upper bound."""
    est = read_table(spark, tables_dir, "peer_estimates")
    if last_epoch is None:
        last_epoch = est.select(F.max("epoch") - F.lit(86400)).scalar()
    return R.estimate_tail_as_of(est, network, rows, last_epoch)


def observed_scaffold(spark: SparkSession, tables_dir: str, network: int = NETWORK, rows: int = ROWS) -> DataFrame:
    """Sorted distinct epochs of the sample, numbered from 1."""
    return R.observed_scaffold(_sample(spark, tables_dir, network, rows))


def dense_scaffold(spark: SparkSession, tables_dir: str, network: int = NETWORK, rows: int = ROWS,
                   step: int = STEP) -> DataFrame:
    """Gap-free axis strictly inside the sample's epoch range."""
    return R.dense_scaffold(_sample(spark, tables_dir, network, rows), step)


def observed_peers(spark: SparkSession, tables_dir: str, network: int = NETWORK, rows: int = ROWS) -> DataFrame:
    """Distinct peers of the sample."""
    return R.observed_peers(_sample(spark, tables_dir, network, rows))


def peer_epoch_means(spark: SparkSession, tables_dir: str, network: int = NETWORK, rows: int = ROWS) -> DataFrame:
    """Means of active rows per epoch and peer."""
    return R.peer_epoch_means(_sample(spark, tables_dir, network, rows))


def _aligned(sample: DataFrame) -> DataFrame:
    return R.align_peers(R.observed_scaffold(sample), R.observed_peers(sample), R.peer_epoch_means(sample))


def align_peers(spark: SparkSession, tables_dir: str, network: int = NETWORK, rows: int = ROWS) -> DataFrame:
    """Each peer's means on the observed axis, gaps left empty."""
    return _aligned(_sample(spark, tables_dir, network, rows))


def forward_fill_peers(spark: SparkSession, tables_dir: str, network: int = NETWORK, rows: int = ROWS) -> DataFrame:
    """Each peer's state and sum estimate carried forward along the axis."""
    return R.forward_fill_peers(_aligned(_sample(spark, tables_dir, network, rows)))


def carried_totals(spark: SparkSession, tables_dir: str, network: int = NETWORK, rows: int = ROWS) -> DataFrame:
    """Per axis epoch: total carried state and mean carried estimate over all sampled peers."""
    return R.carried_totals(R.forward_fill_peers(_aligned(_sample(spark, tables_dir, network, rows))))


def true_totals(spark: SparkSession, tables_dir: str, keep_null: bool = False) -> DataFrame:
    """Per epoch: true total of stored counts and latest write time."""
    return R.true_totals(read_table(spark, tables_dir, "country_counts"), keep_null)


def asof_truth(spark: SparkSession, tables_dir: str, network: int = NETWORK, rows: int = ROWS) -> DataFrame:
    """For each observed axis epoch, the latest true total at or before it."""
    axis = R.observed_scaffold(_sample(spark, tables_dir, network, rows))
    return R.asof_truth(axis, true_totals(spark, tables_dir))


def _series(spark: SparkSession, tables_dir: str, network: int, rows: int) -> DataFrame:
    sample = _sample(spark, tables_dir, network, rows)
    axis = R.observed_scaffold(sample)
    means = R.peer_epoch_means(sample)
    carried = R.carried_totals(R.forward_fill_peers(R.align_peers(axis, R.observed_peers(sample), means)))
    truth = R.asof_truth(axis, true_totals(spark, tables_dir))
    return R.comparison_series(means, truth, carried)


def _refreshed(spark: SparkSession, rows: DataFrame, out_dir: str | None, purpose: str) -> DataFrame:
    # A refresh commits the report as the table's next version (readers keep the previous
    # one until it commits) and returns what was stored.
    root = out_dir or scratch_path(spark, purpose)
    replace_table(spark, rows, root)
    return read_current(spark, root)


def comparison_series(spark: SparkSession, tables_dir: str, network: int = NETWORK, rows: int = ROWS,
                      out_dir: str | None = None) -> DataFrame:
    """The daily comparison report as a long table, stored as the next version of the report
    table at ``out_dir`` (by default a fresh table under the checkpoint root) and read back."""
    return _refreshed(spark, _series(spark, tables_dir, network, rows), out_dir, "comparison")


def plot_table(spark: SparkSession, tables_dir: str, network: int = NETWORK, rows: int = ROWS,
               days: float | None = None, as_of_epoch: int | None = None, out_dir: str | None = None) -> DataFrame:
    """One wide row per axis epoch with the three totals and a column per peer, stored as the
    next version of the plot table at ``out_dir`` (by default a fresh table) and read back."""
    wide = R.plot_table(_series(spark, tables_dir, network, rows), days, as_of_epoch)
    return _refreshed(spark, wide, out_dir, "plot")


def average_baseline(spark: SparkSession, tables_dir: str, network: int = NETWORK, rows: int = ROWS) -> DataFrame:
    """Per epoch: mean state over active rows and their number."""
    return R.average_baseline(_sample(spark, tables_dir, network, rows))


def count_baseline(spark: SparkSession, tables_dir: str, network: int = NETWORK, rows: int = ROWS) -> DataFrame:
    """Per epoch: number of active rows."""
    return R.count_baseline(_sample(spark, tables_dir, network, rows))


def average_report(spark: SparkSession, tables_dir: str, network: int = NETWORK, rows: int = ROWS,
                   step: int = STEP) -> DataFrame:
    """Each row's average estimate beside the per-epoch mean-state baseline, on a gap-free axis."""
    sample = _sample(spark, tables_dir, network, rows)
    return R.average_report(R.dense_scaffold(sample, step), sample)


def count_report(spark: SparkSession, tables_dir: str, network: int = NETWORK, rows: int = ROWS,
                 step: int = STEP) -> DataFrame:
    """Each row's count estimate beside the number of active rows, on a gap-free axis."""
    sample = _sample(spark, tables_dir, network, rows)
    return R.count_report(R.dense_scaffold(sample, step), sample)


def sample_summary(spark: SparkSession, tables_dir: str, network: int = NETWORK, rows: int = ROWS,
                   measure: str = "sum") -> DataFrame:
    """Rows, peers and the ranges of time, epoch and the plotted measure in the sample."""
    return R.sample_summary(_sample(spark, tables_dir, network, rows), measure)


def estimate_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per epoch: latest log time, total of selected states and of sum estimates."""
    return R.estimate_totals(read_table(spark, tables_dir, "peer_estimates"))


def estimate_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per epoch: total of selected states, mean and spread of the sum estimates."""
    return R.estimate_consensus(read_table(spark, tables_dir, "peer_estimates"))


def accuracy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-epoch true totals beside the total of states and the mean estimate."""
    return R.accuracy_report(true_totals(spark, tables_dir),
                             R.estimate_consensus(read_table(spark, tables_dir, "peer_estimates")))


def network_estimate_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the peers' estimates of each network's sum, mean, maximum, minimum and count lie from the truth."""
    return R.network_estimate_error(read_table(spark, tables_dir, "peer_estimates"))


# Reference statements (DuckDB dialect).
SAMPLE_SQL = """
WITH sample AS (
  SELECT * FROM peer_estimates
  WHERE network = 0 AND seq_id >= (SELECT max(seq_id) FROM peer_estimates) - 49999
), axis AS (
  SELECT epoch, row_number() OVER (ORDER BY epoch) AS idx
  FROM (SELECT DISTINCT epoch FROM sample WHERE epoch IS NOT NULL)
), peers AS (
  SELECT DISTINCT peer FROM sample WHERE peer IS NOT NULL
), means AS (
  SELECT epoch, peer,
         CASE WHEN count(state) = count(*) THEN avg(state) END AS mean_state,
         CASE WHEN count("avg") = count(*) THEN avg("avg") END AS mean_avg,
         CASE WHEN count("sum") = count(*) THEN avg("sum") END AS mean_sum,
         count(*) AS rows
  FROM sample WHERE active AND epoch IS NOT NULL AND peer IS NOT NULL GROUP BY epoch, peer
), aligned AS (
  SELECT a.epoch, a.idx, p.peer, m.mean_state, m.mean_sum
  FROM axis a CROSS JOIN peers p LEFT JOIN means m ON m.epoch = a.epoch AND m.peer = p.peer
), filled AS (
  SELECT epoch, idx, peer,
         coalesce(last_value(mean_state IGNORE NULLS) OVER w, 0.0) AS state,
         coalesce(last_value(mean_sum IGNORE NULLS) OVER w, 0.0) AS est
  FROM aligned
  WINDOW w AS (PARTITION BY peer ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), carried AS (
  SELECT epoch, idx, sum(state) AS state_total, sum(est) / count(*) AS estimate_mean FROM filled GROUP BY epoch, idx
), totals AS (
  SELECT epoch, sum(event_count) AS true_total, max(dt) AS dt FROM country_counts
  WHERE epoch IS NOT NULL GROUP BY epoch
), truth AS (
  SELECT a.epoch, a.idx, max(t.epoch) AS true_epoch FROM axis a LEFT JOIN totals t ON t.epoch <= a.epoch
  GROUP BY a.epoch, a.idx
), truth_rows AS (
  SELECT r.epoch, r.idx, r.true_epoch, CAST(t.true_total AS BIGINT) AS true_total
  FROM truth r LEFT JOIN totals t ON t.epoch = r.true_epoch
), series AS (
  SELECT epoch, 'peer' || peer AS field, mean_sum AS aggregate FROM means WHERE mean_sum IS NOT NULL
  UNION ALL SELECT epoch, 'true_total', CAST(true_total AS DOUBLE) FROM truth_rows
  UNION ALL SELECT epoch, 'state_total', state_total FROM carried
  UNION ALL SELECT epoch, 'estimate_mean', estimate_mean FROM carried
), dense AS (
  SELECT e AS epoch, (e - lo) // 900 AS idx
  FROM (SELECT min(epoch) AS lo, max(epoch) AS hi FROM sample) b,
       LATERAL (SELECT unnest(range(lo + 900, hi - 900 + 1, 900)) AS e)
  WHERE lo + 900 <= hi - 900
), avg_base AS (
  SELECT epoch, count(*) FILTER (WHERE active) AS rows,
         CASE WHEN count(*) FILTER (WHERE active) > 0
               AND count(*) FILTER (WHERE active AND state IS NOT NULL) = count(*) FILTER (WHERE active)
              THEN avg(state) FILTER (WHERE active) END AS mean_state
  FROM sample WHERE epoch IS NOT NULL GROUP BY epoch
), count_base AS (
  SELECT epoch, count(*) FILTER (WHERE active) AS active_rows FROM sample WHERE epoch IS NOT NULL GROUP BY epoch
)
"""

ESTIMATE_TAIL_SQL = SAMPLE_SQL + "SELECT * FROM sample"
ESTIMATE_TAIL_AS_OF_SQL = """
WITH anchor AS (
  SELECT max(seq_id) AS a FROM peer_estimates
  WHERE epoch <= (SELECT max(epoch) - 86400 FROM peer_estimates)
)
SELECT e.* FROM peer_estimates e, anchor WHERE e.network = 0 AND anchor.a IS NOT NULL AND e.seq_id >= anchor.a - 49999
"""
OBSERVED_SCAFFOLD_SQL = SAMPLE_SQL + "SELECT epoch, idx FROM axis"
DENSE_SCAFFOLD_SQL = SAMPLE_SQL + "SELECT epoch, idx FROM dense"
OBSERVED_PEERS_SQL = SAMPLE_SQL + "SELECT peer FROM peers"
PEER_EPOCH_MEANS_SQL = SAMPLE_SQL + "SELECT * FROM means"
ALIGN_PEERS_SQL = SAMPLE_SQL + "SELECT * FROM aligned"
FORWARD_FILL_PEERS_SQL = SAMPLE_SQL + "SELECT * FROM filled"
CARRIED_TOTALS_SQL = SAMPLE_SQL + "SELECT * FROM carried"
ASOF_TRUTH_SQL = SAMPLE_SQL + "SELECT * FROM truth_rows"
COMPARISON_SERIES_SQL = SAMPLE_SQL + "SELECT * FROM series"
PLOT_TABLE_SQL = SAMPLE_SQL + "SELECT epoch, " + ", ".join(
    f"max(aggregate) FILTER (WHERE field = '{f}') AS {f}" for f in R.PLOT_FIELDS) + " FROM series GROUP BY epoch"
AVERAGE_BASELINE_SQL = SAMPLE_SQL + "SELECT * FROM avg_base"
COUNT_BASELINE_SQL = SAMPLE_SQL + "SELECT * FROM count_base"
AVERAGE_REPORT_SQL = SAMPLE_SQL + """
SELECT d.epoch, d.idx, s.seq_id, s.peer, s."avg", b.rows, b.mean_state
FROM dense d LEFT JOIN sample s ON s.epoch = d.epoch LEFT JOIN avg_base b ON b.epoch = d.epoch
"""
COUNT_REPORT_SQL = SAMPLE_SQL + """
SELECT d.epoch, d.idx, s.seq_id, s.peer, s."count", coalesce(b.active_rows, 0) AS active_rows
FROM dense d LEFT JOIN sample s ON s.epoch = d.epoch LEFT JOIN count_base b ON b.epoch = d.epoch
"""
SAMPLE_SUMMARY_SQL = SAMPLE_SQL + """
SELECT count(*) AS rows, count(DISTINCT peer) AS peers, min(dt) AS min_dt, max(dt) AS max_dt,
       min(epoch) AS min_epoch, max(epoch) AS max_epoch, min("sum") AS min_value, max("sum") AS max_value
FROM sample
"""
TRUE_TOTALS_SQL = """
SELECT epoch, sum(event_count)::BIGINT AS true_total, max(dt) AS dt FROM country_counts
WHERE epoch IS NOT NULL GROUP BY epoch
"""
ESTIMATE_TOTALS_SQL = """
SELECT epoch, max(dt) AS dt, sum(state) AS state_total, sum("sum") AS sum_total
FROM peer_estimates WHERE epoch IS NOT NULL GROUP BY epoch
"""
ESTIMATE_CONSENSUS_SQL = """
SELECT epoch, sum(state) AS state_total, avg("sum") AS estimate_mean, max("sum") - min("sum") AS estimate_range
FROM peer_estimates WHERE epoch IS NOT NULL GROUP BY epoch
"""
ACCURACY_REPORT_SQL = """
WITH t AS (
  SELECT epoch, sum(event_count)::BIGINT AS true_total, max(dt) AS dt FROM country_counts
  WHERE epoch IS NOT NULL GROUP BY epoch
), c AS (
  SELECT epoch, sum(state) AS state_total, avg("sum") AS estimate_mean, max("sum") - min("sum") AS estimate_range
  FROM peer_estimates WHERE epoch IS NOT NULL GROUP BY epoch
)
SELECT t.epoch, t.dt, t.true_total, c.state_total, c.estimate_mean, c.estimate_range
FROM t LEFT JOIN c ON c.epoch = t.epoch
"""

NETWORK_ESTIMATE_ERROR_SQL = """
WITH kept AS (
  SELECT network, peer, epoch, nullif(state, 'nan'::DOUBLE) AS state, nullif("sum", 'nan'::DOUBLE) AS "sum", nullif("avg", 'nan'::DOUBLE) AS "avg",
         nullif("max", 'nan'::DOUBLE) AS "max", nullif("min", 'nan'::DOUBLE) AS "min", nullif("count", 'nan'::DOUBLE) AS "count"
  FROM peer_estimates WHERE active AND epoch IS NOT NULL AND peer IS NOT NULL
), states AS (
  SELECT network, peer, epoch, avg(state) AS state FROM kept WHERE state IS NOT NULL GROUP BY ALL
), latest AS (
  SELECT e.network, e.epoch, s.peer, arg_max(s.state, s.epoch) AS state
  FROM (SELECT DISTINCT network, epoch FROM kept) e JOIN states s ON s.network IS NOT DISTINCT FROM e.network AND s.epoch <= e.epoch GROUP BY ALL
), truth AS (
  SELECT network, epoch, sum(state) AS t_sum, avg(state) AS t_avg, max(state) AS t_max, min(state) AS t_min, count(*) AS t_count FROM latest GROUP BY ALL
), met AS (
  SELECT k.*, t.* EXCLUDE (network, epoch) FROM kept k JOIN truth t ON t.network IS NOT DISTINCT FROM k.network AND t.epoch = k.epoch
), errors AS (
  SELECT network, 'sum' AS measure, "sum" - t_sum AS error FROM met UNION ALL SELECT network, 'avg', "avg" - t_avg FROM met
  UNION ALL SELECT network, 'max', "max" - t_max FROM met UNION ALL SELECT network, 'min', "min" - t_min FROM met
  UNION ALL SELECT network, 'count', "count" - t_count FROM met
)
SELECT network, measure, count(error) AS estimates, avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error, max(abs(error)) AS max_abs_error
FROM errors WHERE error IS NOT NULL GROUP BY network, measure
"""
