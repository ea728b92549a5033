"""Each job equals its reference statement (DuckDB over the same Parquet tables)."""

import os

import pytest

from newsflow.plans import activity, events, health, ingest, profiles, quantize, reconcile
from tests.oracle import compare

JOBS = [
    (activity, ["measure_news_activity"]),
    (ingest, ["classify_lines", "extract_articles", "parse_report", "country_batch_counts",
              "country_batch_last_tone", "slot_activity_totals", "country_share", "store_article_tones",
              "publish_country_updates", "top_sources", "audit_stored_counts", "cap_lines", "news_items", "file_landings", "parsed_file_round_trip"]),
    (quantize, ["parse_update_messages", "drop_replays", "dropped_replays", "quantize_count_updates", "quantize_tone_updates",
                "state_grids", "quantization_error", "tone_quantization_error", "quantize_stored_counts", "compare_quantizer_settings", "quantize_stored_tones", "warm_start_sample", "warm_start_quantize",
                "state_change_feed", "recent_grids", "network_aggregates"]),
    (reconcile, ["estimate_tail", "estimate_tail_as_of", "observed_scaffold", "dense_scaffold", "observed_peers",
                 "peer_epoch_means", "align_peers", "forward_fill_peers", "carried_totals", "true_totals",
                 "asof_truth", "comparison_series", "plot_table", "average_baseline", "count_baseline",
                 "average_report", "count_report", "sample_summary", "estimate_totals", "estimate_consensus",
                 "accuracy_report", "network_estimate_error"]),
    (health, ["route_monitoring", "latest_checks", "global_status", "monitor_daily", "monitor_outages", "freshness", "coverage",
              "uptime", "compare_uptime", "duplicate_keys", "deduplicate_stored_counts", "table_progress"]),
    (events, ["event_backfill", "event_incremental", "latest_event_per_country", "publish_event_updates",
              "country_event_profile", "purge_events"]),
    (profiles, ["hourly_profile", "country_volume", "country_hourly_activity", "ingest_progress", "peer_country_map", "newest_estimates",
                "history_window", "refresh_plot_cache", "manifest_batches", "pending_batches", "missing_slots"]),
]
CASES = [(m, n) for m, names in JOBS for n in names]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_reference_sql(spark, module, name, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(module, name)(spark, tables_dir)
    ok, msg = compare(df, getattr(module, name.upper() + "_SQL"), tables_dir)
    assert ok, msg
