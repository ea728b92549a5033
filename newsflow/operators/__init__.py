"""DataFrame-to-DataFrame operators grouped by stage: ingest, counts, quantize, series, reconcile, events, health."""
