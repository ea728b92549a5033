"""Writers: versioned tables, idempotent fact appends, routed monitoring rows and the update feed."""
