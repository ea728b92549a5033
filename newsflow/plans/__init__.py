"""Jobs: each function takes ``(spark, tables_dir, **parameters)``, reads the stored tables it
needs from ``tables_dir`` and returns the job's result DataFrame. Where a job's result can be
stated in SQL, a top-level ``*_SQL`` constant beside it states it over the same tables."""
