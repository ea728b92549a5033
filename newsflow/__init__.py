"""newsflow: per-country news activity, adaptive quantization and estimate reconciliation on Spark.

The package turns 15-minute article files into per-country counts and tones, reduces each
country's series to a few adaptive levels, compares network estimates with the true totals
and reports on pipeline health. Every job is a DataFrame-to-DataFrame function; I/O sits in
``sources``, ``sinks`` and ``streaming``.
"""

__version__ = "0.1.0"
