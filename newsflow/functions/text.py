"""Number formatting for the text messages the peers parse."""

from __future__ import annotations

import functools

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _repr_all(values: pd.Series) -> pd.Series:
    return values.map(lambda v: repr(float(v)))


@functools.cache
def _shortest_repr():
    return F.pandas_udf(_repr_all, "string")


def float_text(col: Column) -> Column:
    """A double as its shortest round-trip decimal text (``0.1``, ``1.2e-05``, ``nan``).

    The JVM's own double-to-text differs in exponent style and, on some values, in digits,
    so this one conversion runs as an Arrow-batched pandas UDF; it only formats message
    rows (one per country and batch)."""
    return F.when(col.isNotNull(), _shortest_repr()(col))
