"""User functions callable by name from SQL.

* ``setstr(s)``: a scalar function appending the marker ``--@#--``; NULL is
  written as ``null``.  Registered as a SQL function, so it runs in the JVM.
* ``tuple2str(s)``: a table function emitting one row, the first character
  of ``s`` followed by the character one code point higher; nothing for NULL
  or empty input.  Registered as a SQL table function.
* ``selavg(value, weight)``: a weighted-average aggregate
  Σ(value × weight) / Σ weight, registered as a grouped-aggregate Pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from iotlake.functions.jsonpaths import DECIMAL_PATTERN, INTEGER_PATTERN

SUFFIX = "--@#--"


def register_setstr(spark: SparkSession, name: str = "setstr") -> None:
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING "
              f"RETURN concat(coalesce(s, 'null'), '{SUFFIX}')")


def register_tuple2str(spark: SparkSession, name: str = "tuple2str") -> None:
    """A SQL table function: zero or one row ``newStr`` per input."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS TABLE (newStr STRING) "
        "RETURN SELECT explode(CASE WHEN length(s) > 0 THEN array(concat(substring(s, 1, 1), "
        "decode(unhex(lpad(conv(cast(conv(hex(encode(substring(s, 1, 1), 'UTF-32')), 16, 10) "
        "AS BIGINT) + 1, 10, 16), 8, '0')), 'UTF-32'))) END) AS newStr")


def _numbers(s: pd.Series, pattern: str) -> pd.Series:
    """Numeric values of ``s``; text must match ``pattern`` to count."""
    if pd.api.types.is_numeric_dtype(s):
        return s.astype("float64")
    text = s.astype("string")
    ok = text.str.fullmatch(pattern.strip("^$")).fillna(False).astype(bool)
    return pd.to_numeric(text.where(ok).str.strip(), errors="coerce")


def _selavg(value: pd.Series, weight: pd.Series) -> float | None:
    v = _numbers(value, DECIMAL_PATTERN)
    w = _numbers(weight, INTEGER_PATTERN)
    both = v.notna() & w.notna()
    den = w[both].sum()
    if not both.any() or den == 0:
        return None
    return float((v[both] * w[both]).sum() / den)


selavg = F.pandas_udf(_selavg, T.DoubleType())


def register_selavg(spark: SparkSession, name: str = "selavg") -> None:
    spark.udf.register(name, selavg)


def register_all(spark: SparkSession) -> None:
    """Register ``setstr``, ``tuple2str`` and ``selavg`` in the session."""
    register_setstr(spark)
    register_tuple2str(spark)
    register_selavg(spark)
