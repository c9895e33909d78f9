"""Row-level operators: change-record filters and delimited text.

Bad input never stops a job by default.  Operators that can reject a row take
``on_error``: ``"drop"`` removes it, ``"quarantine"`` keeps it with a
``reason`` column for a side output, ``"fail"`` raises on the first bad row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from iotlake.functions import jsonpaths as J

DML_TYPES = ("INSERT", "UPDATE", "DELETE")


def apply_on_error(df: DataFrame, reason: Column, on_error: str) -> DataFrame:
    """Attach ``reason`` (NULL for good rows) and act on bad rows.

    ``drop`` returns the good rows; ``quarantine`` returns every row with its
    reason, to be split by the caller; ``fail`` raises inside the task on the
    first bad row.
    """
    tagged = df.withColumn("reason", reason)
    if on_error == "drop":
        return tagged.where(F.col("reason").isNull()).drop("reason")
    if on_error == "quarantine":
        return tagged
    if on_error == "fail":
        check = F.when(F.col("reason").isNotNull(),
                       F.raise_error(F.concat(F.lit("bad input row: "), F.col("reason")))
                       .cast("boolean")).otherwise(F.lit(True))
        return tagged.where(check).drop("reason")
    raise ValueError(f"on_error must be drop, quarantine or fail, not {on_error!r}")


# --------------------------------------------------------- change records

def cdc_reason(value: Column) -> Column:
    """Why the change archive would drop or misfile a change record, else NULL.

    ``not_json`` (NULL, empty or not one JSON object), ``not_dml`` (``$.type``
    absent or not exactly INSERT, UPDATE or DELETE), ``bad_ts`` (``$.ts``
    absent, null or not an integer, bare or quoted).
    """
    parsed = J.parse(value)
    typ = J.text_at(parsed, "$.type")
    ts = J.long_at(parsed, "$.ts")
    return (F.when(~J.is_object(value, parsed), "not_json")
             .when(~F.coalesce(typ.isin(*DML_TYPES), F.lit(False)), "not_dml")
             .when(ts.isNull(), "bad_ts"))


def keep_dml(df: DataFrame, value: str = "value") -> DataFrame:
    """Change records whose value is a JSON object with ``$.type`` exactly
    INSERT, UPDATE or DELETE; everything else, DDL included, is dropped."""
    parsed = J.parse(F.col(value))
    return df.where(J.is_object(F.col(value), parsed)
                    & F.coalesce(J.text_at(parsed, "$.type").isin(*DML_TYPES), F.lit(False)))


# ------------------------------------------------------- delimited text

def split_fields(df: DataFrame, names: Sequence[str], sep: str = "\t", value: str = "value",
                 empty_as_null: bool = False, on_error: str = "quarantine") -> DataFrame:
    """Split ``value`` on the literal ``sep`` into the first ``len(names)`` fields.

    Fields after those are ignored; text is not trimmed, so a trailing carriage
    return stays in the last field.  A line with fewer fields gets reason
    ``too_few_fields``.  ``empty_as_null`` reads an empty field as NULL.
    """
    parts = F.split(F.col(value), _literal_regex(sep), -1)
    out = df.withColumn("_parts", parts)
    for i, name in enumerate(names):
        field = F.get(F.col("_parts"), i)
        if empty_as_null:
            field = F.when(field != "", field)
        out = out.withColumn(name, field)
    out = out.withColumn("_few", F.size(F.col("_parts")) < len(names)).drop("_parts")
    reason = F.when(F.col("_few"), F.lit("too_few_fields"))
    return apply_on_error(out, reason, on_error).drop("_few")


def _literal_regex(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


ORDER_FIELDS = ("order_sn", "money", "create_time", "update_time", "date_interval")


def parse_orders(lines: DataFrame, value: str = "value", on_error: str = "quarantine") -> DataFrame:
    """Tab-separated order lines to named order rows with ``money`` as DOUBLE.

    A line needs five fields and a decimal ``money`` (optional sign, digits with
    optional point, optional exponent, surrounding white space ignored).
    Reasons: ``too_few_fields``, ``bad_money``.
    """
    split = split_fields(lines, [f"_{n}" for n in ORDER_FIELDS], value=value, on_error="quarantine")
    money = J.as_double(F.col("_money"))
    reason = F.coalesce(F.col("reason"),
                        F.when(money.isNull(), F.lit("bad_money")))
    parsed = split.select(
        *[c for c in split.columns if c not in {f"_{n}" for n in ORDER_FIELDS} | {"reason"}],
        F.col("_order_sn").alias("order_sn"), money.alias("money"),
        F.col("_create_time").alias("create_time"), F.col("_update_time").alias("update_time"),
        F.col("_date_interval").alias("date_interval"), reason.alias("_reason"))
    return apply_on_error(parsed, F.col("_reason"), on_error).drop("_reason")
