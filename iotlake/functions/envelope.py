"""Device envelopes: a JSON object carrying a base64 payload.

An envelope has top-level keys ``productKey``, ``deviceName``, ``topicId``,
``topicType``, ``topic``, ``qos``, ``messageId``, ``content`` (base64 text of
the device payload) and ``timestamp`` (device time).  The payload is JSON
again, sometimes with a leading newline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from iotlake.functions import jsonpaths as J

ENVELOPE_TEXT_FIELDS = ("productKey", "deviceName", "topicId", "topicType", "topic", "qos",
                        "messageId")
ENVELOPE_COLUMNS = ("productKey", "deviceName", "topicId", "topicType", "topic", "qos", "content",
                    "messageId", "time_seq")
# Padded standard base64 (with a length that is a multiple of 4); line breaks
# are removed before the check.
BASE64_PATTERN = r"^[A-Za-z0-9+/]*={0,2}$"


def _strict_base64(content: Column) -> Column:
    """Base64 text with line breaks removed to bytes; NULL unless it is padded
    standard base64."""
    compact = F.translate(content, "\r\n", "")
    return F.when((F.length(compact) % 4 == 0) & compact.rlike(BASE64_PATTERN),
                  F.try_to_binary(compact, F.lit("base64")))


def decode_base64_text(content: Column) -> Column:
    """Strict base64 (line breaks ignored) to UTF-8 text; NULL when either fails."""
    text = _strict_base64(content).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parsed_envelopes(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Complete-object envelopes with their parsed VARIANT in ``_env``.

    Rows whose value is NULL or not one JSON object are removed; ``value`` and
    the columns in ``keep`` are carried along.
    """
    cols = list(dict.fromkeys([*keep, value]))
    env = J.compute_once(df, cols, _env=J.parse(F.col(value)))
    return env.where(J.is_object(F.col(value), F.col("_env")))


def unwrap_envelope(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Envelopes to nine columns: seven text fields, decoded ``content`` and ``time_seq``.

    Rows whose value is NULL or not a complete JSON object are removed.  Text
    fields are NULL when absent or JSON null.  ``content`` is NULL when absent,
    not base64 or not UTF-8; a payload's leading newline is kept.  ``time_seq``
    is ``$.timestamp`` as an integer, bare or quoted, else NULL.  Columns named
    in ``keep`` are carried along.
    """
    e = F.col("_env")
    env = parsed_envelopes(df, value, keep)
    return env.select(
        *[F.col(k) for k in keep],
        *[J.text_at(e, f"$.{name}").alias(name) for name in ENVELOPE_TEXT_FIELDS[:6]],
        decode_base64_text(J.text_at(e, "$.content")).alias("content"),
        J.text_at(e, "$.messageId").alias("messageId"),
        J.long_at(e, "$.timestamp").alias("time_seq"),
    )


def envelope_status(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ``status``, the first validation problem of each envelope, or ``'ok'``.

    In order: ``null_value`` (NULL or empty), ``bad_json`` (not one JSON
    object), ``no_content`` (content absent or not a string), ``bad_base64``,
    ``bad_utf8``, ``bad_payload`` (decoded text not a JSON object, surrounding
    white space allowed), ``bad_timestamp`` (``$.timestamp`` absent, null or
    not an integer, bare or quoted).  Each parse and decode runs once per row.
    """
    v = F.col(value)
    step1 = J.compute_once(df, [*keep, value], _env=J.parse(v))
    e = F.col("_env")
    step2 = J.compute_once(
        step1, [*keep, value],
        _obj=J.is_object(v, e),
        _text_content=F.coalesce(J.json_type_at(e, "$.content") == "STRING", F.lit(False)),
        _ts_ok=J.long_at(e, "$.timestamp").isNotNull(),
        _raw=_strict_base64(J.text_at(e, "$.content")))
    step3 = J.compute_once(step2, [*keep, value, "_obj", "_text_content", "_ts_ok", "_raw"],
                           _text=F.col("_raw").cast("string"))
    text = F.col("_text")
    status = (F.when(v.isNull() | (v == ""), "null_value")
               .when(~F.col("_obj"), "bad_json")
               .when(~F.col("_text_content"), "no_content")
               .when(F.col("_raw").isNull(), "bad_base64")
               .when(~F.is_valid_utf8(text), "bad_utf8")
               .when(~J.is_object(text), "bad_payload")
               .when(~F.col("_ts_ok"), "bad_timestamp")
               .otherwise("ok"))
    return step3.select(*keep, value, status.alias("status"))
