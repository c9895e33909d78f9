"""JSON text as columns: parse once, pull paths out as text, cast strictly.

Messages stay as text on the wire.  A value is parsed once into a VARIANT with
``try_parse_json`` (NULL for anything that is not well-formed JSON), and every
path is read from that binary form, so a message with twenty extracted fields
costs one parse.  Extracted leaves are text; the typed casts below accept only
text that is valid for the target type and give NULL otherwise, never raising.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text of an integer: optional minus, digits only (no spaces, no point).
INTEGER_PATTERN = r"^-?[0-9]+$"
# Text of a decimal number: optional sign, digits with an optional point,
# optional exponent, surrounding white space allowed.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text: Column | str) -> Column:
    """Parse JSON text to a VARIANT; NULL when the text is not valid JSON."""
    return F.try_parse_json(_col(text))


def is_object(text: Column | str, parsed: Column | None = None) -> Column:
    """True when ``text`` is one complete JSON object (surrounding space allowed).

    The parser stops after the first value, so ``{"a":1}{"b":2}`` parses as well.  An
    object whose only closing brace is its last character has nothing after it; any
    other one must also be the first of exactly two elements when a 0 is put after it.
    """
    text = _col(text)
    parsed = parse(text) if parsed is None else parsed
    alone = F.size(F.try_variant_get(parse(F.concat(F.lit("["), text, F.lit(",0]"))), "$", "array<variant>")) == 2
    return F.coalesce(parsed.isNotNull() & F.when(text.rlike(r"^\s*\{[^}]*\}\s*$"), True)
                      .when(text.rlike(r"(?s)^\s*\{.*\}\s*$"), alone), F.lit(False))


def text_at(parsed: Column, path: str) -> Column:
    """The JSON value at ``path`` as text: strings unquoted, numbers and
    booleans as text, objects and arrays as JSON; NULL when absent or null."""
    return F.try_variant_get(parsed, path, "string")


def json_type_at(parsed: Column, path: str) -> Column:
    """The JSON type name at ``path`` (OBJECT<...>, STRING, BIGINT, ...)."""
    return F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))


def long_at(parsed: Column, path: str) -> Column:
    """The integer at ``path`` (a JSON integer, or a string that holds one), else NULL.

    A number written with a fraction, such as ``5.0``, is not an integer, although
    its text form drops the zero."""
    return F.when(json_type_at(parsed, path).isin("BIGINT", "STRING"), as_long(text_at(parsed, path)))


def int_at(parsed: Column, path: str) -> Column:
    """Like :func:`long_at`, and NULL outside 32 bits."""
    return long_at(parsed, path).try_cast("int")


def as_long(text: Column | str) -> Column:
    """Integer text (bare or from a quoted JSON string) to BIGINT, else NULL."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def as_int(text: Column | str) -> Column:
    """Integer text to INT, NULL when not an integer or outside 32 bits."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def as_double(text: Column | str) -> Column:
    """Decimal-number text ('023.0', ' 12.5 ', '1e3') to DOUBLE, else NULL."""
    text = _col(text)
    return F.when(text.rlike(DECIMAL_PATTERN), F.trim(text).try_cast("double"))


def integer_digits(value: Column) -> Column:
    """Number of characters of a BIGINT's decimal text, minus sign included."""
    return F.length(value.cast("string"))


def compute_once(df: DataFrame, keep, **columns: Column) -> DataFrame:
    """Select ``keep`` plus ``columns``, each evaluated once per row.

    The optimizer moves filters below projections by substituting the projected
    expressions, so a filter on a parsed column would parse again for every
    predicate.  Producing the columns through a one-row ``inline`` generator
    keeps later filters above it: the parse runs once and stays inside
    whole-stage code generation.
    """
    fields = [F.col(c) for c in keep] + [expr.alias(name) for name, expr in columns.items()]
    return df.select(F.inline(F.array(F.struct(*fields))))
