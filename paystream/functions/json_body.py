"""Column expressions that judge and read JSON message bodies without leaving the JVM.

A body is judged the way a strict JSON reader judges it: the whole text, blanks around it allowed, must be exactly
one JSON value (``NaN`` and ``Infinity`` count as numbers), and single quotes, comments and trailing text are errors.
Field values are read through a VARIANT parse so that their JSON type is known: a string field takes JSON strings
only, an integer field JSON integers within 32 bits, and the amount any JSON number rounded half up to cents.
A repeated key keeps its last value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Session setting that lets the VARIANT parser keep the last value of a repeated key instead of failing.
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# NaN, Infinity or -Infinity outside quotes, after the text since the last one.
_NAMED_NUMBER = r'\G((?:[^"NI-]++|"(?:[^"\\]++|\\.)*+"|-(?!I))*+)(?:NaN|-?Infinity)'

_STRICT = {"allowSingleQuotes": "false", "allowUnquotedControlChars": "false"}
_INTEGER_TYPES = "^(BIGINT|INT|SMALLINT|TINYINT)$"
_NUMBER_TYPES = "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def prepare_session(spark) -> None:
    """Let VARIANT parsing accept objects with a repeated key, keeping the last value."""
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")


def decoded_text(value: Column) -> Column:
    """The bytes read as UTF-8 text, or NULL when they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def is_single_json_value(text: Column, parsed: Column | None = None) -> Column:
    """True when the text, blanks around it allowed, holds exactly one JSON value.

    Wrapping the text in brackets must give a one-element array, and appending a second element must give two.
    The second check catches text that closes the array early, such as ``1],[2``, and text with trailing content.
    When the VARIANT parse of the text (``parsed``) succeeded, the text starts with one complete value, so the
    second check alone decides and the first parse is skipped.
    """
    one = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT))
    two = F.size(F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", _STRICT))
    if parsed is None:
        return F.coalesce((one == 1) & (two == 2), F.lit(False))
    return F.coalesce(F.when(parsed.isNotNull(), two == 2).otherwise((one == 1) & (two == 2)), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the first non-blank character of valid JSON text opens an object."""
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{")


def reject_reason(value: Column, text: Column | None = None, body: Column | None = None) -> Column:
    """Why a message cannot land: null_value, invalid_utf8, invalid_json, not_object; NULL when it lands.

    ``text`` and ``body`` may pass the already decoded text and its VARIANT parse, which shortens the validity
    check for the texts it reads (see ``is_single_json_value``).
    """
    text = decoded_text(value) if text is None else text
    parsed = parse_body(text) if body is None else body
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(text.isNull(), F.lit("invalid_utf8"))
        .when(~is_single_json_value(text, parsed), F.lit("invalid_json"))
        .when(~is_json_object(text), F.lit("not_object"))
    )


def parse_body(text: Column) -> Column:
    """The body as a VARIANT; NULL when the VARIANT parser cannot read it (e.g. it holds NaN)."""
    return F.try_parse_json(text)


def parse_fields(text: Column, body: Column | None = None) -> Column:
    """The body as a VARIANT for reading typed fields, with NaN and infinite numbers standing as one that no typed
    field can hold. Texts in quotes stay as they are. ``body`` may pass what ``parse_body`` gave for the text."""
    return F.coalesce(parse_body(text) if body is None else body, parse_body(F.regexp_replace(text, _NAMED_NUMBER, "$1 1e99")))


def _field(body: Column, name: str) -> Column:
    return F.variant_get(body, f"$.{name}", "variant")


def field_type(body: Column, name: str) -> Column:
    """JSON type of a field as VARIANT names it (STRING, BIGINT, DECIMAL(p,s), VOID for null); NULL if absent."""
    return F.schema_of_variant(_field(body, name))


def string_field(body: Column, name: str) -> Column:
    """The field when it is a JSON string, else NULL."""
    return F.when(field_type(body, name) == "STRING", F.try_variant_get(body, f"$.{name}", "string"))


def int_field(body: Column, name: str) -> Column:
    """The field when it is a JSON integer within 32 bits, else NULL."""
    return F.when(field_type(body, name).rlike(_INTEGER_TYPES), F.try_variant_get(body, f"$.{name}", "int"))


def amount_field(body: Column, name: str = "amount") -> Column:
    """The field when it is a JSON number that fits DECIMAL(12,2) after rounding half up to cents, else NULL."""
    return F.when(
        field_type(body, name).rlike(_NUMBER_TYPES), F.try_variant_get(body, f"$.{name}", "decimal(12,2)")
    )


def typed_field(body: Column, name: str, spark_type: str) -> Column:
    """Read one event field by its declared type."""
    if spark_type == "string":
        return string_field(body, name)
    if spark_type == "int":
        return int_field(body, name)
    return amount_field(body, name)


def fallback_field(text: Column, name: str, spark_type: str) -> Column:
    """Read one field from text the VARIANT parser rejects (numbers such as NaN); string fields come as written."""
    parsed = F.from_json(text, f"`{name}` {spark_type}", {"allowSingleQuotes": "false"})
    return parsed.getField(name)


def record_id(body: Column, text: Column, position: Column) -> Column:
    """The id a body is stored under: its transaction_id string; ``None`` for JSON null; other values as JSON text;
    the message position when the field is absent."""
    body = parse_fields(text, body)
    kind = field_type(body, "transaction_id")
    fields = F.from_json(text, "map<string,string>", {"allowSingleQuotes": "false"})
    as_written = F.when(parse_body(text).isNull(), F.btrim(fields["transaction_id"], F.lit('"')))  # a number such as NaN
    return (
        F.when(kind.isNull(), position)
        .when(kind == "VOID", F.lit("None"))
        .when(kind == "STRING", F.try_variant_get(body, "$.transaction_id", "string"))
        .otherwise(F.coalesce(as_written, F.to_json(_field(body, "transaction_id"))))
    )
