"""JSON text with a blank after each comma and colon, in ASCII or not, as receivers that compare or hash raw text expect it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHORT_ESCAPES = {'"': r'\"', "\\": r"\\", "\b": r"\b", "\f": r"\f", "\n": r"\n", "\r": r"\r", "\t": r"\t"}


def _escaped(character: Column, in_ascii: bool) -> Column:
    units = F.lower(F.hex(F.encode(character, "UTF-16BE")))
    escaped = F.when(character.between(" ", "~") if in_ascii else character >= " ", character).otherwise(F.regexp_replace(units, "(.{4})", r"\\u$1"))
    for plain, short in SHORT_ESCAPES.items():
        escaped = F.when(character == plain, F.lit(short)).otherwise(escaped)
    return escaped


def _needs_no_escape(text: Column, in_ascii: bool) -> Column:
    return text.rlike(r'\A[ !#-\[\]-~]*\z' if in_ascii else r'\A[^"\\\x00-\x1f]*\z')


def quoted(text: Column, in_ascii: bool = True) -> Column:
    """The text as a JSON string; only texts that need escapes are taken apart."""
    escaped = F.array_join(F.transform(F.split(text, ""), lambda c: _escaped(c, in_ascii)), "")
    return F.concat(F.lit('"'), F.when(_needs_no_escape(text, in_ascii), text).otherwise(escaped), F.lit('"'))


def json_object(fields: list[tuple[str, str]], in_ascii: bool = True) -> Column:
    """The named columns, given with their types, as one JSON object; NULL is written as null.

    Amounts lose a second decimal that is zero: 5.0, 12.5, 12.34.
    """

    def written(quote: Callable[[Column], Column]) -> Column:
        parts = []
        for name, kind in fields:
            value = F.col(name)
            text = quote(value) if kind == "string" else F.regexp_replace(value.cast("string"), r"(\.\d)0$", "$1") if kind != "int" else value.cast("string")
            parts += [F.lit(f'{", " if parts else ""}"{name}": '), F.coalesce(text, F.lit("null"))]
        return F.concat(F.lit("{"), *parts, F.lit("}"))

    # Few events hold a text that needs escapes, so all texts of one are judged at once.
    plain = _needs_no_escape(F.concat_ws("", *[name for name, kind in fields if kind == "string"]), in_ascii)
    return F.when(plain, written(lambda text: F.concat(F.lit('"'), text, F.lit('"')))).otherwise(written(lambda text: quoted(text, in_ascii)))
