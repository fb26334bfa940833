"""Decoding and parsing of hotel-weather messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType, StructField

# Numbers that strict JSON has no text for.
_BARE_SPECIAL = r":\s*-?(?:NaN|INF|Infinity)\s*(?=[,}\]])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_text(c: Column | str) -> Column:
    """Bytes to UTF-8 text, unchanged; null stays null."""
    return _col(c).cast("string")


def json_object(value: Column | str, kind: DataType) -> Column:
    """``value`` parsed as exactly one JSON object of ``kind``; null for any other text.

    A field that is missing, null or of the wrong kind is null while the
    others keep their values. The text is read as the first of two array
    elements, so anything that follows the object changes the array's size.
    """
    items = F.from_json(F.concat(F.lit("["), _col(value), F.lit(",null]")), ArrayType(kind), {"mode": "PERMISSIVE"})
    return F.get(items, F.when(F.size(items) == 2, F.lit(0)))


def json_kinds(value: Column | str) -> Column:
    """The document as a variant, of which only the kinds of its fields are used."""
    return F.try_parse_json(F.regexp_replace(_col(value), _BARE_SPECIAL, ": 0"))


def strict_field(field: StructField, parsed: str = "_w", kinds: str = "_kinds") -> Column:
    """One field of a parsed object, null where the text holds another kind of value.

    The parser reads a quoted ``"NaN"`` as a number and a bare number as text,
    so the kind of the field itself decides; fields of the same name in nested
    objects play no part. A bare NaN is a number.
    """
    found = F.col(f"{parsed}.{field.name}")
    quoted = F.coalesce(F.schema_of_variant(F.try_variant_get(kinds, f"$.{field.name}", "variant")) == "STRING", F.lit(False))
    if isinstance(field.dataType, DoubleType):
        return F.when(~((F.isnan(found) | (F.abs(found) == F.lit(float("inf")))) & quoted), found)
    if isinstance(field.dataType, StringType):
        return F.when(quoted, found)
    return found
