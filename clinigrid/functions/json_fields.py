"""JSON and VARIANT helpers for resource text.

Resources are kept as the text they arrived with.  When a field is needed the
text is parsed once into a VARIANT, which, unlike ``from_json`` or
``get_json_object``, tells an absent key from a key holding JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rendering of a field that is absent, and of one that is present but JSON null.
ABSENT_TEXT = "Unknown"
NULL_TEXT = "None"


def parse(text: Column) -> Column:
    """VARIANT of the JSON text; NULL when the text is not JSON or any object repeats a key.

    The parser stops after the first value and ignores what follows.  Text that
    is one value and nothing else also parses as the item of a list and as the
    value of a key.
    """
    item = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    entry = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(item.isNotNull() & entry.isNotNull(), F.try_parse_json(text))


# A number outside of strings, and all that stands between it and the number before it.
_NUMBER = r'(?s)\G((?:[^"\-0-9]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+\-]*+)'
_MARK = "number:"


def written(text: Column, path: str) -> Column:
    """The value at ``path`` as it stands in the JSON object ``text``, without spaces between its parts.

    Keys keep their order and numbers their digits (``1.50``, ``1e2``), which
    parsers rewrite. So numbers pass through the parser as marked strings.
    """
    marked = F.regexp_replace(text, F.lit(_NUMBER), F.lit(rf'$1"\\u0001{_MARK}$2"'))
    return F.regexp_replace(F.get_json_object(marked, path), rf'"?(?:\\u0001|\x01){_MARK}([^"]*)"?', "$1")


def starts_as_object(text: Column) -> Column:
    """True when the first non-blank character is ``{``; with a successful parse, the value is an object.

    Cheaper than ``schema_of_variant`` on the whole document, which walks every field.
    """
    return F.substring(F.ltrim(text, F.lit(" \t\n\r")), 1, 1) == F.lit("{")


def field(variant: Column, path: str) -> Column:
    """Sub-value at ``path`` as VARIANT: SQL NULL when absent, a variant null when JSON null."""
    return F.try_variant_get(variant, path, "variant")


def kind(value: Column) -> Column:
    """Type name of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, OBJECT<..>, ARRAY<..>, VOID."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    return kind(value).startswith("OBJECT")


def is_array(value: Column) -> Column:
    return kind(value).startswith("ARRAY")


def is_number(value: Column) -> Column:
    k = kind(value)
    return k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def render(text: Column, variant: Column, path: str, absent: str = ABSENT_TEXT, null: str = NULL_TEXT) -> Column:
    """The field at ``path`` of ``text`` (parsed: ``variant``) as text: ``absent`` when missing, ``null`` for
    JSON null, a string as it is, any other value as compact JSON (``true``, ``1.50``)."""
    value = field(variant, path)
    return (
        F.when(value.isNull(), F.lit(absent))
        .when(F.is_variant_null(value), F.lit(null))
        .when(kind(value) == "STRING", F.try_variant_get(value, "$", "string"))
        .otherwise(written(text, path))
    )


def to_json_keep_nulls(struct_col: Column) -> Column:
    """Serialise a struct with every key kept, nulls written as JSON null."""
    return F.to_json(struct_col, {"ignoreNullFields": "false"})
