"""Type-checked field access on JSON text, evaluated in the JVM.

Payloads are parsed once into a VARIANT with ``try_parse_json``, which keeps
the JSON type of every value.  Spark's ``from_json`` cannot be used for
checked decoding: it turns a JSON number into text for a string field, and a
single mistyped field nulls the whole record.  Here each field is read only
when its JSON type fits the declared column type, and is null otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_FLOATING = ["FLOAT", "DOUBLE"]
# Leading JSON white space, then the opening brace of an object.
_OBJECT_START = r"^[ \t\n\r]*\{"


# Spark's parser stops after the first value, so each text is parsed as the first
# element of an array that ends in this mark; text after the value hides the mark.
_END_MARK = "end of the parsed text"


def parse_json_text(text: Column) -> Column:
    """VARIANT that :func:`whole_object` reads.

    It is read twice there, so callers that parse many texts put it into a
    projection of its own, which parses each text once.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{_END_MARK}"]')))


def whole_object(text: Column, parsed: Column) -> Column:
    """VARIANT of ``text`` if it is a single JSON object with nothing after it, else null."""
    whole = F.try_variant_get(parsed, "$[1]", "string") == _END_MARK
    return F.when(text.rlike(_OBJECT_START) & whole, F.variant_get(parsed, "$[0]", "variant"))


def parse_json_object(text: Column) -> Column:
    """:func:`whole_object` in one expression."""
    return whole_object(text, parse_json_text(text))


def json_error(raw: Column, text: Column, parsed: Column) -> Column:
    """Why a payload failed to decode, or null when it decoded."""
    return (
        F.when(raw.isNull() | (F.length(raw) == 0), F.lit("empty payload"))
        .when(~F.is_valid_utf8(text), F.lit("payload is not valid UTF-8"))
        .when(parsed.isNotNull(), F.lit(None))
        .when(F.try_parse_json(text).isNull(), F.lit("payload is not valid JSON"))
        .otherwise(F.lit("payload is not a JSON object"))
    )


def _path(name: str) -> str:
    escaped = name.replace("'", "\\'")
    return f"$['{escaped}']"


def typed_field(obj: Column, name: str, kind: str) -> Column:
    """Field ``name`` of VARIANT object ``obj`` as ``kind``, or null.

    ``kind`` is ``string``, ``bigint``, ``double``, ``boolean`` or a decimal type.
    Any JSON number is accepted for a double or decimal; other type mismatches
    give null.
    """
    node = F.variant_get(obj, _path(name), "variant")
    json_type = F.schema_of_variant(node)
    if kind == "string":
        ok = json_type == "STRING"
    elif kind == "bigint":
        ok = json_type.isin(_INTEGRAL)
    elif kind == "double" or kind.startswith("decimal"):
        ok = json_type.isin(_INTEGRAL + _FLOATING) | json_type.startswith("DECIMAL")
    elif kind == "boolean":
        ok = json_type == "BOOLEAN"
    else:
        raise ValueError(f"unsupported field type {kind!r}")
    return F.when(ok, F.try_variant_get(node, "$", kind))


def has_field(obj: Column, name: str) -> Column:
    """True when the object has key ``name`` (its value may be JSON null)."""
    return F.variant_get(obj, _path(name), "variant").isNotNull()


def is_json_null(obj: Column, name: str) -> Column:
    """True when the object has key ``name`` with the JSON value null."""
    return F.is_variant_null(F.variant_get(obj, _path(name), "variant"))
