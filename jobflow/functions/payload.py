"""JSON payload checks and decoding for stream records and API bodies.

A payload is *usable* when it is UTF-8 JSON whose top value is an object.
Everything else gets a reason so that callers can route it to a rejects
output instead of letting it become an all-null row.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EMPTY = "empty"
NOT_OBJECT = "not_object"
MALFORMED = "malformed"


def payload_text(data: Column) -> Column:
    """Payload bytes (or text) as a string."""
    return data.cast("string")


_STRICT = {"allowSingleQuotes": "false", "allowUnquotedControlChars": "false", "allowNonNumericNumbers": "false"}


def _is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value.

    The parser ignores what follows a value, so the text is read inside an
    object, as a field and as the only element of a list: only a text that is
    a single value leaves both intact and the field after them readable.
    """
    framed = F.concat(F.lit('{"field":'), text, F.lit(',"list":['), text, F.lit('],"end":1}'))
    parsed = F.from_json(framed, "field string, list array<string>, end int", _STRICT)
    return F.coalesce((parsed["end"] == 1) & (F.size(parsed["list"]) == 1), F.lit(False))


def payload_reason(data: Column) -> Column:
    """Why a payload cannot be decoded as a JSON object, or null when it can.

    'empty' for zero bytes, 'not_object' for valid JSON with a non-object top
    value, 'malformed' for invalid UTF-8 or text that does not parse.
    Repeated keys parse.
    """
    text = payload_text(data)
    parses = _is_json(text)
    return (
        F.when(F.octet_length(data) == 0, F.lit(EMPTY))
        .when(~F.call_function("is_valid_utf8", text), F.lit(MALFORMED))
        .when(~parses, F.lit(MALFORMED))
        .when(F.json_object_keys(text).isNull(), F.lit(NOT_OBJECT))
    )


def is_usable(data: Column) -> Column:
    """True when the payload is a JSON object (see ``payload_reason``)."""
    return data.isNotNull() & payload_reason(data).isNull()


# The JSON reader turns numbers with a fraction or exponent into binary ones and
# back, which changes their text (1.50 becomes 1.5). Such numbers are read as
# strings between two marks instead. Strings that hold an object's text get a mark
# as well where they could be taken for an object. Unicode reserves these
# characters for internal use, so no text holds them.
_NUMBER, _NUMBER_END, _TEXT = "\ufdd0", "\ufdd1", "\ufdd2"
_REST = r'(?:[^"\\]++|\\.)*+"'
_WHOLE = r"(?:0|-?[1-9][0-9]*+)(?![.eE])"
_INEXACT_NUMBER = rf'(?s)\G((?:[^"0-9-]++|"{_REST}|{_WHOLE})*+)(-?[0-9][-+.eE0-9]*+)'
_OBJECT_START = r"(?:\s|\\[nrt])*+(?:\{|\\u007[bB])"
_OBJECT_TEXT = rf'(?s)\G((?:[^"]++|"(?!{_OBJECT_START}){_REST})*+)"(?={_OBJECT_START})({_REST})'
_MAY_BE_INEXACT = rf"[0-9][.eE]|-0|[{_NUMBER}{_TEXT}]"


def _exact(text: Column) -> Column:
    """JSON text whose inexact numbers are marked strings."""
    return F.when(text.rlike(_MAY_BE_INEXACT), F.regexp_replace(text, _INEXACT_NUMBER, f'$1"{_NUMBER}$2{_NUMBER_END}"')).otherwise(text)


def _unmarked(value: Column) -> Column:
    return F.regexp_replace(value, f'"?{_NUMBER}|{_NUMBER_END}"?|{_TEXT}', "")


def decode_object(data: Column, schema: T.StructType) -> Column:
    """Decode a JSON object into a struct by exact, case-sensitive key.

    Missing keys and JSON null give null; for string fields a number gives its
    text as written and a nested object or array its JSON text; unknown keys are
    dropped.
    """
    text = payload_text(data)

    def fields(found: Column) -> Column:
        values = [(_unmarked(found[f.name]) if f.dataType == T.StringType() else found[f.name]).alias(f.name) for f in schema]
        return F.when(found.isNotNull(), F.struct(*values))

    # The array has the object parsed once for all its fields.
    exact = F.transform(F.array(F.from_json(_exact(text), schema)), fields)[0]
    return F.when(text.rlike(_MAY_BE_INEXACT), exact).otherwise(F.from_json(text, schema))


def array_elements(text: Column, key: str) -> Column:
    """The elements of the array under ``key`` of a JSON object, each as the text of
    an object for ``decode_object``, or null if it is something else. Null when
    there is no array."""
    marked = F.when(text.rlike(f'"{_OBJECT_START}'), F.regexp_replace(text, _OBJECT_TEXT, f'$1"{_TEXT}$2')).otherwise(text)
    found = F.from_json(_exact(marked), T.StructType([T.StructField(key, T.ArrayType(T.StringType()))]))[key]
    return F.transform(found, lambda element: F.when(F.startswith(element, F.lit("{")), element))


_TYPE_NAMES = {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null"}
_FIELD_TYPES = T.ArrayType(T.StructType([T.StructField("field", T.StringType()), T.StructField("json_type", T.StringType())]))


@F.pandas_udf(_FIELD_TYPES)
def _field_types_udf(texts: pd.Series) -> pd.Series:
    def fields(text):
        found = []

        def keep(pairs):
            # Inner objects end before the one that holds them, so the last
            # call is the whole payload's.
            found[:] = [pairs]
            return {}

        # Only the type of a number is asked for, so its digits aren't converted.
        json.loads(text, object_pairs_hook=keep, parse_int=lambda digits: 0)
        types = {(key.encode("utf-8", "replace").decode("utf-8"), _TYPE_NAMES.get(type(value), "number")) for key, value in found[0]}
        return [{"field": field, "json_type": json_type} for field, json_type in sorted(types)]

    return texts.map(fields, na_action="ignore")


def field_types(data: Column) -> Column:
    """The distinct top-level keys of a usable payload with their values' JSON types.

    A key that repeats with values of several types is listed once per type.
    """
    return _field_types_udf(payload_text(data))
