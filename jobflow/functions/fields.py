"""All fields of a JSON record, with their types and exact values."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobflow.functions.payload import payload_text

_VALUE = T.StructType([T.StructField(name, T.StringType()) for name in ("path", "json_type", "value")])
_ALL_FIELDS = T.StructType([T.StructField("record", T.StringType()), T.StructField("fields", T.ArrayType(_VALUE))])
# Numbers are parsed as strings between these characters, which Unicode reserves
# for internal use, so that they keep their text.
_NUMBER, _NUMBER_END = "\ufdd0", "\ufdd1"
_CONSTANTS = {None: ("null", None), True: ("boolean", "true"), False: ("boolean", "false")}


def _number(text: str) -> str:
    return _NUMBER + text + _NUMBER_END


def _valid(text: str) -> str:
    """Text without halves of surrogate pairs, which JSON escapes can hold."""
    return text.encode("utf-8", "replace").decode()


def innermost_values(record: dict) -> list[dict]:
    """The JSON Pointer, type and text of every innermost value, in order."""
    found, waiting = [], [("", record)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict | list) and (value or not path):
            inner = value.items() if isinstance(value, dict) else enumerate(value)
            waiting += reversed([(f"{path}/{_valid(str(name)).replace('~', '~0').replace('/', '~1')}", item) for name, item in inner])
            continue
        if isinstance(value, dict | list):
            kind, text = "object" if isinstance(value, dict) else "array", None
        elif isinstance(value, str):
            kind, text = ("number", value[1:-1]) if value[:1] == _NUMBER else ("string", _valid(value))
        else:
            kind, text = _CONSTANTS[value]
        found.append({"path": path, "json_type": kind, "value": text})
    return found


@F.pandas_udf(_ALL_FIELDS)
def _all_fields_udf(texts: pd.Series, criteria: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    out = []
    for text, pairs, names in zip(texts, criteria, dropped):
        record = json.loads(text, parse_int=_number, parse_float=_number)
        record = {name: value for name, value in record.items() if name not in names}
        record |= {pair["key"]: pair["value"] for pair in pairs}
        whole = _valid(json.dumps(record, ensure_ascii=False)).replace(f'"{_NUMBER}', "").replace(f'{_NUMBER_END}"', "")
        out.append((whole, innermost_values(record)))
    return pd.DataFrame(out, columns=["record", "fields"])


def all_fields(data: Column, criteria: Column, dropped: tuple[str, ...] = ()) -> Column:
    """A usable payload with the criteria of its page as further fields.

    ``record`` is the object's JSON text and ``fields`` lists its innermost
    values. Of a repeated name the last value counts, a criterion replaces the
    record's field of that name, and top-level fields in ``dropped`` are left out.
    """
    return _all_fields_udf(payload_text(data), criteria, F.array(*[F.lit(name) for name in dropped]).cast("array<string>"))
