"""A strict alternative to ``from_json`` for documents whose fields have no fixed types.

Spark's built-in JSON functions accept trailing text, normalize ``1.50`` to ``1.5`` and can't distinguish
the string ``"{}"`` from an object. Invoice documents need all three distinctions, so this module
parses with Python's JSON decoder over Arrow batches. It only extracts the values specified by a
:class:`Shape`; all business rules remain Spark expressions.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructField, StructType

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Shape(NamedTuple):
    """Extraction spec for a JSON value: the output Spark type and the reader function that produces it."""

    type: DataType
    read: Callable[[Any], Any]


class _Number(str):
    """A JSON number that preserves its source text."""


class _Punctuation(str):
    """A JSON structural token, serialized without quoting."""


_COMMA, _COLON = _Punctuation(","), _Punctuation(":")
_JSON_TYPES = {str: "string", _Number: "number", bool: "boolean", list: "array", dict: "object"}

# Matches escape sequences left to right. The group captures only lone surrogates, which UTF-8 can't encode.
_LONE_SURROGATE = re.compile(r"\\(?:\\|u(?i:d[89ab]..)\\u(?i:d[c-f]..)|u((?i:d[89a-f][0-9a-f]{2})))")
_STRUCTURAL_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*+"?|[\[\]{}]|NaN|Infinity', re.DOTALL)
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def _text(value: Any) -> str | None:
    if isinstance(value, str):
        return value
    return json.dumps(value) if isinstance(value, bool) else None


def _serialize_json(value: Any) -> str:
    tokens, stack = [], [value]
    while stack:
        value = stack.pop()
        if isinstance(value, dict):
            parts = [part for key, item in value.items() for part in (_COMMA, key, _COLON, item)]
            stack += _Punctuation("}"), *parts[:0:-1], _Punctuation("{")
        elif isinstance(value, list):
            parts = [part for item in value for part in (_COMMA, item)]
            stack += _Punctuation("]"), *parts[:0:-1], _Punctuation("[")
        else:
            tokens.append(json.encoder.encode_basestring(value) if type(value) is str else _text(value) or "null")
    return "".join(tokens)


TEXT = Shape(StringType(), _text)
"""Reads a string unchanged, or a number or boolean as its source text; null for other types."""

JSON_TYPE = Shape(StringType(), lambda value: _JSON_TYPES.get(type(value), "null"))
"""Reads the JSON type: 'string', 'number', 'boolean', 'array', 'object', or 'null' for null and missing values."""

RAW_JSON = Shape(StringType(), lambda value: None if value is None else _serialize_json(value))
"""Reads any value as compact JSON, preserving number formatting; null for null and missing values."""

IS_NON_EMPTY = Shape(BooleanType(), lambda value: value is not None and value != "")
"""Checks whether a value is present and is neither null nor ``''``."""

KEYS = Shape(ArrayType(StringType()), lambda value: list(value) if isinstance(value, dict) else None)
"""Reads the keys of an object; null for other types."""


def _struct_type(shapes: dict[str, Shape]) -> StructType:
    return StructType([StructField(name, shape.type) for name, shape in shapes.items()])


def record(**fields: Shape) -> Shape:
    """Build a shape that reads the given fields of an object into a struct; null for non-objects."""
    readers = [(key, shape.read) for key, shape in fields.items()]

    def read(value: Any) -> tuple | None:
        return tuple([reader(value.get(key)) for key, reader in readers]) if isinstance(value, dict) else None

    return Shape(_struct_type(fields), read)


def combine_shapes(**shapes: Shape) -> Shape:
    """Build a shape that applies several shapes to the same value and returns the results as a struct."""
    readers = [shape.read for shape in shapes.values()]
    return Shape(_struct_type(shapes), lambda value: tuple([reader(value) for reader in readers]))


def array_of(shape: Shape) -> Shape:
    """Build a shape that applies ``shape`` to each array element; null for non-arrays."""
    reader = shape.read
    return Shape(ArrayType(shape.type), lambda value: list(map(reader, value)) if isinstance(value, list) else None)


def members(shape: Shape) -> Shape:
    """Build a shape that reads an object as an array of (key, value) structs; null for non-objects."""
    reader = shape.read

    def read(value: Any) -> list | None:
        return [(key, reader(item)) for key, item in value.items()] if isinstance(value, dict) else None

    return Shape(ArrayType(_struct_type({"key": TEXT, "value": shape})), read)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _decode_iteratively(document: str) -> Any:
    """Decode a document that is nested too deeply for a recursive decoder.

    Each array or object is decoded when it closes. NaN, which is not valid JSON, is its placeholder in the parent.
    """
    stack, children, offset = [([], [])], iter(()), 0
    decoder = json.JSONDecoder(parse_float=_Number, parse_int=_Number, parse_constant=lambda _: next(children))

    def close_level(end: int) -> Any:
        nonlocal children
        fragments, values = stack.pop()
        children = iter(values)
        return decoder.decode("NaN".join([*fragments, document[offset:end]]))

    for token in _STRUCTURAL_TOKEN.finditer(document):
        if token[0] in ("[", "{"):
            stack[-1][0].append(document[offset : token.start()])
            stack.append(([], []))
            offset = token.start()
        elif token[0] in ("]", "}") and len(stack) > 1:
            value = close_level(token.end())
            stack[-1][1].append(value)
            offset = token.end()
        elif not token[0].startswith('"'):
            _reject_constant(token[0])
    if len(stack) > 1:
        raise ValueError("A list or object is never closed")
    return close_level(len(document))


def parse_object(text: Column | str, shape: Shape) -> Column:
    """Extract ``shape`` from a string containing exactly one RFC 8259 object; null for any other input.

    Nesting depth is unlimited, and duplicate keys keep their last value. The UDF is marked non-deterministic only
    to stop the optimizer from inlining it into later filters and parsing each row twice; apply cheap filters first.
    """
    reader, arrow_type = shape.read, to_arrow_type(shape.type)

    def parse(documents: pa.Array) -> pa.Array:
        decode = json.JSONDecoder(parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant).decode

        def decode_any_depth(document: str) -> Any:
            try:
                return decode(document)
            except RecursionError:
                return _decode_iteratively(document)

        def parse_document(document: str) -> Any:
            if "\\u" in document:
                document = _LONE_SURROGATE.sub(lambda match: _REPLACEMENT_CHAR if match[1] else match[0], document)
            try:
                value = decode_any_depth(document)
            except ValueError:
                return None
            return reader(value) if isinstance(value, dict) else None

        return pa.array([parse_document(document) if document else None for document in documents.to_pylist()], arrow_type)

    return F.arrow_udf(parse, shape.type).asNondeterministic()(F.try_validate_utf8(text))
