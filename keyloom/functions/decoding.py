"""Strict UTF-8 and JSON decoding that returns null for malformed input.

Fields that must be strings are declared as variants, because a string field would accept any JSON value.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken')"

# The key is random so that crafted input cannot close the envelope early and still pass validation.
_SENTINEL = f"seal_{uuid.uuid4().hex}"


def utf8_text(column: str) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.expr(f"try_validate_utf8(string({column}))")


def parse_json(column: str, schema: str, result_expr: str = "json") -> Column:
    """Parse JSON and evaluate ``result_expr`` with the parsed value bound to ``json``.

    Returns null unless the input is complete JSON matching ``schema``. On its own, ``from_json`` returns partial
    results for malformed input and ignores content after the first value. To detect both cases, the input is parsed
    as the only element of an envelope object, which must still have exactly its two original keys.
    """
    envelope = f"""concat('{{"parts":[', {column}, '],"{_SENTINEL}":true}}')"""
    parsed = f"from_json({envelope}, 'parts array<{schema}>, {_SENTINEL} boolean, broken string', {_STRICT_JSON_OPTIONS})"
    is_valid = f"it.{_SENTINEL} AND it.broken IS NULL AND size(it.parts) = 1 AND size(json_object_keys({envelope})) = 2"
    validated = f"if({is_valid}, transform(it.parts, json -> {result_expr})[0], null)"
    return F.expr(f"transform(array({parsed}), it -> {validated})[0]")
