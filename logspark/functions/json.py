"""Strict JSON validity as JVM-side column expressions.

Spark's JSON readers are lenient: they accept single quotes, NaN, and ignore
text after the first value.  A value ``v`` is strict JSON when both
``[v]`` and ``{"v": v}`` parse with the lenient features switched off: any
trailing text either breaks the array form (after ``]``) or the object form
(after ``}``), so together they reject it.  Duplicate object keys stay
allowed, as in Python's ``json.loads``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_strict_json(text: Column) -> Column:
    """True when ``text`` holds exactly one JSON value (white space around allowed).

    Null text gives null; empty or blank text gives false.
    """
    as_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)
    as_member = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "map<string,string>", _STRICT)
    # size() of a failed parse is not 1, so it covers the array form's null check too.
    return F.coalesce(F.size(as_array) == 1, F.lit(False)) & as_member.isNotNull()


def json_head(text: Column) -> Column:
    """``text`` without leading JSON white space (space, tab, CR, LF)."""
    return F.ltrim(text, F.lit(" \t\r\n"))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object, white space around allowed."""
    return F.when(
        json_head(text).startswith("{"),
        is_strict_json(text),
    ).otherwise(F.lit(False))


_MARK = "\ue000"
_STRING = r'''"(?:[^"\\]++|\\.)*+"'''
#: Strings, whole numbers and signs, then a number that Spark would rewrite: with a fraction or exponent, or minus zero.
_REWRITTEN = rf"""(?s)^(?:[^"0-9-]++|{_STRING}|(?!-0)-?[0-9]++(?![.eE]))*+-?[0-9]"""
#: From where the last match ended: text without numbers, strings included, and the number after it.
_NUMBER = rf"""(?s)\G((?:[^"0-9-]++|{_STRING})*+)(-?[0-9][-+.0-9eE]*+)"""


def json_object_texts(message: Column, keys: list[str]) -> dict[str, Column]:
    """The values of top-level keys as text; all null unless ``message`` is one JSON object.

    Strings come unquoted, numbers as written, objects and arrays as compact
    JSON.  Spark turns ``1.10`` into ``1.1`` and ``1e2`` into ``100.0``, so
    messages with such numbers are read from a copy in which every number is a
    marked string.
    """
    # One value for all keys, so that each message is checked once.
    form = F.when(is_json_object(message), F.when(
        message.rlike(_REWRITTEN) & ~F.contains(message, F.lit(_MARK)), 2).otherwise(1)).otherwise(0)
    marked = F.regexp_replace(message, _NUMBER, f'$1"{_MARK}$2{_MARK}"')
    exact = lambda key: F.regexp_replace(
        F.get_json_object(marked, f"$.{key}"), f'"?{_MARK}([^{_MARK}]*){_MARK}"?', "$1")
    return {key: F.when(form == 1, F.get_json_object(message, f"$.{key}")).when(form == 2, exact(key)) for key in keys}
