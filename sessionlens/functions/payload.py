"""Decoding raw event payloads written either as JSON or as Python dict literals.

A payload that reads as a JSON object is one. Any other is taken for a Python
literal and rewritten as JSON: it is split into stretches that are the same in
both, strings with escapes, and other text between strings. ``None``, ``True``,
``False`` and tuples are rewritten only between strings, and escapes that JSON
lacks only inside them. Text such as ``'the word None'`` is never touched.
Everything runs as built-in expressions inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strings without escapes and what needs no rewriting between them; else a single-quoted
# string, a double-quoted string, or a run of other characters.
# Quantifiers are possessive, so that long strings need no stack.
_SAME = r"""(?:'[^'\\]*+'|"[^"\\]*+"|[^'"NTF()\\,]++|,(?!\s*\)))++"""
_TOKEN = "(?s)" + _SAME + r"""|'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^'"]++"""
# Whole pairs of backslashes before the one that starts an escape.
_PAIRS = r"(?<!\\)((?:\\\\)*+)"

STRING_KEYS = ("type", "subtype", "name", "fqid", "room_fqid", "text_fqid", "text", "cur_cmd_fqid")
NUMBER_KEYS = ("event_custom", "level", "page", "start_time", "end_time", "fullscreen", "hq", "music")
PAIR_KEYS = ("room_coor", "screen_coor")

PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in STRING_KEYS + NUMBER_KEYS]
    + [T.StructField(k, T.ArrayType(T.StringType())) for k in PAIR_KEYS]
)

STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
REWRITTEN_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true"}


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed a single time however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _hex4(number: Column) -> Column:
    return F.lpad(F.hex(number), 4, "0")


def _long_escapes(text: Column) -> Column:
    """``\\Unnnnnnnn`` escapes as the one or two four-digit ones that JSON has."""

    def replaced(done: Column, digits: Column) -> Column:
        point = F.conv(digits, 16, 10).cast("long")
        above = point - 0x10000
        pair = F.concat(F.lit(r"\\u"), _hex4(F.shiftright(above, 10) + 0xD800), F.lit(r"\\u"), _hex4(above.bitwiseAND(0x3FF) + 0xDC00))
        short = F.when(point < 0x10000, F.concat(F.lit(r"\\u"), _hex4(point))).otherwise(pair)
        return F.regexp_replace(done, F.concat(F.lit(_PAIRS + r"\\U"), digits), F.concat(F.lit("$1"), short))

    found = F.array_distinct(F.regexp_extract_all(text, F.lit(r"\\U([0-9a-fA-F]{8})"), F.lit(1)))
    return F.aggregate(found, text, replaced)


def _python_string(token: Column) -> Column:
    """A Python string with its own escapes written as JSON's; unknown ones keep their backslash."""
    bell = F.regexp_replace(F.regexp_replace(token, _PAIRS + r"\\a", r"$1\\u0007"), _PAIRS + r"\\v", r"$1\\u000b")
    known = F.regexp_replace(bell, _PAIRS + r"\\x([0-9a-fA-F]{2})", r"$1\\u00$2")
    long = F.when(known.contains("\\U"), _long_escapes(known)).otherwise(known)
    return F.regexp_replace(long, _PAIRS + r"\\([^\\'\"bfnrtu\n])", r"$1\\\\$2")


def _rewrite_token(t: Column) -> Column:
    # Text outside strings holds only punctuation, numbers and the three bare
    # words, so plain replacement is exact there. What has a quote is one string
    # or needs no rewriting.
    quoted = t.contains("'") | t.contains('"')
    inside = F.when(t.contains("\\"), _python_string(t)).otherwise(t)
    outside = F.replace(F.replace(F.replace(t, F.lit("None"), F.lit("null")), F.lit("True"), F.lit("true")),
                        F.lit("False"), F.lit("false"))
    tuples = F.regexp_replace(F.replace(outside, F.lit("("), F.lit("[")), r",?\s*\)", "]")
    return F.when(quoted, inside).when(t.contains("(") | t.contains(")"), tuples).otherwise(outside)


def python_literal_as_json(payload: Column) -> Column:
    """The payload with Python literal words and escapes rewritten outside/inside strings.

    Returns null when the payload cannot be split into complete tokens (an
    unterminated string), which marks it undecodable.
    """
    tokens = F.regexp_extract_all(payload, F.lit(_TOKEN), 0)

    def joined(found: Column) -> Column:
        covered = F.length(F.array_join(found, "")) == F.length(payload)
        return F.when(covered, F.array_join(F.transform(found, _rewrite_token), ""))

    return _once(tokens, joined)


def _only_object(json: Column, options: dict[str, str]) -> Column:
    """The single object that ``json`` holds; null for anything more, less or else.

    The reader ignores what follows a complete value, so the text is read as the
    content of an array, which has to end where the text does.
    """
    listed = F.from_json(F.concat(F.lit("["), json, F.lit("]")), T.ArrayType(PAYLOAD_SCHEMA), options)
    return _once(listed, lambda found: F.when(F.size(found) == 1, F.get(found, 0)))


def decode_payload(payload: Column) -> Column:
    """Struct of the payload keys (all text, pairs as text arrays); null if it is no complete object."""
    starts_as_json = payload.rlike(r'^\s*\{\s*("|\})')
    strict = F.when(starts_as_json, _only_object(payload, STRICT_JSON))
    literal = F.when(payload.rlike(r"^\s*\{"), _only_object(python_literal_as_json(payload), REWRITTEN_JSON))
    return F.coalesce(strict, literal)


def _flag(v: Column) -> Column:
    low = F.lower(v)
    return (F.when(low == "true", F.lit(1)).when(low == "false", F.lit(0))
            .otherwise(v.try_cast("double").cast("int")))


def _number(v: Column, to: str) -> Column:
    return v.try_cast("double").try_cast(to) if to != "double" else v.try_cast("double")


def payload_fields(decoded: Column) -> list[Column]:
    """Typed event columns from a decoded payload struct."""
    d = decoded
    cols = [d.getField(k).alias(k) for k in STRING_KEYS]
    cols += [
        _number(d.getField("event_custom"), "int").alias("event_custom"),
        _number(d.getField("level"), "int").alias("level"),
        _number(d.getField("page"), "int").alias("page"),
        F.get(d.getField("room_coor"), 0).try_cast("double").alias("room_x"),
        F.get(d.getField("room_coor"), 1).try_cast("double").alias("room_y"),
        F.get(d.getField("screen_coor"), 0).try_cast("double").alias("screen_x"),
        F.get(d.getField("screen_coor"), 1).try_cast("double").alias("screen_y"),
        _number(d.getField("start_time"), "bigint").alias("start_time"),
        _number(d.getField("end_time"), "bigint").alias("end_time"),
        _flag(d.getField("fullscreen")).alias("fullscreen"),
        _flag(d.getField("hq")).alias("hq"),
        _flag(d.getField("music")).alias("music"),
    ]
    return cols


DECODED_FIELDS = (STRING_KEYS + ("event_custom", "level", "page", "room_x", "room_y", "screen_x", "screen_y",
                                 "start_time", "end_time", "fullscreen", "hq", "music"))
