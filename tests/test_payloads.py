"""Payload decoding against Python's own readers. All payloads are made up for the test."""

import ast
import json

import pytest
from pyspark.sql import functions as F

from sessionlens.functions import payload as pl

LONG = "x\\n" * 100_000
DECODABLE = [
    '{"text": "x"}', '{"text": "x"}\n', '\t {"text": null, "level": 3}', "{'text': 'it is None', 'level': None}",
    "{\"text\": \"it's\", 'level': None}", "{'text': 'a', 'room_coor': (1.5, 2)}", "{'text': 'a(b,)', 'room_coor': (1,)}",
    r"{'text': '\U000f0000 \U0001F600 \\U0001F600'}", r"{'text': 'a\q \\q \/ \x41 \\x41 \a'}", r'{"text": "a\/b : None é"}', "{}",
    "{'text': 'None, (True,)', 'room_coor': ('1', '2', ), 'level': None, 'hq': False}", "{'room_coor': ['1' , '2'], 'text': \"'None'\", 'hq': (True, None)}",
    "{'text': 'a', 'more': [" + "'None', None, " * 50_000 + "'x']}",
    "{'text': '" + LONG + "'}", '{"text": "' + LONG + '"}',
]
BROKEN = ['{"text": "x"} garbage }', '{"text": "x"}{"text": "y"}', '{"text": "x"}, {}', '{"text": "x', "{'text': 'x", "[]", "null", "", "3", None, "{'text'"]


def _read(payload):
    try:
        return json.loads(payload)
    except ValueError:
        return ast.literal_eval(payload.strip())


@pytest.fixture(scope="module")
def decoded(spark):
    rows = spark.createDataFrame(list(enumerate(DECODABLE + BROKEN)), "i int, payload string")
    found = rows.select("i", F.inline(F.array(F.struct(pl.decode_payload(F.col("payload")).alias("d")))))
    return {row.i: row.d for row in found.collect()}


@pytest.mark.filterwarnings("ignore::SyntaxWarning")
@pytest.mark.parametrize("i", range(len(DECODABLE)))
def test_values_equal_pythons_own(decoded, i):
    want = _read(DECODABLE[i])
    assert decoded[i] is not None
    assert decoded[i].text == want.get("text")
    assert (decoded[i].room_coor or []) == [str(x) for x in want.get("room_coor", [])]


@pytest.mark.parametrize("i", range(len(BROKEN)))
def test_incomplete_or_surplus_text_does_not_decode(decoded, i):
    assert decoded[len(DECODABLE) + i] is None


def test_only_words_between_strings_are_split_off(spark):
    """A literal is cut where it differs from JSON, not at each of its strings."""
    payload = "{'name': 'basic', 'fqid': None, 'text': 'None (yet)', 'level': 3, 'room_coor': [1.5, 2], 'hq': True}"
    tokens = spark.range(1).select(F.regexp_extract_all(F.lit(payload), F.lit(pl._TOKEN), 0)).first()[0]
    assert tokens == ["{'name': 'basic', 'fqid': ", "None, ", "'text': 'None (yet)', 'level': 3, 'room_coor': [1.5, 2], 'hq': ", "True}"]
