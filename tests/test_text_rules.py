"""The token, sentence and line rules on hand-built rows, and against a model of the JVM's split."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from countwise.functions import text as tx


def jvm_split(s: str, regex: str) -> list[str]:
    """String.split(regex) with limit 0: trailing empty strings removed, '' gives ['']."""
    if s == "":
        return [""]
    parts = re.split(regex, s)
    if parts and parts[0] == "" and re.match(regex, s) and re.match(regex, s).end() == 0:
        parts = parts[1:]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


TOKEN_CASES = [("", 1), ("   ", 0), ("a b", 2), ("a  b", 3), (" a", 2), ("a b  ", 2), ("a\tb", 1),
               ("a.b", 1), ("a. b. ", 2), ("a . b", 3), ("a.  b", 3), ("a. . b", 3), (". a", 2), (". ", 1),
               ("a b", 1), ("a　b", 1), ("é 🙂 x", 3)]
SENTENCE_CASES = [("", [""]), ("   ", ["   "]), ("a b", ["a b"]), ("a. b. ", ["a", "b"]),
                  ("a . b", ["a ", "b"]), ("a.  b", ["a", " b"]), ("a. . b", ["a", "", "b"]),
                  (". a", ["", "a"]), (". ", []), ("e.g. x", ["e.g", "x"]), ("a! b? c", ["a! b? c"]),
                  ("a. . ", ["a"]), (". . ", [])]
LINE_CASES = [("", []), ("\n", [""]), ("a\n", ["a"]), ("a\r\nb\rc", ["a", "b", "c"]),
              ("a\n\n", ["a", ""]), ("﻿a\r\n", ["﻿a"]), ("a\r", ["a"]), ("\r\n\r\n", ["", ""]),
              ("x\n\ry", ["x", "", "y"])]


def test_tokens_cases(spark):
    df = spark.createDataFrame(TOKEN_CASES, "s string, expected long")
    got = df.select("s", tx.tokens("s").alias("n"), "expected").collect()
    assert [(r.s, r.n) for r in got] == [(r.s, r.expected) for r in got]


def test_sentences_cases(spark):
    df = spark.createDataFrame([(s,) for s, _ in SENTENCE_CASES], "s string")
    got = [r.a for r in df.select(tx.sentences("s").alias("a")).collect()]
    assert got == [e for _, e in SENTENCE_CASES]


def test_sentence_tokens_cases(spark):
    df = spark.createDataFrame([("a . b",), (". ",), ("",), ("a. b c",)], "s string")
    got = [r.n for r in df.select(tx.sentence_tokens("s").alias("n")).collect()]
    assert got == [2, 0, 1, 3]


def test_lines_cases(spark):
    df = spark.createDataFrame([(s,) for s, _ in LINE_CASES], "s string")
    got = [r.a for r in df.select(tx.lines("s").alias("a")).collect()]
    assert got == [e for _, e in LINE_CASES]


def test_words_keep_bytes(spark):
    df = spark.createDataFrame([("Drovi drovi drovi.  x ",), ("   ",), ("",)], "s string")
    got = [r.w for r in df.select(tx.words("s").alias("w")).collect()]
    assert got == [["Drovi", "drovi", "drovi.", "x"], [], []]


ragged = st.text(alphabet=st.sampled_from([" ", "a", ".", "\t", " ", "b", "\r", "\n"]), max_size=14)


@settings(max_examples=60, deadline=None)
@given(st.lists(ragged, min_size=1, max_size=25))
def test_rules_match_jvm_split(spark, strings):
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    got = df.select(tx.tokens("s").alias("t"), tx.sentences("s").alias("p")).collect()
    for s, r in zip(strings, got):
        assert r.t == len(jvm_split(s, " ")), s
        assert r.p == jvm_split(s, r"\. ") if s else r.p == [""], s


@pytest.mark.parametrize("body", ["a\r\n\r\nb", "x", "\n\n", "a\rb\r\n"])
def test_lines_match_readline(spark, body):
    import io
    expected = [ln.rstrip("\r\n") for ln in io.StringIO(body, newline=None).readlines()]
    got = spark.createDataFrame([(body,)], "s string").select(tx.lines("s").alias("a")).first().a
    assert got == expected
