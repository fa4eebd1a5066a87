"""Column expressions for the three text rules: tokens, sentences and lines.

All three follow the JVM's ``String.split`` behaviour that the counting jobs were
defined with, not Spark's ``split``: trailing empty fields are dropped, leading
and inner ones are kept, and splitting ``''`` gives one empty field. Only U+0020
separates tokens; tabs, U+00A0 and U+3000 are ordinary characters.

Every function is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex anchors: \z is the true end of input (Java's $ also matches before a
# final line terminator).
TRAILING_FULL_STOPS = r"(\. )+\z"
SENTENCE_BREAK = r"\. "
FINAL_TERMINATOR = r"(\r\n|\r|\n)\z"
LINE_BREAK = r"\r\n|\r|\n"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tokens(line: Column | str) -> Column:
    """Number of fields of ``line.split(" ")``: 1 for '', 0 for all spaces, else spaces + 1 after rtrim."""
    s = _c(line)
    t = F.rtrim(s)
    n_spaces = F.octet_length(t) - F.octet_length(F.replace(t, F.lit(" "), F.lit("")))
    return (F.when(s == "", F.lit(1))
            .when(t == "", F.lit(0))
            .otherwise(n_spaces + 1)
            .cast("bigint"))


def sentences(line: Column | str) -> Column:
    """``line.split("\\. ")`` as an array: '' gives [''], a line of only '. ' runs gives []."""
    s = _c(line)
    t = F.regexp_replace(s, TRAILING_FULL_STOPS, "")
    return (F.when(s == "", F.array(F.lit("")))
            .when(t == "", F.array().cast("array<string>"))
            .otherwise(F.split(t, SENTENCE_BREAK, -1)))


def lines(body: Column | str) -> Column:
    """Lines of a file body: '' has none; one final terminator is dropped; \\r\\n, \\r and \\n all break."""
    s = _c(body)
    t = F.regexp_replace(s, FINAL_TERMINATOR, "")
    return (F.when(s == "", F.array().cast("array<string>"))
            .otherwise(F.split(t, LINE_BREAK, -1)))


def words(line: Column | str) -> Column:
    """The non-empty pieces of ``line`` split at U+0020, byte for byte."""
    return F.filter(F.split(_c(line), " ", -1), lambda w: w != "")


def sentence_tokens(line: Column | str) -> Column:
    """Sum of :func:`tokens` over the sentences of ``line``, without exploding rows."""
    return F.aggregate(sentences(line), F.lit(0).cast("bigint"),
                       lambda acc, s: acc + tokens(s))


def code_points(line: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_c(line)).cast("bigint")
