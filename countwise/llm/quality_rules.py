"""Quality rules for documents, in built-in Spark expressions only.

Two kinds of rule decide whether a document stays. The base rule wants enough words
and not too many of them in repeated phrases. The divergence rule compares two
histograms of the document, its classes of characters and its use of the language's
most common words, with those of all documents in the language, by Jensen-Shannon
distance. Short documents are noisy samples, so each histogram is held against its
reference only from a minimum length on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm.storage import stored
from countwise.llm.words import BLANKS, text_words

# Characters of these classes are counted; all others form one more class.
CHARACTER_CLASSES = ["a-z", "A-Z", "0-9", r"\x20\x09-\x0D", r".,;:!?'\"()\-", r"#*$%&|<>"]
SYMBOLS = r"#*$%&|<>"
PHRASE_WORDS = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` reads it."""
    return F.transform(F.array(value), body)[0]


def class_sizes(text: Column) -> Column:
    """How many characters of each of ``CHARACTER_CLASSES`` a text has.

    The classes share no character, so each is looked for only in what those before it leave.
    """
    def sizes(rest: Column, classes: list[str], lengths: list[Column]) -> Column:
        lengths = [*lengths, F.length(rest)]
        if not classes:
            return F.array(*[(a - b).cast("long") for a, b in zip(lengths, lengths[1:])])
        return _let(F.regexp_replace(rest, f"[{classes[0]}]+", ""), lambda left: sizes(left, classes[1:], lengths))

    return sizes(text, CHARACTER_CLASSES, [])


def repeated_lines(text: Column) -> Column:
    """Lines with a word that are equal to an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_phrase_words(words: Column) -> Column:
    """Words that lie in a phrase found twice or more, its first place included."""
    starts = F.sequence(F.lit(0), F.size(words) - PHRASE_WORDS)
    phrases = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(PHRASE_WORDS)]))

    def same(one: Column, other: Column) -> Column:
        return F.coalesce(one["h"] == other["h"], F.lit(False))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        # In order of hash, a phrase that is found again stands beside an equal one.
        again = _let(placed, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, j: same(x, F.get(p, j - 1)) | same(x, F.get(p, j + 1))),
            lambda x: x["i"])))
        return _let(again, lambda at: F.aggregate(
            F.transform(at, lambda x, j: F.least(F.lit(PHRASE_WORDS),
                                                 F.coalesce(F.get(at, j + 1) - x, F.lit(PHRASE_WORDS)))),
            F.lit(0), lambda total, x: total + x))

    found = _let(phrases, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > PHRASE_WORDS, found).otherwise(0).cast("long")


def _usage(words: Column, common: Column) -> Column:
    """How often each of the ``common`` words is used, and all other words together."""
    n = F.size(common)
    known = F.filter(F.transform(words, lambda w: F.array_position(common, w).cast("int")), lambda k: k > 0)
    # One more of each number stands between the runs, so every run has a start to look up.
    ordered = F.sort_array(F.concat(known, F.sequence(F.lit(1), n + 1)))
    counts = _let(ordered, lambda o: F.transform(
        F.sequence(F.lit(1), n), lambda k: F.array_position(o, k + 1) - F.array_position(o, k) - 1))
    return _let(counts, lambda c: F.concat(c, F.array(
        F.size(words) - F.aggregate(c, F.lit(0).cast("long"), lambda total, x: total + x))))


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Distance of two histograms of counts, 0 (equal shares) to 1 (nothing in common)."""
    def total(counts: Column) -> Column:
        return F.aggregate(counts, F.lit(0.0), lambda s, x: s + x)

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    sums = F.struct(total(left).alias("l"), total(right).alias("r"))
    divergence = _let(sums, lambda s: F.aggregate(
        F.zip_with(left, right, lambda x, y: _let(
            F.struct((x / s["l"]).alias("p"), (y / s["r"]).alias("q")),
            lambda z: (part(z["p"], z["q"]) + part(z["q"], z["p"])) / 2)),
        F.lit(0.0), lambda a, x: a + x))
    return F.sqrt(F.greatest(F.lit(0.0), divergence))


def common_words(docs: DataFrame, count: int) -> DataFrame:
    """``(reference, common)``: the ``count`` most used words of each ``language``, null included; ties by word."""
    used = docs.select(F.col("language").alias("reference"), F.explode(text_words(F.col("text"))).alias("word"))
    top = F.expr(f"approx_top_k(word, {count}, 10000)")
    in_order = F.array_sort(F.transform("top", lambda x: F.struct((-x["count"]).alias("n"), x["item"].alias("word"))))
    return (used.groupBy("reference").agg(top.alias("top"))
            .select("reference", F.transform(in_order, lambda x: x["word"]).alias("common")))


def quality_verdicts(docs: DataFrame, common_count: int = 24, most_character_distance: float = 0.2,
                     most_word_distance: float = 0.2, least_characters: int = 200,
                     least_words: int = 50) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``, ``lang``) with its counts, distances and verdict.

    ``base_failed`` marks texts of fewer than 10 words or with over 20% of their
    words in repeated phrases. ``character_distance`` and ``word_distance`` are null
    where the text is shorter than ``least_characters`` or ``least_words``; what is null
    never counts against a document. Documents whose language is null are held against
    all such documents together. Both limits
    are wider for short texts, whose histograms are chance samples. A null text has no
    words and fails.
    """
    docs = docs.select("doc_id", "text", F.col("lang").alias("language"))
    common = stored(common_words(docs, common_count), "common_words")
    texts = (docs.join(common, F.col("language").eqNullSafe(F.col("reference")), "left")
             .withColumn("words", text_words(F.col("text")))
             .withColumn("text", F.coalesce("text", F.lit(""))))
    text, words = F.col("text"), F.col("words")
    measured = texts.select(
        "doc_id", "language",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_lines(text).alias("n_dup_lines"),
        repeated_phrase_words(words).alias("n_repeat_words"),
        F.length(text).cast("long").alias("n_chars"),
        class_sizes(text).alias("classes"),
        F.when(F.col("common").isNotNull(), _usage(words, F.col("common"))).alias("usage"))
    measured = stored(measured.withColumn("n_symbols", F.col("classes")[len(CHARACTER_CLASSES) - 1])
                      .withColumn("classes", F.concat("classes", F.array(
                          F.col("n_chars") - F.aggregate("classes", F.lit(0).cast("long"), lambda s, x: s + x)))),
                      "document_measures")

    def sums(histogram: str, size: int) -> Column:
        return F.array(*[F.sum(F.coalesce(F.get(histogram, F.lit(i)), F.lit(0))) for i in range(size)])

    references = stored(measured.groupBy(F.col("language").alias("reference"))
                        .agg(sums("classes", len(CHARACTER_CLASSES) + 1).alias("all_classes"),
                             sums("usage", common_count + 1).alias("all_usage"))
                        .withColumn("all_usage", F.slice("all_usage", 1, common_count + 1)), "quality_references")
    judged = measured.join(references, F.col("language").eqNullSafe(F.col("reference")), "left")
    judged = judged.withColumn(
        "character_distance", F.when(F.col("n_chars") >= least_characters,
                                     jensen_shannon_distance(F.col("classes"), F.col("all_classes")))
    ).withColumn(
        "word_distance", F.when(F.col("n_words") >= least_words,
                                jensen_shannon_distance(F.col("usage"), F.col("all_usage")))
    ).withColumn("base_failed", (F.col("n_words") < 10)
                 | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    # A sample of n from the reference itself has a squared distance of about bins / (6 n).
    character_limit = F.sqrt(most_character_distance ** 2 + F.lit(10.0) / F.col("n_chars"))
    word_limit = F.sqrt(most_word_distance ** 2 + F.lit((common_count + 1) / 4) / F.col("n_words"))
    diverges = (F.coalesce(F.col("character_distance") > character_limit, F.lit(False))
                | F.coalesce(F.col("word_distance") > word_limit, F.lit(False)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & ~diverges).alias("kept"),
                         "character_distance", "word_distance")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict for every document."""
    return quality_verdicts(spark.read.parquet(f"{tables}/documents.parquet"))
