"""Personal data in texts: strict formats first, then what a boosted model adds to them.

Strict rules find e-mail and IP addresses, card and phone numbers. They read from left to
right without a second try, so a card number after a stray digit, or an address written
with ``(at)``, escapes them. Generators therefore propose every span that might be meant,
overlapping ones too. Gradient-boosted trees learn from the proposals that the rules
decide, true ones and parts or misfits, and judge the others by format and context. A
proposal counts from the probability at which those of documents kept back from learning
were right often enough; each half of the documents is kept back once.

Texts are read once: proposals are stored as narrow rows, and fitting and judging use those.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")

# For proposals: numbers with up to three separators between groups, and other ways to write @ and a dot.
_NUMBERS = re.compile(r"[0-9]+(?:[ ()./-]{1,3}[0-9]+)*")
_AT = re.compile(r"@|[(\[] ?at ?[)\]]", re.IGNORECASE)
_LOOSE_HOST = re.compile(r" ?([A-Za-z0-9-]+(?:(?:\.| ?[(\[] ?dot ?[)\]] ?)[A-Za-z0-9-]+)*)", re.IGNORECASE)
_LOCAL_PART = 64  # the longest that mail allows
_STEPS = 10_000  # of chances between 0 and 1

_SPAN = "struct<start: int, kind: int, end: int>"
_PROPOSAL = "struct<start: int, kind: int, end: int, label: int, features: array<double>>"
_ARROW_SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
_ARROW_PROPOSAL = pa.struct([*_ARROW_SPAN, ("label", pa.int32()), ("features", pa.list_(pa.float64()))])


def luhn(digits: str) -> bool:
    """Whether the check digit at the end is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all that the rules accept, in code points and in order."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            end = host.end()
            found.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    for chain in _DOTTED.finditer(text):
        parts = list(_DIGITS.finditer(text, *chain.span()))
        for i in range(0, len(parts) - 3, 4):
            if all(len(p.group().lstrip("0")) <= 3 and int(p.group()[-4:]) <= 255 for p in parts[i:i + 4]):
                found.append((parts[i].start(), 1, parts[i + 3].end()))
    for number in _CARD.finditer(text):
        digits = re.sub("[ -]", "", number.group())
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((number.start(), 2, number.end()))
    for number in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in number.group()) <= 15:
            found.append((number.start(), 3, number.end()))
    return sorted(found)


def _proposed(text: str) -> Iterator[tuple[int, int, int, bool, list[int]]]:
    """``(start, kind, end, fits, shape)`` of every span that might be meant as one of the kinds.

    ``fits`` says whether the kind's own check holds. ``shape`` has the digits, groups
    and kinds of separator, and how many more groups the same run of numbers has before and after.
    """
    for at in _AT.finditer(text):
        host = _LOOSE_HOST.match(text, at.end())
        stop = at.start() - (text[at.start() - 1: at.start()] == " " and at.group() != "@")
        start = stop
        while start > max(0, stop - _LOCAL_PART) and text[start - 1] in _LOCAL:
            start -= 1
        if host and start < stop:
            labels = re.split(r"\.| ?[(\[] ?dot ?[)\]] ?", host.group(1), flags=re.IGNORECASE)
            whole = len(labels) > 1 and labels[-1].isalpha() and len(labels[-1]) > 1
            yield start, 0, host.end(), whole, [0, len(labels), 1, 0, 0]
            if len(labels) > 2:  # without its last part
                yield start, 0, host.end() - len(labels[-1]) - 1, False, [0, len(labels) - 1, 1, 0, 1]
    for run in _NUMBERS.finditer(text):
        groups = [g.span() for g in _DIGITS.finditer(text, *run.span())]
        for first, (start, _) in enumerate(groups):
            digits = ""
            for last in range(first, len(groups)):
                digits += text[slice(*groups[last])]
                if len(digits) > 19:
                    break
                if len(digits) < 10 and last != first + 3:
                    continue
                end = groups[last][1]
                between = re.sub("[0-9]", "", text[start:end])
                shape = [len(digits), last - first + 1, len(set(between)), first, len(groups) - 1 - last]
                if last == first + 3 and between == "...":
                    yield start, 1, end, all(int(text[a:b]) <= 255 for a, b in groups[first:last + 1]), shape
                if len(digits) >= 14 and not set(between) - set(" -"):
                    yield start, 2, end, luhn(digits), shape
                if 10 <= len(digits) <= 15 and text[max(0, start - 1):start] in ("+", "("):
                    opened = start - 1 - (text[max(0, start - 2):start] == "+(")
                    yield opened, 3, end, text[opened] == "+", shape


def _side(character: str) -> int:
    return 0 if not character or character.isspace() else 1 if not character.isalnum() else 2 + character.isdigit()


def proposals(text: str, strict: list[tuple[int, int, int]]) -> list[dict]:
    """Every proposed span with its features, and 1 or 0 as ``label`` where the rules decide it.

    A span that the rules accept is true. One that fails its kind's check, or is a part of
    or overlaps what they accept, is not. All others are left to the model.
    """
    out, accepted = [], set(strict)
    for start, kind, end, fits, shape in _proposed(text):
        label = 1 if (start, kind, end) in accepted else 0
        if not label and fits and not any(s < end and start < e for s, _, e in strict):
            label = None
        before, after = text[max(0, start - 20):start], text[end:end + 20]
        around = [_side(before[-1:]), _side(after[:1]), sum(map(str.isdigit, before)), sum(map(str.isdigit, after)),
                  before.rstrip()[-1:] in (":", "=", "#")]
        out.append({"start": start, "kind": kind, "end": end, "label": label,
                    "features": [float(x) for x in (kind, fits, end - start, *shape, *around)]})
    return out


def _chances(model: GBTClassificationModel, spans: DataFrame) -> DataFrame:
    """``spans`` with the model's ``chance`` that each is true, in steps that few enough limits tell apart."""
    chance = F.floor(vector_to_array("probability")[1] * _STEPS) / _STEPS
    return model.transform(spans.withColumn("features", array_to_vector("features"))).withColumn("chance", chance)


def decided_examples(decided: DataFrame) -> DataFrame:
    """``(half, kind, label, features, n)``: all of the ``decided`` spans, equal ones of a half as one row that counts ``n``.

    All spans of a text are in the same half.
    """
    half = F.pmod(F.xxhash64("row"), F.lit(2)).cast("int").alias("half")
    keys = ["half", "kind", "label", "features"]
    return (decided.select(half, *keys[1:]).groupBy(*keys).agg(F.count("*").cast("double").alias("n"))
            .sortWithinPartitions(*keys))  # the same order in each run


def _limits(tested: DataFrame, precision: float) -> list[tuple[int, float]]:
    """For each kind that reaches ``precision``, the least chance from which it does."""
    found = []
    for kind in range(len(KINDS)):
        own = tested.filter(F.col("kind") == kind)
        if own.filter("label > 0").isEmpty():
            continue
        calibrated = IsotonicRegression(featuresCol="chance", weightCol="n").fit(own)
        surely = [b for b, p in zip(calibrated.boundaries, calibrated.predictions) if p >= precision]
        if surely:
            found.append((kind, float(min(surely))))
    return found


def _judged(decided: DataFrame, others: DataFrame, precision: float) -> DataFrame:
    """Of the spans in ``others``, those that a model of all ``decided`` ones takes for true, with ``chance``."""
    examples = stored(decided_examples(decided), "personal_data_examples")
    nothing = others.withColumn("chance", F.lit(0.0)).limit(0)
    if examples.select("half", "label").distinct().count() < 4:
        return nothing

    def fit(rows: DataFrame) -> GBTClassificationModel:
        return GBTClassifier(maxIter=12, maxDepth=4, seed=1, featureSubsetStrategy="all", weightCol="n").fit(
            rows.withColumn("features", array_to_vector("features")))

    # Each half is judged by what the other half teaches, so every example counts for the limits too.
    tested = [_chances(fit(examples.filter(F.col("half") != half)), examples.filter(F.col("half") == half))
              for half in (0, 1)]
    shares = tested[0].union(tested[1]).groupBy("kind", "chance").agg(
        (F.sum(F.col("label") * F.col("n")) / F.sum("n")).alias("label"), F.sum("n").alias("n"))
    limits = _limits(stored(shares, "personal_data_tested"), precision)
    if not limits:
        return nothing
    least = F.create_map(*[F.lit(x) for pair in limits for x in pair])
    return _chances(fit(examples), others).filter(F.col("chance") >= least[F.col("kind")])


def _without_overlaps(spans: Column) -> Column:
    """Of overlapping spans the likeliest, then the longest; ``spans`` are in that order."""
    def add(kept: Column, span: Column) -> Column:
        taken = F.exists(kept, lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(span)))
    return F.aggregate(spans, F.array().cast(f"array<{_SPAN}>"), add)


def find_personal_data(docs: DataFrame, precision: float = 0.95) -> DataFrame:
    """``(doc_id, strict, added)`` of every row of ``docs`` (``doc_id``, ``text``).

    Both are arrays of ``(start, kind, end)``, in code points with the end left out; ``kind``
    is a position in :data:`KINDS`. ``strict`` has what the rules accept, each kind without
    overlaps, and ``added`` what the model finds besides, apart from those and each other. The
    model learns from every proposal that the rules decide, and takes as many spans as keep
    ``precision`` where each half of these is judged by what the other half teaches; where the
    texts give it no examples, nothing is added. Null and empty texts have no spans; repeated rows are judged alike.
    """
    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch["text"]]
            strict = [strict_spans(t) for t in texts]
            found = [proposals(t, s) for t, s in zip(texts, strict)]
            named = [[dict(zip(("start", "kind", "end"), x)) for x in s] for s in strict]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], pa.array(named, pa.list_(_ARROW_SPAN)),
                 pa.array(found, pa.list_(_ARROW_PROPOSAL))], names=["row", "doc_id", "strict", "proposals"])

    found = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        propose, f"row long, doc_id long, strict array<{_SPAN}>, proposals array<{_PROPOSAL}>"), "proposals")
    every = found.select("row", F.inline("proposals"))
    judged = _judged(every.filter("label is not null"), every.filter("label is null"), precision)
    likeliest = F.sort_array(F.collect_list(F.struct(
        (-F.col("chance")).alias("order"), (F.col("start") - F.col("end")).alias("length"), "start", "kind", "end")))
    added = judged.groupBy("row").agg(likeliest.alias("spans")).select("row", F.array_sort(_without_overlaps(
        F.transform("spans", lambda s: F.struct(s["start"], s["kind"], s["end"]).cast(_SPAN)))).alias("added"))
    return found.join(added, "row", "left").select(
        "doc_id", "strict", F.coalesce("added", F.array().cast(f"array<{_SPAN}>")).alias("added"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, in order and joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """What personal data each document has, and where."""
    found = find_personal_data(spark.read.parquet(f"{tables}/documents.parquet"))

    def count(kind: int) -> Column:
        return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select("doc_id", *[count(k) for k in range(len(KINDS))],
                        F.sha2(spans_text(F.col("strict")), 256).alias("base_sha256"),
                        spans_text(F.concat("strict", "added")).alias("spans"))
