"""Personal data against plain regular expressions, and what the model adds. All personal data here is made up."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from countwise.llm import personal_data as personal


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m.group().split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m.group() if c.isdigit()]
        total = sum(d if i % 2 == 0 else (2 * d if d < 5 else 2 * d - 9) for i, d in enumerate(digits[::-1]))
        if 14 <= len(digits) <= 19 and total % 10 == 0:
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 10 <= len(re.sub("[^0-9]", "", m.group())) <= 15]
    return sorted(found)


pieces = st.sampled_from(["a", ".", "@", "b-c", " ", "+1", "(", ")", "-", "255", "0", "4111111111111111", "é", "٣", "\n",
                          "10.0.0.1", "me@x.org", "+1 (202) 555-0101", "256"])


@settings(max_examples=600, deadline=None)
@given(st.lists(pieces, max_size=25).map("".join))
def test_strict_spans(text):
    assert personal.strict_spans(text) == plain_spans(text)


def card(rng):
    digits = "4" + "".join(rng.choices("0123456789", k=14))
    return next(digits + c for c in "0123456789" if personal.luhn(digits + c))


def test_model_adds_what_the_rules_miss(spark):
    rng = random.Random(4)
    words = "the order of a green river under stone 12 and 2019 were 7".split()

    def text(*inside):
        return " ".join(rng.choices(words[:9], k=8) + ["so", *inside, "then"] + rng.choices(words, k=8))

    rows = []
    for i in range(500):
        ip = ".".join(str(rng.randrange(256)) for _ in range(4))
        number = card(rng)
        wrong = number[:-1] + str((int(number[-1]) + 1) % 10)
        rows.append((i, text(rng.choice([f"user{i}@mail.example.org", f"name{i}@example", ip, ip + "9", number, wrong,
                                         f"+1 (202) 555-{i:04}", f"+1 (20) 555-{i:04}"]))))
    hidden = {1000 + i: f"jo{i} (at) mail (dot) example.org" for i in range(20)}
    rows += [(i, text(h)) for i, h in hidden.items()]
    rows += [(2000, None), (2001, ""), (2002, "1 " * 3000), (2003, "x" * 50000), rows[0], (None, rows[0][1])]
    got = personal.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        assert [tuple(s) for s in r.strict] == plain_spans(texts[r.doc_id] or "")
        both = sorted([tuple(s) for s in r.strict + r.added])
        assert r.added == [] or all(a[2] <= b[0] for a, b in zip(both, both[1:]))
    added = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.added] for r in got}
    assert sum(added[i] == [h] for i, h in hidden.items()) >= 18
    assert sum(map(len, added.values())) <= 22


def test_every_decided_span_is_an_example(spark):
    rows = [(i, 2, i % 2, [float(i % 3), 1.0]) for i in range(30_000)]
    got = personal.decided_examples(spark.createDataFrame(rows, "row long, kind int, label int, features array<double>"))
    counts = {(r.label, *r.features): r.n for r in got.groupBy("label", "features").agg(F.sum("n").alias("n")).collect()}
    assert counts == {(label, float(x), 1.0): 5000 for label in (0, 1) for x in range(3)}
    assert got.count() == 12


def test_without_examples(spark):
    frame = spark.createDataFrame([(1, "me@example.org"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in personal.find_personal_data(frame).collect()}
    assert [tuple(s) for s in got[1].strict] == [(0, 0, 14)] and not got[1].added and not got[2].strict
    assert personal.find_personal_data(frame.limit(0)).count() == 0
