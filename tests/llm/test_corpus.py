"""Corpus operators against brute force, exact round trips and held-out accuracy, on small built rows."""

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir
from countwise.llm import (components, embedding_dedup, language_id, piece_encoding, quality_rules, sharding,
                           simhash_dedup, source_mixing, substring_dedup, toxicity, warc_table)
from countwise.session import run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents():
    """Texts of random words with shared passages, near copies, repeated rows, nulls and odd white space."""
    rng = random.Random(3)
    vocabulary = ["the", "of", "and"] + [f"w{i}é" for i in range(300)]
    passage = rng.choices(vocabulary, k=60)
    rows = []
    for i in range(120):
        words = rng.choices(vocabulary, k=rng.choice([0, 3, 12, 13, 40, 200]))
        if i % 5 == 0:
            words[len(words) // 2:0] = passage[rng.randrange(30):]
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(words), rng.choice(["en", "fr", None]), f"s{i % 4}"))
    copied = rows[7][1] or "a copy"
    rows += [(200 + i, f"{copied} end{i % 7}", "en", None) for i in range(40)]
    rows += [(300, None, None, None), (None, copied, None, "s1"), (301, "", "en", "s1"), rows[5], rows[5],
             (302, "x" * 50_000, "en", "s2"), (303, "ha " * 3000, "en", "s2"), (304, "　 a\x1cb", "fr", "s0")]
    return [(*r, len(r[1] or "")) for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).withColumn("n_words", F.lit("clash")).withColumn(
        "part", F.lit("clash")).withColumn("s", F.lit("clash")).withColumn("copy", F.lit("clash"))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, empty):
    rows = made_up_documents()
    first = {}
    for doc_id, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = WORD.findall(text or "")
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i:i + 13]), doc_id)
    expected = Counter()
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 12):
            found = first.get(tuple(words[i:i + 13]))
            if found is not None and (doc_id is None or found < doc_id):
                gone[i:i + 13] = [True] * 13
        expected[doc_id, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)] += 1
    got = substring_dedup.remove_repeated_passages(docs)
    assert Counter(map(tuple, got.select("doc_id", "n_words", "n_removed", "kept_text").collect())) == expected
    assert sum(k[2] for k in expected) > 500
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_words_made_to_share_a_hash(spark):
    # Thue-Morse words: polynomial hashes modulo 2 ** 64 can't tell them apart.
    one = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    other = one.translate({97: "b", 98: "a"})
    rows = [(1, " ".join([one] * 13)), (2, " ".join([other] * 13)), (3, " ".join([one] * 14))]
    got = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.n_removed for r in got.collect()} == {1: 0, 2: 0, 3: 14}


def test_windows_with_one_hash_are_told_apart():
    keys, checks = np.array([5, 5, 5, 7, 5], np.uint64), np.array([1, 2, 1, 1, 3], np.uint32)
    earlier = np.array([5], np.uint64), np.array([3], np.uint32)
    windows = [(keys[i:i + 1], checks[i:i + 1]) for i in range(5)]
    found = substring_dedup._recurring(windows, np.arange(5), earlier)
    assert [f.tolist() for f in found] == [[False], [False], [True], [False], [True]]


def test_quality_counts(docs, empty):
    def counts(text):
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        phrases = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) if phrases[tuple(words[i:i + 5])] > 1 for k in range(5)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(again))

    got = quality_rules.quality_verdicts(docs)
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert Counter(map(tuple, got.select(names).collect())) == Counter(
        (r[0], *counts(r[1])) for r in made_up_documents())
    assert got.filter("kept and base_failed").count() == 0
    assert quality_rules.quality_verdicts(empty).count() == 0


def test_class_sizes(docs):
    classes = [re.compile(f"[{c}]") for c in quality_rules.CHARACTER_CLASSES]
    got = docs.filter("text is not null").select("text", quality_rules.class_sizes(F.col("text")).alias("sizes")).collect()
    assert [r.sizes for r in got] == [[len(c.findall(r.text)) for c in classes] for r in got]


def test_every_language_has_its_own_reference(spark):
    # Made-up languages of a few words each, and one text of each in the words of the next.
    rng = random.Random(8)
    langs = [f"l{i:03}" for i in range(300)] + [None]
    words = [["".join(rng.choices("abcdefghij", k=5)) for _ in range(8)] for _ in langs]
    rows = [(20 * i + k, " ".join(rng.choices(words[i], k=250)), lang) for i, lang in enumerate(langs) for k in range(15)]
    rows += [(10000 + i, " ".join(rng.choices(words[i - 1], k=250)), lang) for i, lang in enumerate(langs)]
    got = quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    own = [r.kept for r in got if r.doc_id < 10000]
    assert not any(r.kept for r in got if r.doc_id >= 10000) and sum(own) > 0.995 * len(own)


def test_jensen_shannon_distance(spark):
    pairs = spark.createDataFrame([([1, 1], [5, 5]), ([1, 0], [0, 3]), ([3, 1], [1, 1])], "a array<long>, b array<long>")
    got = [r[0] for r in pairs.select(quality_rules.jensen_shannon_distance(F.col("a"), F.col("b"))).collect()]
    p, q = np.array([.75, .25]), np.array([.5, .5])
    middle = (p + q) / 2
    assert got == pytest.approx([0, 1, np.sqrt((p * np.log2(p / middle) + q * np.log2(q / middle)).sum() / 2)])


def test_languages(spark, docs, empty):
    # Made-up sentences, one vocabulary per language.
    rng = random.Random(1)
    known = {"en": "the and with this that from house water".split(), "de": "der und mit das nicht auch haus wasser".split()}
    rows = [(i, " ".join(rng.choices(known[k], k=20)), k) for i in range(200) for k in known]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = spark.createDataFrame([(1, "This house AND that water"), (2, "das Haus und der"), (3, None), (4, "12 !"),
                                   (5, "ωψξ ωωξψ ψψξω")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_id.identify_languages(tests, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert [got[i].lang_rejected for i in (1, 2, 3, 4, 5)] == [False, False, True, True, True]
    nothing = language_id.fit_languages(empty)
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}


@pytest.mark.parametrize("left_out", ["es", "fr"])
def test_language_that_was_not_learned(spark, left_out):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text", "lang")
    model = language_id.fit_languages(docs.filter((F.col("lang") != left_out) & (F.col("doc_id") % 2 == 0)))
    got = language_id.identify_languages(docs.filter("doc_id % 2 = 1 and length(text) >= 60"), model)
    rejected = {r[0]: r[1] for r in got.groupBy(F.col("lang") == left_out).agg(
        F.avg(F.col("lang_rejected").cast("int"))).collect()}
    assert rejected[True] > 0.95 and rejected[False] < 0.03


def test_many_languages(spark):
    # Made-up languages of a few words each.
    rng = random.Random(4)
    words = {f"l{i:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(5)] for i in range(300)}
    rows = [(3 * i + k, " ".join(rng.sample(w, 5)), lang) for i, (lang, w) in enumerate(words.items()) for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language_id.identify_languages(docs, language_id.fit_languages(docs)).collect()
    assert len(got) == len(rows) and all(r.lang_pred == r.lang and not r.lang_rejected for r in got)


def test_archives(spark):
    # Made-up payloads, some of which look like the start of a record.
    odd = "é" * 30 + "\r\n\r\nWARC/1.1\r\nx" * 3
    rows = [(1, "u", odd), (1, "u", odd), (2, None, "WARC/1.1\r\n\r\n\r\nWARC/1.1\r\n"), (3, "a\nb", None), (5, "", "q" * 99),
            (4, "v", "q" * 99), (6, "v", ""), (None, None, "only"), (7, "", "WARC/1.1"), (8, "", "ab\r\n\r\nWARC/1.1"),
            (9, "", "\r\nWARC/1.1\r\n"), (10, "", "1234567WARC/1.1\r\n" * 9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for size in (7, 8, 9, 10, 13, 20, 1 << 20):
        path = run_dir(spark, "archives")
        warc_table.write_archives(warc_table.chunk_records(pages, chunk_bytes=size), path)
        got = warc_table.digest_records(warc_table.read_archives(spark, path)).collect()
        refers = {5: 4, 6: 3}
        assert Counter(map(tuple, got)) == Counter(
            (i, len((t or "").encode()), base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode(),
             "revisit" if i in refers else "response", refers.get(i)) for i, _, t in rows)


def test_toxicity_held_out(spark, empty):
    folder = data_dir("sf0.1")
    got = toxicity.document_toxicity(spark, folder).filter("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    table = {tuple(r)[:2]: r[2] for r in got.join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert table[1, 1] > 5 * table.get((1, 0), 0) and table[0, 0] > 20 * table.get((0, 1), 0)
    model = toxicity.fit_toxicity(empty, labels.limit(0))
    assert model.score(None) < 0.01


def test_pieces_equal_the_library(spark, docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    rng = random.Random(2)
    odd = ["", " ", "  a  ", "▁▁a▁ b", "<s> </s><0x41>", "\0", "x" * 500, " " * 300 + "q", "漢字かな" * 40, "👩‍👩‍👧 🇩🇪"]
    odd += ["".join(rng.choices("ab  the\nnig▁é漢1,.", k=rng.randrange(90))) for _ in range(500)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*odd, None])], "doc_id long, text string")
    for frame in (rows, docs):
        for r in piece_encoding.encode_pieces(frame, file).collect():
            ids = library.encode(r.text or "", add_bos=True, add_eos=True)
            assert np.frombuffer(r.token_ids, "<u4").tolist() == ids and r.decoded == library.decode(ids)


def test_shares():
    assert source_mixing.share_out([100, 100, 100], [3, 1, 2], 300, 2) == [150, 50, 100]
    assert source_mixing.share_out([10, 100, 100], [3, 1, 2], 300, 2) == pytest.approx([20, 280 / 3, 560 / 3])
    assert source_mixing.share_out([10, 10], [1, 1], 300, 2) == [20, 20]
    assert source_mixing.share_out([], [], 0, 2) == []


def test_mix(docs, empty):
    sized = docs.withColumn("size", F.length(F.coalesce("text", F.lit(""))).cast("long"))
    mixed = source_mixing.mix_sources(sized).collect()
    assert len(mixed) == len(made_up_documents())
    assert sorted(map(str, mixed)) == sorted(map(str, source_mixing.mix_sources(sized).collect()))
    assert max(r.copies for r in mixed) <= 2
    largest = max(r["size"] for r in mixed)
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 2 * largest
    assert source_mixing.mix_sources(empty.withColumn("size", F.lit(1).cast("long"))).count() == 0


def test_shards(docs, empty):
    got = sharding.assign_shards(docs, shards=4, bundles=64).collect()
    assert len(got) == len(made_up_documents())
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    loads = np.random.default_rng(0).lognormal(size=(2000, 3))
    sums = np.array([loads[sharding.place(loads, 8) == s].sum(axis=0) for s in range(8)])
    assert (sums.max(axis=0) < 1.02 * sums.mean(axis=0)).all()
    assert sharding.assign_shards(empty).count() == 0


def smallest_reachable(near):
    labels = np.arange(len(near))
    while True:
        lower = np.array([min(labels[i], labels[near[i]].min(initial=len(near))) for i in range(len(near))])
        if (lower == labels).all():
            return labels
        labels = lower


def test_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 24))
    vectors = [c + 0.12 * rng.normal(size=24) for c in centres for _ in range(12)] + [centres[0]] * 5
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [None] * 24), (1004, [1.0]), (1005, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(frame).collect()}
    units = np.array([np.array(v, np.float32) for _, v in rows], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    found = sum(got[i].n_links for i in range(len(rows)))
    assert 0.95 * near.sum() <= found <= near.sum()
    assert all(got[i].n_links <= near[i].sum() for i in range(len(rows)))
    agree = [got[i].component_id == c for i, c in enumerate(smallest_reachable(near))]
    assert np.mean(agree) > 0.95
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i, _ in odd)
    assert embedding_dedup.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_vectors_with_a_common_mean(spark):
    rng = np.random.default_rng(6)
    firsts = rng.normal(size=(4000, 64)) / 8
    firsts[:, 0] += 1.6
    firsts /= np.linalg.norm(firsts, axis=1, keepdims=True)
    aside = rng.normal(size=firsts.shape)
    aside -= (aside * firsts).sum(axis=1, keepdims=True) * firsts
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    units = np.vstack([firsts, 0.93 * firsts + np.sqrt(1 - 0.93 ** 2) * aside])
    near = units @ units.T >= 0.925
    np.fill_diagonal(near, False)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(units)], "vec_id long, embedding array<double>")
    got = embedding_dedup.near_duplicate_vectors(frame, similarity=0.925).agg(F.sum("n_links")).first()[0]
    assert near.sum() >= 8000 and 0.97 * near.sum() <= got <= near.sum()


def test_vectors_of_several_lengths(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (4, [1.0, 0.0, 0.0]), (5, [1.0, 0.1, 0.0]),
            (6, [2.0] * 4), (7, [2.0] * 4)]
    got = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 6)]


@pytest.mark.parametrize("block_rows", [16, 4096])
def test_fingerprint_links(spark, block_rows, monkeypatch):
    """Chains, dense balls and strays; small blocks cut the dense buckets."""
    from countwise.llm import buckets
    monkeypatch.setattr(buckets.compare_in_buckets, "__defaults__", (block_rows,))
    rng = random.Random(9)
    prints = [rng.getrandbits(64) for _ in range(100)]
    for start in prints[:6]:
        at = start
        for _ in range(60):
            prints.append(at ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(5))}))
            at = prints[-1] if start == prints[0] else at
    values = np.array(prints, np.uint64)
    frame = spark.createDataFrame([(i, int(v)) for i, v in enumerate(values.view(np.int64))], "doc_id long, print long")
    monkeypatch.setattr(simhash_dedup, "fingerprints", lambda docs, words: docs)
    got = {r.doc_id: r.component_id for r in simhash_dedup.near_duplicates(frame).collect()}
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    assert got == dict(enumerate(smallest_reachable(near).tolist()))


def test_fingerprint():
    import xxhash
    assert simhash_dedup.fingerprint(None) == simhash_dedup.fingerprint(b" \n") == 0
    assert simhash_dedup.fingerprint(b"One  two\nTHREE") == xxhash.xxh64_intdigest(b"one two three", 42)
    words = b"a b c d e f g h".split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(5)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert simhash_dedup.fingerprint(b" ".join(words)) == expected


def test_components(spark):
    chain = [(i + 1, i) for i in range(200)] + [(500, 501), (501, 500), (502, 502), (503, 500)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(201), 0), 500: 500, 501: 500, 503: 500}


def test_pipeline_keeps_texts_without_any_language(spark):
    rows = [(i, f"some words number {i}", None, "s", 9) for i in range(20)] + [(20, "12 !", None, "s", 4)]
    got = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.doc_id for r in got.collect()) == list(range(20))


def test_pipeline_keeps_different_texts_of_one_id(spark):
    texts = ["one two three four five six", "seven eight nine ten eleven twelve", "red green blue grey pink brown"]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[1]), (2, texts[2]), (3, texts[0])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
    got = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in got) == sorted([(1, texts[0]), (1, texts[1]), (2, texts[2])])


def test_pipeline_stages(spark, docs, empty):
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        before, kept = kept, stage(spark, kept, "")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == corpus_pipeline.COLUMNS
            kept = spark.createDataFrame(kept.collect(), SCHEMA)
        assert kept.count() > 0 and before.count() > 0
        assert stage(spark, empty, "").count() == 0
