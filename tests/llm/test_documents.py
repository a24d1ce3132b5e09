"""Operators on documents against brute force, on small rows with odd ones among them."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from serieslake.llm.mixing import mix_sources, mixed_documents
from serieslake.llm.near_duplicates import drop_near_duplicates, near_duplicates
from serieslake.llm.personal_data import find_personal_data, plain_spans, redact_personal_data
from serieslake.llm.quality import judge_quality
from serieslake.llm.repeated_passages import cut_repeated_passages, joined_spans
from serieslake.llm.toxicity import _sample, fit_toxicity, score_toxicity, train_nnpu, word_features

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, cluster long, start string"


def frame(spark, texts):
    """Documents with ids from 1, and extra columns whose names the operators use themselves."""
    rows = [(i, t, "en" if (i or 0) % 2 else None, f"s{i % 3}" if (i or 0) % 7 else None, 1, 5, "x") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Invented words in documents with exact copies, edited copies, a shared passage and odd rows."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    made = [" ".join(rng.choices(words, k=rng.randint(30, 120))) for _ in range(12)]
    passage = " ".join(rng.choices(words, k=25))
    for base in list(made[:6]):
        for edits in (0, 1, 2, 5, 12):
            copy = base.split()
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            made.append(" ".join(copy).upper() if edits == 1 else " ".join(copy))
    made += [f"{rng.choice(words)} {passage} {rng.choice(words)}" for _ in range(5)]
    made += [None, "", " \n\t ", "one", "one", "One", "two words", "x" * 3000, " ".join(rng.choices(words, k=20000))]
    return list(enumerate(made, 1))


def jaccard_components(texts, size, percent):
    sets = {}
    for i, text in texts:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, texts, size, percent):
    found = near_duplicates(frame(spark, texts), shingle_words=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == jaccard_components(texts, size, percent)
    assert all(r.kept == (r.component_id == r.doc_id) for r in found)


def test_near_duplicates_odd_rows(spark):
    text = "the same five words again and again"
    docs = frame(spark, [(3, text), (3, text), (None, text), (9, text), (5, None)])
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs).collect() if r.doc_id) == [
        (3, 3, True), (3, 3, True), (5, 5, True), (9, 3, False),
    ]
    assert sorted(r.doc_id or 0 for r in drop_near_duplicates(docs).collect()) == [0, 3, 5]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_rows_that_share_an_id_are_dropped_by_text_only(spark):
    one, two, three = ("the same five words again and again", "another text that has its own words", "a third one that is unlike them all")
    docs = frame(spark, [(4, one), (4, two), (4, two), (2, one), (7, three), (7, None)])
    found = sorted((r.doc_id, r.text or "") for r in drop_near_duplicates(docs).collect())
    assert found == [(2, one), (4, two), (7, ""), (7, three)]


def test_repeated_passages_match_brute_force(spark, texts):
    seen, expected = {}, {}
    for i, text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if seen.setdefault(data[k : k + 50], i) < i:
                gone[k : k + 50] = b"\1" * 50
        spans = sum(1 for k, g in enumerate(gone) if g and (not k or not gone[k - 1]))
        expected[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    found = cut_repeated_passages(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_text)) for r in found} == expected
    assert sum(r.n_removed for r in found) > 1000


def test_repeated_passages_odd_rows(spark):
    text = "a passage that is a good deal longer than fifty bytes, and then some"
    docs = frame(spark, [(2, text), (2, text), (None, text), (4, "é" * 60), (5, "é" * 40), (6, text)])
    found = sorted((r.doc_id or 0, r.n_removed) for r in cut_repeated_passages(docs).collect())
    assert found == [(0, 0), (2, 0), (2, 0), (4, 0), (5, 80), (6, len(text))]
    assert cut_repeated_passages(docs.limit(0)).collect() == []


def test_quality_measures_match_brute_force(spark, texts):
    texts = [*texts, (900, "a b c a b c d\nx\nx\n\n  \ny $ # a b c"), (901, "|a| |b| " * 40)]
    found = {r.doc_id: r for r in judge_quality(frame(spark, texts)).collect()}
    for i, text in texts:
        words, text = WORD.findall(text or ""), text or ""
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {k + d for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for d in range(3)}
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated),
        )
        assert row.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)
    assert judge_quality(frame(spark, texts).limit(0)).collect() == []


def test_quality_thresholds_follow_the_source(spark):
    """Where symbols are usual they are kept; where they are not, the text that has them is dropped."""
    rng = random.Random(1)

    def plain():
        return " ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(80))

    rows = [(i, plain(), "en", "prose", 1, 1, "") for i in range(250)]
    rows += [(i, plain().replace("a", "#"), "en", "tables", 1, 1, "") for i in range(300, 550)]
    rows += [(999, plain().replace("a", "#"), "en", "prose", 1, 1, "")]
    dropped = {r.doc_id for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect() if not r.kept}
    assert dropped == {999}


def test_quality_verdicts_do_not_depend_on_the_partitions(spark, texts):
    docs = frame(spark, texts * 3)
    one, other = (sorted(map(str, judge_quality(docs.repartition(n)).collect())) for n in (1, 7))
    assert one == other


def test_toxicity_learns_from_confirmed_examples(spark):
    """Half of the toxic texts are labelled; the others are found all the same.  All texts are made up."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows, labels = [], []
    for i in range(900):
        text, toxic = rng.choices(words, k=40), i % 6 == 0
        if toxic:
            text[3], text[20] = rng.choice(["zonkhead", "zonkish"]), "Grobble!"
        rows.append((i, " ".join(text)))
        if i % 2 == 0:
            labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (901, None), (902, ""), (902, "")], "doc_id long, text string")
    tags = spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs.where("doc_id % 5 <> 0"), tags)
    found = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    held_out = [i for i in range(0, 900, 5)]
    assert sum((found[i] >= 0.5) == (i % 6 == 0) for i in held_out) >= 0.95 * len(held_out)
    assert found[901] == found[902] < 0.5
    assert score_toxicity(docs, fit_toxicity(docs, tags.limit(0))).where("score >= 0.5").count() == 0


def test_toxicity_learns_words_that_are_rare_among_toxic_texts():
    """Forty made-up insults, each in one toxic text of forty."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    insults = ["".join(rng.choices("mnopqrstuvwxyz", k=7)) for _ in range(40)]

    def made(count, toxic):
        return [" ".join([*rng.choices(words, k=30), *([insults[i % 40]] if toxic else [])]) for i in range(count)]

    model = train_nnpu(word_features(pa.array(made(800, True))), word_features(pa.array(made(400, True) + made(5600, False))), 0.15)
    assert np.mean(model.scores(*word_features(pa.array(made(400, True)))) >= 0.5) >= 0.95
    assert np.mean(model.scores(*word_features(pa.array(made(400, False)))) >= 0.5) <= 0.02


def test_spans_that_overlap_or_touch_become_one():
    spans = [(1, 7, 40, 10), (1, 7, 0, 20), (1, 7, 5, 5), (1, 7, 20, 4), (1, 8, 10, 20), (2, 7, 12, 30), (-3, 7, 0, 9), (2, 7, 42, 1)]
    found = joined_spans(*np.array(spans).T)
    assert list(zip(*(column.tolist() for column in found))) == [(-3, 7, 0, 9), (1, 7, 0, 24), (1, 7, 40, 10), (1, 8, 10, 20), (2, 7, 12, 31)]
    assert [len(column) for column in joined_spans(*np.zeros((4, 0), np.int64))] == [0] * 4


def test_copies_enter_the_training_sample_in_proportion(spark):
    """Three groups of 100 copies, told apart by their numbers of words, and 100 other texts."""
    copies = ["aa", "aa bb", "aa bb cc"]
    rows = [(i, copies[i % 4] if i % 4 < 3 else f"aa bb cc dd {chr(0x4E00 + i)}") for i in range(400)]
    _, starts = _sample(spark.createDataFrame(rows, "row_doc long, row_text string"), 200)
    sizes = Counter(np.diff(starts).tolist())
    assert sum(sizes.values()) == 200 and all(25 <= sizes[n] <= 75 for n in (1, 2, 3))


def test_mix_meets_targets_and_repeats_itself(spark):
    texts = [(i, " ".join(["w"] * (i % 50 * 20))) for i in range(1, 301)] + [(301, None), (302, " "), (5, "a b c")]
    docs = frame(spark, texts)

    def taken():
        sizes, runs = mix_sources(docs)
        words = Counter()
        for run in runs.collect():
            words[run.row_key] += run.words
        return [(r.row_doc, r.source, r.size, r.source_size, r.target, words[r.row_key]) for r in sizes.collect()]

    rows = taken()
    assert sorted(rows, key=str) == sorted(taken(), key=str) and len(rows) == len(texts)
    total = sum(r[2] for r in rows)
    targets = {r[1]: r[4] for r in rows}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        own = [r for r in rows if r[1] == source]
        assert sum(r[2] for r in own) == own[0][3]
        # Slots round to half a block; the short last block of a stream may come up in each of three passes.
        assert abs(sum(r[5] for r in own) - target) <= 32 + 3 * 63
    assert all(r[5] <= 3 * r[2] for r in rows)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(r[5] for r in rows)
    assert mixed_documents(docs.limit(0)).collect() == []


def test_small_sources_meet_their_targets(spark):
    """Sources of a few words give as many as planned, and none vanishes."""
    docs = spark.createDataFrame(
        [(1, "w " * 6400, "a"), (2, "w " * 9, "b"), (3, "w " * 20, "c"), (4, "w " * 3, "d")], "doc_id long, text string, source string"
    )
    sizes, runs = mix_sources(docs)
    words = {r.row_key: r.words for r in runs.groupBy("row_key").sum("words").toDF("row_key", "words").collect()}
    found = {r.source: (r.target, words.get(r.row_key, 0)) for r in sizes.collect()}
    assert {s: found[s] for s in "bcd"} == {"b": (27, 27), "c": (60, 60), "d": (9, 9)}
    sizes, runs = mix_sources(spark.createDataFrame([(i, "w " * (100 if i == 1 else 12), f"{i:02}") for i in range(1, 40)], docs.schema))
    assert runs.select("row_key").distinct().count() == sizes.count() == 39


def test_mixed_rows_are_running_text(spark):
    """Numbered words show where a row would skip a part of its document."""
    docs = spark.createDataFrame(
        [(i, " ".join(map(str, range(2000))), "ab"[i % 2]) for i in range(6)], "doc_id long, text string, source string"
    )
    rows = [[int(word) for word in r.text.split(" ")] for r in mixed_documents(docs).collect()]
    assert all(row == list(range(row[0], row[-1] + 1)) for row in rows)
    assert sum(map(len, rows)) == pytest.approx(12_000, abs=2 * 64)


def test_personal_data_plain_and_disguised(spark):
    """Invented addresses and numbers, plain and in disguise."""
    texts = [
        "write to a.b@c-d.example.org, or a@b, or 10.0.0.256 and 10.0.0.1!",
        "card 4111 1111 1111 1111, not 4111 1111 1111 1112; call +1 (555) 010-2030",
        "jane (at) mail [dot] example.org or joe at example dot com",
        "mаil@ехample.org and four one one one 1111 1111 1111",
        "plus four nine five five five zero one two three four five",
        "look at the dot com boom at ten", None, "", "a" * 50_000,
        "jane at mail dot example, joe at lab dot mail dot technology", "we looked at some point afterwards",
    ]
    rows = find_personal_data(frame(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    found = [[(s.kind, texts[r.doc_id][s.start : s.end], s.disguised) for s in r.spans] for r in rows]
    assert found[0] == [("email", "a.b@c-d.example.org", False), ("ip", "10.0.0.1", False)]
    assert found[1] == [("card", "4111 1111 1111 1111", False), ("phone", "+1 (555) 010-2030", False)]
    assert found[2] == [("email", "jane (at) mail [dot] example.org", True), ("email", "joe at example dot com", True)]
    assert found[3] == [("email", "mаil@ехample.org", True), ("card", "four one one one 1111 1111 1111", True)]
    assert found[4] == [("phone", texts[4], True)]
    assert found[5:9] == [[], [], [], []]
    assert found[9:] == [[("email", "jane at mail dot example", True), ("email", "joe at lab dot mail dot technology", True)], []]
    clean = [r.text for r in redact_personal_data(frame(spark, list(enumerate(texts)))).orderBy("doc_id").collect()]
    assert clean[0] == "write to <email>, or a@b, or 10.0.0.256 and <ip>!" and clean[5:9] == texts[5:9]
    assert clean[9:] == ["<email>, <email>", texts[10]]


def test_mail_addresses_match_the_plain_pattern():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices("ab.@- ", k=rng.randint(1, 30)))
        assert [(s, e) for s, kind, e in plain_spans(text) if kind == 0] == [m.span() for m in pattern.finditer(text)], text

