"""Source divergence against a plain count with whole numbers."""

import re
from collections import Counter, defaultdict

import numpy as np
from serieslake.llm import divergence
from serieslake.llm.divergence import document_source_divergence, shares, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(docs, least_docs=3, top_terms=200):
    """Rows of (lang, source, part, item, value, rank) for (lang, source, text) documents."""
    used, seen = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        used[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    rows = set()
    for lang, docs_of in seen.items():
        kept = [t for t, n in docs_of.items() if n >= least_docs]
        groups = {s: c for (other, s), c in used.items() if other == lang}

        def share(counts, kept=kept):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        of_lang = share(sum(groups.values(), Counter()))
        by_source = {s: share(c) for s, c in groups.items()}
        for source, p in by_source.items():
            found = {"pair": [], "term": []}
            for other, q in by_source.items():
                if other != source:
                    found["pair"].append((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()))
            for t in kept:
                if groups[source][t] and p[t] > of_lang[t]:
                    found["term"].append((-((p[t] - of_lang[t]) ** 2 // of_lang[t]), t.encode()))
            for part, items in found.items():
                for rank, (value, item) in enumerate(sorted(items), 1):
                    if part == "pair" or rank <= top_terms:
                        rows.add((lang, source, part, item.decode(), -value, rank))
    return rows


def read(frame):
    rows = frame.collect()
    found = {tuple(r) for r in rows}
    assert len(found) == len(rows)
    return found


def test_equals_a_plain_count(spark, sf0001, odd):
    for folder in (sf0001, odd):
        docs = [(d["lang"], d["source"], d["text"]) for d in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        assert read(document_source_divergence(spark, folder)) == plain(docs)


def test_odd_documents_and_many_shards(spark, monkeypatch):
    docs = [
        ("en", "a", "Ein Éclair, ein\x00Ä_b"), ("en", "b", "ein EIN b"), ("en", None, None), ("en", "", "ein b x"),
        ("en", "a", "b b b É"), (None, "a", ""), (None, "b", "..."), ("de", "a", "ja"), ("de", "a", "ja ja " * 30000),
    ]
    docs += docs[:2]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "lang string, source string, text string, term string, n long")
    got = source_divergence(frame)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"] and read(got) == plain(docs)
    monkeypatch.setattr(divergence, "SHARD_CELLS", 2)
    assert read(source_divergence(frame, top_terms=1)) == plain(docs, top_terms=1)
    assert not read(source_divergence(frame.where("false")))


def test_shares_are_exact_for_large_counts():
    counts, totals = np.array([0, 10**15 - 1, 123456789012345]), np.array([7, 10**15, 9 * 10**15])
    assert shares(counts, totals).tolist() == [1 + 10**9 * (int(c) + 1) // int(t) for c, t in zip(counts, totals, strict=True)]
