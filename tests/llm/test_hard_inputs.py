"""Inputs that once broke an operator or cost it far too much: large clusters, long runs, empty tables, misleading names."""

import random
import time
import tracemalloc

import pyarrow as pa
import pytest

from serieslake.llm.archives import archived_pages
from serieslake.llm.near_duplicates import near_duplicates
from serieslake.llm.page_text import page_blocks
from serieslake.llm.personal_data import personal_spans, plain_spans
from serieslake.llm.sentence_pieces import MergeTokenizer, _read_model, _with_ids, default_model
from serieslake.llm.textscan import shingle_sets
from serieslake.llm.toxicity import _featurize


def test_large_cluster_of_short_texts_is_one_component(spark):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(100)]
    copies = []
    for i in range(2500):
        words = base.copy()
        words[rng.randrange(100)] = f"x{i}"
        copies.append((i, " ".join(words)))
    found = near_duplicates(spark.createDataFrame([*copies, (9000, "something else entirely, in seven words")], "doc_id long, text string"))
    groups = {(r["component_id"], r["count"]) for r in found.groupBy("component_id").count().collect()}
    assert groups == {(0, 2500), (9000, 1)}


def test_long_runs_take_no_longer_than_their_length():
    start = time.process_time()
    assert plain_spans("1" * 200_000) == []
    assert plain_spans("0" * 5000 + "1.2.3.4") == [(0, 1, 5007)]
    assert personal_spans("joe (at) mail (dot) org" + " " * 50_000 + "end") == [((0, 0, 23), True)]
    assert time.process_time() - start < 5


def test_pages_table_without_rows(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    pages.write.parquet(f"{scratch}/pages.parquet")
    assert archived_pages(spark, scratch).count() == 0


@pytest.mark.parametrize("wrapper", ["class='layout with-sidebar'", "class='post has-comments'", "data-id='share-1'", "class='no-menu wide'"])
def test_wrappers_named_after_their_surroundings_keep_the_article(wrapper):
    assert [b.text for b in page_blocks(f"<body><div {wrapper}><p>Text of the article</p></div></body>")] == ["Text of the article"]


@pytest.mark.parametrize("container", ["class='sidebar left'", "id=comments", "class='main-nav'"])
def test_containers_beside_the_article_are_left_out(container):
    assert page_blocks(f"<body><div {container}><p>Something else</p></div></body>") == []


def test_features_of_a_batch_need_little_more_memory_than_those_of_a_few_texts():
    # Numpy reports its arrays to tracemalloc, so the peak is what a task needs besides the texts.
    batch = pa.record_batch({"row_hash": pa.array(range(600), pa.int64()), "row_text": ["some plain words " * 200] * 600})
    tracemalloc.start()
    rows = sum(part.num_rows for part in _featurize([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 600 and peak < 20e6


def test_shingles_of_many_texts_take_little_memory():
    words = [f"word{i}" for i in range(300)]
    texts = pa.array([" ".join(words[i % 97 :]) for i in range(1000)])
    tracemalloc.start()
    sets, starts = shingle_sets(texts, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [*starts[1:] - starts[:-1]] == [300 - i % 97 - 4 for i in range(1000)]
    assert (sets[starts[1] : starts[2]] == shingle_sets(texts[1:2], 5)[0]).all()
    assert peak < 30e6


def test_pieces_of_long_texts_take_little_memory():
    tokenizer = MergeTokenizer(_read_model(default_model()))
    batch = pa.record_batch({"doc_id": range(300), "text": ["some plain words " * 1500] * 300})
    tracemalloc.start()
    sizes = [size for part in _with_ids([batch], tokenizer, "text", "ids") for size in part["ids"].value_lengths().to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes == [len(tokenizer.library.encode(batch["text"][0].as_py(), add_eos=True))] * 300
    assert peak < 30e6


def test_a_full_memory_of_words_keeps_those_in_use(monkeypatch):
    monkeypatch.setattr("serieslake.llm.sentence_pieces.REMEMBERED_WORDS", 50)
    tokenizer = MergeTokenizer(_read_model(default_model()))
    learnt = []
    monkeypatch.setattr(tokenizer, "_learn", lambda words, learn=tokenizer._learn: (learnt.extend(words), learn(words)))
    for i in range(10):
        text = "these words return " + " ".join(f"new{i}x{k}" for k in range(20))
        assert tokenizer.encode([text])[0].tolist() == tokenizer.library.encode(text)
        assert len(tokenizer._words) <= 50
    assert len(learnt) == len(set(learnt)) == 203
