"""Operators on vectors, pages and tokens against brute force, round trips and the reference library."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from serieslake.llm.archives import chunked, read_archives, unchunked, write_archives
from serieslake.llm.components import connected_components
from serieslake.llm.page_text import main_text, page_text
from serieslake.llm.sentence_pieces import decode_pieces, default_model, encode_pieces
from serieslake.llm.vector_links import CoverTree, link_blocks, linked_vectors


def brute_links(vectors, cosine=0.9):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= cosine
    root = np.arange(len(unit))
    while True:
        low = np.array([root[row].min() for row in linked])
        if np.array_equal(low, root):
            return linked.sum(axis=1) - 1, root
        root = low


def sample_vectors(count=400, size=12):
    rng = np.random.default_rng(0)
    spread = rng.normal(size=(count, size))
    near = spread[0] + 0.25 * rng.normal(size=(count // 2, size))
    return np.concatenate([spread, near, near[:20], spread[:3] * 7])


def test_small_tree_nodes_are_narrow():
    vectors = np.random.default_rng(1).normal(size=(1500, 32))
    tree = CoverTree(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    assert tree.radius[1:][tree.span[1:] == 1].max() <= 0.25 < tree.radius[0]


def test_linked_vectors_match_all_pairs(spark):
    vectors = sample_vectors()
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [None] + [1.0] * 11, [1.0, 2.0]]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(5000 + i, v, 2) for i, v in enumerate(odd)]
    table = spark.createDataFrame([*rows, (None, vectors[0].tolist(), 3)], "vec_id long, embedding array<double>, links int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in linked_vectors(table).collect()}
    counts, roots = brute_links(vectors)
    assert [found[i] for i in range(len(vectors))] == [(c, r, r == i) for i, (c, r) in enumerate(zip(counts, roots, strict=True))]
    assert all(found[5000 + i] == (0, 5000 + i, True) for i in range(len(odd)))
    assert linked_vectors(table.limit(0)).collect() == []


def test_two_blocks_link_like_one():
    vectors = sample_vectors()
    ones = np.ones(len(vectors), np.int64)
    counts, _ = brute_links(vectors)
    left, right = (CoverTree(part / np.linalg.norm(part, axis=1, keepdims=True)) for part in (vectors[:250], vectors[250:]))
    within = [link_blocks(tree, ones[: len(tree.order)], None, None, 0.9)[0] for tree in (left, right)]
    across, _ = link_blocks(left, ones[:250], right, ones[250:], 0.9)
    order = np.concatenate([left.order, right.order + 250])
    assert np.array_equal(np.concatenate(within) - 1 + across, np.array(counts)[order])


def test_components_of_chains_stars_and_odd_edges(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 40)] + [(7, 7), (None, 3), (50, 51), (51, 50)]
    table = spark.createDataFrame(edges, "a long, b long")
    found = {r.node: r.component for r in connected_components(table, "a", "b").collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 1 for i in range(1, 40)} | {50: 50, 51: 50}
    assert connected_components(table.limit(0), "a", "b").collect() == []


def test_archives_round_trip(spark, scratch):
    rng = random.Random(1)
    long_page = "".join(rng.choices("abcé€ <>\r\n", k=150_000)) + "\r\n\r\nWARC/1.1\r\n"
    pages = [(1, "http://a.example/", "x" * 200), (2, None, "x" * 200), (3, "u\r\nv", long_page), (4, "v", None), (5, "w", ""),
             (6, "a", "short"), (7, "b", "short"), (7, "b", "short"), (None, "c", "no id")]
    table = spark.createDataFrame([(*page, "x") for page in pages], "page_id long, url string, html string, digest string")
    write_archives(table, f"{scratch}/archives")
    found = {r.page_id: r for r in read_archives(spark, f"{scratch}/archives").collect()}
    assert sorted(found) == [1, 2, 3, 4, 5, 6, 7]
    assert (found[2].record_type, found[2].refers_to, found[2].payload) == ("revisit", 1, None)
    for page_id, _, html in pages:
        if page_id and page_id != 2:
            assert bytes(found[page_id].payload).decode() == (html or "")
            assert found[page_id].payload_digest == hashlib.sha256((html or "").encode()).hexdigest()


def test_chunked_framing():
    data = os.urandom(40_000)
    assert unchunked(chunked(data)) == data and unchunked(chunked(b"")) == b""
    with pytest.raises(ValueError):
        unchunked(b"5\r\nabc\r\n0\r\n\r\n")


def test_page_text_keeps_the_article_only(spark):
    """Invented pages with the usual surroundings of an article."""
    around = (
        "<html><head><title>T</title><script>var a='<p>no</p>';</script></head><body><header>Site name</header>"
        "<nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav><div class='cookie-notice'>We use cookies.</div>{}"
        "<div id=comments><p>First!</p></div><aside>More</aside><form>Mail <input></form><footer>&copy; us</footer></body></html>"
    )
    article = "<article><h1>Head&amp;line</h1><p><b>Bold\n  start<br>next <p>Short.</p><div class=ad>Buy</div><p>a &lt; b</article>"
    assert main_text(around.format(article)) == "Head&line\nBold start next\nShort.\na < b"
    words = "This is the text of a page that has no article element but it reads like one, and it is long."
    plain = f"<div><p>{words}</p><p>Yes.</p><p>{words}</p></div><div><a href=1>one link</a> <a href=2>another link</a></div>"
    assert main_text(around.format(plain)) == f"{words}\nYes.\n{words}"
    odd = [None, "", "just text", "<p>cut off <b", "<p>" + "the word " * 50_000, "<style>p{}</style>", "a<!-- <p>b -->c"]
    rows = spark.createDataFrame([(i, page, "t") for i, page in enumerate(odd)], "page_id long, html string, text string")
    found = [r.text for r in rows.withColumn("text", page_text(rows.html)).orderBy("page_id").collect()]
    assert found == ["", "", "just text", "cut off", ("the word " * 50_000).strip(), "", "ac"]


def test_scripts_end_at_their_own_end_tag():
    """Invented scripts and styles whose content looks like the start of a tag or a comment."""
    for raw in (
        "<script>for(i=0;i<n;i++)f(i)</script>", "<script><!-- f()</script>", "<SCRIPT async>a<b</Script >", "<style><!-- p{}</style>",
        "<script>a='</style><p>no</p><br/>'</script>", "<script src=a.js></script>", "<script src='a.js'/>",
    ):
        assert main_text(f"<p>Before.</p>{raw}<p>After.</p><script>g()</script><p>End.</p>") == "Before.\nAfter.\nEnd.", raw
    assert main_text("<p>Before.</p><script>i<n; never closed <p>no</p>") == "Before."


def test_pieces_equal_the_library(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("the ing ,.\n\té▁ß日🙂1  ", k=rng.randint(0, 80))) for _ in range(400)]
    texts += [None, "", " ", "  a  b ", "<s> </s> <0x0A>", "x" * 5000, "\x00", "²².", "word " * 20_000]
    docs = spark.createDataFrame([(i, text, "ids") for i, text in enumerate(texts)], "doc_id long, text string, decoded string")
    rows = decode_pieces(encode_pieces(docs, default_model()), default_model()).orderBy("doc_id").collect()
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    for row, text in zip(rows, texts, strict=True):
        expected = library.encode(text or "", add_eos=True)
        assert row.ids == expected
        assert row.decoded == library.decode(expected)
    assert encode_pieces(docs.limit(0), default_model()).collect() == []
