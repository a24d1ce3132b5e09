"""Exact repeated passages across documents, found as maximal repeats in suffix arrays.

Every window of ``min_bytes`` bytes is owned by one anchor: the least
fingerprint among the short substrings inside it.  Equal windows have equal
anchors wherever they stand, so a suffix array is only needed over the pieces
of text that share an anchor, never over the whole corpus:

1. Anchors are computed per text and met across documents; anchors of a single
   document are dropped, which leaves a small part of the text.
2. The pieces of text around the remaining anchors are grouped by anchor.  An
   enhanced suffix array of each group is scanned with a stack, which yields
   the intervals of common prefixes.  Intervals whose occurrences differ in the
   byte before them are the maximal repeats, each with all its occurrences.
3. Occurrences in a document with a larger id than the first one are cut out.

Repeats within one task are settled before the shuffle: of each anchor or
piece, a task sends on its first document only.  A passage that a third of all
documents share therefore reaches its group once per task and batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.llm.stages import read_table, whole_groups
from serieslake.llm.textscan import Fingerprints, batch_runs, mix, utf8_column

#: Length of the substrings that serve as anchors.  Longer ones are rarer in unrelated texts but denser.
ANCHOR_BYTES = 16
#: Text that a task scans at once.  Scans need many times the memory of their text, so this bounds them; a longer text is scanned alone.
_SCAN_BYTES = 2 << 20
#: Text whose anchors, or pieces, share a bucket on average.  A bucket is compared in one go, whatever the size of the corpus.
_BUCKET_BYTES = 4 << 20


def anchored_pieces(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Cut each row into runs of windows with the same anchor.

    Returns, per run, its anchor, row, first byte and number of windows.  The
    run's text spans ``windows + min_bytes - 1`` bytes.  A run has at most as
    many windows as an anchor has places in a window.
    """
    places = min_bytes - ANCHOR_BYTES + 1
    count = len(data) - min_bytes + 1
    if count <= 0:
        empty = np.zeros(0, np.int64)
        return empty.astype(np.uint64), empty, empty, empty
    least = Fingerprints(data).rolling(ANCHOR_BYTES)
    span = 1
    while span * 2 <= places:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    anchors = np.minimum(least[:count], least[places - span : places - span + count])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = row[:count] == row[min_bytes - 1 :]
    fresh = np.ones(count, dtype=bool)
    fresh[1:] = (anchors[1:] != anchors[:-1]) | ~inside[:-1]
    fresh &= inside
    starts = np.flatnonzero(fresh)
    stops = np.flatnonzero(inside & np.append(fresh[1:] | ~inside[1:], True)) + 1
    windows = stops - starts
    cuts = -(-windows // places)
    if len(cuts) and cuts.max() > 1:
        step = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        stops = np.repeat(stops, cuts)
        starts = np.repeat(starts, cuts) + step * places
        windows = np.minimum(places, stops - starts)
    return anchors[starts], row[starts], starts, windows


def _firsts(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, the least document of its key and whether the key has several documents."""
    order = np.lexsort((docs, keys))
    keys, ordered = keys[order], docs[order]
    fresh = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    starts = np.flatnonzero(fresh)
    group = np.cumsum(fresh) - 1
    ends = np.append(starts[1:], len(keys)) - 1
    first, several = np.empty(len(keys), docs.dtype), np.empty(len(keys), bool)
    first[order] = ordered[starts][group]
    several[order] = (ordered[ends] != ordered[starts])[group]
    return first, several


def _spread(values: np.ndarray, docs: np.ndarray) -> np.ndarray:
    return mix(values ^ mix(docs.astype(np.uint64) + np.uint64(5)))


def _short(anchors: np.ndarray) -> np.ndarray:
    """Half of each anchor's bits, which are enough to meet within a bucket: a chance match only adds pieces to compare."""
    return (anchors >> np.uint64(32)).astype(np.uint32).view(np.int32)


_ANCHORS = "bucket long, anchors array<int>, docs array<long>, settled array<boolean>"


def _anchor_rows(min_bytes: int, buckets: int):
    """The distinct anchors of each document, dealt to buckets; one row per bucket holds those of many documents."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch_runs(batch, "row_text", _SCAN_BYTES):
                anchors, row, _, _ = anchored_pieces(*utf8_column(part["row_text"]), min_bytes)
                docs = part["row_doc"].to_numpy()[row]
                order = np.lexsort((anchors, docs))
                anchors, docs = anchors[order], docs[order]
                fresh = np.ones(len(docs), dtype=bool)
                fresh[1:] = (anchors[1:] != anchors[:-1]) | (docs[1:] != docs[:-1])
                anchors, docs = anchors[fresh], docs[fresh]
                first, several = _firsts(anchors, docs)
                keys = np.where(docs == first, mix(anchors), _spread(anchors, docs))
                bucket = (keys % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                used, starts = np.unique(bucket[order], return_index=True)
                cuts = pa.array(np.append(starts, len(order)), pa.int32())
                columns = (_short(anchors[order]), docs[order], several[order])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used), *(pa.ListArray.from_arrays(cuts, pa.array(column)) for column in columns)],
                    ["bucket", "anchors", "docs", "settled"],
                )

    return rows


def _shared_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the anchors that several documents have."""
    for table, _ in whole_groups(batches, ["bucket"], target_bytes=2 << 20):
        anchors, docs, settled = (
            table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False) for name in ("anchors", "docs", "settled")
        )
        if len(anchors):
            _, several = _firsts(anchors, docs)
            kept = settled | several
            yield pa.RecordBatch.from_arrays([pa.array(docs[kept]), pa.array(anchors[kept])], ["row_doc", "anchor"])


_PIECES = (
    "bucket long, docs array<long>, text_keys array<long>, starts array<int>, lengths array<int>,"
    " settled array<boolean>, text binary"
)


def _shared_pieces(min_bytes: int, buckets: int):
    """The pieces of text around the shared anchors of each document, dealt to buckets by anchor.

    Pieces that another document of the task settles go without their text.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch_runs(batch, "row_text", _SCAN_BYTES):
                data, offsets = utf8_column(part["row_text"])
                anchors, row, starts, windows = anchored_pieces(data, offsets, min_bytes)
                lists = part["anchors"]
                owners = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
                wanted = owners << 32 | lists.flatten().to_numpy().view(np.uint32)
                shared = np.isin(row << 32 | _short(anchors).view(np.uint32), wanted)
                anchors, row, starts, windows = anchors[shared], row[shared], starts[shared], windows[shared]
                docs, text_keys = part["row_doc"].to_numpy()[row], part["text_key"].to_numpy()[row]
                stops = starts + windows + min_bytes - 1
                whole = Fingerprints(data).of(starts, stops) if len(data) else anchors
                first, _ = _firsts(whole, docs)
                settled = docs > first
                keys = np.where(settled, _spread(whole, docs), mix(anchors))
                bucket = (keys % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                used, cuts = np.unique(bucket[order], return_index=True)
                ends = np.append(cuts, len(order))
                columns = (docs, text_keys, (starts - offsets[row]).astype(np.int32), (stops - starts).astype(np.int32), settled)
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(c[order])) for c in columns]
                raw = data.tobytes()
                pieces = [
                    b"" if done else raw[start:stop]
                    for start, stop, done in zip(starts[order].tolist(), stops[order].tolist(), settled[order].tolist(), strict=True)
                ]
                texts = [b"".join(pieces[low:high]) for low, high in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used), *lists, pa.array(texts, pa.binary())],
                    ["bucket", "docs", "text_keys", "starts", "lengths", "settled", "text"],
                )

    return rows


def maximal_repeats(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All maximal repeats of at least ``min_bytes`` bytes among short texts, with all their occurrences.

    Returns one entry per occurrence: the number of its repeat, its text, its
    first byte in ``data`` and its length.  A repeat is maximal when its
    occurrences can't all be extended by the same byte on either side; the
    edge of a text counts as a byte of its own.

    The suffixes that begin with a repeated window are sorted by what follows
    the window; neighbours' common prefixes then go through a stack, from which
    each interval of the common-prefix tree is taken when it closes.
    """
    none = np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    left = offsets[1:][text] - np.arange(len(data))
    suffixes = np.flatnonzero(left >= min_bytes)
    if len(suffixes) < 2:
        return none, none, none, none
    heads = Fingerprints(data).rolling(min_bytes)[suffixes]
    order = np.argsort(heads, kind="stable")
    heads, suffixes = heads[order], suffixes[order]
    same = heads[1:] == heads[:-1]
    repeated = np.append(same, False) | np.concatenate([[False], same])
    heads, suffixes = heads[repeated], suffixes[repeated]
    if not len(suffixes):
        return none, none, none, none

    tail = int((left[suffixes]).max()) - min_bytes
    width = -(-max(1, tail) // 8) * 8
    padded = np.concatenate([data, np.zeros(min_bytes + width, np.uint8)])
    after = np.lib.stride_tricks.sliding_window_view(padded, width)[suffixes + min_bytes].copy()
    room = left[suffixes] - min_bytes
    after[np.arange(width)[None, :] >= room[:, None]] = 0
    words = after.view(">u8").astype(np.uint64)
    order = np.lexsort((room, *(words[:, k] for k in range(words.shape[1] - 1, -1, -1)), heads))
    heads, suffixes, after, room = heads[order], suffixes[order], after[order], room[order]

    differ = after[1:] != after[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    common = np.minimum(common, np.minimum(room[1:], room[:-1])) + min_bytes
    common[heads[1:] != heads[:-1]] = 0
    before = np.where(offsets[:-1][text[suffixes]] == suffixes, -1 - np.arange(len(suffixes)), padded[suffixes - 1])
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])

    lows, highs, lengths = [], [], []
    stack: list[tuple[int, int]] = []
    for place, prefix in enumerate([*common.tolist(), 0]):
        low = place
        while stack and stack[-1][0] > prefix:
            length, low = stack.pop()
            lows.append(low)
            highs.append(place)
            lengths.append(length)
        if prefix and (not stack or stack[-1][0] < prefix):
            stack.append((prefix, low))
    low, high, length = np.array(lows, np.int64), np.array(highs, np.int64), np.array(lengths, np.int64)
    diverse = changes[high] != changes[low]
    low, high, length = low[diverse], high[diverse], length[diverse]
    sizes = high - low + 1
    repeat = np.repeat(np.arange(len(sizes)), sizes)
    member = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(low, sizes)
    return repeat, text[suffixes[member]], suffixes[member], length[repeat]


def joined_spans(docs: np.ndarray, keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same bytes of each text in as few spans as possible: those that overlap or touch become one."""
    order = np.lexsort((starts, keys, docs))
    docs, keys, starts, lengths = (values[order].astype(np.int64) for values in (docs, keys, starts, lengths))
    fresh = np.ones(len(docs), bool)
    fresh[1:] = (docs[1:] != docs[:-1]) | (keys[1:] != keys[:-1])
    # Texts lie one after the other on a line, 2**32 bytes apart, so that spans of different texts never meet.
    text = (np.cumsum(fresh) - 1) << 32
    ends = np.maximum.accumulate(text + starts + lengths)
    fresh[1:] |= text[1:] + starts[1:] > ends[:-1]
    heads = np.flatnonzero(fresh)
    last = np.append(heads[1:], len(docs)) - 1 if len(heads) else heads
    return docs[heads], keys[heads], starts[heads], ends[last] - text[heads] - starts[heads]


def _repeat_spans(min_bytes: int):
    """Byte ranges of each document that also stand in a document with a smaller id."""

    def spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, ["bucket"], target_bytes=1 << 20):
            docs, keys, starts, lengths, settled = (
                table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
                for name in ("docs", "text_keys", "starts", "lengths", "settled")
            )
            out = [(docs[settled], keys[settled], starts[settled], lengths[settled])]
            docs, keys, starts, lengths = (values[~settled] for values in (docs, keys, starts, lengths))
            if len(docs):
                data, _ = utf8_column(table["text"])
                offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
                whole = Fingerprints(data).of(offsets[:-1], offsets[1:])
                first, _ = _firsts(whole, docs)
                copied = docs > first
                out.append((docs[copied], keys[copied], starts[copied], lengths[copied]))
                fresh = np.flatnonzero(~copied)
                distinct = fresh[np.unique(whole[fresh], return_index=True)[1]]
                pieces = np.concatenate([[0], np.cumsum(lengths[distinct], dtype=np.int64)])
                inner = np.arange(pieces[-1]) - np.repeat(pieces[:-1] - offsets[distinct], lengths[distinct])
                repeat, text, place, length = maximal_repeats(data[inner], pieces, min_bytes)
                if len(repeat):
                    owner = docs[distinct][text]
                    least = np.minimum.reduceat(owner, np.flatnonzero(np.concatenate([[True], repeat[1:] != repeat[:-1]])))
                    later = np.flatnonzero(owner > least[repeat])
                    text, inner, length = text[later], place[later] - pieces[text[later]], length[later]
                    by_piece = np.argsort(whole[fresh], kind="stable")
                    ordered = whole[fresh][by_piece]
                    low = np.searchsorted(ordered, whole[distinct][text])
                    sizes = np.searchsorted(ordered, whole[distinct][text], side="right") - low
                    each = np.repeat(np.arange(len(text)), sizes)
                    member = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[each]
                    row = fresh[by_piece[member]]
                    out.append((docs[row], keys[row], starts[row] + inner[each], length[each]))
            columns = joined_spans(*(np.concatenate([part[k] for part in out]) for k in range(4)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in columns], ["row_doc", "text_key", "start", "length"]
            )

    return spans


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the spans of each text and join what is left."""
    for batch in batches:
        for part in batch_runs(batch, "row_text", _SCAN_BYTES):
            data, offsets = utf8_column(part["row_text"])
            lists = part["starts"]
            counts = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            row = np.repeat(np.arange(part.num_rows), counts)
            depth = np.zeros(len(data) + 1, dtype=np.int32)
            low = lists.flatten().to_numpy() + offsets[row]
            np.add.at(depth, low, 1)
            np.add.at(depth, low + part["lengths"].flatten().to_numpy(), -1)
            gone = np.cumsum(depth[:-1]) > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            heads = offsets[:-1][offsets[:-1] < len(data)]
            opens[heads] = gone[heads]
            removed, spans = np.concatenate([[0], np.cumsum(gone)]), np.concatenate([[0], np.cumsum(opens)])
            n_bytes, n_removed = np.diff(offsets), np.diff(removed[offsets])
            kept = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(),
                part.num_rows,
                [None, pa.py_buffer(np.concatenate([[0], np.cumsum(n_bytes - n_removed)])), pa.py_buffer(data[~gone])],
            ).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part["row_doc"], pa.array(n_bytes), pa.array(n_removed), pa.array(np.diff(spans[offsets])), kept],
                ["row_doc", "n_bytes", "n_removed", "n_spans", "kept_text"],
            )


def cut_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, min_bytes: int = 50
) -> DataFrame:
    """Cut out every passage of ``min_bytes`` bytes or more that also stands in a document with a smaller id.

    Texts count as UTF-8 bytes and matches never cross documents.  All
    comparisons are made on the input, not on what is left of it.  Returns one
    row per input row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept_text`` (the other bytes joined; binary, since a
    cut may fall inside a character).

    NULL and empty texts are empty.  Rows without an id are kept whole and take
    part in no comparison.  Rows that repeat an id are one document, so they
    don't cut each other.  Other columns are ignored.
    """
    plain = docs.select(F.col(id_col).cast("long").alias("row_doc"), F.col(text_col).alias("row_text")).withColumn(
        "text_key", F.xxhash64("row_text")
    )
    known = plain.where("row_doc is not null").withColumn("second_key", F.xxhash64("row_text", F.lit(1)))
    buckets = 1 + (known.agg(F.sum(F.octet_length("row_text"))).first()[0] or 0) // _BUCKET_BYTES

    # Whole copies of an earlier text need no search, and would make all of its anchors look shared.
    prints = known.select("row_doc", "text_key", "second_key")
    firsts = prints.groupBy("text_key", "second_key").agg(F.min("row_doc").alias("first_doc"), F.count("*").alias("texts"))
    copies = (
        prints.join(firsts.where("texts > 1"), ["text_key", "second_key"])
        .where("row_doc > first_doc")
        .groupBy("row_doc")
        .agg(F.collect_set("text_key").alias("copied_keys"))
    )
    # The joins below take the same columns of the same rows by the same key, so the texts are shuffled once.
    tagged = known.drop("second_key").join(copies, "row_doc", "left")
    copied = F.coalesce(F.array_contains("copied_keys", F.col("text_key")), F.lit(False))
    fresh = tagged.where(~copied)
    anchors = (
        fresh.select("row_doc", "row_text")
        .mapInArrow(_anchor_rows(min_bytes, buckets), _ANCHORS)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_shared_anchors, "row_doc long, anchor int")
        .groupBy("row_doc")
        .agg(F.collect_list("anchor").alias("anchors"))
    )
    spans = (
        fresh.join(anchors, "row_doc")
        .select("row_doc", "row_text", "text_key", "anchors")
        .mapInArrow(_shared_pieces(min_bytes, buckets), _PIECES)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_repeat_spans(min_bytes), "row_doc long, text_key long, start long, length long")
        .groupBy("row_doc")
        .agg(F.collect_list(F.struct("text_key", F.col("start").cast("int").alias("start"), F.col("length").cast("int").alias("length"))).alias("found"))
    )
    size = F.octet_length("row_text")
    own = F.filter("found", lambda span: span["text_key"] == F.col("text_key"))
    everything = F.array(F.struct("text_key", F.lit(0).alias("start"), size.alias("length")))
    cut = tagged.join(spans, "row_doc", "left").withColumn("found", F.when(copied & (size >= min_bytes), everything).otherwise(own))
    whole = plain.where("row_doc is null").withColumn("found", F.lit(None).cast(cut.schema["found"].dataType))
    return (
        cut.drop("copied_keys")
        .unionByName(whole)
        .select("row_doc", "row_text", F.col("found.start").alias("starts"), F.col("found.length").alias("lengths"))
        .mapInArrow(_cut, "row_doc long, n_bytes long, n_removed long, n_spans long, kept_text binary")
        .withColumnRenamed("row_doc", id_col)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and digest of each document after passages repeated from earlier documents are cut out."""
    cut = cut_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))
