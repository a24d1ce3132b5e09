"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text starts as single characters.  An agenda holds every pair of neighbours
whose union is a piece, best score first and leftmost among equals; taking a
pair merges it and offers its new neighbours.  Characters without a piece fall
back to their UTF-8 bytes.

No piece has a space after another character, so merges never cross the start
of a word and each distinct word is worked out once per task.  The agendas of
all new words of an Arrow batch are rows of one matrix and are worked off
together; what they give is checked against the sentencepiece library before
the batch leaves the task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.llm.stages import read_table
from serieslake.llm.textscan import batch_runs

#: Words remembered by a Python worker, which keeps them (about 300 bytes each) while it waits for tasks of later steps.
#: When there are more, only those of the text at hand stay.
REMEMBERED_WORDS = 100_000
#: Text encoded at once, and rows decoded at once.
_ENCODED_BYTES, _DECODED_ROWS = 1 << 19, 500
#: Longer words, such as text without spaces, are worked out one at a time.
_MATRIX_CHARS = 48
_SPACE = "▁"
_WORD = re.compile(rf"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
_NO_PAIR = np.iinfo(np.int32).max


class MergeTokenizer:
    """Encoder and decoder for one model."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [
            i
            for i in range(library.get_piece_size())
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))
        ]
        self._ids = {library.id_to_piece(i): i for i in plain}
        self._order = {piece: -library.get_score(i) for piece, i in self._ids.items()}
        self._bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(library.is_byte(i) for i in self._bytes) or any(library.is_unused(i) for i in plain):
            raise ValueError("the vocabulary must have all byte pieces and no unused ones")
        if any("\n" in piece or not _WORD.fullmatch(piece) for piece in self._ids) or "\n" not in library.normalize("a\nb"):
            raise ValueError("pieces must not span words or lines")
        self.end_id = library.eos_id()
        self._words: dict[str, bytes] = {}
        self._surface = [b""] * library.get_piece_size()
        for piece, i in self._ids.items():
            self._surface[i] = piece.replace(_SPACE, " ").encode()
        for value, i in enumerate(self._bytes):
            self._surface[i] = bytes([value])

        self._of_char = np.full(0x110000, -1, np.int32)
        self._of_char[:128] = self._bytes[:128]
        for piece, i in self._ids.items():
            if len(piece) == 1:
                self._of_char[ord(piece)] = i
        places = {score: place for place, score in enumerate(sorted(set(self._order.values())))}
        pairs = sorted(
            (self._ids[piece[:cut]] << 32 | self._ids[piece[cut:]], places[self._order[piece]], i)
            for piece, i in self._ids.items()
            for cut in range(1, len(piece))
            if piece[:cut] in self._ids and piece[cut:] in self._ids
        )
        self._pairs, self._pair_order, self._pair_id = np.array(pairs, np.int64).T.copy()

    def _agenda(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place in the table of pairs of each two neighbours, or ``_NO_PAIR``; better scores come first."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        return np.where((self._pairs[at] == keys) & (left >= 0), self._pair_order[at], _NO_PAIR).astype(np.int32)

    def _work_off(self, words: list[str]) -> list[bytes]:
        """Ids of words of similar length whose characters all have a piece or are ASCII."""
        width = max(map(len, words)) + 1
        chars = np.zeros((len(words), width), np.uint32)
        sizes = np.array([len(word) for word in words])
        inside = np.arange(width)[None, :] < sizes[:, None]
        chars[inside] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = np.where(inside, self._of_char[chars], -1)
        agenda = np.full(symbols.shape, _NO_PAIR, np.int32)
        agenda[:, :-1] = self._agenda(symbols[:, :-1], symbols[:, 1:])
        done = symbols.copy()
        rows, columns = np.arange(len(words)), np.arange(width)[None, :]
        while len(rows):
            best = agenda.argmin(axis=1)
            each = np.arange(len(rows))
            open_rows = agenda[each, best] != _NO_PAIR
            done[rows[~open_rows]] = symbols[~open_rows]
            rows, symbols, agenda, best = rows[open_rows], symbols[open_rows], agenda[open_rows], best[open_rows]
            if not len(rows):
                break
            each = np.arange(len(rows))
            keys = symbols[each, best].astype(np.int64) << 32 | symbols[each, best + 1].astype(np.int64)
            symbols[each, best] = self._pair_id[np.searchsorted(self._pairs, keys)]
            shift = np.minimum(columns + (columns > best[:, None]), width - 1)
            symbols = np.take_along_axis(symbols, shift, 1)
            symbols[:, -1] = -1
            agenda = np.take_along_axis(agenda, np.minimum(columns + (columns >= best[:, None]), width - 1), 1)
            agenda[:, -1] = _NO_PAIR
            agenda[each, best] = self._agenda(symbols[each, best], symbols[each, np.minimum(best + 1, width - 1)])
            inner = best > 0
            agenda[each[inner], best[inner] - 1] = self._agenda(
                symbols[each[inner], best[inner] - 1], symbols[each[inner], best[inner]]
            )
        packed = done[done >= 0].tobytes()
        ends = np.cumsum((done >= 0).sum(axis=1)) * 4
        return [packed[low:high] for low, high in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _one(self, word: str) -> bytes:
        ids: list[int] = []
        for part in self._merged(word):
            found = self._ids.get(part)
            ids += [found] if found is not None else [self._bytes[b] for b in part.encode()]
        return np.array(ids, np.int32).tobytes()

    def _merged(self, word: str) -> list[str]:
        parts, order = list(word), self._order
        count = len(parts)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        agenda = [
            (order[pair], i, pair) for i, pair in enumerate(map(str.__add__, parts, parts[1:])) if pair in order
        ]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            if right >= count or not parts[left] or parts[left] + parts[right] != pair:
                continue  # one of the two has merged with another neighbour since
            parts[left], parts[right] = pair, ""
            following = after[left] = after[right]
            if following < count:
                before[following] = left
                if (joined := pair + parts[following]) in order:
                    heappush(agenda, (order[joined], left, joined))
            previous = before[left]
            if previous >= 0 and (joined := parts[previous] + pair) in order:
                heappush(agenda, (order[joined], previous, joined))
        return [part for part in parts if part]

    def _learn(self, words: set[str]) -> None:
        """Work out new words and compare them with the library, which gets a word a line."""
        ordered = sorted(words, key=len)
        short = [w for w in ordered if len(w) <= _MATRIX_CHARS]
        known = self._of_char[np.frombuffer("".join(short).encode("utf-32-le"), np.uint32)] >= 0
        bad = np.concatenate([[0], np.cumsum(~known)])
        ends = np.cumsum([len(w) for w in short], dtype=np.int64)
        plain = bad[ends] == bad[np.concatenate([[0], ends[:-1]])] if short else []
        matrix = [w for w, fits in zip(short, plain, strict=True) if fits]
        for at in range(0, len(matrix), 4096):
            part = matrix[at : at + 4096]
            self._words.update(zip(part, self._work_off(part), strict=True))
        for word in words.difference(matrix):
            self._words[word] = self._one(word)
        line = np.array([self._bytes[10]], np.int32).tobytes()
        lead = np.array(self.library.encode("\n")[:-1], np.int32).tobytes()
        parts = [ordered[at : at + 100] for at in range(0, len(ordered), 100)]
        expected = self.library.encode(["\n" + "\n".join(part).replace(_SPACE, " ") for part in parts], num_threads=1)
        for part, ids in zip(parts, expected, strict=True):
            if lead + line + line.join(map(self._words.__getitem__, part)) != np.array(ids, np.int32).tobytes():
                raise ValueError(f"pieces differ from the library's among the words {part[:5]}")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, without an end id."""
        split = [_WORD.findall(self.library.normalize(text)) if text else [] for text in texts]
        words = set().union(*split)
        if new := words.difference(self._words):
            if len(self._words) + len(new) > REMEMBERED_WORDS:
                self._words = {word: self._words[word] for word in words.difference(new)}
            self._learn(new)
        return [np.frombuffer(b"".join(map(self._words.__getitem__, row)), np.int32) for row in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for, as the library's ``decode`` gives it."""
        listed = ids.tolist()
        joined = b"".join(map(self._surface.__getitem__, listed))
        try:
            text = joined.decode()
        except UnicodeDecodeError:
            return self.library.decode(listed)
        if text[:1] == " " and self.library.id_to_piece(listed[0]).startswith(_SPACE):
            return text[1:]
        return self.library.decode(listed) if text[:1] == " " else text


_tokenizers: dict[int, MergeTokenizer] = {}


def _tokenizer(model: bytes) -> MergeTokenizer:
    """One tokenizer per model and Python worker."""
    key = hash(model)
    if key not in _tokenizers:
        _tokenizers[key] = MergeTokenizer(model)
    return _tokenizers[key]


def _read_model(model_path: str) -> bytes:
    with open(model_path, "rb") as file:
        return file.read()


def _with_ids(
    batches: Iterable[pa.RecordBatch], tokenizer: MergeTokenizer, text_col: str, ids_col: str
) -> Iterator[pa.RecordBatch]:
    """The rows with the piece ids of their texts; little text at once, because its words take many times its memory."""
    end = np.array([tokenizer.end_id], np.int32)
    for batch in batches:
        for part in batch_runs(batch, text_col, _ENCODED_BYTES):
            found = tokenizer.encode([text or "" for text in part[text_col].to_pylist()])
            sizes = np.array([len(ids) + 1 for ids in found])
            values = np.concatenate([x for ids in found for x in (ids, end)])
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, ids_col])


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the piece ids of each whole text, with the end id last; NULL and empty texts give the end id alone.

    The model file is read once, where the job starts, and sent to the tasks.
    All columns of ``docs`` are kept; ``ids_col`` replaces one of that name.
    Raises if a word differs from what the sentencepiece library makes of it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_read_model(model_path))
    names = [c for c in docs.columns if c != ids_col]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _with_ids(batches, _tokenizer(shared.value), text_col, ids_col)

    kept = docs.select(*(F.col(f"`{c}`") for c in names))
    schema = F.lit(None).cast("array<int>")
    return kept.mapInArrow(encode, kept.withColumn(ids_col, schema).schema)


def decode_pieces(docs: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that each row's piece ids stand for; NULL ids give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(_read_model(model_path))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(shared.value)
        texts = [pa.array([], pa.string())]
        for at in range(0, len(ids), _DECODED_ROWS):
            rows = (row.values for row in ids.slice(at, _DECODED_ROWS))
            texts.append(pa.array([tokenizer.decode(row.to_numpy()) if row else "" for row in rows], pa.string()))
        return pa.concat_arrays(texts)

    return docs.withColumn(text_col, decode(F.col(ids_col)))


def default_model() -> str:
    """The BPE model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and digest the ids and the decoded text."""
    encoded = encode_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"), default_model())
    return decode_pieces(encoded.drop("text"), default_model()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
