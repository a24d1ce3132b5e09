"""Personal data in text, also when it is disguised.

Plain identifiers (mail addresses, IP addresses, card and phone numbers) are
found in the text as it stands.  Disguised ones are found in a normalised copy:
a chain of transducers turns look-alike characters, spelled digits and written
"at" and "dot" back into plain characters.  Each transducer records which source
characters an output character came from, so spans found in the copy are mapped
back to the source exactly.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.llm.stages import read_table
from serieslake.llm.textscan import text_runs

KINDS = ("email", "ip", "card", "phone")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[int, int, int]  # start, number of the kind, end


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers in plain writing, leftmost first and without overlap within a kind."""
    found: list[Span] = []
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL_END.match(text, start - 1):
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            found.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = re.sub("[ -]", "", match[0])
            if 14 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


class Aligned:
    """A rewritten text that knows which source characters each of its parts came from."""

    def __init__(self, text: str):
        self.text = text
        self._parts = [(0, 0, len(text), len(text))]  # output start, source start, output length, source length

    def rewrite(self, pattern: re.Pattern, output) -> Aligned:
        """Replace each match by ``output(match)``; all else is copied."""
        pieces: list[str] = []
        parts = []
        size = last = 0
        for match in pattern.finditer(self.text):
            new = output(match)
            if new is None:
                continue
            for start, stop, written in ((last, match.start(), None), (match.start(), match.end(), new)):
                if stop > start:
                    piece = self.text[start:stop] if written is None else written
                    parts += self._copied(start, stop, size) if written is None else [self._replaced(start, stop, size, len(piece))]
                    pieces.append(piece)
                    size += len(piece)
            last = match.end()
        if not pieces:
            return self
        if last < len(self.text):
            parts += self._copied(last, len(self.text), size)
            pieces.append(self.text[last:])
        made = Aligned("".join(pieces))
        made._parts = [part for part in parts if part[2]] or made._parts
        return made

    def _part(self, place: int) -> tuple[int, int, int, int]:
        return self._parts[bisect_right(self._parts, place, key=lambda part: part[0]) - 1]

    def _copied(self, start: int, stop: int, size: int) -> list[tuple[int, int, int, int]]:
        """The parts between two places, cut to fit and moved to ``size``."""
        found = []
        place = start
        while place < stop:
            out, source, length, covered = self._part(place)
            end = min(stop, out + length)
            if length == covered:
                found.append((size + place - start, source + place - out, end - place, end - place))
            else:
                found.append((size + place - start, source, end - place, covered))
            place = end
        return found

    def _replaced(self, start: int, stop: int, size: int, length: int) -> tuple[int, int, int, int]:
        first, last = self.source(start, stop)
        return size, first, length, last - first

    def source(self, start: int, stop: int) -> tuple[int, int]:
        """The source characters behind ``text[start:stop]``."""
        out, source, length, covered = self._part(start)
        first = source + start - out if length == covered else source
        out, source, length, covered = self._part(stop - 1)
        return first, source + stop - out if length == covered else source + covered


# Cyrillic and Greek letters and the Latin ones that they look like.
_LOOKALIKES = dict(
    zip(
        "АВЕЅІЈКМНОРСТУХаеѕіјорсухԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυ",
        "ABESIJKMHOPCTYXaesijopcyxdqwABEZHIKMNOPTYXaiKvopu",
        strict=True,
    )
)
# Full-width forms are the ASCII characters moved up by a fixed distance; other scripts' digits have a digit value.
_LOOKALIKES |= {chr(0xFEE0 + code): chr(code) for code in range(0x21, 0x7F)}
_LOOKALIKES |= {chr(zero + d): str(d) for zero in (0x660, 0x6F0, 0x966, 0x1D7CE, 0x1D7D8, 0x1D7E2, 0x1D7EC, 0x1D7F6) for d in range(10)}
_LOOKALIKES |= dict.fromkeys("­​‌‍⁠﻿", "")
_LOOKALIKES |= {"․": ".", "。": ".", "﹒": ".", "﹫": "@", "‐": "-", "‑": "-", "‒": "-", "–": "-", " ": " "}
_LOOKALIKE = re.compile(f"[{''.join(map(re.escape, _LOOKALIKES))}]")

# Digits as they are spelled in English, German, French and Spanish.
_SPELLED = {
    word: str(digit)
    for digit, words in enumerate(
        (
            "zero oh null zéro cero",
            "one eins un uno",
            "two zwei deux dos",
            "three drei trois tres",
            "four vier quatre cuatro",
            "five fünf cinq cinco",
            "six sechs seis",
            "seven sieben sept siete",
            "eight acht huit ocho",
            "nine neun neuf nueve",
        )
    )
    for word in words.split()
}
_DIGIT_WORD = rf"(?:{'|'.join(sorted(_SPELLED, key=len, reverse=True))}|[0-9]+)"
_DIGIT_RUN = re.compile(rf"(?<!\w)(?:plus[ -]+)?{_DIGIT_WORD}(?:(?:[ ,-]+|\s*\bdot\b\s*|\.){_DIGIT_WORD}){{3,}}(?!\w)", re.I)
_RUN_ITEM = re.compile(rf"plus|dot|\.|{_DIGIT_WORD}", re.I)

# The written forms of "@" and "." in English, German, French and Spanish addresses.
_AT, _DOT = "at|arroba|arobase|ät", "dot|punkt|point|punto"
_BRACKETED = re.compile(rf"(?:(?<!\s)\s++)?[(\[{{<]\s*(?:({_AT}|@)|{_DOT}|\.)\s*[)\]}}>]\s*", re.I)
# "At some point afterwards" is no address.
_NO_DOMAIN = rf"(?:the|a|an|this|that)\b|(?:some|any|one|what|which|every)\s+point\s+[a-z]{{7,}}\b(?!\s+(?:{_DOT})\s)"
_SPOKEN = re.compile(
    rf"(?<=[\w.%+-])\s+(?:{_AT})\s+(?=(?!{_NO_DOMAIN})[a-z0-9-]+(?:\s+(?:{_DOT})\s+[a-z0-9-]+)*\s+(?:{_DOT})\s+[a-z]{{2,63}}\b)", re.I
)
_SPOKEN_DOT = re.compile(rf"(?<=[a-z0-9])\s+(?:{_DOT})\s+(?=[a-z0-9])", re.I)
_SPOKEN_DOMAIN = re.compile(rf"(?<=@)[a-z0-9-]+(?:\s+(?:{_DOT})\s+[a-z0-9-]+)+", re.I)
_HINT = re.compile(rf"[(\[{{<]\s*(?:{_AT}|@|{_DOT}|\.)\s*[)\]}}>]|\s(?:{_DOT})\s", re.I)


def _spelled_run(match: re.Match) -> str | None:
    items = [item.lower() for item in _RUN_ITEM.findall(match[0])]
    if not any(item in _SPELLED for item in items):
        return None
    return "".join({"plus": "+", "dot": ".", ".": "."}.get(item) or _SPELLED.get(item, item) for item in items)


def normalise(text: str) -> Aligned | None:
    """The text without disguises, or None if it shows no sign of any."""
    made = whole = Aligned(text)
    if not text.isascii() and _LOOKALIKE.search(text):
        made = made.rewrite(_LOOKALIKE, lambda match: _LOOKALIKES[match[0]])
    made = made.rewrite(_DIGIT_RUN, _spelled_run)
    if _HINT.search(made.text):
        made = made.rewrite(_BRACKETED, lambda match: "@" if match[1] else ".")
        made = made.rewrite(_SPOKEN, lambda match: "@")
        made = made.rewrite(_SPOKEN_DOMAIN, lambda match: _SPOKEN_DOT.sub(".", match[0]))
    return None if made is whole else made


def personal_spans(text: str) -> list[tuple[Span, bool]]:
    """All spans in source order, each with whether it was found only without its disguise.

    Plain spans always stay; others are added where they overlap none.
    """
    plain = plain_spans(text)
    spans = [(span, False) for span in plain]
    clear = normalise(text)
    if clear is not None:
        taken = [(start, end) for start, _, end in plain]
        for start, kind, end in plain_spans(clear.text):
            first, last = clear.source(start, end)
            if all(last <= low or high <= first for low, high in taken):
                spans.append(((first, kind, last), True))
    return sorted(spans)


_SPANS = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"


def find_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Add the spans of personal data in each whole text: kind, start, end (in characters, end excluded), disguised.

    NULL and empty texts have none.  All columns of ``docs`` are kept;
    ``spans_col`` replaces one of that name.
    """
    names = [c for c in docs.columns if c != spans_col]
    kept = docs.select(*(F.col(f"`{c}`") for c in names))
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [(KINDS[kind], start, end, disguised) for (start, kind, end), disguised in personal_spans(text or "")]
                for text in batch.column(names.index(text_col)).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(item))], [*names, spans_col])

    return kept.mapInArrow(find, kept.withColumn(spans_col, F.lit(None).cast(_SPANS)).schema)


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace every span of personal data, disguised or not, by its kind in angle brackets."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        def clean(text: str | None) -> str | None:
            if not text:
                return text
            parts, last = [], 0
            for (start, kind, end), _ in personal_spans(text):
                if end > last:
                    parts += [text[last : max(last, start)], f"<{KINDS[kind]}>" if start >= last else ""]
                    last = end
            return "".join(parts) + text[last:]

        cleaned = (pa.array([clean(text) for text in run.to_pylist()], pa.string()) for run in text_runs(texts))
        return pa.concat_arrays([pa.array([], pa.string()), *cleaned])

    return docs.withColumn(text_col, redact(F.col(text_col).cast("string")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the plain spans, and a list of all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter(plain, lambda span: span.kind == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda span: ~span.disguised)
    counts = [count(kind) for kind in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
