"""Personal data in texts: strict patterns, and a semi-Markov CRF for what they miss.

Patterns find e-mail addresses, IP addresses, card numbers and international
phone numbers. They also label the training data of a segment model: windows
of tokens around digits and ``@``, both as they are and rewritten in forms that
the patterns don't know (a phone number without its country code, a card
number with dots, an address with spaces around the ``@``), and with each
datum cut to a harmless first part. The model reads all such windows and adds the spans that no pattern has found, as kinds with
``likely_`` before their name.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from redress.llm.frames import annotate
from redress.llm.segments import SegmentModel

KINDS = ("email", "ip", "card", "phone")
#: The model is trained on so many windows at most: those with the smallest hashes, among all texts.
MAX_TRAINING_WINDOWS = 1500
EPOCHS = 4
RATE = 0.2

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# Tried at the start of tokens only, and never again for a token that has been read.
_TELLING = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\s++[^\s0-9@]*+[0-9@]\S*+)*+")
_TOKEN = re.compile(r"\S+")
_EDGE = "\"'`,;:!?.<>[]{}|*#$%&=~"
_GROUP = re.compile(r"[0-9]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[::-2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses from left to right, found from their ``@`` so that long words cost no more than others."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield "email", start, match.end()
        done = match.end() if match else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of what the patterns find, by start and then kind."""
    found = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in m[0].split("."))]
        for match in _CARD.finditer(text):
            if match.end() - match.start() >= 12:
                digits = _NOT_DIGIT.sub("", match[0])
                if 12 <= len(digits) <= 19 and luhn(digits):
                    found.append(("card", *match.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _windows(text: str) -> Iterator[tuple[int, int]]:
    """Runs of tokens with a digit or ``@``, with the token before and after."""
    for match in _TELLING.finditer(text):
        start, end = match.span()
        before = text[max(0, start - 40) : start].rstrip()
        if before:
            start = max(0, start - 40) + len(before) - len(before.split()[-1])
        after = _TOKEN.search(text, end, end + 40)
        yield start, after.end() if after else end


class Window:
    """The tokens of a piece of text, and the features of their spans."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.tokens = [m.span() for m in _TOKEN.finditer(text)]

    def span(self, begin: int, end: int) -> tuple[int, int]:
        """The characters of tokens [begin, end), without quotes and punctuation around them."""
        a, b = self.tokens[begin][0], self.tokens[end - 1][1]
        inner = self.text[a:b].lstrip(_EDGE)
        a = b - len(inner)
        return a, a + len(inner.rstrip(_EDGE))

    def features(self, begin: int, end: int) -> list[str] | None:
        a, b = self.span(begin, end)
        text = self.text[a:b]
        if b - a > 100 or not ("@" in text or _DIGIT.search(text)):
            return None
        groups = _GROUP.findall(text)
        digits = "".join(groups)
        letters = sum(c.isalpha() for c in text)
        marks = "".join(sorted({c for c in text if not c.isalnum()}))
        found = [
            "any",
            f"tokens {end - begin}",
            f"digits {min(len(digits), 20)}",
            f"letters {min(letters, 3)}",
            f"marks {marks}",
            f"at {min(text.count('@'), 2)}",
            f"groups {' '.join(str(min(len(g), 9)) for g in groups[-3:])} letters {letters > 0}",
            f"ends {text[0] if not text[0].isalnum() else 'a9'[text[0].isdigit()]}{'a9'[text[-1].isdigit()]}",
        ]
        if not letters and 12 <= len(digits) <= 19:
            found.append(f"check digit {luhn(digits)}")
        return found


def _rewritten(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """The text with each span in a form that no pattern finds."""
    parts, moved, done, length = [], [], 0, 0
    for kind, start, end in spans:
        if start < done:
            continue
        own = text[start:end]
        if kind == "phone":
            own = re.sub(r"^\+[0-9]+[ .-]*", "", own)
        elif kind == "card":
            digits = _NOT_DIGIT.sub("", own)
            own = ".".join(digits[k : k + 4] for k in range(0, len(digits), 4))
        elif kind == "email":
            own = own.replace("@", " @ ")
        parts += [text[done:start], own]
        length += start - done
        moved.append((kind, length, length + len(own)))
        length, done = length + len(own), end
    return "".join(parts) + text[done:], moved


def _cut(text: str, spans: list[Span]) -> str:
    """The text with only the first part of each span, too little to be personal data."""
    for _, start, end in reversed(spans):
        own = text[start:end]
        text = text[:start] + own[: own.find("@") if "@" in own else len(own) // 3] + text[end:]
    return text


def train(docs: DataFrame, text: str = "text") -> SegmentModel:
    """Fit the segment model on windows of the texts, labelled by the patterns.

    All texts are read; equal windows count once, and ``MAX_TRAINING_WINDOWS``
    at most are used. Without any window the model adds nothing.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(0).to_pylist():
                if "@" in value or _DIGIT.search(value):
                    found += [value[a:b] for a, b in _windows(value) if b - a <= 200]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["piece"])

    pieces = docs.select(F.col(text).alias("text")).where("text IS NOT NULL").mapInArrow(windows, "piece string")
    chosen = pieces.groupBy("piece").agg(F.xxhash64("piece").alias("place")).orderBy("place", "piece").limit(MAX_TRAINING_WINDOWS)
    return fit([row["piece"] for row in chosen.collect()])


def fit(pieces: Sequence[str]) -> SegmentModel:
    """The model after some passes over the pieces, each as it is, rewritten and cut."""
    examples = []
    for piece in pieces:
        spans = pattern_spans(piece)
        forms = [(piece, spans), _rewritten(piece, spans), (_cut(piece, spans), [])] if spans else [(piece, spans)]
        for text, labelled in forms:
            window = Window(text)
            truth = {(kind, start, end) for kind, start, end in labelled}
            segments = {
                (a, b, kind)
                for a in range(len(window.tokens))
                for b in range(a + 1, min(len(window.tokens), a + 5) + 1)
                for kind in KINDS
                if (kind, *window.span(a, b)) in truth
            }
            examples.append((window, segments))
    model = SegmentModel(KINDS)
    for epoch in range(EPOCHS):
        for window, segments in examples:
            model.step(len(window.tokens), window.features, segments, RATE / (1 + epoch))
    return model


def added_spans(text: str, known: list[Span], model: SegmentModel) -> list[Span]:
    """What the model finds besides the known spans."""
    found = []
    for start, end in _windows(text) if model.weights else ():
        own = [(a, b) for _, a, b in known if a < end and b > start]
        rest = text[start:end]
        for a, b in own:
            a, b = max(0, a - start), min(end, b) - start
            rest = rest[:a] + " " * (b - a) + rest[b:]
        if "@" in rest or _DIGIT.search(rest):
            window = Window(text[start:end])
            for a, b, kind in model.best(len(window.tokens), window.features):
                x, y = (start + k for k in window.span(a, b))
                if y > x and not any(p < y and q > x for p, q in own) and not (found and found[-1][2] > x):
                    found.append((f"likely_{kind}", x, y))
    return found


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, model: SegmentModel, text: str = "text") -> DataFrame:
    """``docs`` with the number of pattern spans by kind, their digest, and all spans.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count pattern spans,
    ``base_sha256`` is the SHA-256 of their list, and ``spans`` lists these and
    the model's as ``kind:start:end`` in characters, the end exclusive. A null
    text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.types, dict(model.weights)))

    def compute(texts: pa.Array) -> list[pa.Array]:
        own = SegmentModel(*shared.value)
        counts: dict[str, list[int]] = {kind: [] for kind in KINDS}
        digests, lists = [], []
        for value in texts:
            value = value.as_py() or ""
            base = pattern_spans(value)
            more = added_spans(value, base, own) if "@" in value or _DIGIT.search(value) else []
            for kind in KINDS:
                counts[kind].append(sum(x[0] == kind for x in base))
            digests.append(hashlib.sha256(_listed(base).encode()).hexdigest())
            lists.append(_listed(sorted(base + more, key=lambda x: x[1]) if more else base))
        return [*(pa.array(counts[kind], pa.int64()) for kind in KINDS), pa.array(digests, pa.string()), pa.array(lists, pa.string())]

    fields = [T.StructField(f"n_{kind}", T.LongType()) for kind in KINDS]
    fields += [T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())]
    return annotate(docs, text, fields, compute)
