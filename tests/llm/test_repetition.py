"""Periodic runs against a plain search for every period, and on odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from llm_docs import documents, prose

from redress.llm.repetition import find_runs, runs


def plain_runs(words, least=12):
    """``(start, length, period)`` by comparing all words with those one period later."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, found):
    gone = {k for start, length, period in found for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_equal_a_plain_search(least):
    rng = random.Random(least)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 2, 4])) for _ in range(rng.randint(0, 70))]
        start, period = rng.randint(0, len(words)), rng.randint(1, 9)
        words = [words[k] if k < start + period else words[start + (k - start) % period] for k in range(len(words))]
        found = runs(np.array(words, np.uint64), least)
        assert list(zip(*(x.tolist() for x in found), strict=True)) == plain_runs(words, least), words


def test_runs_of_texts(spark, odd_docs):
    spaces = [" ", "\n", "\t ", "\x0b", "\u00a0 "]
    rng = random.Random(5)
    texts = {k: "".join(rng.choice(["a", "A", "é", "b"]) + rng.choice(spaces) for _ in range(90)) for k in range(100, 140)}
    texts |= {1: "Na na " * 40, 2: "x" * 50_000 + " y", 3: f"{prose(1, 30)} " * 3, 4: " ", 5: None, 6: ("go " * 20_000).strip()}
    rows = find_runs(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        found = [tuple(r) for r in row.runs]
        assert row.n_words == len(words) and row.collapsed == collapsed(words, found)
        assert found == ([(0, 20_000, 1)] if row.doc_id == 6 else plain_runs(words))
    assert find_runs(odd_docs).count() == odd_docs.count()
    assert find_runs(odd_docs.limit(0)).collect() == []
