"""Small documents made up for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, items int, id string, row_key int"


def prose(seed: int, words: int, vocabulary: int = 5000) -> str:
    """Invented sentences of invented words."""
    rng = random.Random(seed)
    parts = []
    while len(parts) < words:
        n = min(words - len(parts), rng.randint(4, 12))
        parts += [f"w{rng.randrange(vocabulary)}x" for _ in range(n)]
        parts[-1] += rng.choice([".", ".", ",", ".\n"])
    return " ".join(parts).replace("\n ", "\n")


def documents(spark, texts):
    """Rows with columns whose names also occur inside the operators; ``texts`` maps ids to texts or lists them in pairs."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [(i, t, "en", f"s{(i or 0) % 3}", len(t or ""), "kept", 7, "kept", 7) for i, t in pairs]
    return spark.createDataFrame(rows, SCHEMA)
