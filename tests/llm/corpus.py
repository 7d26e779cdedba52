"""Small documents made up for the tests: random words, copies, odd rows."""

from __future__ import annotations

import random


def sentence(seed: int, words: int, letters: str = "abcdefgh") -> str:
    """Invented words; the same seed gives the same text."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(words))


ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "Two words", "a b c d e", "a b c d e a b c d e a b c d e",
    "tabs\tand\nlines\nlines\n lines \nlines", "double  spaces   here ", " lead", "it's we'll DON'T",
    "é e\u0301 naïve ÀÉ ß", "漢字 かな 한국어", "emoji 🎉🎉 zero\u200bwidth \u00a0nbsp\u2003em", "x\x1cy \x85 z",
    "<|endoftext|> is text", "#hash $1 50% a&b <i> *", "²³ ½ 1234 5² x2.", "▁ lower block ▁▁", sentence(1, 20_000),
]


def odd_documents(spark):
    """Odd texts with repeated rows, a repeated id, a row without id, and columns that clash with results."""
    rows = [(i, text) for i, text in enumerate(ODD_TEXTS)]
    rows += [(6, "a b c d e"), (6, "a b c d e"), (7, "another text under an id used before"), (None, "no id"), (None, None)]
    return spark.createDataFrame([(i, t, None, "x", -1, -2) for i, t in rows], "doc_id long, text string, source string, node string, kept int, n_words int")
