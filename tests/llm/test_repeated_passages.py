"""Repeated passages against a plain count of all windows."""

from __future__ import annotations

import random
from collections import Counter

from panelcast.llm import repeated_passages
from tests.llm.corpus import ODD_TEXTS, sentence


def plain(texts, window):
    split = [(text or "").encode().split() for text in texts]
    windows = [[tuple(words[i : i + window]) for i in range(len(words) - window + 1)] for words in split]
    count = Counter(w for each in windows for w in each)
    out = []
    for words, each in zip(split, windows):
        gone = {j for i, w in enumerate(each) if count[w] > 1 for j in range(i, i + window)}
        out.append((len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode()))
    return out


def made_up_texts():
    """Random words with copied passages of all lengths, near copies, loops and a line that many share."""
    rng = random.Random(8)
    pool = [sentence(100 + i, 120).split() for i in range(12)]
    line = sentence(7, 12)
    texts = []
    for i in range(160):
        words = sentence(1_000 + i, rng.randint(0, 60)).split()
        for _ in range(rng.randint(0, 4)):
            source = rng.choice(pool)
            start, size = rng.randint(0, 100), rng.choice([5, 30, 34, 35, 36, 50, 90])
            words += source[start : start + size]
            words += sentence(rng.randint(0, 10**6), rng.choice([0, 0, 1, 20])).split()
            if rng.random() < 0.5:
                words += line.split()
        texts.append(" ".join(words))
    for i in range(40):
        words = texts[i % 8].split()
        if words:
            words[rng.randrange(len(words))] = "changed"
        texts.append("\t".join(words))
    loop = "a b c " * 30
    return texts + texts[:5] * 3 + [loop, "a " * 36, "b " * 35, "c " * 34, sentence(3, 35), "x " + sentence(3, 35)] + ODD_TEXTS


def test_removed_words_match_a_plain_count(spark):
    texts = made_up_texts()
    rows = [(i if i % 50 else None, text, 1, "x") for i, text in enumerate(texts)] + [(3, texts[3], 1, "x"), (3, "short", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, version string").repartition(5)
    for window in (35, 12):
        got = repeated_passages.without_repeated_passages(docs, window).collect()
        expected = plain([row[1] for row in rows], window)
        assert Counter(map(tuple, got)) == Counter((row[0], *result) for row, result in zip(rows, expected))
        assert 0 < sum(n for _, n, _ in expected) < sum(n for n, _, _ in expected)


def test_hot_keys_change_nothing(spark, monkeypatch):
    own = [" ".join(f"{i}.{j}" for j in range(9)) for i in range(3_000)]
    copies = [(i, f"{own[i]} {sentence(0, 45)} {own[i + 1_500]}") for i in range(1_500)]
    docs = spark.createDataFrame(copies, "doc_id long, text string")
    got = repeated_passages.without_repeated_passages(docs).select("n_words", "n_removed").distinct().collect()
    assert [tuple(row) for row in got] == [(63, 45)]
    # More documents concerned than are broadcast.
    monkeypatch.setattr(repeated_passages, "HOT_KEYS", 1)
    got = repeated_passages.without_repeated_passages(docs).select("n_words", "n_removed").distinct().collect()
    assert [tuple(row) for row in got] == [(63, 45)]


def test_no_documents(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    assert repeated_passages.without_repeated_passages(docs).count() == 2
    assert repeated_passages.without_repeated_passages(docs.limit(0)).count() == 0
