"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from panelcast.llm import collocations
from tests.llm.corpus import ODD_TEXTS


def plain(rows, longest=3, least=10, most=2_000, inside=50):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    found = {}
    candidates = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    for (lang, phrase), a in candidates.items():
        cuts = []
        for k in range(1, len(phrase)):
            l, r = counts[lang, phrase[:k]], counts[lang, phrase[k:]]
            cuts.append((1_000_000 * a * a // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        around = [
            b for (other, longer), b in candidates.items()
            if other == lang and len(longer) > len(phrase)
            and any(longer[i : i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
        ]
        if not around or 100 * max(around) < inside * a:
            found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, each in found.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(each)[:most], 1)
    }


def made_up_rows():
    rng = random.Random(4)
    words = [a + b for a in "bcdfgh" for b in "aeiouy"] + ["École", "日本", "Nº1", "x\x1cy", "'"]
    fixed = ["New York City", "ad hoc", "ad hoc", "a a a a", "Rare Pair"]
    rows = []
    for i in range(500):
        text = "".join(
            (rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words)) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"])
            for _ in range(rng.randint(0, 90))
        )
        rows.append((rng.choice(["en", "en", "fr", None]), text))
    return rows + [("odd", text) for text in ODD_TEXTS[:-1]] + [("en", None), (None, None)] + [("copies", "one two three four")] * 12


def test_phrases_match_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, size int, phrase string").repartition(5)
    for options in ({}, {"most": 20}, {"longest": 4, "least": 4, "inside": 80}):
        got = collocations.collocations(docs, **options).collect()
        expected = plain(rows, **options)
        assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_a_sample_that_proposes_nothing_only_costs_passes(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = collocations.collocations(docs, share=0.0).collect()
    assert set(map(tuple, got)) == plain(rows)


def test_no_documents_no_phrases(spark):
    docs = spark.createDataFrame([("en", None), ("en", "a b")], "lang string, text string")
    assert collocations.collocations(docs).count() == 0
    assert collocations.collocations(docs.limit(0)).count() == 0
