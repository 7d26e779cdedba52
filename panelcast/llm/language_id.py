"""Language identification with bit-sliced Bloom filters of character n-grams.

Every slot of the filter is a bit mask over languages. An n-gram is set for each language in
which it is frequent; looking it up combines the masks of its slots with AND, which returns all
languages that hold it at once. A text's language is the one that holds most of its n-grams,
after the share that a filter as full as that language's answers by chance is taken off.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.encoding import slices

NOT_LETTERS = re.compile(r"[\W\d_]+")
UNKNOWN = "und"
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def gram_hashes(texts: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the n-grams of lower-case words, and each text's bounds among them.

    Words are set apart by one space, which n-grams include, so a one-letter word has some.
    """
    plain = [f" {NOT_LETTERS.sub(' ', text.lower()).strip()} ".ljust(length) for text in texts]
    sizes = np.fromiter(map(len, plain), np.int64, len(plain)) - length + 1
    codes = np.frombuffer("".join(plain).encode("utf-32-le"), "<u4").astype(np.uint64)
    mixed = np.zeros(max(0, len(codes) - length + 1), np.uint64)
    for i in range(length):
        mixed *= MULTIPLIERS[0]
        mixed += codes[i : i + len(mixed)] + np.uint64(1)
    mixed ^= mixed >> np.uint64(32)
    mixed *= MULTIPLIERS[1]
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    # N-grams that would run from one text into the next are left out.
    inside = np.arange(bounds[-1]) + np.repeat(np.arange(len(sizes)) * (length - 1), sizes)
    return mixed[inside], bounds


@dataclass(frozen=True)
class LanguageFilter:
    """``masks[slot, byte]``: languages, eight to a byte; ``chance``: each one's false positive rate."""

    languages: list[str]
    gram: int
    masks: np.ndarray
    chance: np.ndarray
    fallback: int

    @classmethod
    def of(cls, languages: list[str], gram: int, hashes: np.ndarray, language: np.ndarray, fallback: int) -> LanguageFilter:
        """A filter that holds each hash for the language of that index."""
        bits = max(12, int(np.ceil(np.log2(16 * max(1, len(hashes) / max(1, len(languages)))))))
        held = np.zeros((1 << bits, len(languages)), bool)
        for slot in cls._slots(hashes, bits):
            held[slot, language] = True
        return cls(languages, gram, np.packbits(held, axis=1, bitorder="little"), held.mean(axis=0) ** 2, fallback)

    @staticmethod
    def _slots(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        return hashes >> np.uint64(64 - bits), (hashes * MULTIPLIERS[2]) >> np.uint64(64 - bits)

    def shares(self, texts: list[str]) -> np.ndarray:
        """The corrected share of each text's n-grams that each language holds."""
        hashes, bounds = gram_hashes(texts, self.gram)
        first, second = self._slots(hashes, len(self.masks).bit_length() - 1)
        found = self.masks[first] & self.masks[second]
        counts = np.empty((len(texts), len(self.languages)))
        for i in range(len(self.languages)):
            bit = found[:, i >> 3] >> (i & 7) & 1
            counts[:, i] = np.diff(np.concatenate(([0], np.cumsum(bit, dtype=np.int64)))[bounds])
        total = np.diff(bounds)[:, None]
        return np.clip((counts / total - self.chance) / (1 - self.chance), 0, 1)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Languages, and how far each leads: its share over the sum of its own and the next one's."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        shares = self.shares(texts)
        best = np.where(shares.max(axis=1) > 0, shares.argmax(axis=1), self.fallback)
        top = np.sort(np.column_stack([shares, np.zeros(len(texts))]), axis=1)[:, -2:]
        score = np.divide(top[:, 1], top.sum(axis=1), out=np.zeros(len(texts)), where=top[:, 1] > 0)
        named = [self.languages[i] if any(map(str.isalpha, text)) else UNKNOWN for i, text in zip(best, texts)]
        return named, np.where([n == UNKNOWN for n in named], 0.0, score)


def train(labelled: DataFrame, gram: int = 4, most_texts: int = 20_000, least_share: float = 2e-5) -> LanguageFilter:
    """Learn a filter from ``labelled`` (text, lang); null texts and languages are passed over.

    The fit uses about ``most_texts`` different texts of each language, picked by a hash of the text,
    and all texts of a language that has fewer, so a rare language is learnt in a corpus of any size.
    Copies of a text count once. An n-gram belongs to a language if it makes up ``least_share`` of
    that language's n-grams or more, so a language has at most ``1 / least_share`` of them.
    """
    labelled = labelled.select("text", "lang").filter("text is not null and lang is not null")
    counted = labelled.groupBy("lang").agg(F.count(F.lit(1)), F.approx_count_distinct("text", 0.02)).collect()
    sizes = {lang: n for lang, n, _ in counted}
    parts = [(lang, min(1.0, most_texts / different)) for lang, _, different in counted]
    rates = F.broadcast(labelled.sparkSession.createDataFrame(parts, "lang string, part double"))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000_000)) < F.col("part") * 1_000_000_000
    picked = labelled.join(rates, "lang").filter(chosen).select("text", "lang").distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for lang, texts in pdf.groupby("lang")["text"]:
                for low, high in slices(texts):
                    hashes, counts = np.unique(gram_hashes(texts.iloc[low:high].tolist(), gram)[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": hashes.view(np.int64), "n": counts})

    grams = picked.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = grams.join(F.broadcast(totals), "lang").filter(F.col("n") >= least_share * F.col("total")).toPandas()
    languages = sorted(sizes)
    index = frequent["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(np.int64)
    common = languages.index(max(languages, key=sizes.get)) if languages else 0
    return LanguageFilter.of(languages, gram, frequent["gram"].to_numpy(np.int64).view(np.uint64), index, common)


def identify(docs: DataFrame, model: LanguageFilter, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``lang_pred`` and ``score`` (0 to 1).

    The whole text is read. ``und`` with score 0 stands for a null text and one without a
    letter; a text none of whose n-grams is known gets the commonest language with score 0.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    rest = [f for f in docs.schema if f.name != text_col]
    types = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rest] + ["lang_pred string", "score double"])

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = pdf[text_col].fillna("")
            for low, high in slices(texts):
                named, score = shared.value.predict(texts.iloc[low:high].tolist())
                yield pdf.iloc[low:high].drop(columns=text_col).assign(lang_pred=named, score=score)

    return docs.mapInPandas(predict, types)
