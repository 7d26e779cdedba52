"""Toxicity by compression distance: which of two dictionaries explains a text better.

One zstandard dictionary is trained on ordinary text, one on what toxic texts say and ordinary
ones do not. Every window of a text is compressed with the ordinary dictionary alone and with
both; the bytes that the toxic dictionary saves are the window's distance. Ordinary windows
save nothing, as common words compress alike either way. Thresholds on the savings are
calibrated on labelled texts that trained neither dictionary.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.encoding import slices

WORD = re.compile(r"[^\W\d_]+")
# What ends the entropy tables in front of a trained dictionary's text: its three start offsets.
OFFSETS = b"".join(n.to_bytes(4, "little") for n in (1, 4, 8))
SEARCH = {
    "strategy": zstandard.STRATEGY_LAZY, "window_log": 17, "hash_log": 15, "chain_log": 15,
    "search_log": 4, "min_match": 5, "target_length": 8,
    "write_content_size": False, "write_checksum": False, "write_dict_id": False,
}


def windows(text: str, words: int) -> list[bytes]:
    """The text's lower-case words, in windows of ``words``."""
    found = WORD.findall(text.lower())
    return [f" {' '.join(found[i : i + words])}".encode() for i in range(0, len(found), words)]


def _compressor(content: bytes):
    options = zstandard.ZstdCompressionParameters(**SEARCH)
    trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    trained.precompute_compress(compression_params=options)
    return zstandard.ZstdCompressor(dict_data=trained, compression_params=options).compress


def _trained(texts: list[str], size: int) -> bytes:
    """The text of a dictionary trained on ``texts``; with too little text, the text itself."""
    samples = [text.encode() for text in texts if len(text) > 8]
    try:
        return zstandard.train_dictionary(size, samples, k=16, d=6).as_bytes().partition(OFFSETS)[2]
    except (zstandard.ZstdError, ValueError):
        return " ".join(texts).encode()[-size:]


def _telling(toxic: list[list[str]], ordinary: list[list[str]], chance: float = 1e-3, gram: int = 6) -> list[str]:
    """Toxic texts cut down to words with an n-gram that is far more frequent in them than in ordinary ones.

    How many texts it takes depends on ``chance``, the most likely that an n-gram without a meaning is
    found so often among the toxic ones (by Chernoff's bound), and not on how many toxic texts there are:
    with more of them, rarer words are learnt. Texts of the same words count once.
    """

    def grams(word: str) -> set[str]:
        padded = f" {word} "
        return {padded[i : i + gram] for i in range(max(1, len(padded) - gram + 1))}

    def spread(texts: set[frozenset[str]]) -> Counter[str]:
        return Counter(g for words in texts for g in set().union(*map(grams, words)))

    bad, good = set(map(frozenset, toxic)), set(map(frozenset, ordinary))
    own, other = spread(bad), spread(good)
    rarer = 20 * len(bad) / max(1, len(good))
    share = len(bad) / max(1, len(bad) + len(good))

    def by_chance(n: int, m: int) -> float:
        ordinary_part = m * log(m / (n + m) / (1 - share)) if m else 0.0
        return exp(-n * log(n / (n + m) / share) - ordinary_part)

    telling = {g for g, n in own.items() if n >= 3 and n > rarer * other[g] and by_chance(n, other[g]) < chance}
    kept = {word for words in bad for word in words if not telling.isdisjoint(grams(word))}
    return [" ".join(word for word in words if word in kept) for words in toxic]


@dataclass
class ToxicityModel:
    """Both dictionaries, and the weights that turn a text's savings into a probability."""

    ordinary: bytes
    toxic: bytes
    words: int
    weights: np.ndarray

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_lengths"}

    def savings(self, texts: list[str]) -> np.ndarray:
        """Per text: a constant, the mean saving of its windows, of its best three, and whether any saves."""
        if "_lengths" not in self.__dict__:
            self._lengths = _compressor(self.ordinary), _compressor(self.toxic + self.ordinary)
        plain, both = self._lengths
        rows = np.zeros((len(texts), 4))
        rows[:, 0] = 1
        for row, text in zip(rows, texts):
            saved = [len(plain(window)) - len(both(window)) for window in windows(text, self.words)]
            if saved:
                top = sorted(saved)[-3:]
                row[1:] = sum(saved) / len(saved), sum(top) / len(top), sum(s > 1 for s in saved) / len(saved)
        return rows

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.savings(texts) @ self.weights, -30, 30)))


def _calibrated(savings: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic weights for ``savings``, and how badly they predict ``truth`` (log loss)."""
    weights = np.zeros(savings.shape[1])
    penalty = 0.1 * np.eye(len(weights))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(savings @ weights, -30, 30)))
        slope = savings.T @ (truth - p) - penalty @ weights
        weights += np.linalg.solve((savings * (p * (1 - p))[:, None]).T @ savings + penalty, slope)
    p = 1 / (1 + np.exp(-np.clip(savings @ weights, -30, 30)))
    return weights, -float(np.log(np.where(truth == 1, p, 1 - p)).mean())


def fit(
    texts: list[str],
    toxic: np.ndarray,
    words: int = 16,
    ordinary_bytes: int = 20_000,
    toxic_bytes: tuple[int, ...] = (500, 700, 850, 1_000, 1_200, 1_500, 3_000, 6_000, 12_000, 24_000),
) -> ToxicityModel:
    """Train the dictionaries on two thirds of ``texts`` and calibrate on the rest.

    Of the sizes in ``toxic_bytes`` the toxic dictionary gets the one that predicts the
    calibration texts best. Without texts of both kinds everything scores below a half.
    """
    toxic = np.asarray(toxic, bool)
    apart = np.arange(len(texts)) % 3 == 0
    said = [WORD.findall(text.lower()) for text in texts]
    bad = [said[i] for i in np.flatnonzero(toxic & ~apart)]
    good = [said[i] for i in np.flatnonzero(~toxic & ~apart)]
    ordinary = _trained([" ".join(text) for text in good], ordinary_bytes)
    telling = _telling(bad, good)
    held, truth = [texts[i] for i in np.flatnonzero(apart)], toxic[apart].astype(float)
    best = ToxicityModel(ordinary, b"", words, np.array([-1.0, 0, 0, 0]))
    if not 0 < truth.sum() < len(truth):
        return best
    least = np.inf
    for size in toxic_bytes:
        model = ToxicityModel(ordinary, _trained(telling, size), words, best.weights)
        model.weights, loss = _calibrated(model.savings(held), truth)
        if loss < least:
            best, least = model, loss
    return best


def train(docs: DataFrame, labels: DataFrame, most_each: int = 3_000, most_chars: int = 10_000_000) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) whose ``labels`` row (doc_id, toxic) says 0 or 1.

    About ``most_each`` toxic texts and twice as many ordinary ones are used, picked by a hash of their
    id, and fewer where that many would hold more than about ``most_chars`` and twice as many characters.
    Texts are used whole, and copies once. That bound lets one task fit the model at any corpus size;
    the driver gets the model alone.
    """
    known = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").distinct()
    sizes = {row[0]: row[1] for row in known.groupBy("toxic").count().collect()}
    length = docs.agg(F.avg(F.length("text"))).first()[0] or 1

    def share(toxic: int) -> float:
        wanted = (2 - toxic) * min(most_each, most_chars / max(1, length))
        return min(1.0, wanted / max(1, sizes.get(toxic, 0)))

    limit = F.when(F.col("toxic") == 1, share(1)).otherwise(share(0)) * 1_000_000
    picked = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < limit)
    rows = (
        docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(picked), "doc_id")
        .groupBy("text").agg(F.max("toxic").alias("toxic"))
    )

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat([pd.DataFrame({"text": [], "toxic": []}), *batches])
        yield pd.DataFrame({"model": [pickle.dumps(fit(sample["text"].tolist(), sample["toxic"].to_numpy()))]})

    together = rows.repartition(1).sortWithinPartitions(F.xxhash64("text"))
    # Without rows Spark may run no task.
    found = together.mapInPandas(fitted, "model binary").first()
    return pickle.loads(found["model"]) if found else fit([], np.empty(0))


def scored(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """``docs`` plus ``toxicity`` (0 to 1), from the whole text; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema if keep_text or f.name != text_col]
    types = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["toxicity double"])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = pdf[text_col].fillna("")
            for low, high in slices(texts):
                part = pdf.iloc[low:high][[f.name for f in kept]]
                yield part.assign(toxicity=shared.value.score(texts.iloc[low:high].tolist()))

    return docs.mapInPandas(score, types)
