"""Passages that occur elsewhere in the corpus, found by parsing texts into factors of a reference.

Relative Lempel-Ziv parsing writes a text as factors copied from a reference. The reference here is the
whole corpus, indexed in blocks: one around each anchor, a short run of words with the smallest hash of
some window. Equal windows have equal anchors, so a document need only be held against the blocks that
share an anchor with it, and is thereby held against every block it could copy a window from.

1. Where a block has the text around it in common with another one entirely, all of it is one factor.
2. Where only the anchor is shared, a factor ends somewhere in the block. There each window is looked up
   by itself. Of blocks with equal text one is enough for that.

Factors of a window or more are repeated passages. Counting is done by Spark, so no task holds an anchor's
blocks together. Keys that many rows share are joined by broadcast, the rest by shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.encoding import slices
from panelcast.llm.tables import stored

ANCHOR = 8
NONE = np.uint64(2**64 - 1)
# Random values of bytes, and the odd base of rolling hashes with its inverse.
BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
# At most this many keys are hot enough to be broadcast.
HOT_KEYS = 100_000


class Powers:
    """Powers of the base and of its inverse, as many as were ever needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))
                for base in (BASE, pow(BASE, -1, 1 << 64))
            )
        return self.up[:n], self.down[:n]


POWERS = Powers()


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class Rolling:
    """Hashes of any run of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        up, self._down = POWERS.of(len(values) + 1)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:-1], dtype=np.uint64)])

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._down[start])


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``width`` values in a row."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (width - reach)], values[width - reach :])


class Words:
    """The words of some texts in one sequence, hashed, with the anchors of all windows."""

    def __init__(self, texts: Sequence[str], window: int):
        data = [text.encode() for text in texts]
        raw = np.frombuffer(b" " + b" ".join(data) + b" ", np.uint8)
        space = SPACE[raw]
        starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
        offsets = np.cumsum([1] + [len(text) + 1 for text in data])
        # Bounds of each text's words, and of the text around each word.
        self.bounds = np.searchsorted(starts, offsets)
        self.text = np.repeat(np.arange(len(data)), np.diff(self.bounds))
        self.window = window
        self.rolling = Rolling(Rolling(BYTES[raw]).runs(starts, ends))
        self.at = np.arange(len(starts)) - self.bounds[self.text]

    def _within(self, size: int) -> np.ndarray:
        """Where ``size`` words in a row are of one text."""
        return self.text[: len(self.text) - size + 1] == self.text[size - 1 :]

    @cached_property
    def short(self) -> np.ndarray:
        """Hashes of all runs as long as an anchor."""
        start = np.arange(max(0, len(self.text) - ANCHOR + 1))
        return np.where(self._within(ANCHOR), self.rolling.runs(start, start + ANCHOR), NONE)

    @cached_property
    def least(self) -> np.ndarray:
        """Each window's anchor: the smallest hash in it. 0 where no window starts."""
        return np.where(self._within(self.window), _extreme(self.short, self.window - ANCHOR + 1, np.minimum), np.uint64(0))

    def anchors(self) -> np.ndarray:
        """Where the anchors of windows are."""
        if len(self.text) < self.window:
            return np.empty(0, np.int64)
        span = self.window - ANCHOR
        padded = np.concatenate([np.zeros(span, np.uint64), self.least, np.zeros(span, np.uint64)])
        return np.flatnonzero(self.short == _extreme(padded, span + 1, np.maximum))

    def blocks(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the text that shares a window with each anchor starts and ends."""
        text, reach = self.text[anchors], self.window - ANCHOR
        return (
            np.maximum(anchors - reach, self.bounds[text]),
            np.minimum(anchors + self.window, self.bounds[text + 1]),
        )

    def windows(self, anchors: np.ndarray) -> np.ndarray:
        """Where the windows start that have one of ``anchors``."""
        start = (anchors[:, None] - np.arange(self.window - ANCHOR + 1)).ravel()
        own = np.repeat(self.short[anchors], self.window - ANCHOR + 1)
        fits = (start >= 0) & (start < len(self.least))
        start, own = start[fits], own[fits]
        return np.unique(start[self.least[start] == own])


def _batches(batches: Iterator[pd.DataFrame], window: int) -> Iterator[tuple[pd.DataFrame, Words]]:
    for pdf in batches:
        for low, high in slices(pdf["text"]):
            yield pdf.iloc[low:high], Words(pdf["text"].iloc[low:high].tolist(), window)


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    """Every anchor with a hash of the block around it, its document and its place there."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf, words in _batches(batches, window):
            at = words.anchors()
            start, end = words.blocks(at)
            shape = ((at - start) << 32 | (end - start)).astype(np.uint64)
            text = words.text[at]
            yield pd.DataFrame({
                "anchor": words.short[at].view(np.int64), "block": mixed(words.rolling.runs(start, end) ^ shape).view(np.int64),
                "doc": pdf["doc"].to_numpy()[text], "version": pdf["version"].to_numpy()[text], "at": words.at[at].astype(np.int32),
            })

    return docs.mapInPandas(find, "anchor long, block long, doc long, version int, at int")


def _shared(rows: DataFrame, keys: list[str], counts: DataFrame | None = None) -> DataFrame:
    """The ``rows`` whose ``keys`` others have too, or that are in ``counts`` (keys, n) with n over 1.

    A key of more than a 100,000th of all rows is hot. There are fewer than 100,000 of those, so they are
    broadcast, and the shuffle sees only keys that fit in a task.
    """
    if counts is None:
        counts = stored(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "shared-keys")
    counts = counts.filter("n > 1").select(*keys, "n")
    hot = max(1_000, (counts.agg(F.sum("n")).first()[0] or 0) // HOT_KEYS)
    often = F.broadcast(counts.filter(F.col("n") > hot).select(*keys))
    rest = rows.join(often, keys, "left_anti").join(counts.filter(F.col("n") <= hot).select(*keys), keys, "left_semi")
    return rows.join(often, keys, "left_semi").unionByName(rest)


def _with_places(docs: DataFrame, places: DataFrame, others: bool) -> DataFrame:
    """``docs`` with the ``places`` (doc, version, start, end) in them; those without, if ``others``.

    While the documents concerned are few enough to broadcast, only their texts are shuffled.
    """
    keys = ["doc", "version"]
    by_doc = stored(
        places.groupBy(*keys).agg(F.collect_set(F.struct("start", "end")).alias("p")).select(*keys, "p.start", "p.end"), "places"
    )
    if by_doc.limit(HOT_KEYS * 10 + 1).count() > HOT_KEYS * 10:
        return docs.join(by_doc, keys, "left" if others else "inner")
    concerned = F.broadcast(by_doc.select(*keys))
    joined = docs.join(concerned, keys, "left_semi").join(by_doc, keys)
    if not others:
        return joined
    none = F.lit(None).cast("array<int>")
    return joined.unionByName(docs.join(concerned, keys, "left_anti").withColumns({"start": none, "end": none}))


def _boundary_windows(docs: DataFrame, anchors: DataFrame, window: int) -> DataFrame:
    """(name, doc, version, at) of every window that has one of ``anchors``."""

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf, words in _batches(batches, window):
            places = np.concatenate([low + at for low, at in zip(words.bounds, pdf["start"])])
            start = words.windows(places)
            text = words.text[start]
            yield pd.DataFrame({
                "name": words.rolling.runs(start, start + window).view(np.int64), "doc": pdf["doc"].to_numpy()[text],
                "version": pdf["version"].to_numpy()[text], "at": words.at[start].astype(np.int32),
            })

    places = anchors.select("doc", "version", F.col("at").alias("start"), F.col("at").alias("end"))
    return _with_places(docs, places, others=False).mapInPandas(look, "name long, doc long, version int, at int")


def repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """(doc, version, start, end): runs of words of which every one is in a window found elsewhere too.

    ``docs`` has doc, version and text, not null. Spans may overlap.
    """
    anchors = stored(_anchors(docs, window), "anchors")
    shared = stored(_shared(anchors, ["anchor"]), "shared-anchors")
    blocks = stored(
        shared.groupBy("anchor", "block").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "version", "at")).alias("one")),
        "blocks",
    )
    reach = window - ANCHOR
    factors = _shared(shared, ["anchor", "block"], blocks).select(
        "doc", "version", F.greatest(F.col("at") - reach, F.lit(0)).alias("start"), (F.col("at") + window).alias("end")
    )
    ends = _shared(blocks.select("anchor", "one"), ["anchor"]).select("one.*")
    windows = stored(_boundary_windows(docs, ends, window), "boundary-windows")
    found = _shared(windows, ["name"]).select("doc", "version", F.col("at").alias("start"), (F.col("at") + window).alias("end"))
    return factors.unionByName(found)


def without_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for every row of ``docs`` (doc_id, text).

    Words are runs without ASCII white space. A word goes if it is in ``window`` consecutive words of its
    document that also start anywhere else, in the same document or another; all are judged on the texts
    as given. What stays is joined by single spaces. A null text has no words. Each row is a document
    of its own, also one that repeats another or has no doc_id.
    """
    keyed = docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc"), F.hash("text").alias("version"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    texts = keyed.select("doc", "version", "text")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for text, start, end in zip(pdf["text"], pdf["start"], pdf["end"]):
                words = text.encode().split()
                kept = words
                if start is not None:
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, start, 1)
                    np.subtract.at(depth, np.minimum(end, len(words)), 1)
                    kept = list(compress(words, np.cumsum(depth[:-1]) == 0))
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            out = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])
            out.insert(0, "doc_id", pdf["doc_id"].array)
            yield out

    placed = _with_places(keyed, repeated_spans(texts, window), others=True)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return placed.select("doc_id", "text", "start", "end").mapInPandas(
        cut, f"doc_id {kind}, n_words long, n_removed long, kept_text string"
    )
