"""Collocations: phrases far more frequent than their parts suggest, by Toivonen's mining.

A phrase can only be frequent if the phrases one word shorter inside it are (Toivonen, "Sampling
Large Databases for Association Rules", 1996). So a sample of the documents first proposes frequent
words and phrases. A pass over all documents then counts, exactly, the proposals and their negative
border: the phrases whose parts were all proposed, whether or not they were themselves. Where a border
phrase turns out frequent, longer phrases that hold it may have been left out, and another pass counts
those; this goes on until no border fails. Every phrase is counted in one pass, over all documents.

What is proposed reaches the tasks as a Bloom filter of fixed size. A false positive makes a phrase be
counted that need not have been, which changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.joins import bounded_broadcast
from panelcast.llm.encoding import Numbering
from panelcast.llm.tables import stored

# Characters that end a piece become full stops, and tabs spaces.
ENDS = b",;:!?\n\x0b\x0c\r"
PIECES = bytes.maketrans(ENDS + b"\t", b"." * len(ENDS) + b" ")
FILTER_BITS = 1 << 27
# 64-bit slots that leave Spark together.
PAGE = 1 << 14
PROBES = 3
# About how many bytes of text are counted at once.
SLICE = 4_000_000
COUNTED = "lang string, size int, phrase string, n long"
MIX = np.uint64(0x9E3779B97F4A7C15)


def joined_hash(words: list[np.ndarray]) -> np.ndarray:
    """Hashes of phrases from the hashes of their words."""
    value = np.full(len(words[0]), len(words), np.uint64)
    for word in words:
        value = (value ^ word) * MIX
        value ^= value >> np.uint64(29)
    return value


def word_hashes(words: list[bytes], lang: str) -> np.ndarray:
    seed = xxhash.xxh3_64_intdigest(lang)
    return np.fromiter((xxhash.xxh3_64_intdigest(word, seed) for word in words), np.uint64, len(words))


def _places(hashes: np.ndarray) -> list[np.ndarray]:
    """The bits of a filter that stand for each hash."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return [(hashes + np.uint64(i) * step) % np.uint64(FILTER_BITS) for i in range(PROBES)]


def _within(bits: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    """Whether a filter holds each hash; no filter holds none."""
    if bits is None:
        return np.zeros(len(hashes), bool)
    return np.logical_and.reduce([bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 for at in _places(hashes)]) > 0


def widened(bits: np.ndarray | None, phrases: DataFrame) -> np.ndarray:
    """A filter that holds what ``bits`` does and all ``phrases`` (lang, phrase)."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for (lang, _), part in pdf.groupby(["lang", "size"]):
                words = zip(*(phrase.encode().split(b" ") for phrase in part["phrase"]))
                at = np.concatenate(_places(joined_hash([word_hashes(column, lang) for column in words])))
                yield pd.DataFrame({"slot": (at >> np.uint64(6)).astype(np.int64), "bit": (at & np.uint64(63)).astype(np.int32)})

    def page(pdf: pd.DataFrame) -> pd.DataFrame:
        held = np.zeros(PAGE, np.int64)
        held[pdf["slot"] % PAGE] = pdf["bits"]
        return pd.DataFrame({"page": pdf["page"].iloc[:1], "held": held.tobytes()})

    found = phrases.select("lang", "size", "phrase").mapInPandas(place, "slot long, bit int")
    slots = found.groupBy("slot").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    pages = slots.withColumn("page", (F.col("slot") / PAGE).cast("int")).groupBy("page").applyInPandas(page, "page int, held binary")
    out = np.zeros((FILTER_BITS // 64 // PAGE, PAGE), np.int64) if bits is None else bits.view(np.int64).reshape(-1, PAGE).copy()
    for row in pages.toLocalIterator():
        out[row["page"]] |= np.frombuffer(row["held"], np.int64)
    return out.ravel().view(np.uint8)


def _phrase_column(words: pa.Array, ids: list[np.ndarray]) -> pa.Array:
    taken = [words.take(pa.array(column)) for column in ids]
    return pc.binary_join_element_wise(*taken, " ") if len(taken) > 1 else taken[0]


def _phrases_of(texts: list[bytes], lang: str, longest: int, known: np.ndarray | None, before: np.ndarray | None):
    """(size, phrases, counts) found in ``texts``: with all parts in ``known`` and not all in ``before``.

    Without ``known`` every phrase is counted. Where nothing was counted before, single words are too,
    and their total as the phrase of no words.
    """
    numbers = Numbering()
    numbers[b"."]
    stream: list[int] = []
    for text in texts:
        stream += map(numbers.__getitem__, text.lower().translate(PIECES).replace(b".", b" . ").split())
        stream.append(0)
    at = np.array(stream, np.int64)
    names = list(numbers)
    words = pa.array(names, pa.binary()).cast(pa.string())
    hashes = word_hashes(names, lang)
    if before is None:
        count = np.bincount(at, minlength=len(names))[1:]
        if count.any():
            yield 0, pa.array([""]), np.array([count.sum()])
            yield 1, words[1:], count
    start = np.flatnonzero(at > 0)
    # Whether the shorter phrase at each place is known, and was before.
    single = joined_hash([hashes])
    parts = np.ones(len(at), bool) if known is None else _within(known, single)[at]
    old = _within(before, single)[at]
    for size in range(2, longest + 1):
        start = start[start + size <= len(at)]
        start = start[at[start + size - 1] > 0]
        start = start[parts[start] & parts[start + 1]]
        wanted = start[~(old[start] & old[start + 1])]
        columns = [at[wanted + i] for i in range(size)]
        key = columns[0] * len(names) + columns[1]
        for column in columns[2:]:
            # Shorter phrases are renumbered, so that longer ones fit a key too.
            key = np.unique(key, return_inverse=True)[1] * len(names) + column
        _, first, count = np.unique(key, return_index=True, return_counts=True)
        if len(first):
            yield size, _phrase_column(words, [column[first] for column in columns]), count
        if size < longest:
            value = joined_hash([hashes[at[start + i]] for i in range(size)])
            parts, old = np.zeros((2, len(at)), bool)
            parts[start] = True if known is None else _within(known, value)
            old[start] = _within(before, value)


def _counted(docs: DataFrame, longest: int, least: int, known: np.ndarray | None = None, before: np.ndarray | None = None) -> DataFrame:
    """Phrases (lang, size, phrase, n) counted over all of ``docs`` that occur ``least`` times or more."""
    context = docs.sparkSession.sparkContext
    filters = context.broadcast((known, before))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sizes = batch["lang"].to_numpy(zero_copy_only=False), pc.binary_length(batch["text"]).to_numpy()
            for lang in sorted(set(langs)):
                own = np.flatnonzero(langs == lang)
                for part in np.split(own, np.flatnonzero(np.diff(np.cumsum(sizes[own]) // SLICE)) + 1):
                    # Only this part's texts become Python objects.
                    texts = batch["text"].take(pa.array(part)).to_pylist()
                    for size, phrases, n in _phrases_of(texts, lang, longest, *filters.value):
                        yield pa.RecordBatch.from_arrays([
                            pa.array([lang] * len(n), pa.string()), pa.array(np.full(len(n), size, np.int32)),
                            phrases, pa.array(n.astype(np.int64)),
                        ], ["lang", "size", "phrase", "n"])

    each = docs.mapInArrow(count, COUNTED)
    return each.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("size") == 0))


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, share: float = 0.1) -> DataFrame:
    """(lang, size, phrase, n): every phrase of up to ``longest`` words found ``least`` times or more in a language.

    The phrase of no words has the language's number of words. ``share`` of the texts are the sample;
    what occurs there twice, or as often as ``least`` promises if that is more, is proposed.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary")).filter("text is not null")
    sample = texts.filter(F.pmod(F.xxhash64("text"), F.lit(1_000)) < share * 1_000)
    shorter = f"size between 1 and {longest - 1}"
    proposed = stored(_counted(sample, longest - 1, max(2, int(share * least))).filter(shorter), "proposed-phrases")
    known, before = widened(None, proposed), None
    found = None
    while True:
        counted = stored(_counted(texts, longest, least, known, before), "phrases")
        found = counted if found is None else found.union(counted)
        # Where the border fails, phrases around its frequent members are still to be counted.
        known, before = widened(known, counted.filter(shorter)), known
        if np.array_equal(known, before):
            return found


def _inside(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, around): for phrases within longer ones, how often the most frequent of those occurs."""
    words = F.split("phrase", " ")
    parts = F.expr("""
        flatten(transform(sequence(2, size - 1), length ->
            transform(sequence(1, size - length + 1), start -> array_join(slice(words, start, length), ' '))))
    """)
    longer = phrases.filter("size > 2").withColumn("words", words)
    return longer.select("lang", F.explode(parts).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("around"))


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, most: int = 2_000, inside: int = 50, share: float = 0.1
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``most`` strongest phrases of each language.

    ``docs`` has lang (null: ``und``) and text (null: empty). A-Z are lower-cased. Punctuation and line
    ends part a text into pieces, spaces and tabs a piece into words; a phrase lies within a piece.
    Candidates have 2 to ``longest`` words and occur ``least`` times or more (a). Cut in two parts that
    occur l and r times, a phrase scores floor(1000000 a a / (l r)); its weakest cut counts (ties: the
    shortest first part). A phrase is left out if a longer candidate around it occurs ``inside`` per cent
    as often or more. Ties in rank go to the more frequent phrase, then by the bytes of the text. ``n``
    is the language's number of words. Repeated rows count each time. No candidates, no rows.
    """
    counts = stored(frequent_phrases(docs, longest, least, share), "frequent-phrases")
    phrases = counts.filter("size > 1")
    parts = counts.filter(f"size between 1 and {longest - 1}")
    known = bounded_broadcast(parts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("m")))
    cuts = phrases.withColumn("words", F.split("phrase", " ")).select(
        "lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), "words", "size"
    ).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("first"),
        F.expr("array_join(slice(words, k + 1, size - k), ' ')").alias("rest"),
    )
    # Counts up to 10^15 keep every product exact.
    a, l, r = (F.col(name).cast("decimal(15,0)") for name in "alr")
    scored = (
        cuts.join(known.select("lang", F.col("part").alias("first"), F.col("m").alias("l")), ["lang", "first"])
        .join(known.select("lang", F.col("part").alias("rest"), F.col("m").alias("r")), ["lang", "rest"])
        .withColumn("top", a * a * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("bottom", l * r)
        .withColumn("score", F.expr("top div bottom"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("weakest"))
    )
    alone = scored.join(_inside(phrases), ["lang", "phrase"], "left").filter(
        F.coalesce(100 * F.col("around") < inside * F.col("a"), F.lit(True))
    )
    place = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.filter("size = 0").select("lang", F.col("n").alias("n"))
    return (
        alone.select("lang", "phrase", "a", "weakest.*").withColumn("rank", F.row_number().over(place).cast("long"))
        .filter(F.col("rank") <= most)
        .join(bounded_broadcast(totals), "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
