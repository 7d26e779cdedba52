"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

1. Each text becomes its set of five-word shingles and 128 minima over it. Bands of four minima
   name the groups in which similar texts meet; of each minimum only the low four bits are kept
   for comparison (Li and Koenig, "b-Bit Minwise Hashing", 2010).
2. Texts with equal sets are one node from here on, however many copies there are.
3. Within band groups, packed signatures are compared by counting differing bits. The estimate
   is corrected for chance agreement and cut well below the threshold, so no link is lost to it.
4. Clusters of estimated similarity are compared on their full sets. Only links that hold there
   join documents into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.joins import bounded_broadcast
from panelcast.llm.components import connected_components
from panelcast.llm.encoding import slices
from panelcast.llm.groups import dealt, pairs_of, spanning_links, whole_groups
from panelcast.llm.tables import stored

SHINGLE = 5
MINIMA, BAND = 128, 4
BITS = 4
CHANCE = 2.0**-BITS
EVERY_FOURTH_BIT = np.uint64(0x1111111111111111)
SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary"


def _multipliers(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1 << 62, 1 << 63, count, dtype=np.uint64) | np.uint64(1)


MIX = _multipliers(2, 1)
HASHES = _multipliers(MINIMA, 2)
FOLD = _multipliers(BAND, 3)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIX[1]
    return values ^ (values >> np.uint64(29))


def shingles(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word shingles.

    Words are runs without ASCII white space, A-Z lower-cased. Fewer than five words are one
    shingle; a text without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    rows = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        rows = _mixed(rows * MIX[0] + hashed[i : i + len(rows)])
    return np.unique(rows)


def minima(found: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a non-empty set, as 32 bits."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for low in range(0, len(found), 512):
        np.minimum(least, (found[low : low + 512, None] * HASHES).min(axis=0), out=least)
    return least >> np.uint64(32)


def packed(least: np.ndarray) -> bytes:
    """The low bits of the minima, packed."""
    low = least.astype(np.uint8) & (2**BITS - 1)
    return (low[0::2] | low[1::2] << BITS).tobytes()


def similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of packed signatures (rows of uint64), corrected for chance."""
    apart = left ^ right
    apart |= apart >> np.uint64(1)
    apart |= apart >> np.uint64(2)
    differing = np.bitwise_count(apart & EVERY_FOURTH_BIT).sum(axis=1, dtype=np.int64)
    return (1 - differing / MINIMA - CHANCE) / (1 - CHANCE)


def sketches(docs: DataFrame) -> DataFrame:
    """One row per document: set size, a 128-bit name of the set, band values and signature."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = pdf["text"].fillna("")
            for low, high in slices(texts):
                rows = []
                for text in texts.iloc[low:high]:
                    found = shingles(text)
                    if not len(found):
                        rows.append((0, 0, 0, [], b""))
                        continue
                    name = xxhash.xxh3_128_digest(found.tobytes())
                    least = minima(found)
                    bands = (_mixed(least.reshape(-1, BAND) * FOLD).sum(axis=1) + np.arange(MINIMA // BAND, dtype=np.uint64))
                    rows.append((len(found), *np.frombuffer(name, np.int64).tolist(), _mixed(bands).view(np.int64), packed(least)))
                frame = pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "bands", "signature"])
                frame.insert(0, "doc_id", pdf["doc_id"].array[low:high])
                yield frame

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(sketch, SKETCH)


def _estimated_links(nodes: DataFrame, least: float, tile: int) -> DataFrame:
    """Trees over nodes that share a band and whose signatures look similar enough."""
    # Five standard errors below the threshold.
    agree = least + (1 - least) * CHANCE
    floor = least - 5 * np.sqrt(agree * (1 - agree) / MINIMA) / (1 - CHANCE)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, bounds in whole_groups(batches, "band"):
            signatures = np.frombuffer(b"".join(rows["signature"]), np.uint64).reshape(len(rows), -1)
            own, alone = rows["own"].to_numpy(), (rows["left"] == rows["right"]).to_numpy()
            found = []
            for a, b in pairs_of(np.diff(bounds), bounds[:-1]):
                new = alone[a] | (own[a] != own[b])
                a, b = a[new], b[new]
                near = similarity(signatures[a], signatures[b]) >= floor
                found.append((a[near], b[near]))
            if found:
                a, b = spanning_links(rows["node"].to_numpy(), *map(np.concatenate, zip(*found)))
                yield pd.DataFrame({"a": a, "b": b})

    members = nodes.select("node", F.explode("bands").alias("band"))
    groups = dealt(members, "band", "node", tile, nodes.select("node", "signature"))
    return groups.mapInPandas(compare, "a long, b long")


def overlaps(sets: list[np.ndarray], columns: int = 1 << 14) -> np.ndarray:
    """How many elements each two sets share."""
    sizes = [len(s) for s in sets]
    values, at, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = count[at] > 1
    number = np.cumsum(count > 1) - 1
    row, at = row[shared], number[at[shared]]
    order = np.argsort(at, kind="stable")
    row, at = row[order], at[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(at[-1]) + 1 if len(at) else 0, columns):
        part = slice(*np.searchsorted(at, [low, low + columns]))
        held = np.zeros((len(sets), columns), np.float32)
        held[row[part], at[part] - low] = 1
        total += held @ held.T
    return total


def _confirmed_links(docs: DataFrame, clusters: DataFrame, percent: int, tile: int) -> DataFrame:
    """Trees over nodes of a cluster whose full sets are similar enough."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for low, high in slices(pdf["text"]):
                part = pdf.iloc[low:high]
                yield pd.DataFrame({"node": part["node"], "shingles": [shingles(text).tobytes() for text in part["text"]]})

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, bounds in whole_groups(batches, "component"):
            found = [], []
            for low, high in zip(bounds[:-1], bounds[1:]):
                held = [np.frombuffer(s, np.uint64) for s in rows["shingles"].iloc[low:high]]
                sizes = np.array([len(s) for s in held])
                both = overlaps(held, min(1 << 14, int(sizes.sum()))).astype(np.int64)
                union = sizes[:, None] + sizes - both
                a, b = np.nonzero(np.triu(100 * both >= percent * union, 1))
                found[0].append(a + low)
                found[1].append(b + low)
            a, b = spanning_links(rows["node"].to_numpy(), *map(np.concatenate, found))
            yield pd.DataFrame({"a": a, "b": b})

    wanted = bounded_broadcast(clusters.select("node"))
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").filter("text is not null").join(wanted, "node")
    carried = texts.mapInPandas(sets, "node long, shingles binary")
    return dealt(clusters, "component", "node", tile, carried).mapInPandas(confirm, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 75, band_tile: int = 2_048, set_tile: int = 256) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Documents whose sets share ``percent`` of their union or more are linked; ``component_id``
    is the smallest doc_id reachable by links, and ``kept`` marks the documents that have it.
    A text without words, or null, links with nothing. Rows that share a doc_id are one
    document. A row without doc_id is kept and has no component.
    """
    rows = stored(sketches(docs), "sketches")
    nodes = stored(
        rows.filter("n_shingles > 0 and doc_id is not null")
        .groupBy("set_a", "set_b")
        .agg(
            F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"),
            F.first("bands").alias("bands"), F.first("signature").alias("signature"),
        ),
        "texts",
    )
    clusters = connected_components(_estimated_links(nodes, percent / 100, band_tile))
    components = connected_components(_confirmed_links(docs, clusters, percent, set_tile))
    joined = (
        nodes.filter("copies > 1").select("set_a", "set_b", "node")
    )
    named = rows.join(joined, ["set_a", "set_b"], "left").withColumn("node", F.coalesce("node", "doc_id"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).otherwise(F.col("doc_id"))
    return named.join(components, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
