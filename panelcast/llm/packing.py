"""Best-fit packing of tokenised documents into fixed-length training sequences.

Minimum bin slack: each sequence is filled by the combination of waiting pieces that leaves
the least room, found by a subset-sum program over bitsets. Pieces of equal length are
interchangeable, so the search runs on the counts of each length, which hold at most
``capacity`` numbers however many documents there are. A combination is used as often as its
lengths last; Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelcast.llm.encoding import encoded, worker_encoder
from panelcast.llm.tables import stored

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0) -> DataFrame:
    """One row per piece of each document: its ids and ``end_id``, cut every ``capacity`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. A null or empty text
    is one piece that holds the end id alone.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(vocabulary.value, keeps_space=False)
        for pdf, ids, bounds in encoded(batches, "text", encoder, end_id):
            raw = memoryview(ids.astype("<u4", copy=False)).cast("B")
            sizes = np.diff(bounds)
            count = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start = piece * capacity
            length = np.minimum(capacity, sizes[row] - start)
            low = bounds[:-1][row] + start
            yield pd.DataFrame({
                "doc_id": pdf["doc_id"].array[row],
                "piece": piece,
                "start": start,
                "length": length,
                "ids_crc32": [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(low.tolist(), length.tolist())],
            })

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def _fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths from ``counts`` whose sum is the largest that fits ``room``, long ones first."""
    reached = 1
    within = (1 << (room + 1)) - 1
    trail = []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            before = reached
            reached |= (reached << length) & within
            if reached == before:
                break
            trail.append((length, before))
        if reached >> room & 1:
            break
    total = reached.bit_length() - 1
    chosen = []
    for length, before in reversed(trail):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def plan_bins(lengths: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how many sequences each fills, using every piece once.

    The longest waiting piece opens each sequence, so none is left for last.
    """
    waiting = {n: k for n, k in lengths.items() if k > 0}
    plan = []
    while waiting:
        longest = max(waiting)
        waiting[longest] -= 1
        chosen = [longest, *_fullest({n: k for n, k in waiting.items() if k}, capacity - longest)]
        waiting[longest] += 1
        used = Counter(chosen)
        times = min(waiting[n] // k for n, k in used.items())
        plan.append((chosen, times))
        for n, k in used.items():
            waiting[n] -= k * times
            if not waiting[n]:
                del waiting[n]
    return plan


def _places(plan: list[tuple[list[int], int]]) -> np.ndarray:
    """For runs of equal pieces, sorted: length, first number, per sequence, first sequence, offset."""
    taken: Counter[int] = Counter()
    rows = []
    opened = 0
    for chosen, times in plan:
        offset = 0
        for length, each in Counter(chosen).items():
            rows.append((length, taken[length], each, opened, offset))
            taken[length] += each * times
            offset += each * length
        opened += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int, salts: int = 64) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: whole pieces, in few sequences of ``capacity``.

    Needs the columns of :func:`token_pieces`. Rows of one length are numbered in ``salts``
    parts, so a length that many documents share is not sorted in one task. Rows repeated
    exactly are packed as often as they occur. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    rows = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)).cast("int"))
    # At most capacity x salts counts, whatever the number of documents.
    counts = rows.groupBy("length", "salt").count().orderBy("length", "salt").toPandas()
    if counts["length"].max() > capacity:
        raise ValueError(f"a piece is longer than {capacity} ids")
    totals = counts.groupby("length")["count"].sum()
    before = np.zeros((capacity + 1, salts), np.int64)
    before[counts["length"], counts["salt"]] = counts.groupby("length")["count"].cumsum() - counts["count"]
    places = _places(plan_bins({int(n): int(k) for n, k in totals.items()}, capacity))
    shared = spark.sparkContext.broadcast((before, places))
    columns = [c for c in rows.columns if c != "salt"]
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, places = shared.value
        most = int(before.max(initial=0) + (1 << 40))
        first = places[:, 0] * most + places[:, 1]
        for pdf in batches:
            length = pdf["length"].to_numpy(np.int64)
            number = before[length, pdf["salt"]] + pdf["in_salt"].to_numpy(np.int64) - 1
            run = places[np.searchsorted(first, length * most + number, "right") - 1]
            sequence, slot = np.divmod(number - run[:, 1], run[:, 2])
            yield pdf[columns].assign(sequence_id=run[:, 3] + sequence, offset=run[:, 4] + slot * length)

    order = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "start", "ids_crc32")
    return rows.withColumn("in_salt", F.row_number().over(order)).mapInPandas(
        placed, f"{types}, sequence_id long, offset long"
    )


def packed_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise, cut and pack ``docs`` (doc_id, text): one row per piece with its place.

    See :func:`token_pieces` and :func:`pack` for null, empty, long and repeated texts.
    """
    return pack(stored(token_pieces(docs, tokenizer_path, capacity, end_id), "pieces"), capacity)
