"""Token-id files with Elias-Fano document boundaries.

A file holds the ids of consecutive documents in one array, as 16-bit numbers where the
vocabulary allows it and 32-bit ones otherwise. Where each document starts, and which document
it is, are two rising sequences in Elias-Fano form (Elias 1974, Fano 1971): the low bits are
packed, the high bits are a unary bit vector in which a document's entry is found by selecting
its one. That takes about two bits a document above the low bits, against 64 in an offset table.

Layout, little-endian: magic, then seven uint64 (id width, ids, documents, documents without
a key, smallest key + 2**63, low bits of starts, low bits of keys), the ids, and for starts and
keys the byte counts and bytes of high and low bits.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelcast.llm.encoding import encoded, worker_encoder
from panelcast.llm.files import open_shared
from panelcast.llm.tables import stored
from panelcast.runs import new_run_dir

MAGIC = b"EFTOKEN1"
FIELDS = struct.Struct("<7Q")


class EliasFano:
    """A non-decreasing sequence of unsigned 64-bit numbers, readable by index."""

    def __init__(self, size: int, low_bits: int, high: np.ndarray, low: np.ndarray):
        self.size, self.low_bits, self.high, self.low = size, low_bits, high, low
        # Ones before each byte of the high bits: select looks one byte up, then inside it.
        self._ones = np.concatenate(([0], np.cumsum(np.bitwise_count(high), dtype=np.int64)))

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        span = int(values[-1]) + 1 if n else 1
        low_bits = max(0, (span // n).bit_length() - 1) if n else 0
        high = np.zeros((int(values[-1]) >> low_bits) + n + 1 if n else 1, np.uint8)
        if n:
            high[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)] = 1
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = ((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
        return cls(n, low_bits, np.packbits(high, bitorder="little"), np.packbits(low.ravel(), bitorder="little"))

    def select(self, index: int | np.ndarray) -> np.ndarray:
        """Positions of the ones with these numbers among the high bits."""
        index = np.asarray(index, np.int64)
        byte = np.searchsorted(self._ones, index, "right") - 1
        bits = np.unpackbits(self.high[byte][..., None], axis=-1, bitorder="little")
        inside = np.argmax(np.cumsum(bits, axis=-1) == (index - self._ones[byte] + 1)[..., None], axis=-1)
        return 8 * byte + inside

    def __getitem__(self, index: int | np.ndarray) -> np.ndarray:
        """The numbers at these indexes."""
        index = np.asarray(index, np.int64)
        value = (self.select(index) - index).astype(np.uint64) << np.uint64(self.low_bits)
        for bit in range(self.low_bits):
            at = index * self.low_bits + bit
            value |= (self.low[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(np.uint64) << np.uint64(bit)
        return value


def file_bytes(keys: list[int | None], ids: np.ndarray, starts: np.ndarray, width: int) -> bytes:
    """One file: ``keys`` rise, those without a key first; ``starts`` are offsets into ``ids``."""
    known = [k for k in keys if k is not None]
    base = known[0] if known else 0
    parts = [EliasFano.of(starts), EliasFano.of(np.array([k - base for k in known], np.uint64))]
    out = io.BytesIO()
    out.write(MAGIC)
    out.write(FIELDS.pack(width, len(ids), len(keys), len(keys) - len(known), base + (1 << 63), *(p.low_bits for p in parts)))
    out.write(ids.astype(f"<u{width}").tobytes())
    for part in parts:
        out.write(struct.pack("<2Q", len(part.high), len(part.low)))
        out.write(part.high.tobytes())
        out.write(part.low.tobytes())
    return out.getvalue()


class TokenFile:
    """Documents of one file, by position."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        width, n_ids, self.n_docs, self._unkeyed, base, *low_bits = FIELDS.unpack_from(data, 8)
        self._base = base - (1 << 63)
        at = 8 + FIELDS.size
        self.ids = np.frombuffer(data, f"<u{width}", n_ids, at)
        at += width * n_ids
        parts = []
        for size, bits in zip((self.n_docs, self.n_docs - self._unkeyed), low_bits):
            high, low = struct.unpack_from("<2Q", data, at)
            at += 16
            parts.append(EliasFano(size, bits, np.frombuffer(data, np.uint8, high, at), np.frombuffer(data, np.uint8, low, at + high)))
            at += high + low
        self._starts, self._keys = parts

    def starts(self) -> np.ndarray:
        return self._starts[np.arange(self.n_docs)].astype(np.int64)

    def keys(self) -> list[int | None]:
        return [None] * self._unkeyed + [self._base + int(k) for k in self._keys[np.arange(self._keys.size)]]

    def document(self, position: int) -> np.ndarray:
        """The ids of one document, found by selecting its boundary."""
        low = int(self._starts[position])
        return self.ids[low : int(self._starts[position + 1]) if position + 1 < self.n_docs else len(self.ids)]


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0, most_ids: int = 8_000_000
) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files in rising ``doc_id`` order; returns their list.

    The list has path, shard and part (the files' order), n_docs and n_ids. Texts are encoded
    whole, each followed by ``end_id``; a null text is empty; documents without an id come
    first. A document is never split, and a file is closed once it holds ``most_ids`` ids.
    Each attempt of a task writes files of its own name and only a finished task's are listed,
    so a lost executor leaves at most unlisted files.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(vocabulary.value, keeps_space=True)
        width = 2 if max(encoder.vocabulary_size, end_id + 1) <= 1 << 16 else 4
        shard, attempt, part = TaskContext.get().partitionId(), uuid.uuid4().hex, 0
        keys: list[int | None] = []
        ids: list[np.ndarray] = []
        starts: list[np.ndarray] = []
        held = 0

        def close() -> pd.DataFrame:
            path = f"{folder}/{shard:06d}-{part:06d}-{attempt}.tokens"
            with open_shared(path, "wb") as out:
                out.write(file_bytes(keys, np.concatenate(ids), np.concatenate(starts), width))
            return pd.DataFrame({"path": [path], "shard": [shard], "part": [part], "n_docs": [len(keys)], "n_ids": [held]})

        for pdf, found, bounds in encoded(batches, "text", encoder, end_id):
            keys += [None if pd.isna(k) else int(k) for k in pdf["doc_id"]]
            ids.append(found.astype(f"u{width}"))
            starts.append(bounds[:-1] + held)
            held += len(found)
            if held >= most_ids:
                yield close()
                keys, ids, starts, held, part = [], [], [], 0, part + 1
        if keys:
            yield close()

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    )
    return stored(ordered.mapInPandas(write, "path string, shard int, part int, n_docs long, n_ids long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Each document of the listed files: doc_id, start (ids before it in all files), n_tokens, ids_crc32."""
    order = Window.orderBy("shard", "part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, each of millions of ids: the running sum stays small.
    listed = files.withColumn("before", F.coalesce(F.sum("n_ids").over(order), F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, before in zip(pdf["path"], pdf["before"]):
                with open_shared(path, "rb") as source:
                    held = TokenFile(source.read())
                starts = held.starts()
                raw = [zlib.crc32(held.document(i).astype("<u4").tobytes()) for i in range(held.n_docs)]
                yield pd.DataFrame({
                    "doc_id": pd.array(held.keys(), "Int64"),
                    "start": starts + before,
                    "n_tokens": np.diff(starts, append=len(held.ids)),
                    "ids_crc32": raw,
                })

    parallel = files.sparkSession.sparkContext.defaultParallelism
    return listed.repartition(4 * parallel, "path").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def token_file_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and read every document back."""
    folder = new_run_dir(docs.sparkSession, "llm/tokens")
    return read_token_files(write_token_files(docs, tokenizer_path, folder, end_id))
