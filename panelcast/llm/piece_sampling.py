"""Sampled segmentations of text into SentencePiece pieces, by forward filtering, backward sampling.

A text has many segmentations into pieces; a piece's weight falls with its rank in the
vocabulary. Going forward through the lattice sums the weight of all ways to reach each
character; going backward from the end draws one piece at a time in proportion to them, which
draws whole segmentations in proportion to their weight (Kudo, "Subword Regularization", 2018).
No piece reaches from letters into other characters or over the space that ends a word, so
lattices are built per distinct word and all words of many texts are drawn in step. Each draw's random number is a hash of the row's
key and the place in the text: the same row gives the same pieces in any partition.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import xxhash
from pyspark.sql import DataFrame

from panelcast.llm.encoding import Numbering, slices

SPACE = "▁"
# The superscript two counts as punctuation here: the vocabulary joins it to a full stop.
LETTER, OTHER = r"[^\W\d_²]", r"(?:[^\w ]|[\d_²])"
WORD = re.compile(rf" *{LETTER}+| *{OTHER}+| +")
CROSSING = re.compile(f"{LETTER}{OTHER}|{OTHER}{LETTER}|[^ ] ")
MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
LAST_BITS = np.uint64((1 << 18) - 1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * MIX[1]
    values = (values ^ (values >> np.uint64(27))) * MIX[2]
    return values ^ (values >> np.uint64(31))


def _codes(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)


def _spans(codes: np.ndarray, length: int, at: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the ``length`` characters from each place in ``at`` on (from the first, by default)."""
    at = np.zeros(1, np.int64) if at is None else at
    rows = np.full(len(at), length, np.uint64)
    for i in range(length):
        rows = (rows ^ codes[at + i]) * MIX[0]
        rows ^= rows >> np.uint64(32)
    return rows


class PieceSampler:
    """Draws segmentations with a SentencePiece model's vocabulary, and decodes ids.

    A piece of rank ``r`` weighs ``(10 + r) ** -sharpness``: the larger the power, the closer
    draws stay to few, common pieces. ``remembered`` bounds the words kept in memory.
    """

    def __init__(self, model: bytes, sharpness: float = 0.3, remembered: int = 200_000):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._byte = [0] * 256
        self._text = [b""] * len(vocabulary)
        pieces: dict[int, list[tuple[int, int]]] = {}
        for i in range(len(vocabulary)):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self._byte[int(piece[3:5], 16)] = i
                self._text[i] = bytes([int(piece[3:5], 16)])
            elif not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)):
                plain = piece.replace(SPACE, " ")
                if CROSSING.search(plain):
                    raise ValueError(f"the piece {piece!r} reaches over the end of a word")
                self._text[i] = plain.encode()
                pieces.setdefault(len(plain), []).append((int(_spans(_codes([plain]), len(plain))[0]), i))
        # By length: the pieces' hashes, in order, and their ids; and which last bits the hashes have.
        self._pieces = {n: tuple(np.array(sorted(rows), np.uint64).T) for n, rows in sorted(pieces.items())}
        self._endings = {n: np.bincount(hashes & LAST_BITS, minlength=1 << 18) > 0 for n, (hashes, _) in self._pieces.items()}
        self._log_weight = -sharpness * np.log(10.0 + np.arange(len(vocabulary)))
        self._remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self._words = Numbering()
        # Words' first nodes and nodes' first edges (and the next free one); edges' keys, the nodes
        # they start from, and their piece's id or the character that they spell.
        self._built = [np.zeros(1, np.int64), np.zeros(1, np.int64), np.empty(0), np.empty(0, np.int64), np.empty(0, np.int64)]

    def _lattices(self) -> list[np.ndarray]:
        """The arrays of all lattices, with those of words numbered since the last call."""
        first, way_of, *edges = self._built
        words = list(self._words)[len(first) - 1 :]
        if not words:
            return self._built
        codes = _codes(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        room = np.repeat(sizes, sizes) - place
        node = np.arange(len(codes)) + np.repeat(np.arange(len(words)), sizes)
        found = []
        spelled = np.ones(len(codes), bool)
        for length, (hashes, ids) in self._pieces.items():
            at = np.flatnonzero(room >= length)
            here = _spans(codes, length, at)
            likely = self._endings[length][here & LAST_BITS]
            at, here = at[likely], here[likely]
            spot = np.minimum(np.searchsorted(hashes, here), len(hashes) - 1)
            known = hashes[spot] == here
            at, piece = at[known], ids[spot[known]].astype(np.int64)
            if length == 1:
                spelled[at] = False
            found.append((place[at] + length, node[at], np.full(len(at), length), piece, self._log_weight[piece]))
        # A character outside the vocabulary is its bytes, and very unlikely.
        at = np.flatnonzero(spelled)
        found.append((place[at] + 1, node[at], np.ones(len(at), np.int64), -1 - codes[at].astype(np.int64), np.full(len(at), -20.0)))
        end, start, length, piece, weight = map(np.concatenate, zip(*found))
        # A node has one edge of each length at most, so these keys and the ones below differ.
        bits = max(self._pieces).bit_length()
        order = np.argsort((end * (len(codes) + len(words)) + start + length) << bits | length)
        end, start, length, piece, weight = end[order], start[order], length[order], piece[order], weight[order]
        target = start + length
        head = np.flatnonzero(np.diff(target, prepend=-1))
        reached = np.zeros(len(codes) + len(words))
        # Forward filtering: all words' lattices advance one character at a time.
        low = 0
        for high in np.searchsorted(end[head], np.arange(1, sizes.max() + 1), "right"):
            edge = slice(head[low], head[high] if high < len(head) else len(end))
            ways = reached[start[edge]] + weight[edge]
            reached[target[head[low:high]]] = np.logaddexp.reduceat(ways, head[low:high] - head[low])
            low = high
        share = np.exp(reached[start] + weight - reached[target])
        # Edges are stored by the node they end at, likely ones first, with the share of those before.
        unlikely = ((1 - np.minimum(share, 1)) * 2**24).astype(np.int64)
        order = np.argsort((target << 25 | unlikely) << bits | length)
        share, target = share[order], target[order]
        ways = np.bincount(target, minlength=len(reached))
        below = np.cumsum(share) - share
        below -= np.repeat(below[(np.cumsum(ways) - ways)[ways > 0]], ways[ways > 0])
        base = first[-1]
        self._built = [
            np.concatenate([first, base + np.cumsum(sizes + 1)]),
            np.concatenate([way_of[:-1], way_of[-1] + np.concatenate([[0], np.cumsum(ways)])]),
            np.concatenate([edges[0], base + target + np.clip(below, 0, 1 - 1e-9)]),
            np.concatenate([edges[1], base + start[order]]),
            np.concatenate([edges[2], piece[order]]),
        ]
        return self._built

    def sample(self, keys: list[object], texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of one drawn segmentation per text in one array, and the number of ids of each."""
        if len(self._words) > self._remembered:
            self._forget()
        numbers, counts = [], []
        for text in texts:
            words = WORD.findall(f" {text}")
            counts.append(len(words))
            numbers.extend(map(self._words.__getitem__, words))
        row = np.repeat(np.arange(len(texts)), counts)
        first, way_of, edge_key, edge_from, edge_piece = self._lattices()
        edge_key = np.append(edge_key, np.inf)
        at = np.array(numbers, np.int64)
        start, here = first[at], first[at + 1] - 1
        seeds = np.array([xxhash.xxh3_64_intdigest(repr(key).encode()) for key in keys], np.uint64)[row]
        place = np.cumsum(here - start) - (here - start)
        place -= place[np.cumsum(counts) - counts][row]
        words = np.arange(len(at))
        each = np.zeros(len(at), np.int64)
        drawn = []
        # Backward sampling: all words draw their last piece, then the one before it.
        while len(words):
            spot = (place[words] + here - start[words]).astype(np.uint64)
            share = (_mixed(seeds[words] + spot * MIX[0]) >> np.uint64(11)).astype(np.float64) / 2**53
            wanted, edge = here + np.minimum(share, 1 - 1e-9), way_of[here]
            beyond = np.flatnonzero(edge_key[edge + 1] <= wanted)
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[edge_key[edge[beyond] + 1] <= wanted[beyond]]
            drawn.append((words, edge))
            here = edge_from[edge]
            going = here > start[words]
            each[words[~going]] = len(drawn)
            words, here = words[going], here[going]
        # A word's draws fill its places from the last to the first.
        last = np.cumsum(each) - 1
        pieces = np.empty(int(each.sum()), np.int64)
        for i, (words, edge) in enumerate(drawn):
            pieces[last[words] - i] = edge_piece[edge]
        counted = np.bincount(row, each, len(texts)).astype(np.int64)
        unknown = pieces < 0
        if not unknown.any():
            return pieces.astype(np.int32), counted
        spelled = [chr(-1 - p).encode() for p in pieces[unknown].tolist()]
        sizes = np.ones(len(pieces), np.int64)
        sizes[unknown] = list(map(len, spelled))
        ids = np.repeat(pieces, sizes).astype(np.int32)
        ids[np.repeat(unknown, sizes)] = [self._byte[b] for b in b"".join(spelled)]
        owner = np.repeat(np.arange(len(texts)), counted)
        return ids, np.bincount(owner, sizes, len(texts)).astype(np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """The text that these ids segment, exactly."""
        return b"".join(map(self._text.__getitem__, ids.tolist())).decode()[1:]


@lru_cache(maxsize=1)
def worker_sampler(model: bytes, sharpness: float) -> PieceSampler:
    """This worker's sampler, kept from task to task with the words it has seen."""
    return PieceSampler(model, sharpness)


def segmented(docs: DataFrame, model_path: str, sharpness: float = 0.3) -> DataFrame:
    """(doc_id, piece_ids, decoded) for every row of ``docs`` (doc_id, text).

    Whole texts are segmented, seeded by ``doc_id``; rows with the same id and text get the same
    pieces. ``decoded`` is the text read back from the ids. A null text is an empty one, which
    is the single piece of the space that opens every text.
    """
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def segment(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = worker_sampler(shared.value, sharpness)
        for pdf in batches:
            texts = pdf["text"].fillna("")
            for low, high in slices(texts, 1_000_000):
                keys = [None if pd.isna(k) else int(k) for k in pdf["doc_id"].iloc[low:high]]
                ids, sizes = sampler.sample(keys, texts.iloc[low:high].tolist())
                parts = np.split(ids, np.cumsum(sizes)[:-1])
                yield pd.DataFrame({
                    "doc_id": pdf["doc_id"].array[low:high], "piece_ids": parts, "decoded": [sampler.decode(p) for p in parts]
                })

    return docs.select("doc_id", "text").mapInPandas(segment, "doc_id long, piece_ids array<int>, decoded string")
