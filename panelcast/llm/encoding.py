"""Token ids of whole texts, with each distinct word encoded once per worker.

A BPE tokenizer first cuts a text into words, digits and punctuation, and merges only inside
these. Text repeats its words, so a worker keeps the ids of those it has seen and looks most
of a text up; the tokenizer's model encodes the rest. Texts with characters outside ASCII and
the Latin-1 letters go through the whole tokenizer, space-separated piece by piece, and texts that
hold one of its added tokens (such as an end mark) go through it whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

# Characters that tokenizers treat as white space (Unicode's White_Space property).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
LATIN = "a-zA-Z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
PLAIN = re.compile(f"[\n\t -~{LATIN}]*")
# The public split patterns of the two kinds of tokenizer, over the characters of PLAIN.
ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
SPACED_WORDS = re.compile(
    rf"{ENDINGS}| ?[{LATIN}]+| ?[0-9]+| ?[^\s0-9{LATIN}]+|\s+(?!\S)|\s+"
)
BARE_WORDS = re.compile(rf"{ENDINGS}|[{LATIN}]+|[0-9]|[^\s0-9{LATIN}]+")


class Numbering(dict):
    """Numbers keys in the order they are first asked for."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class WordEncoder:
    """Encodes texts with a tokenizer, word by word.

    ``keeps_space`` says that the tokenizer joins a space to the word after it and keeps case
    (byte-level BPE); otherwise it drops white space and lower-cases. ``remembered`` bounds
    the words kept in memory.
    """

    def __init__(self, tokenizer_json: str, keeps_space: bool, remembered: int = 400_000):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._model = self._tokenizer.model
        added = [re.escape(token.content) for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile("|".join(added) or r"(?!)")
        self._keeps_space = keeps_space
        self._remembered = remembered
        # Byte-level models read each byte as a printable character.
        bytes_of = self._tokenizer.pre_tokenizer.pre_tokenize_str
        letters = [chr(c) for c in range(0x21, 0x100) if PLAIN.fullmatch(chr(c))]
        self._alphabet = {ord(c): "".join(part for part, _ in bytes_of(c)) for c in letters}
        if keeps_space:
            self._alphabet |= {ord(c): bytes_of(c)[0][0] for c in " \n\t"}
        self._forget()

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def _forget(self) -> None:
        self._numbers = Numbering()
        self._ids = np.empty(0, np.uint32)
        self._starts = np.zeros(1, np.int64)

    def _ids_of(self, unit: str | tuple[str]) -> list[int]:
        if type(unit) is tuple:
            return self._tokenizer.encode(unit[0], add_special_tokens=False).ids
        return [token.id for token in self._model.tokenize(unit.translate(self._alphabet))]

    def _learn(self) -> None:
        """Encode the units numbered since the last call."""
        fresh = list(self._numbers)[len(self._starts) - 1 :]
        if fresh:
            ids = list(map(self._ids_of, fresh))
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((i for unit in ids for i in unit), np.uint32, int(sizes.sum()))
            self._ids = np.concatenate([self._ids, flat])
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(sizes)])

    def _units(self, text: str) -> list:
        """Parts of ``text`` whose ids do not depend on each other; tuples are not yet split into words."""
        if self._added.search(text):
            return [(text,)]
        if PLAIN.fullmatch(text):
            return SPACED_WORDS.findall(text) if self._keeps_space else BARE_WORDS.findall(text.lower())
        if not self._keeps_space:
            return [(piece,) for piece in text.split(" ")]
        first, *rest = text.split(" ")
        # A space beside other white space belongs to a run that is encoded as one.
        if rest and (not rest[-1] or any(not piece or piece[-1] in WHITE_SPACE for piece in (first, *rest[:-1]))):
            return [(text,)]
        return [(first,), *[(" " + piece,) for piece in rest]]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the number of ids of each text."""
        if len(self._numbers) > self._remembered:
            self._forget()
        numbers: list[int] = []
        counts = []
        for text in texts:
            units = self._units(text)
            counts.append(len(units))
            numbers.extend(map(self._numbers.__getitem__, units))
        self._learn()
        at = np.array(numbers, np.int64)
        starts, sizes = self._starts[at], np.diff(self._starts)[at]
        ends = np.cumsum(sizes)
        ids = self._ids[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        totals = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))]
        return ids, np.diff(totals)


@lru_cache(maxsize=2)
def worker_encoder(tokenizer_json: str, keeps_space: bool) -> WordEncoder:
    """This worker's encoder, kept from task to task with the words it has seen."""
    return WordEncoder(tokenizer_json, keeps_space)


def slices(texts: pd.Series, most_chars: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive rows that hold about ``most_chars`` characters at most."""
    low = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most_chars:
            yield low, i
            low, size = i, 0
        size += len(text)
    if low < len(texts):
        yield low, len(texts)


def encoded(
    batches: Iterable[pd.DataFrame], text_col: str, encoder: WordEncoder, end_id: int
) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Rows with their ids, ``end_id`` after each text; a null text is empty.

    Yields consecutive rows, all their ids in one uint32 array, and the ids' bounds by row.
    """
    for pdf in batches:
        texts = pdf[text_col].fillna("")
        for low, high in slices(texts):
            ids, sizes = encoder.encode(texts.iloc[low:high].tolist())
            bounds = np.concatenate(([0], np.cumsum(sizes + 1)))
            out = np.full(bounds[-1], end_id, np.uint32)
            inside = np.ones(len(out), bool)
            inside[bounds[1:] - 1] = False
            out[inside] = ids
            yield pdf.iloc[low:high], out, bounds
