from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelcast.llm import packing, token_store
from panelcast.llm.encoding import WordEncoder
from panelcast.llm.tables import tokenizer_file
from tests.llm.corpus import ODD_TEXTS, odd_documents, sentence

TEXTS = [text or "" for text in ODD_TEXTS]


@pytest.mark.parametrize(("name", "keeps_space"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_words_give_the_whole_texts_ids(name, keeps_space):
    with open(tokenizer_file(name), encoding="utf-8") as file:
        vocabulary = file.read()
    whole = Tokenizer.from_str(vocabulary)
    expected = [whole.encode(text, add_special_tokens=False).ids for text in TEXTS]
    encoder = WordEncoder(vocabulary, keeps_space, remembered=5)
    for _ in range(2):
        ids, sizes = encoder.encode(TEXTS)
        assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == expected


def test_elias_fano_reads_back_any_rising_sequence():
    rng = np.random.default_rng(0)
    for values in ([], [0], [5, 5, 5], [0, 2**63 - 1], np.sort(rng.integers(0, 1000, 500)), np.sort(rng.integers(0, 2**40, 300))):
        held = token_store.EliasFano.of(np.array(values, np.uint64))
        assert held[np.arange(len(values))].tolist() == [int(v) for v in values]


def test_boundaries_take_less_than_an_offset_table():
    starts = np.cumsum(np.random.default_rng(1).integers(100, 900, 10_000))
    held = token_store.EliasFano.of(starts)
    assert len(held.high) + len(held.low) < 0.2 * 8 * len(starts)


def test_token_files_keep_every_document_in_order(spark):
    docs = odd_documents(spark)
    got = token_store.token_file_documents(docs, tokenizer_file("byte_bpe_50k.json")).toPandas().sort_values("start")
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))

    def entry(row):
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        return len(ids), zlib.crc32(ids.tobytes())

    rows = [(r.doc_id, *entry(r)) for r in docs.collect()]
    key = lambda r: (r[0] is not None, r[0] or 0, r[1:])
    found = [(None if r.doc_id != r.doc_id else int(r.doc_id), r.n_tokens, r.ids_crc32) for r in got.itertuples()]
    assert sorted(found, key=key) == sorted(rows, key=key)
    assert [r[0] for r in found] == sorted((r[0] for r in found), key=lambda i: (i is not None, i or 0))
    assert got["start"].tolist() == (got["n_tokens"].cumsum() - got["n_tokens"]).tolist()
    assert token_store.token_file_documents(docs.limit(0), tokenizer_file("byte_bpe_50k.json")).count() == 0


def check_packed(rows, capacity):
    for _, bin_ in rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id"):
        assert bin_["offset"].tolist() == (bin_["length"].cumsum() - bin_["length"]).tolist()
        assert bin_["length"].sum() <= capacity


def test_packing_keeps_every_piece_and_fills_sequences(spark):
    docs = odd_documents(spark).unionByName(
        spark.createDataFrame([(100 + i, sentence(i, 5 + i % 90)) for i in range(400)], "doc_id long, text string"),
        allowMissingColumns=True,
    )
    got = packing.packed_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=256).toPandas()
    check_packed(got, 256)
    assert got[got["piece"] == 0].shape[0] == docs.count()
    assert got["sequence_id"].nunique() <= 1.01 * -(-got["length"].sum() // 256) + 1
    assert packing.packed_documents(docs.limit(0), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_each_bin_is_as_full_as_can_be():
    assert packing.plan_bins({6: 1, 5: 2, 4: 1, 3: 1}, 10) == [([6, 4], 1), ([5, 5], 1), ([3], 1)]
    assert packing.plan_bins({7: 3, 3: 2, 2: 2}, 10) == [([7, 3], 2), ([7, 2], 1), ([2], 1)]
