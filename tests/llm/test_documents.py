from __future__ import annotations

import re
from collections import Counter

import numpy as np

from panelcast.llm import language_id, minhash, piece_sampling, quality_rules, toxicity
from panelcast.llm.tables import tokenizer_file
from tests.llm.corpus import ODD_TEXTS, odd_documents, sentence

NOT_SPACE = r"[^\x20\x09-\x0D]+"


def measures(text):
    text = text or ""
    words = re.findall(NOT_SPACE, text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(NOT_SPACE, line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
    )


def test_quality_measures_match_a_plain_count(spark):
    docs = odd_documents(spark)
    got = quality_rules.measured(docs).select("text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for row in got.collect():
        assert tuple(row)[1:] == measures(row["text"]), row["text"]
    judged = quality_rules.judged(docs)
    assert judged.count() == docs.count()
    assert quality_rules.judged(docs.limit(0)).count() == 0


def test_a_failing_host_takes_its_documents_along_but_a_small_one_does_not(spark):
    good, bad = sentence(3, 30), "too short"
    rows = [("bad", bad)] * 95 + [("bad", good)] * 5 + [("tiny", bad), ("tiny", good)]
    rows += [(f"h{i}", good) for i in range(40) for _ in range(10)] + [(None, good)]
    docs = spark.createDataFrame(rows, "source string, text string")
    got = quality_rules.judged(docs, keep_text=True).filter("not base_failed").groupBy("source").agg({"kept": "min"}).collect()
    kept = dict(map(tuple, got))
    assert not kept["bad"]
    assert kept["tiny"] and kept[None] and kept["h0"]


def test_large_hosts_are_judged_among_thousands_of_small_ones(spark):
    for per_cent in (10, 58):
        # Host name, documents, failed ones.
        hosts = [(f"one{i}", 1, int(i % 100 < per_cent)) for i in range(5_000)]
        hosts += [(f"good{i}", 300, 6 * i) for i in range(40)] + [(f"bad{i}", 100, 80 + 5 * i) for i in range(5)]
        rows = spark.createDataFrame(hosts, "source string, n int, failed int")
        docs = rows.selectExpr("source", "failed", "explode(sequence(1, n)) as i").selectExpr("source", "i <= failed as base_failed")
        verdicts = quality_rules.host_verdicts(docs, "source").toPandas().set_index("_host")
        assert verdicts.loc[[f"bad{i}" for i in range(5)], "host_failed"].all()
        assert verdicts.loc["bad4", "host_failure_rate"] > 0.9
        assert not verdicts.loc[verdicts["n_failed"] * 2 <= verdicts["n_docs"], "host_failed"].any()


def test_languages_are_told_apart_on_unseen_texts(spark):
    letters = {"aa": "abcdefgh", "bb": "defghijk", "cc": "lmnopqrs"}
    rows = [(lang, sentence(i, 40, chars)) for lang, chars in letters.items() for i in range(150)]
    model = language_id.train(spark.createDataFrame([*rows, (None, "x"), ("aa", None)], "lang string, text string"))
    tests = [(lang, sentence(1000 + i, 30, chars)) for lang, chars in letters.items() for i in range(30)]
    named, score = model.predict([text for _, text in tests])
    assert np.mean([a == b for a, (b, _) in zip(named, tests)]) > 0.95
    assert ((score >= 0) & (score <= 1)).all()
    odd = language_id.identify(odd_documents(spark), model).toPandas()
    assert len(odd) == len(ODD_TEXTS) + 5
    assert odd["score"].between(0, 1).all()
    assert model.predict(["", "12 !?", "a"])[0][:2] == ["und", "und"]
    empty = language_id.train(spark.createDataFrame([], "lang string, text string"))
    assert empty.predict(["text"])[0] == ["und"]


def test_a_rare_language_is_learnt_beside_a_common_one_and_copies_count_once(spark):
    rows = [("common", sentence(i, 20, "abcdefgh")) for i in range(3_000)]
    rows += [("rare", sentence(10_000 + i, 40, "lmnopqrs")) for i in range(5)]
    rows += [("copied", sentence(20_000 + i, 40, "tuvwxyz")) for i in range(5)]
    rows += [("copied", sentence(30_000, 4, "tuvwxyz"))] * 2_000
    model = language_id.train(spark.createDataFrame(rows, "lang string, text string"), most_texts=50, least_share=4e-4)
    for lang in ("rare", "copied"):
        texts = [text for name, text in rows if name == lang][:5]
        assert model.predict(texts)[0] == [lang] * 5
        assert model.shares(texts)[:, model.languages.index(lang)].min() > 0.9


def test_toxicity_is_found_on_unseen_texts(spark):
    # Invented slurs, for the test only.
    slurs = ["grobnik", "veshtup", "klamdorf", "druspat"]

    def text(i, toxic):
        words = sentence(i, 60).split()
        return " ".join([*words[:20], slurs[i // 4 % 4], *words[20:45], slurs[(i // 4 + 1) % 4], *words[45:]] if toxic else words)

    docs = spark.createDataFrame([(i, text(i, i % 4 == 0)) for i in range(800)], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, int(i % 4 == 0)) for i in range(800)), (None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    unseen = model.score([text(5000 + i, i % 2 == 0) for i in range(100)])
    assert (unseen[0::2] >= 0.5).mean() > 0.9
    assert (unseen[1::2] < 0.5).mean() > 0.95
    odd = toxicity.scored(odd_documents(spark), model).toPandas()
    assert len(odd) == len(ODD_TEXTS) + 5 and odd["toxicity"].between(0, 1).all()
    unlabelled = toxicity.train(docs, labels.limit(0))
    assert (unlabelled.score(["", "any text"]) < 0.5).all()


def test_toxic_terms_that_are_each_rare_are_learnt():
    # Invented slurs, for the test only: each is in one to two per cent of the toxic texts.
    slurs = [sentence(70_000 + i, 4, "mnoprstuvz").replace(" ", "") for i in range(200)]

    def text(i, toxic):
        words = sentence(i, 60).split()
        for k in range(3 if toxic else 0):
            words.insert(20 * k, slurs[(i // 3 * 7 + 61 * k) % len(slurs)])
        return " ".join(words)

    model = toxicity.fit([text(i, i % 3 == i // 3 % 3) for i in range(6_000)], np.array([i % 3 == i // 3 % 3 for i in range(6_000)]))
    assert (model.score([text(50_000 + i, True) for i in range(300)]) >= 0.5).mean() > 0.9
    assert (model.score([text(60_000 + i, False) for i in range(300)]) < 0.5).mean() > 0.95


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows = []
    for group in range(12):
        words = sentence(group, 60 + 10 * group).split()
        for _ in range(1 + 3 * group):
            copy = list(words)
            for at in rng.integers(0, len(copy), rng.integers(0, 5)):
                copy[at] = "changed"
            rows.append((len(rows), " ".join(copy)))
    odd = [(1000 + i, text) for i, text in enumerate(ODD_TEXTS)] + [(2000, "ONE"), (2001, "two  WORDS")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string")
    sets = {}
    for key, text in rows + odd:
        words = (text or "").encode().lower().split()
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {key: low if r == high else r for key, r in root.items()}
    for tiles in ({}, {"band_tile": 5, "set_tile": 4}):
        got = {row["doc_id"]: row for row in minhash.near_duplicates(docs, **tiles).collect()}
        assert {key: row["component_id"] for key, row in got.items()} == root
        assert all(row["n_shingles"] == len(sets[key]) and row["kept"] == (root[key] == key) for key, row in got.items())


def test_near_duplicates_of_odd_rows(spark):
    docs = odd_documents(spark)
    got = minhash.near_duplicates(docs).toPandas()
    assert len(got) == docs.count()
    assert got[got["doc_id"].isna()]["kept"].all()
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_signature_estimates_similarity():
    words = sentence(9, 3000).split()
    left, right = (minhash.shingles(" ".join(w)) for w in (words[:2000], words[500:2500]))
    true = len(np.intersect1d(left, right)) / len(np.union1d(left, right))
    packed = [np.frombuffer(minhash.packed(minhash.minima(s)), np.uint64)[None] for s in (left, right)]
    assert abs(minhash.similarity(*packed)[0] - true) < 0.2
    assert minhash.similarity(packed[0], packed[0])[0] == 1


def test_sampled_pieces_decode_to_the_text(spark):
    docs = odd_documents(spark)
    got = piece_sampling.segmented(docs, tokenizer_file("piece_bpe_32k.model"))
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.decoded) for r in got.collect()), key=key) == sorted(
        ((r.doc_id, r.text or "") for r in docs.collect()), key=key
    )
    assert piece_sampling.segmented(docs.limit(0), tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_segmentations_are_drawn_by_weight_and_repeat_by_key():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        sampler = piece_sampling.PieceSampler(file.read(), sharpness=0.5)
    ids, sizes = sampler.sample(list(range(20_000)), ["the"] * 20_000)
    drawn = Counter(tuple(part) for part in np.split(ids, np.cumsum(sizes)[:-1]))
    pieces = {text.decode(errors="replace"): i for i, text in enumerate(sampler._text)}

    def ways(text):
        if not text:
            yield ()
        for end in range(1, len(text) + 1):
            if text[:end] in pieces:
                yield from ((pieces[text[:end]], *rest) for rest in ways(text[end:]))

    weight = {way: np.prod([(10.0 + i) ** -0.5 for i in way]) for way in ways(" the")}
    total = sum(weight.values())
    assert set(drawn) <= set(weight)
    for way, w in weight.items():
        assert abs(drawn[way] / 20_000 - w / total) < 0.02
    again = sampler.sample([7, 7], ["whole international", "whole international"])
    assert again[0][: again[1][0]].tolist() == again[0][again[1][0] :].tolist()
