"""The corpus pipeline on documents made up for the test, and the queries' columns."""

from __future__ import annotations

import re

import corpus_pipeline
from panelcast.llm import queries
from tests.llm.corpus import ODD_TEXTS, sentence


def write_corpus(spark, folder, texts, extra="toxicity double, host_failed int, n_words int, `Component_id` string"):
    names = re.findall(r"`?(\w+)`? \w+", extra)
    docs = spark.createDataFrame([(i, text, f"h{i % 7}") for i, text in enumerate(texts)], "doc_id long, text string, source string")
    docs = docs.selectExpr("*", "'en' as lang", *[f"cast(doc_id as string) as `{name}`" for name in names])
    docs.write.parquet(f"{folder}/documents.parquet")
    # Every tenth text is marked as toxic; these hold invented words for it.
    docs.selectExpr("doc_id", "cast(doc_id % 10 = 0 as int) as toxic").write.parquet(f"{folder}/labels.parquet")
    return docs


def test_stages_drop_what_they_should_whatever_the_columns_are_called(spark, tmp_path):
    texts = []
    for i in range(600):
        words = sentence(i, 60, "abcdefghijk").split()
        if i % 10 == 0:
            words[::6] = ["zzgrumpfz", "xwortzelx", "yuckblaffy", "vvschmuzv", "qqpfuiq"] * 2
        texts.append(" ".join(words))
    texts[501] = texts[1]
    texts[502] = texts[2].replace(" ", "  ") + " more"
    texts[503] = "too short"
    docs = write_corpus(spark, str(tmp_path), texts + ODD_TEXTS[:-1])
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    rows = {row["doc_id"]: row for row in kept.collect()}
    assert all(row["text"] == (texts + ODD_TEXTS)[i] and row["toxicity"] == row["n_words"] == str(i) for i, row in rows.items())
    clean = {i for i in range(600) if i % 10} - {501, 502, 503}
    assert len(clean & set(rows)) >= 0.99 * len(clean)
    assert sum(i % 10 == 0 for i in range(600) if i in rows) <= 3
    assert not {501, 502, 503} & set(rows)
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(packed["doc_id"]) == set(rows)


def test_an_empty_corpus_gives_nothing(spark, tmp_path):
    write_corpus(spark, str(tmp_path), [None])
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tmp_path}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/empty/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0


def test_texts_without_letters_have_no_language(spark, tmp_path):
    write_corpus(spark, str(tmp_path), [sentence(i, 30) for i in range(50)] + ["²", "½ ① 12", "", None, "é"])
    found = queries.document_languages(spark, str(tmp_path)).toPandas().set_index("doc_id")["lang_pred"]
    assert found[50:54].eq("und").all() and found.drop(range(50, 54)).eq("en").all()
