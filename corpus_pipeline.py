"""From raw documents to packed training sequences.

Toxic documents go, then those that fail the quality rules or come from failing hosts, then
all but one of each group of near-duplicates; what remains is packed into sequences of 2048
tokens. Each stage is a function of (spark, docs, data_dir) and reads only what the stage before
it kept; :func:`run` writes every stage's result to the shared folder and reads it back, so a
failure costs one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.joins import bounded_broadcast
from panelcast.llm import minhash, packing, quality_rules, toxicity
from panelcast.llm.tables import stored, tokenizer_file


def _judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``judge`` keeps of ``docs``, with the columns of ``docs``.

    While it works, columns that it does not read have names that clash with none of its own.
    """
    names = [name if name in ("doc_id", "text", "source") else f"_carried_{i}" for i, name in enumerate(docs.columns)]
    return judge(docs.toDF(*names)).select(names).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text does not score as toxic, by a model learnt from the labelled ones."""
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _judged(docs, lambda rows: toxicity.scored(rows, model, keep_text=True).filter("toxicity < 0.5"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose source does."""
    return _judged(docs, quality_rules.passing)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id."""
    copies = stored(minhash.near_duplicates(docs).filter("not kept").select("doc_id"), "copies")
    return docs.join(bounded_broadcast(copies), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in training sequences, one row per piece."""
    return packing.packed_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``<data_dir>/documents.parquet``; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
