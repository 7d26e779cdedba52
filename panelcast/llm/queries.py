"""The corpus operators bound to a folder of tables, with production settings.

Each job takes ``(spark, data_dir)``, reads its whole table from ``<data_dir>/<name>.parquet``
and returns one row per input row or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (
    centroids,
    collocations,
    language_id,
    minhash,
    packing,
    piece_sampling,
    quality_rules,
    repeated_passages,
    token_store,
    toxicity,
    url_filter,
    vector_links,
    warc,
)
from panelcast.llm.tables import tokenizer_file


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.packed_documents(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as read back from token-id files in document order."""
    return token_store.token_file_documents(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's archive record, as read back from the archives."""
    return warc.archived_pages(_table(spark, data_dir, "pages"))


def _part(parts: int) -> Column:
    """A document's fixed part of the corpus, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learnt from three quarters of the corpus."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(_part(4) == 2, F.lit(False))
    model = language_id.train(docs.filter(~held_out))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels of four fifths of the corpus."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(_part(5) == 0, F.lit(False))
    model = toxicity.train(docs, _table(spark, data_dir, "labels").filter(~held_out))
    scored = toxicity.scored(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's rule measures and verdict; its host is its source."""
    return quality_rules.judged(_table(spark, data_dir, "documents").select("doc_id", "text", "source")).drop("source")


# Hosts with the start of their paths; the longest rule that fits a URL decides.
BLOCKED_URLS = ["net/", "example.com/de/"]
ALLOWED_URLS = ["example.net/en/", "org/fr/"]


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL, judged by the lists of blocked and allowed ones."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judged(pages, BLOCKED_URLS, ALLOWED_URLS).drop("url")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near-duplicates, and whether it is the one to keep."""
    return minhash.near_duplicates(_table(spark, data_dir, "documents"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's links to others of its label, and its component."""
    return vector_links.linked_vectors(_table(spark, data_dir, "embeddings"))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's sampled segmentation, as the size and checksum of its ids and of the text they decode to."""
    pieces = piece_sampling.segmented(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return pieces.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        F.xxhash64("piece_ids").alias("ids_hash"),
        F.crc32(F.col("decoded").cast("binary")).alias("text_crc32"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster, its distance from the centroid and how tight the clusters are."""
    return centroids.clustered(_table(spark, data_dir, "embeddings"))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's strongest collocations of two and three words."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def novel_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that occur elsewhere too, as sizes and a digest."""
    kept = repeated_passages.without_repeated_passages(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
