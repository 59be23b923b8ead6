"""Every operator applied to the tables of a folder, as functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm import annhash, bytepairs, jaccard, langid, linechunks, mixing, packing, pagediff, quality, resampling, topk
from corpusflow.llm.scratch import Scratch
from corpusflow.tables import read_table


def _fold(folds: int) -> Column:
    """The part of the documents, from 0, that a document's id puts it in."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document: how likely its text is of good quality.

    Labels of a fifth of the documents (``held_out``) are never used, so they
    can measure the score. ``predicted`` is 1 from a score of 0.3 on.
    """
    statistics = quality.text_statistics(read_table(spark, tables_dir, "documents"))
    statistics = Scratch(spark, "quality").save(statistics, "statistics")
    labels = read_table(spark, tables_dir, "labels").where(_fold(5) != 0)
    labels = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    model = quality.fit(statistics.join(labels, "doc_id"))
    scored = quality.scored(statistics, model)
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every page."""
    return pagediff.extract_main_text(read_table(spark, tables_dir, "pages"))


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, n_shingles, component_id``: groups of documents that share 85% of their four-word shingles."""
    return jaccard.similar_groups(read_table(spark, tables_dir, "documents"), width=4, percent=85)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: about the 20 nearest of every 20th embedding."""
    return annhash.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def drop_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without passages that a document with a smaller id has, and ``removed_bytes``."""
    return linechunks.drop_repeated_passages(read_table(spark, tables_dir, "documents"))


def largest_embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: the exact 5 largest integer products of every 50th embedding."""
    return topk.largest_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``bin_id, position, doc_id, start, length``: which part of which document goes into which training sequence.

    No sequence has parts of two near copies.
    """
    return packing.pack(read_table(spark, tables_dir, "documents"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents repeated so that large sources weigh less, in random order, with ``copy``."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, accepted`` of every document.

    The language of a quarter of the documents (``held_out``) is never used, so
    they can measure the prediction.
    """
    docs = read_table(spark, tables_dir, "documents")
    found = langid.predict(docs, langid.fit(docs.where(_fold(4) != 2)), ["doc_id"])
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def draw_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, n_features, weight, score, rank``: the twentieth of the documents that is most like the benchmark's texts has a rank."""
    return resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def encode_and_decode(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: digests of every document's token ids and of the bytes they stand for.

    ``rank_file`` defaults to the multilingual vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    ranks = bytepairs.read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = bytepairs.decode(bytepairs.encode(read_table(spark, tables_dir, "documents"), ranks), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
