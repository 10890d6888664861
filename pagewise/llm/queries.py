"""The corpus operators as jobs over a folder of Parquet tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.llm import (
    alignment,
    language,
    language_model,
    mixing,
    near_copies,
    quality,
    repeated_passages,
    secrets,
    tokens,
    top_products,
    toxicity,
    url_filter,
    whitening,
)
from pagewise.llm.text import bounded_batches, brief_shuffles, id_remainder, read
from pagewise.sinks.tables import materialize

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
             "net/fr/": "block"}


def _stepped_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors without null or non-finite components, as whole steps of 1/256."""
    return (read(spark, folder, "embeddings")
            .where("NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))")
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 other vectors with the highest product for every fiftieth vector, in steps of 1/256 per component."""
    return top_products.top_products(_stepped_vectors(spark, folder), "vec_id % 50 = 0")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page's URL: by rule, else by what ruled URLs look like."""
    return url_filter.judge(read(spark, folder, "pages"), URL_RULES)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return tokens.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """Content of a rank file."""
    return tokenizer_file(name, folder)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text they decode to."""
    bounded_batches(spark)
    ranks = rank_file()
    packed = read(spark, folder, "documents").select("doc_id", tokens.encode(ranks).alias("ids"))
    return packed.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2(tokens.decode(ranks, "ids"), 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a fifth of the ids is held out from training."""
    bounded_batches(spark)
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(id_remainder("doc_id", 5) != 0))
    return (docs.select("doc_id", F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(True)).alias("held_out"),
                        toxicity.toxicity(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest id of its group of near copies."""
    bounded_batches(spark)
    prints = materialize(read(spark, folder, "documents").select("doc_id", near_copies.fingerprint().alias("print")),
                         "document-fingerprints")
    return near_copies.groups(prints).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in each document: counts, all spans, and a digest of those of the base kinds."""
    found = secrets.scan(read(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda x: x["k"].isin([rule.kind for rule in secrets.BASE]))
    return found.select(
        "doc_id", *[F.size(F.filter("secrets", lambda x: x["k"] == rule.kind)).cast("bigint").alias(f"n_{rule.kind}")
                    for rule in secrets.BASE],
        F.sha2(secrets.written(base), 256).alias("base_sha256"), secrets.written(F.col("secrets")).alias("spans"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of each document and whether it is good enough to keep."""
    bounded_batches(spark)
    return (quality.judge(read(spark, folder, "documents"), read(spark, folder, "labels"))
            .drop("n_lines", "n_capitals", "n_marks"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages of 50 words or more that a document with a smaller id has."""
    bounded_batches(spark)
    brief_shuffles(spark)
    return repeated_passages.without_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under word counts alone and under the n-gram model; a tenth is held out."""
    bounded_batches(spark)
    brief_shuffles(spark)
    docs = read(spark, folder, "documents")
    model = language_model.train(docs.where(id_remainder("doc_id", 10) != 0))
    return language_model.score(docs, model).select(
        "doc_id", F.coalesce(id_remainder("doc_id", 10) == 0, F.lit(True)).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document gives to a mix of all sources by weight."""
    bounded_batches(spark)
    sized = materialize(read(spark, folder, "documents").select("doc_id", "source", mixing.word_count().alias("size")),
                        "document-sizes")
    return mixing.mix(sized, "size").select("doc_id", "size", "source_size", "target",
                                            (F.col("size") * F.col("copies")).alias("taken"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a fifth of the ids is held out from training."""
    bounded_batches(spark)
    docs = read(spark, folder, "documents")
    model = language.train(docs.where(id_remainder("doc_id", 5) != 0))
    return (docs.select("doc_id", F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(True)).alias("held_out"),
                        language.language(model).alias("found"))
            .select("doc_id", "held_out", F.col("found.name").alias("lang_pred"), F.col("found.score").alias("score")))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 4 leading whitened components of every vector, in steps of 1/256, with the fit's measures.

    ``deviation``, the exact squared distance from the mean times n squared, is null where a bigint can't hold it.
    """
    vectors, size = whitening.padded(_stepped_vectors(spark, folder))
    model, error = whitening.fit(vectors, size)
    sums = F.array(*[F.lit(int(value)).cast("bigint") for value in model.sums])
    apart = F.zip_with("vector", sums, lambda x, total: x.cast("decimal(20,0)") * model.n - total)
    square = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda found, x: (found + x * x).cast("decimal(38,0)"))
    return (vectors.select("vec_id", square.try_cast("bigint").alias("deviation"), F.posexplode(whitening.whitened(model)).alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(F.array(*map(F.lit, model.explained)), "place").alias("explained"),
                    F.lit(error).alias("identity_error")))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens of each document line up, and how usual its links are in all documents."""
    bounded_batches(spark, "1m")
    byte_level, pieces = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = materialize(
        read(spark, folder, "documents").select("doc_id", alignment.align(byte_level, pieces).alias("found"))
        .select("doc_id", "found.n_a", "found.n_b", (F.octet_length("found.links") / 8).cast("bigint").alias("n_links"),
                F.when(F.col("found.groups") == "", "").otherwise(F.sha2("found.groups", 256)).alias("groups_sha256"),
                "found.links"), "token-links")
    usual = alignment.link_counts(alignment.count_pairs(aligned)).alias("usual")
    # the bytes of no token are empty, so every common end closes one group and makes one link
    return aligned.select("*", usual).select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links",
                                             "usual.n_best", "usual.count_sum", "groups_sha256")
