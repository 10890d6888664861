"""Training corpus pipeline: from raw documents to packed token ids, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
as Parquet and read again as the next stage's documents.  All but the last
return the columns of ``documents``; the last adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.llm import mixing, near_copies, queries, secrets, tokens, toxicity
from pagewise.llm.text import bounded_batches, read
from pagewise.sinks.tables import materialize


def _packed(docs: DataFrame, *needed: str | Column) -> DataFrame:
    """The ``needed`` columns, and all others of ``docs`` in one called row, where their names can't clash with those of an operator."""
    names = {name for name in needed if isinstance(name, str)}
    return docs.select(*needed, F.struct(*[docs[c] for c in docs.columns if c not in names]).alias("row"))


def _unpacked(packed: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns as they were, but for those ``changed``."""
    inside = packed.schema["row"].dataType.names
    return packed.select(*[changed.get(c, F.col("row")[c] if c in inside else F.col(c)).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the subword model, trained on all labels in reach, finds harmless."""
    bounded_batches(spark)
    model = toxicity.train(docs, read(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Groups join texts, not ids, so different texts under one id stay, and rows
    without an id take part; one of those is kept where no other is there.
    """
    bounded_batches(spark)
    digest = F.xxhash64("text")
    rows = materialize(docs.select("doc_id", digest.alias("digest"), near_copies.fingerprint().alias("print")), "document-fingerprints")
    # each fingerprint stands for itself, as ids can be missing or have several texts
    group = near_copies.groups(rows.select("print").distinct().select(F.col("print").alias("doc_id"), "print"))
    first = (rows.join(group.select("print", "component_id"), "print").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")).alias("first"))
             .select(F.col("first.doc_id").alias("_id"), F.col("first.digest").alias("_digest")))
    kept = docs.join(first, docs["doc_id"].eqNullSafe(first["_id"]) & (digest == first["_digest"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    clean = secrets.redacted(F.col("text"), F.col("secrets"))
    found = secrets.scan(_packed(docs, "doc_id", "text")).withColumn("text", clean)
    return _unpacked(found, docs.columns, n_chars=F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their target weights."""
    bounded_batches(spark)
    mixed = mixing.mix(_packed(docs, "doc_id", "source", mixing.word_count().alias("words")), "words")
    return _unpacked(mixed.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies")))).where("copy > 0"), docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each text's packed token ids and their number, and check that they decode to the text."""
    bounded_batches(spark)
    ranks = queries.rank_file()
    packed = docs.withColumn("token_ids", tokens.encode(ranks))
    exact = tokens.decode(ranks, "token_ids") == tokens.as_bytes("text")
    return packed.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint")).withColumn("round_trip", exact)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
