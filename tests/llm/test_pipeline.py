import os

import corpus_pipeline
from pyspark.sql import functions as F

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_stages_keep_columns_and_take_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    words = " ".join(f"w{i}" for i in range(80))
    # the token is made up for the test
    rows = [(1, words, "en", "a", 1), (2, words, "en", "b", 1), (2, words, "en", "b", 1), (3, "token=abcdefgh1234 end", None, None, None),
            (4, None, "en", "a", 0), (None, "no id", "en", "a", 5)]
    docs = spark.createDataFrame(rows, COLUMNS)
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["near copies"](spark, docs, folder)
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 3, 4]
    clean = stages["secrets"](spark, kept, folder)
    assert clean.columns == docs.columns and clean.where("doc_id = 3").first()["text"] == "[secret] end"
    mixed = stages["source mix"](spark, clean, folder)
    assert mixed.columns == docs.columns and mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    for name in stages:
        assert stages[name](spark, docs.limit(0), folder).collect() == []
    assert corpus_pipeline.run(spark, folder).where("NOT round_trip").count() == 0


def test_near_copies_by_text_not_id(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(80)) for c in "xyz")
    rows = [(1, one), (2, one), (2, two), (2, two), (3, two), (None, one), (None, three), (None, three)]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], COLUMNS)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, three), (1, one), (2, two)]


def test_extra_columns_pass_every_stage_whatever_their_names(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    extra = ["secrets", "_id", "_kinds", "target", "copies", "words", "row", "copy", "source_size", "size"]
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{j}" for j in range(30)), "en", "a", 1) for i in range(4)], COLUMNS)
    docs = docs.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in extra])
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert out.columns[:len(docs.columns)] == docs.columns, name
        rows = out.collect()
        assert rows and all(row[c] == f"{c}{row['doc_id']}" for row in rows for c in extra), name
