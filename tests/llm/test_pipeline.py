import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_drop_rows(spark, documents):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.materialise(stage(spark, docs, folder), "stage")
        assert left.dtypes == documents.dtypes, name
        assert left.select("doc_id").distinct().count() <= docs.count()
        docs = left
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == docs.count() and tokens.where("n_tokens = 0").count() == 0


def test_one_of_similar_and_repeated_rows_stays(spark, documents):
    text = " ".join(f"word{i}" for i in range(100))
    made = spark.createDataFrame(
        [(-1, text, None, None, 1), (-1, text, None, None, 1), (-2, f"{text} more", None, None, 1), (-3, None, None, None, None)],
        documents.schema,
    )
    left = corpus_pipeline.drop_similar_documents(spark, made, "")
    assert sorted(r.doc_id for r in left.collect()) == [-3, -2]


def test_repeated_rows_and_shared_ids_keep_their_texts(spark, documents):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in ("first", "second", "third")]
    # Made-up rows: one is there four times, and two texts share an id.
    made = [(-1, texts[0], "en", "made", 1)] * 4 + [(-2, texts[1], "en", "made", 1), (-2, texts[2], "en", "made", 1), (-2, "", "en", "made", 0)]
    docs = documents.unionByName(spark.createDataFrame(made, documents.schema)).repartition(3)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialise(stage(spark, docs, folder), "stage")
        if name == "n-gram Jaccard join":
            assert sorted((r.doc_id, r.text) for r in docs.where("doc_id < 0").collect()) == [
                (-2, texts[1]), (-2, texts[2]), (-1, texts[0])
            ]
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in tokens.where("doc_id < 0 AND n_tokens > 0").collect()} == {-1, -2}


def test_toxic_rows_without_id_go(spark, documents, monkeypatch):
    # Made-up texts; "blargh" stands for an insult.
    made = [(i, f"plain words number{i % 7} here" + " blargh" * (i % 2), None, None, 1) for i in range(200)]
    made += [(None, "blargh blargh", None, None, 1), (None, "plain words", None, None, 1), (500, "blargh blargh", None, None, 1), (500, "plain words", None, None, 1)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, label int")
    monkeypatch.setattr(corpus_pipeline, "learnable_labels", lambda *_: labels)
    monkeypatch.setattr(corpus_pipeline.toxicity, "DISCOUNT", 0.5)
    left = corpus_pipeline.drop_toxic(spark, spark.createDataFrame(made, documents.schema), "")
    assert sorted((r.doc_id or -1, r.text) for r in left.where("doc_id IS NULL OR doc_id = 500").collect()) == [
        (-1, "plain words"), (500, "plain words")
    ]


def test_extra_columns_and_empty_tables_pass_all_stages(spark, documents):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    extra = {name: F.lit(i) for i, name in enumerate(("content", "place", "first", "text_id", "shard", "item", "label"))}
    # Two different texts share an id, which takes the longest way through the stages.
    docs = documents.limit(300).unionByName(documents.limit(300).withColumn("text", F.reverse("text")).where("doc_id % 50 = 0"))
    for made in (docs.withColumns(extra), documents.limit(0).withColumns(extra)):
        left = made
        for name, stage in corpus_pipeline.STAGES[:-1]:
            left = corpus_pipeline.materialise(stage(spark, left, folder), "stage")
            assert left.dtypes == made.dtypes, name
        tokens = corpus_pipeline.STAGES[-1][1](spark, left, folder)
        assert (tokens.count() > 0) == (made.count() > 0)
