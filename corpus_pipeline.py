"""Turn raw documents into training tokens.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step before it
kept, and the folder of the other tables, and returns the documents it keeps, with the same columns;
the last returns token ids. ``run`` writes the result of each step before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import bpe, line_dedup, mixing, shingle_join, toxicity
from martkit.llm.filters import likely_member
from martkit.llm.queries import learnable_labels, word_vocabulary
from martkit.llm.scratch import materialise, settle

TOXIC = 0.3


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is not in ``ids``; the ids are written first, so that Spark
    knows their size and moves no texts if they fit a broadcast."""
    return docs.join(materialise(ids.select("doc_id").distinct(), "dropped-ids"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents whose toxicity is 0.3 or more, also those without an id. Of texts that share
    an id, only the toxic ones go."""

    def toxic() -> DataFrame:
        scores = toxicity.toxicity_scores(docs.select("doc_id", "text"), learnable_labels(spark, folder, "toxic"))
        return scores.where(F.col("score") >= TOXIC).select(F.col("doc_id").alias("__id"), F.col("content").alias("__content")).distinct()

    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__content"))
    gone = settle(toxic, "toxic-documents")
    # Only texts that may be toxic are moved to be compared, however many there are.
    marked = docs.withColumn("__near", likely_member(gone.select(F.col("__id").alias("doc_id"))))
    left = marked.where("__near").join(gone, same, "left_anti")
    return marked.where("NOT __near").unionByName(left).select(docs.columns)


def _shared_ids(docs: DataFrame) -> DataFrame:
    """Ids that several rows have."""
    return materialise(docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"), "shared-ids")


def _drop_equal_rows(docs: DataFrame) -> DataFrame:
    """Keep one of the rows that are equal in ``doc_id`` and ``text``; only rows that share an id are moved."""
    shared = _shared_ids(docs)
    if shared.isEmpty():
        return docs
    once = docs.join(shared, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return _without(docs, shared).unionByName(once.select(docs.columns))


def _number_texts(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """Give each text a ``__text_id`` of its own: its ``doc_id``, or a very large number for further texts
    of an id in ``shared``. Of these, rows without words are left out if another row can stand for them."""
    place = F.struct((~F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))).alias("blank"), F.xxhash64("doc_id", "text").alias("hash"))
    texts = docs.join(shared, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).withColumn("__place", place)
    texts = texts.join(texts.groupBy("doc_id").agg(F.min("__place").alias("__first")), "doc_id")
    further = F.shiftrightunsigned("__place.hash", 2) + F.lit(2**62)
    texts = texts.where("__place = __first OR NOT __place.blank").withColumn(
        "__text_id", F.when(F.col("__place") == F.col("__first"), F.col("doc_id")).otherwise(further)
    )
    texts = materialise(texts.select(*docs.columns, "__text_id"), "shared-id-texts")
    return _without(docs, shared).withColumn("__text_id", F.col("doc_id")).unionByName(texts)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one occurrence of each line; ``n_chars`` follows the text. Documents of which no line is
    left stay as empty ones. A row that is repeated with its id is dropped as a whole first."""
    left = line_dedup.remove_repeated_lines(_drop_equal_rows(docs))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones. Different texts that
    share an id are documents of their own; of equal ones, one stays."""
    shared = _shared_ids(docs)
    texts = docs.withColumn("__text_id", F.col("doc_id")) if shared.isEmpty() else _number_texts(docs, shared)

    def similar() -> DataFrame:
        groups = shingle_join.similar_texts(texts.select(F.col("__text_id").alias("doc_id"), "text"))
        return groups.where("doc_id != component_id").select(F.col("doc_id").alias("__text_id"))

    return texts.join(settle(similar, "similar-documents"), "__text_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take whole documents from all sources at their weights, some of them several times."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, their number, and the tokens written out."""
    tokens = bpe.decode(bpe.encode(docs, word_vocabulary()), word_vocabulary())
    return tokens.withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_similar_documents),
    ("source mixing", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
