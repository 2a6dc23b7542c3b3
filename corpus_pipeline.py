"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, and its result is written before the
next reads it, so a lost executor costs one stage's work at most. All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm import language_id, line_dedup, ngram_join, packing, toxicity
from ordercraft.llm.tables import table, tokenizer_file
from ordercraft.sources.store import work_dir

#: A document goes if its language is less certain than this, which is near a guess among four.
LEAST_CERTAIN = 0.3


def in_a_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with letters, in a recognised language; all, if none is labelled to learn from."""
    model = language_id.fit_on(docs)
    if not model.languages:
        return docs
    found = language_id.identify(docs, model)
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_CERTAIN)).select(docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in which no window is toxic."""
    return toxicity.score_texts(docs, toxicity.learned(spark, root)).where("predicted = 0").select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that stand elsewhere; one that has no other lines goes."""
    found = line_dedup.dedup_lines(docs).where("lines_removed = 0 or trim(text) <> ''")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near-duplicates, as one row.

    Documents are told apart by id and text together, so those without an id or with an id that
    others have too are compared like all others. One with an id comes before one without.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = ngram_join.ngram_components(keyed.select(F.col("_key").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key")
    first = keyed.select("_key", "doc_id").join(groups, "_key").groupBy("component_id").agg(F.min(order).alias("first"))
    return keyed.join(first.select("first._key"), "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every piece of a document in the training sequences."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", in_a_language),
    ("toxicity", not_toxic),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder = work_dir(spark, "corpus")
    docs = table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
