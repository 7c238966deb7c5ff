"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)``, works
on every document that the step before kept, and returns documents again; the
last returns the pieces of packed sequences. :func:`run` applies them to the
``documents`` table and writes each step's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropstream.llm import language_id, packing, pseudonyms, simhash, toxicity
from dropstream.llm.common import written
from dropstream.llm.queries import PSEUDONYM_KEY, TOXIC_FROM
from dropstream.llm.tokenize import tokenizer_file


def _kept(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id ``decided`` holds."""
    return docs.join(decided.select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a letter and those in no learned language."""
    found = language_id.identify(docs, language_id.train(docs))
    return _kept(docs, found.filter("familiar"))


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops toxic documents."""
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), ["quality", "toxic"])
    return _kept(docs, toxicity.classify(docs, model).filter(F.col("toxic_score") < TOXIC_FROM))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, the one with the smallest id."""
    found = simhash.near_duplicates(docs, words=3, most=3)
    firsts = _kept(docs, found.filter(F.col("doc_id") == F.col("component_id")))
    return firsts.dropDuplicates(["doc_id"])


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by pseudonyms and counts the characters anew."""
    replaced = pseudonyms.pseudonymise(docs, PSEUDONYM_KEY)
    return replaced.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents into sequences of 1024 ids."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, room=1024)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near-duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
