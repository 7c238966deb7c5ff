"""Ready jobs over a folder of corpus tables, each a function of ``(spark, data_dir)``.

``documents`` holds ``doc_id, text, lang, source, n_chars``; ``labels`` holds
``doc_id, quality, toxic``; ``embeddings`` holds ``vec_id, embedding``;
``conversations`` holds ``conv_id, turn, role, text``.
Vocabulary files are taken from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropstream.config import run_dir
from dropstream.llm import (
    bpe, filter_audit, language_id, metric_tree, ngram_trie, packing, prefix_trie, pseudonyms, simhash, syncmers,
    token_files, toxicity, vector_links,
)
from dropstream.llm.common import in_fold
from dropstream.llm.tokenize import tokenizer_file

#: Pseudonyms stay linked between runs that use the same key. A real corpus needs a secret one.
PSEUDONYM_KEY = "corpus-pseudonyms"
TOXIC_FROM = 0.5


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four folds out of five."""
    docs = _documents(spark, data_dir)
    model = language_id.train(docs.filter(~in_fold("doc_id", 0)))
    found = language_id.identify(docs, model)
    return found.select("doc_id", in_fold("doc_id", 0).alias("held_out"), "lang_pred", "score")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's ids and of the text decoded from them."""
    path = tokenizer_file("byte_bpe_50k.json")
    both = bpe.encode(_documents(spark, data_dir), path, decoded=True)
    return both.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(_documents(spark, data_dir), words=3, most=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between embeddings at a cosine of 0.9 or more; one of each group is kept."""
    found = vector_links.linked_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), cosine=0.9)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def fingerprints_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close each document's fingerprint stays to that of an edited copy."""
    found = syncmers.compare_edits(_documents(spark, data_dir))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 ids."""
    return packing.pack(_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), end_id=0, room=1024)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality and toxicity scores, and whether it counts as toxic."""
    docs = _documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.train(docs, labels, ["quality", "toxic"])
    return toxicity.classify(docs, model).withColumn("toxic", F.col("toxic_score") >= TOXIC_FROM)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents read back from Huffman-coded token files, with a checksum of their ids."""
    path = run_dir(spark, "token-files")
    token_files.write(_documents(spark, data_dir), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by keyed pseudonyms."""
    return pseudonyms.pseudonymise(_documents(spark, data_dir), PSEUDONYM_KEY).select("doc_id", "text", "n_replaced")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of each document, learned from four folds out of five."""
    return ngram_trie.score(_documents(spark, data_dir), in_fold("doc_id", 1))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source, in every order."""
    return filter_audit.audit(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth one."""
    found = metric_tree.top_products(spark.read.parquet(f"{data_dir}/embeddings.parquet"), queries_every=100, k=10)
    return found.withColumnRenamed("id", "vec_id")


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of conversations that share their first turns, and what sharing saves."""
    return prefix_trie.prefix_nodes(prefix_trie.rebuilt_turns(spark.read.parquet(f"{data_dir}/conversations.parquet")))
