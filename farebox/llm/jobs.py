"""Jobs over whole tables of texts and vectors; each takes (spark, path)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.language_model import score_documents
from farebox.llm.mixing import mix_sources
from farebox.llm.near_duplicates import near_duplicates
from farebox.llm.neighbors import nearest
from farebox.llm.packing import pack_documents
from farebox.llm.personal_data import KINDS, personal_data
from farebox.llm.repeats import remove_repeats
from farebox.llm.token_counts import token_count
from farebox.llm.toxicity import ToxicityModel, labelled_sample, learn_toxicity, toxicity


def count_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Tokens of every document by greedy longest match."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return docs.select("doc_id", token_count("text", vocabulary).alias("n_tokens"))


def held_out() -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Learn toxicity from the labelled documents that aren't held out."""
    labels = spark.read.parquet(f"{path}/labels.parquet").filter(~held_out())
    return learn_toxicity(labelled_sample(spark.read.parquet(f"{path}/documents.parquet"), labels))


def score_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """Score every document for toxicity; `held_out` rows took no part in training."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity("text", toxicity_model(spark, path)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def mix_documents(spark: SparkSession, path: str) -> DataFrame:
    """Which documents to train on, how often and in which block, with no source used more than twice."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    return mix_sources(docs).select("doc_id", "source", "mix_pass", "mix_block", "mix_order")


def pack_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; one row per piece of a document."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def group_near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Group documents whose runs of five words agree to 80 % or more."""
    return near_duplicates(spark.read.parquet(f"{path}/documents.parquet"))


def remove_repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """Remove every string of 200 bytes that occurs more than once in the documents."""
    cut = remove_repeats(spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """The 20 nearest embeddings of one in twenty, by inner product."""
    return nearest(spark.read.parquet(f"{path}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def score_language(spark: SparkSession, path: str) -> DataFrame:
    """Score every document by the word sequences of the whole corpus."""
    return score_documents(spark.read.parquet(f"{path}/documents.parquet"))


def find_personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Where every document has personal data, with counts of the commonest kinds."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", personal_data("text").alias("found"))
    common = KINDS[:4]

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in common]
    return docs.select("doc_id", *counts, F.sha2(text(of(*common)), 256).alias("base_sha256"), text(F.col("found")).alias("spans"))
