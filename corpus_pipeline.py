"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, path), where docs is what the stage before it
kept and path is the folder of the other tables. All but the last return the
columns of documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.jobs import toxicity_model
from farebox.llm.mixing import mix_sources
from farebox.llm.near_duplicates import near_duplicates
from farebox.llm.packing import pack_documents
from farebox.llm.repeats import remove_repeats
from farebox.llm.toxicity import toxicity

#: What a text with words matches: anything but white space.
WORD = r"(?U)[^\s\x1c-\x1f]"


def drop_toxic(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keep documents with a toxicity score below one half."""
    return docs.filter(toxicity("text", toxicity_model(spark, path)) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id.

    Rows without a doc_id come last in their group, and repeated rows are near
    duplicates of each other.
    """
    # A number made from the row itself is the same whenever it is made again, so the texts needn't be kept for it.
    number = F.xxhash64("doc_id", "text")
    row = number.alias("row")
    classes = near_duplicates(docs.select(number.alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "class_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = docs.select(row, "doc_id").distinct().join(classes.distinct(), "row").groupBy("class_id").agg(first.alias("row"))
    # Copies of a row share its number. One of them stays, or all if they have no words, as these are near duplicates of nothing.
    copy = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    wordless = ~F.coalesce(F.col("document.text").rlike(WORD), F.lit(False))
    return (docs.select(F.struct("*").alias("document"), row).join(kept, "row", "left_semi")
            .withColumn("copy", copy).filter((F.col("copy") == 1) | wordless).select("document.*"))


def cut_repeats(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts; documents without any stay as they are."""
    cut = remove_repeats(docs, whole_characters=True).withColumn("text", F.when(F.col("n_removed") == 0, F.col("text"))
                                                                 .otherwise(F.col("kept").cast("string")))
    n_chars = F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)
    return cut.withColumn("n_chars", n_chars).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Repeat documents of small sources, at most twice, and leave none out."""
    return mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens, one row per piece."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """All stages over the documents in `path`; each result is written and read again.

    The tables go to a new folder under spark.checkpoint.dir, where they stay
    for inspection.
    """
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, path).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
