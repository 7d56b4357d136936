"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, base_dir)`` and
returns a DataFrame that is written as Parquet and read again as the next
step's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.frames import free_name
from orderlens.llm.jobs import tokenizer_file
from orderlens.llm.language_id import UNKNOWN, has_letter, learn_prototypes, predict_language
from orderlens.llm.mixing import mix_sources, tempered_weights
from orderlens.llm.packing import pack_documents
from orderlens.llm.text_dedup import near_duplicates
from orderlens.session import cut_lineage


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents without text or letters, whose language can't be told; without any known language, keep all others."""
    prototypes = learn_prototypes(docs)
    if not prototypes:
        return docs.where(has_letter("text"))
    return predict_language(docs, prototypes).where(f"lang_pred != '{UNKNOWN}'").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four in five of its five-word shingles.

    Null and blank texts are alike with nothing and stay; repeated rows stay once. An empty table gives no rows.
    """
    # Documents may lack an id or share one, so rows are told apart by numbers in the order of ids, then lengths.
    row = free_name(docs, "row_number")
    rows = cut_lineage(docs.orderBy(F.col("doc_id").cast("long").asc_nulls_last(), F.length("text"), F.xxhash64("text")).withColumn(
        row, F.monotonically_increasing_id()), "numbered")
    kept = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), size=5, hundredths=80).where("kept")
    return rows.join(kept.select(F.col("doc_id").alias(row)), row, "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])


def balance_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more than their size.

    A null source counts as one, and rows with equal id and text are drawn alike. An empty table gives no rows.
    """
    return mix_sources(docs, tempered_weights(docs)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of all documents with their places in sequences of 4096 tokens. Null and empty texts are one token long; an empty table gives no rows."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, base_dir), name)
    return docs
