"""Jobs ``(spark, base_dir) -> DataFrame`` over the corpus tables under ``base_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.archives import read_archives, write_archives
from orderlens.llm.byte_pairs import decode_documents, encode_documents
from orderlens.llm.language_id import learn_prototypes, predict_language
from orderlens.llm.language_model import score_texts
from orderlens.llm.mixing import mix_sources, tempered_weights
from orderlens.llm.packing import pack_documents
from orderlens.llm.ranked_search import search_documents
from orderlens.llm.sharding import shard_documents
from orderlens.llm.text_dedup import near_duplicates
from orderlens.llm.token_counts import count_tokens
from orderlens.llm.vector_dedup import near_duplicate_vectors


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(modulus: int) -> Column:
    """Fold of a document, from the checksum of its id written as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 4096 tokens."""
    packed = pack_documents(read(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list every record without its payload."""
    return read_archives(write_archives(read(spark, base_dir, "pages"))).drop("url", "payload")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of unigram tokens in every document."""
    return count_tokens(read(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document by word counts and by a trained attention model; one fold in five is held out."""
    return score_texts(read(spark, base_dir, "documents"), fold(5) == 1, tokenizer_file("byte_bpe_50k.tiktoken"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, repeated and shuffled so that small sources weigh more than their size."""
    docs = read(spark, base_dir, "documents")
    return mix_sources(docs, tempered_weights(docs))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for the whole text of every hundredth document."""
    docs = read(spark, base_dir, "documents")
    queries = docs.where("doc_id % 100 = 0").select(F.col("doc_id").alias("query_id"), "text")
    return search_documents(docs, queries, k=10)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; one fold in three is held out from learning."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text", "lang", (fold(3) == 1).alias("held_out"))
    return predict_language(docs.drop("lang"), learn_prototypes(docs.where("NOT held_out"))).drop("text")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in one of 24 shards of near-equal bytes."""
    return shard_documents(read(spark, base_dir, "documents"), shards=24).select(
        "*", F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard"))


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class of every document, by sets of three-word shingles at a similarity of 0.85."""
    return near_duplicates(read(spark, base_dir, "documents"), size=3, hundredths=85)


def embedding_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every embedding, at a cosine of 0.98 within its label."""
    return near_duplicate_vectors(read(spark, base_dir, "embeddings"), cosine=0.98)


def document_round_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document and decode it again; gives token counts and checksums of ids and text."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    decoded = decode_documents(encode_documents(read(spark, base_dir, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
