"""Queries that run each operator on its full input table in a data folder, using production settings.

Each query returns a report with one row per record or piece, with checksums in place of large outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    isnull,
    lit,
    octet_length,
)

from spokelake.llm.corpus import select_id_and_text
from spokelake.llm.embedding_duplicates import embedding_components
from spokelake.llm.licenses import scan_licenses, train_license_model
from spokelake.llm.mixing import plan_mix
from spokelake.llm.near_duplicates import near_duplicate_classes
from spokelake.llm.packing import pack_documents
from spokelake.llm.quality import assess_quality
from spokelake.llm.sharding import assign_shards, assign_shard
from spokelake.llm.token_shards import read_token_shards, write_token_shards
from spokelake.llm.tokens import ID_TYPE
from spokelake.llm.warc import index_records, read_warc, write_warc
from spokelake.session import create_scratch_folder, choose_task_count
from spokelake.sources import folders

TOKENIZER_FILE = "word_bpe_49k.json"
SHARD_END_ID = 2
PACKING_END_ID = 1
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
N_SHARDS = 24
MIN_COSINE = 0.93
# Size of each record's length prefix in a shard.
_RECORD_PREFIX_BYTES = 8
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents for CPU-heavy work. A single file that may be one row group is repartitioned across all cores."""
    docs = read_table(spark, data_dir, "documents")
    size_bytes = folders.file_size(spark, f"{data_dir}/documents.parquet")
    return (
        docs
        if size_bytes is None or size_bytes > _ROW_GROUP_BYTES
        else docs.repartition(choose_task_count(spark), "doc_id")
    )


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_shard_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as grammar-compressed token shards, read them back, and summarize each document."""
    folder = f"{create_scratch_folder(spark, 'token-shards')}/shards"
    write_token_shards(
        read_table(spark, data_dir, "documents"),
        folder,
        tokenizer_path(tokenizer_dir),
        SHARD_END_ID,
    )
    n_tokens = expr(f"length(ids) div {ID_TYPE.itemsize}").alias("n_tokens")
    return read_token_shards(spark, folder).select(
        "doc_id", "start", n_tokens, crc32("ids").alias("ids_crc32")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class and flag the one to keep in each class."""
    return near_duplicate_classes(read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "kept"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages as Zstandard WARC archives, then read and summarize each record. Corrupt records fail the job."""
    archives = write_warc(
        read_table(spark, data_dir, "pages"),
        f"{create_scratch_folder(spark, 'warc')}/archives",
    )
    index = index_records(read_warc(archives))
    validated = index.filter(
        assert_true(
            isnull("error"), concat_ws(": ", "path", "offset", "error")
        ).isNull()
    )
    return validated.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license family that each document declares."""
    return scan_licenses(read_documents(spark, data_dir), train_license_model(spark))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and flag whether it passes the quality rules."""
    return assess_quality(read_documents(spark, data_dir)).drop("text_key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    plan = plan_mix(
        read_documents(spark, data_dir), SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Assign documents to equally weighted shards by id, and also report the assignment with one more shard."""
    docs = read_table(spark, data_dir, "documents")
    normalized = docs.withColumns(
        {"doc_id": col("doc_id").cast("bigint"), "text": coalesce("text", lit(""))}
    )
    sharded = assign_shards(normalized, "doc_id", [1] * n_shards)
    return sharded.select(
        "doc_id",
        (octet_length("text").cast("bigint") + _RECORD_PREFIX_BYTES).alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        assign_shard("doc_id", [1] * (n_shards + 1)).alias("grown_shard"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's embeddings by cosine similarity and flag the one to keep in each cluster."""
    return embedding_components(read_table(spark, data_dir, "embeddings"), MIN_COSINE)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into training sequences and report the position of each piece."""
    pieces = pack_documents(
        read_documents(spark, data_dir), tokenizer_path(tokenizer_dir), PACKING_END_ID
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")
