"""Build packed training sequences from raw documents: filter, deduplicate, mask secrets, mix and pack.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage reads the full output of the previous stage and is materialized as Parquet before the next one starts.
All stages but the last preserve the ``documents`` schema. The first stage drops null and empty texts; otherwise,
see each stage's operator for how it handles nulls, duplicates and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from spokelake.llm.mixing import mix_sources
from spokelake.llm.near_duplicates import drop_near_duplicates
from spokelake.llm.packing import pack_documents
from spokelake.llm.quality import drop_low_quality
from spokelake.llm.queries import (
    MAX_EPOCHS,
    PACKING_END_ID,
    SOURCE_WEIGHTS,
    read_documents,
    tokenizer_path,
)
from spokelake.llm.secret_scan import mask_secrets
from spokelake.session import build_session, materialize, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive, or fail the language check."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask plaintext and encoded secrets and recompute ``n_chars``. No documents are dropped."""
    return mask_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each document appears zero to three times."""
    return mix_sources(docs, SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into chunks that fill sequences, keeping copies of a document separate."""
    chunks_df = pack_documents(
        docs, tokenizer_path(), PACKING_END_ID, passes=MAX_EPOCHS
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("secrets", redact_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, releasing each stage's output once the next is materialized."""
    docs = read_documents(spark, sf_dir)
    previous_dfs = []
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(*previous_dfs)
        previous_dfs = [docs]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(
        arguments.output_dir, compression="zstd"
    )
