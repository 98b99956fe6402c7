"""Store a tokenized corpus as grammar-compressed shards that support full scans and random access.

A folder contains the shards and a Parquet ``manifest``, which is written last. Documents never span shards.
The shard layout is little-endian::

    header      magic, first rule symbol, counts of documents, rules and symbols, two bit widths
    documents   id, has-id flag, and exclusive end offset in tokens
    rules       two symbols each         | each section is bit-packed
    lengths     expanded length per rule | and padded to a byte boundary
    sequence    symbols                  |
    checksum    CRC-32 of all preceding bytes

In DataFrames, ``ids`` are little-endian unsigned 32-bit integers in one binary value, ready for ``numpy.frombuffer``.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    expr,
    greatest,
    least,
    sequence,
    shiftright,
    xxhash64,
)

from spokelake.llm.batches import Batches, Columns, as_binaries, map_partitions
from spokelake.llm.corpus import select_id_and_text
from spokelake.llm.grammar import Grammar, compress
from spokelake.llm.tokens import Tokens, task_encoder
from spokelake.operators.prefix_sums import with_prefix_sum
from spokelake.session import materialize
from spokelake.sources import folders
from spokelake.sources.task_files import create_file, open_file

SHARD_TOKENS = 1 << 20
_MAGIC = b"REPAIR01"
_HEADER = struct.Struct("<8sIIIIBB")
_CHECKSUM = struct.Struct("<I")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<u4")])
_MANIFEST_SCHEMA = "file string, n_docs bigint, n_tokens bigint, n_rules bigint, n_symbols bigint, bytes bigint"


class Shard(NamedTuple):
    documents: np.ndarray
    grammar: Grammar

    def to_bytes(self) -> bytes:
        grammar = self.grammar
        symbol_bits = (grammar.first_rule + len(grammar.rules)).bit_length()
        length_bits = int(grammar.lengths.max(initial=1)).bit_length()
        counts = len(self.documents), len(grammar.rules), len(grammar.sequence)
        body = (
            _HEADER.pack(_MAGIC, grammar.first_rule, *counts, symbol_bits, length_bits)
            + self.documents.tobytes()
            + _pack_bits(grammar.rules.ravel(), symbol_bits)
            + _pack_bits(grammar.lengths, length_bits)
            + _pack_bits(grammar.sequence, symbol_bits)
        )
        return body + _CHECKSUM.pack(zlib.crc32(body))

    @classmethod
    def load(cls, path: str) -> Shard:
        with open_file(path) as stream:
            content = stream.read()
        body = content[: -_CHECKSUM.size]
        checksum = content[-_CHECKSUM.size :]
        if not body.startswith(_MAGIC) or checksum != _CHECKSUM.pack(zlib.crc32(body)):
            raise ValueError(f"{path} is damaged or is no token shard")
        source = pa.BufferReader(body)
        _, first_rule, n_docs, n_rules, n_symbols, symbol_bits, length_bits = (
            _HEADER.unpack(source.read(_HEADER.size))
        )
        documents = np.frombuffer(
            source.read(n_docs * _DOCUMENT_DTYPE.itemsize), _DOCUMENT_DTYPE
        )
        rules = _unpack_bits(source, 2 * n_rules, symbol_bits).reshape(-1, 2)
        lengths = _unpack_bits(source, n_rules, length_bits)
        return cls(
            documents,
            Grammar(
                first_rule, rules, lengths, _unpack_bits(source, n_symbols, symbol_bits)
            ),
        )


def _pack_bits(values: np.ndarray, width: int) -> bytes:
    bits = np.unpackbits(
        values.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def _unpack_bits(source: pa.NativeFile, count: int, width: int) -> np.ndarray:
    packed = np.frombuffer(source.read((count * width + 7) // 8), np.uint8)
    bits = np.zeros((count, 32), np.uint8)
    bits[:, :width] = np.unpackbits(
        packed, count=count * width, bitorder="little"
    ).reshape(count, width)
    return np.packbits(bits, bitorder="little").view("<u4").astype(np.int64)


def _fill_shards(
    batches: Batches, encode: Callable[[pa.Array], Tokens], shard_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each shard's documents and token ids, ending a shard after the document that reaches ``shard_tokens``."""
    documents, chunks, n_tokens = [], [], 0
    for batch in batches:
        ids, offsets = encode(batch["text"])
        for doc_id, doc_tokens in zip(
            batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
        ):
            n_tokens += len(doc_tokens)
            documents.append((doc_id or 0, doc_id is not None, n_tokens))
            chunks.append(doc_tokens)
            if n_tokens >= shard_tokens:
                yield np.array(documents, _DOCUMENT_DTYPE), np.concatenate(chunks)
                documents, chunks, n_tokens = [], [], 0
    if documents:
        yield np.array(documents, _DOCUMENT_DTYPE), np.concatenate(chunks)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    min_count: int = 4,
) -> DataFrame:
    """Tokenize ``docs``, write them to shards in a new folder in ``doc_id`` order, and return the manifest.

    Each ``text`` is terminated by ``end_id``. Each shard holds about ``shard_tokens`` tokens and has its own grammar,
    with a rule for each pair used at least ``min_count`` times. The texts are shuffled once, to range-partition them
    by id. Task retries are idempotent: they write the same bytes to the same file names.

    A null or empty text is encoded as just ``end_id``, and an oversized text enlarges its shard. Every row is
    written, including duplicates: null ids sort last, and ties are broken by a hash of the text. Empty input
    produces an empty manifest.
    """
    spark = docs.sparkSession
    if min_count < 2:
        raise ValueError("A rule must be used at least twice.")
    if folders.exists(spark, folder):
        raise FileExistsError(folder)
    root = folders.resolve_shared_path(spark, folder)
    encode = task_encoder(spark, tokenizer_path, end_id)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        for shard_index, (documents, ids) in enumerate(
            _fill_shards(batches, encode, shard_tokens)
        ):
            grammar = compress(ids, documents["end"], min_count)
            file_name = (
                f"shard-{TaskContext.get().partitionId():08d}-{shard_index:06d}.repair"
            )
            with create_file(f"{root}/{file_name}") as stream:
                size = stream.write(Shard(documents, grammar).to_bytes())
            yield {
                "file": [file_name],
                "n_docs": [len(documents)],
                "n_tokens": [len(ids)],
                "n_rules": [len(grammar.rules)],
                "n_symbols": [len(grammar.sequence)],
                "bytes": [size],
            }

    sort_keys = asc_nulls_last("doc_id"), "tie"
    sorted_docs = (
        select_id_and_text(docs, xxhash64("text").alias("tie"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = materialize(
        map_partitions(sorted_docs, write_partition, _MANIFEST_SCHEMA), "shards"
    )
    with_prefix_sum(shards, "start", col("n_tokens"), ["file"]).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard ``file``, with its sizes and its global token offset as ``start``."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start`` and ``ids``. A corrupt shard fails the job."""
    root = folders.qualify_path(spark, folder)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            documents, grammar = Shard.load(f"{root}/{entry['file']}")
            offsets = np.concatenate([[0], documents["end"]]).astype(np.int64)
            yield {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                ),
                "start": entry["start"] + offsets[:-1],
                "ids": as_binaries(grammar.expand(0, offsets[-1]), offsets),
            }

    # Each row represents a whole file, so set the partition count explicitly instead of relying on row size.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = (
        read_manifest(spark, folder)
        .select("file", "start")
        .repartition(n_partitions, "file")
    )
    return map_partitions(
        shards, read_partition, "doc_id bigint, start bigint, ids binary"
    )


def read_token_spans(spans: DataFrame, folder: str) -> DataFrame:
    """Read the token ``ids`` for each distinct ``start`` and ``length`` in ``spans``, expanding only the rules needed.

    A span may cross document and shard boundaries. Spans are clipped to the corpus, and dropped if entirely outside it.
    """
    spark = spans.sparkSession
    root = folders.qualify_path(spark, folder)
    start = col("start")
    stop = col("start") + col("length")

    def to_bin(position: Column) -> Column:
        return shiftright(position, SHARD_TOKENS.bit_length() - 1)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        load_grammar = lru_cache(maxsize=1)(
            lambda file: Shard.load(f"{root}/{file}").grammar
        )
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids = load_grammar(row["file"]).expand(
                row["low"] - row["first"], row["high"] - row["first"]
            )
            yield {name: [row[name]] for name in ("start", "length", "low")} | {
                "ids": [ids.tobytes()]
            }

    distinct_spans = (
        spans.select(start.cast("bigint"), col("length").cast("bigint"))
        .filter("length > 0")
        .distinct()
    )
    shards = read_manifest(spark, folder).selectExpr(
        "file", "start AS first", "start + n_tokens AS after"
    )
    overlaps = (
        distinct_spans.withColumn(
            "cell", explode(sequence(to_bin(start), to_bin(stop - 1)))
        )
        .join(
            shards.withColumn(
                "cell",
                explode(sequence(to_bin(col("first")), to_bin(col("after") - 1))),
            ),
            "cell",
        )
        .withColumns({"low": greatest(start, "first"), "high": least(stop, "after")})
        .filter((col("low") < col("high")) & (col("cell") == to_bin(col("low"))))
        .sortWithinPartitions("file")
    )
    chunks = map_partitions(
        overlaps, read_partition, "start bigint, length bigint, low bigint, ids binary"
    )
    return chunks.groupBy("start", "length").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY low)").alias("ids")
    )
