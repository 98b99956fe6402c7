"""Read and write web pages as Zstandard-compressed WARC archives. Tasks stream the files one record at a time."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import TypeVar
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    substring_index,
    unhex,
)

from spokelake.llm.batches import BATCH_BYTES, Batches, Columns, map_partitions
from spokelake.llm.warc_format import (
    Record,
    digest_field,
    format_record,
    read_archive,
    start_archive,
)
from spokelake.operators.skew import salted_join
from spokelake.session import materialize
from spokelake.sources import folders
from spokelake.sources.task_files import create_file, open_file

Item = TypeVar("Item")

_SAMPLE_BYTES = 1 << 20
_RECORD_OVERHEAD = 1024
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_MANIFEST_SCHEMA = "file string, records bigint, bytes bigint"
_RECORD_SCHEMA = "path string, offset bigint, length bigint, headers map<string,string>, payload binary, error string"


def _take_until_size(
    sized_items: Iterable[tuple[Item, int]], limit: int
) -> Iterator[Item]:
    """Yield items until their cumulative size reaches or exceeds ``limit``."""
    for item, size in sized_items:
        yield item
        if (limit := limit - size) <= 0:
            return


def _record_id(page_id: int | None, sha1: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{sha1.hex()}').urn}>"


def _page_record(page: dict, date: str) -> bytes:
    is_revisit = page["first_id"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["sha1"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_PUNCTUATION),
        "WARC-Page-ID": page["page_id"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["first_id"], page["sha1"]) if is_revisit else None
        ),
        "WARC-Payload-Digest": digest_field(page["sha1"]),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER.format(len(page["payload"])).encode()
    return format_record(
        headers, http_header if is_revisit else http_header + page["payload"]
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    dictionary_bytes: int = 32 << 10,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder and return ``list_archives`` for it.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response
    record and the others become revisit records that reference it. Each file holds about ``file_bytes`` of
    uncompressed records and has its own dictionary. The manifest is written last, and task retries are idempotent.

    Null ``html`` becomes an empty payload, a null ``url`` becomes about:blank, and invalid URI characters are
    percent-encoded. Pages are never truncated. A null id is treated as the largest, and rows with the same id and
    payload get the same record type and record id. Empty input produces no archives.
    """
    spark = pages.sparkSession
    if folders.exists(spark, folder):
        raise FileExistsError(folder)
    root = folders.resolve_shared_path(spark, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%FT%TZ}"

    def write_partition(batches: Batches) -> Iterator[Columns]:
        records = (
            _page_record(page, date) for batch in batches for page in batch.to_pylist()
        )
        sized_records = ((record, len(record)) for record in records)
        for file_index in count():
            if not (
                samples := list(
                    _take_until_size(sized_records, min(_SAMPLE_BYTES, file_bytes))
                )
            ):
                return
            file_name = (
                f"pages-{TaskContext.get().partitionId():08d}-{file_index:05d}.warc.zst"
            )
            bytes_left = file_bytes - sum(map(len, samples))
            with create_file(f"{root}/{file_name}") as target:
                compressor, n_records = (
                    start_archive(target, samples, dictionary_bytes),
                    0,
                )
                for record in chain(
                    samples,
                    (
                        _take_until_size(sized_records, bytes_left)
                        if bytes_left > 0
                        else ()
                    ),
                ):
                    target.write(compressor.compress(record))
                    n_records += 1
                size = target.tell()
            yield {"file": [file_name], "records": [n_records], "bytes": [size]}

    payload = coalesce("html", lit("")).cast("binary")
    hashed = pages.select(
        col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        unhex(F.sha1(payload)).alias("sha1"),
    )
    duplicates = (
        hashed.filter(length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = salted_join(
        hashed,
        materialize(duplicates, "payloads"),
        "sha1",
        "copies",
        spread_by="page_id",
        how="left",
    )
    sorted_pages = joined.sortWithinPartitions("page_id", "sha1", "url")
    map_partitions(sorted_pages, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path``, ``records`` and ``bytes`` of each archive that ``write_warc`` wrote to ``folder``."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest.select(
        concat(lit(f"{folders.qualify_path(spark, folder)}/"), "file").alias("path"),
        "records",
        "bytes",
    )


def read_warc(archives: DataFrame, max_record_bytes: int = 1 << 30) -> DataFrame:
    """Read each qualified ``path`` in ``archives`` as one row per frame, with its ``offset`` and compressed ``length``.

    Valid records have ``headers`` and ``payload``, with the most common headers extracted into columns. A frame that
    fails to decompress, exceeds ``max_record_bytes``, or has an invalid record header, length or digest gets an
    ``error`` instead, and reading continues with the next record. An empty file produces no rows.
    """

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_file(path) as source:
                records = read_archive(source, max_record_bytes)
                sized_records = (
                    (record, len(record.payload or b"") + _RECORD_OVERHEAD)
                    for record in records
                )
                while chunk := list(_take_until_size(sized_records, BATCH_BYTES)):
                    yield {
                        "path": [path] * len(chunk),
                        **dict(zip(Record._fields, zip(*chunk))),
                    }

    # Each row represents a whole file, so set the partition count explicitly instead of relying on row size.
    n_partitions = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    headers = col("headers")
    return map_partitions(
        archives.select("path").dropna().repartition(n_partitions, "path"),
        read_partition,
        _RECORD_SCHEMA,
    ).withColumns(
        {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "refers_to_record": headers["warc-refers-to"],
            "url": headers["warc-target-uri"],
            "page_id": headers["warc-page-id"].try_cast("bigint"),
            "payload_digest": substring_index(headers["warc-payload-digest"], ":", -1),
        }
    )


def index_records(records: DataFrame) -> DataFrame:
    """Index the output of ``read_warc``, dropping headers and payloads and resolving each revisit to its response.

    ``payload_bytes`` is the size of the full payload, and ``refers_to`` is the response's ``page_id``. Both are null
    for a revisit whose response is missing from ``records``.
    """
    index = records.withColumn("payload_bytes", length("payload").cast("bigint")).drop(
        "headers", "payload"
    )
    index = materialize(index, "warc-index")
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = index.filter(is_revisit)
    non_revisits = index.filter(~is_revisit)
    revisit_counts = revisits.groupBy("refers_to_record").agg(
        F.count("*").alias("visits")
    )
    responses = non_revisits.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.min("page_id").alias("refers_to"),
        F.min("payload_bytes").alias("payload_bytes"),
    )
    targets = materialize(
        revisit_counts.join(responses, "refers_to_record", "left"), "revisited"
    )
    resolved = salted_join(
        revisits.drop("payload_bytes"),
        targets,
        "refers_to_record",
        "visits",
        "offset",
        how="left",
    )
    return non_revisits.unionByName(resolved.drop("visits"), allowMissingColumns=True)
