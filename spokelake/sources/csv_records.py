"""Parse compressed CSV files into records with positional string fields.

CSV dialect: fields are comma-delimited. A field starting with a double quote extends to its closing quote
and may contain commas, line breaks and escaped (doubled) quotes; other quotes, backslashes and spaces are
literal. Empty lines are skipped, missing fields are null, and extra fields are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    nullif,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from spokelake.session import choose_task_count
from spokelake.sources import archives
from spokelake.sources.csv_blocks import BLOCK_BYTES
from spokelake.sources.feeds import CsvFormat

_FIELD_AND_COMMA_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+),'


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def _fields(record: Column, n_fields: int) -> Column:
    """Split a record into an array of strings. Fields after the first ``n_fields`` may be left unsplit."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",", n_fields + 1)
    )


def _find_first_oversized_field(
    record: Column, fields: Column, csv_format: CsvFormat
) -> Column:
    oversized_flags = transform(
        F.slice(fields, 1, len(csv_format.fields)),
        lambda field: length(field) > csv_format.max_length,
    )
    position = nullif(array_position(oversized_flags, True), lit(0)).cast("int")
    return when(octet_length(record) > csv_format.max_length, position)


def read_records(
    files: DataFrame,
    csv_format: CsvFormat,
    block_bytes: int = BLOCK_BYTES,
    n_files: int = 0,
    with_lead: bool = False,
) -> DataFrame:
    """Parse the contents of ``files``, passing their other columns, including ``file_name``, through to each row.

    ``outcome`` identifies the row type:

    * 'accepted': a record with its fields, ``entry_no``, ``member`` and ``line_no``. ``n_fields`` is its field
      count, although multiple extra fields may count as one;
    * 'rejected': a record with ``reason`` 'unclosed_quote' or 'too_long', ``field_no``, and either its ``raw_text``
      or, if it is longer than a block, its ``pieces`` count;
    * 'piece': part ``piece_no`` of the ``raw_text`` of a record longer than a block;
    * 'file': one row per file, with ``error`` set if the file could not be read;
    * 'entry' and 'lead' (only if ``with_lead``): one row per CSV entry, and the ``raw_text`` of a skipped line.

    Blocks are repartitioned by uncompressed size before parsing, so a disproportionately large file is parsed and
    written across the whole cluster. Only decompressing an entry, which is not splittable, runs in a single task.
    """
    kind, record = col("kind"), col("record")
    passthrough_columns = [
        *files.drop("content", "location").columns,
        "entry_no",
        "member",
        "piece_no",
        "pieces",
        "error",
    ]
    blocks_df = archives.read_text_blocks(files, csv_format, block_bytes, n_files)
    raw_records = when(kind == "lines", split("text", "\n")).otherwise(array("text"))
    is_record = kind.isin("lines", "record")
    records_df = (
        blocks_df.filter(lit(with_lead) | ~kind.isin("entry", "lead"))
        .repartition(
            choose_task_count(files.sparkSession, n_files),
            "file_name",
            "entry_no",
            "stretch",
        )
        .select(
            *passthrough_columns,
            "kind",
            "line_no",
            posexplode(raw_records).alias("line_in_block", "record"),
        )
        .filter(~record.eqNullSafe(""))
        .withColumn("fields", when(is_record, _fields(record, len(csv_format.fields))))
        .withColumn(
            "field_no", _find_first_oversized_field(record, col("fields"), csv_format)
        )
    )
    null_markers = [lit(marker) for marker in csv_format.null_markers]
    fields = {
        name: get("fields", index) for index, name in enumerate(csv_format.fields)
    }
    reason = when(kind == "unclosed", "unclosed_quote").when(
        col("field_no").isNotNull(), "too_long"
    )
    outcome = (
        when(reason.isNotNull(), "rejected").when(is_record, "accepted").otherwise(kind)
    )
    return records_df.select(
        *passthrough_columns,
        *(
            when(~value.isin(null_markers), value).alias(name)
            for name, value in fields.items()
        ),
        (col("line_no") + col("line_in_block")).alias("line_no"),
        array_size("fields").alias("n_fields"),
        reason.alias("reason"),
        "field_no",
        when((outcome != "accepted") & isnull("pieces"), record).alias("raw_text"),
        outcome.alias("outcome"),
    )
