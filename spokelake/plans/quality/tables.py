"""Table-level checks: raw column profiling, load history reconciliation and load error trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    length,
    lit,
    posexplode,
    regexp_replace,
    when,
    zeroifnull,
)

from spokelake.functions.aggregates import most_frequent
from spokelake.functions.calendar import month_of
from spokelake.functions.names import base_name
from spokelake.operators.frames import create_local_df, union_by_name
from spokelake.sources.bronze import LOAD_FAILED
from spokelake.sources.feeds import FEEDS, resolve_history_table
from spokelake.sources.tables import read_table

_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw field of the bronze tables: nulls, exact distinct counts, lengths and encoding errors.

    Each table is scanned once and aggregated to its distinct values, which partition evenly for any column.
    """
    fields = [(feed.table, name) for feed in FEEDS for name in feed.format.fields]
    field_offsets = {
        feed.table: fields.index((feed.table, feed.format.fields[0])) for feed in FEEDS
    }
    unpivoted = union_by_name(
        read_table(spark, data_dir, feed.table)
        .select(posexplode(array(*feed.format.fields)).alias("position", "value"))
        .select((col("position") + field_offsets[feed.table]).alias("number"), "value")
        for feed in FEEDS
    )
    value, row_count = col("value"), col("count")
    profile = (
        unpivoted.groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.sum(row_count).alias("num_rows"),
            F.sum(when(value.isNull(), row_count)).alias("nulls"),
            count(value).alias("distinct_values"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
            F.sum(when(value.contains(_REPLACEMENT_CHARACTER), row_count)).alias(
                "bad_byte_rows"
            ),
        )
    )
    indexed_fields = ((index, *field) for index, field in enumerate(fields))
    field_lookup = create_local_df(
        spark, "number int, table_name string, column_name string", indexed_fields
    )
    count_cols = ["num_rows", "nulls", "distinct_values", "bad_byte_rows"]
    return (
        field_lookup.join(profile, "number", "left")
        .drop("number")
        .fillna(0, subset=count_cols)
    )


def _read_distinct_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "load_history")
        .filter(resolve_history_table().isNotNull())
        .distinct()
    )


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's row count in the load history with its row count in the target table.

    Counts are summed over all loads, so a file whose rows were replaced or compacted is reported as 'rows_missing'.
    """
    history_counts = (
        _read_distinct_history(spark, data_dir)
        .groupBy(
            resolve_history_table().alias("table_name"),
            base_name("file_name").alias("source_file"),
        )
        .agg(F.sum(zeroifnull("row_count")).alias("history_rows"))
    )
    loaded_rows = union_by_name(
        read_table(spark, data_dir, feed.table).select(
            lit(feed.table).alias("table_name"), "source_file"
        )
        for feed in FEEDS
    )
    table_counts = loaded_rows.groupBy("table_name", "source_file").agg(
        count("*").alias("table_rows")
    )
    history_rows = col("history_rows")
    table_rows = col("table_rows")
    verdict = (
        when(history_rows.isNull(), "no_history")
        .when(table_rows == history_rows, "match")
        .when(table_rows < history_rows, "rows_missing")
        .otherwise("rows_extra")
    )
    joined = history_counts.join(
        table_counts, ["table_name", "source_file"], "full"
    ).fillna({"table_rows": 0})
    return joined.withColumn("verdict", verdict)


def load_error_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's monthly load errors and most frequent error type, to detect degrading feeds.

    Messages that differ only in their numbers are treated as one type. Exact duplicate history rows count once.
    """
    count_cols = ["attempts", "failed_attempts", "row_parsed", "error_count"]
    error_type = regexp_replace("first_error_message", r"\d+", "N").alias(
        "commonest_error"
    )
    return (
        _read_distinct_history(spark, data_dir)
        .groupBy(
            resolve_history_table().alias("table_name"),
            month_of("last_load_time").alias("month"),
            error_type,
        )
        .agg(
            count("*").alias("attempts"),
            count_if(col("status") == LOAD_FAILED).alias("failed_attempts"),
            *(
                F.sum(zeroifnull(name)).alias(name)
                for name in ("row_parsed", "error_count")
            ),
        )
        .groupBy("table_name", "month")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            most_frequent("commonest_error", "attempts"),
        )
    )
