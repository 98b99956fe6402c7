"""Reports on staged files, used to verify that data has arrived and will be loaded.

Each report accepts ``stages``, which points to actual folders or buckets to inspect before loading from them.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_overlap,
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    lit,
    max_by,
    replace,
    split,
    struct,
    translate,
    when,
)

from spokelake.functions.names import base_name, full_match
from spokelake.operators.frames import union_by_name
from spokelake.sources import archives
from spokelake.sources.bronze import LOAD_FAILED, LOADED, PARTIALLY_LOADED
from spokelake.sources.csv_records import read_records
from spokelake.sources.feeds import (
    FEED_BY_TABLE,
    FEEDS,
    TRIPS_JC,
    TRIPS_NY,
    WEATHER_YEAR,
    Feed,
    resolve_history_table,
    target_table,
)
from spokelake.sources.stages import (
    as_bucket_listing,
    get_bytes_column_name,
    get_latest_uploads,
    get_latest_upload_keys,
    version,
    with_checksums,
)
from spokelake.sources.tables import uses_stage_folders, read_table, read_uploads

# The files the lake requires for each layout of the weather archive.
REQUIRED_WEATHER_FILE_PATTERNS = {
    "weather_year": r".*(2024|2025|2026).csv.gz",
    "weather_station": r".*(USW00094728|USW00014734)\.csv\.gz",
}
# Leading lines that are safe to skip: comments and the trip and weather headers.
_NON_DATA_LINE_PATTERN = r"#.*|ride_id,.*|ID,.*"


def stage_listing(
    spark: SparkSession,
    data_dir: str,
    pattern: str = ".*",
    stages: Mapping[str, str] | None = None,
) -> DataFrame:
    """List the latest version of each staged file whose path matches, with size, checksum and modification time."""
    file_metadata = struct("size", "md5", col("modified_at").alias("last_modified"))
    return (
        with_checksums(
            read_uploads(spark, data_dir, stages).filter(full_match("path", pattern))
        )
        .select(
            "stage", "path", version().alias("version"), file_metadata.alias("file")
        )
        .groupBy("stage", "path")
        .agg(max_by("file", "version").alias("file"))
        .select("stage", "path", "file.*")
    )


def stage_size_by_layout(
    spark: SparkSession, data_dir: str, stages: Mapping[str, str] | None = None
) -> DataFrame:
    """Compare the total size of the required weather files in the by-year and by-station layouts, largest first.

    ``total_mb`` is in bytes despite its name. The matching files remain available in the temp view ``stage_size``.
    For a stored listing, the layout is inferred from the file path. Actual folders can have arbitrary names, so
    their layout is inferred from the stage.
    """
    if stages or uses_stage_folders(spark, data_dir, "bucket_listing"):
        listing = as_bucket_listing(read_uploads(spark, data_dir, stages))
        name = replace("listed_stage", lit("weather"), lit("by"))
    else:
        listing, name = read_table(spark, data_dir, "bucket_listing"), col("name_stage")
    union_by_name(
        listing.filter(
            (col("listed_stage") == stage) & full_match("name_stage", pattern)
        )
        for stage, pattern in REQUIRED_WEATHER_FILE_PATTERNS.items()
    ).createOrReplaceTempView("stage_size")
    layout = when(name.like("%by_year%"), "BY_YEAR").when(
        name.like("%by_station%"), "BY_STATION"
    )
    size = when(
        full_match("size", r"\d{1,15}(\.\d{0,6})?"),
        col("size").try_cast("decimal(21, 6)"),
    )
    return (
        spark.table("stage_size")
        .groupBy(layout.alias("stage"))
        .agg(F.round(F.sum(size)).cast("bigint").alias("total_mb"))
        .orderBy(desc_nulls_last("total_mb"))
    )


def file_pattern_match(
    spark: SparkSession, data_dir: str, stages: Mapping[str, str] | None = None
) -> DataFrame:
    """Show which feeds' file name patterns each staged file matches and which table it would load into."""
    file_name = base_name("path")
    return (
        read_uploads(spark, data_dir, stages)
        .select("stage", "path")
        .distinct()
        .withColumns(
            {
                "name": file_name,
                "ny": full_match(file_name, TRIPS_NY.pattern),
                "jc": full_match(file_name, TRIPS_JC.pattern),
                "weather": full_match(file_name, WEATHER_YEAR.pattern),
                "target_table": target_table(),
            }
        )
    )


def zip_member_inventory(
    spark: SparkSession, data_dir: str, stages: Mapping[str, str] | None = None
) -> DataFrame:
    """List the entries of every trip archive, flagging the CSV data entries and the first such entry."""
    uploads = read_uploads(spark, data_dir, stages)
    zips = uploads.filter(
        (col("stage") == TRIPS_NY.stage) & col("path").endswith(".zip")
    )
    return archives.list_zip_entries(
        get_latest_uploads(zips).select("path", get_bytes_column_name(uploads))
    ).drop("location")


def _get_feed_files(uploads: DataFrame) -> DataFrame:
    """Return the latest version of each feed file, with its ``stage``, ``table_name``, ``file_name`` and bytes."""
    files = get_latest_uploads(uploads.filter(target_table().isNotNull()))
    return files.select(
        "stage",
        target_table().alias("table_name"),
        col("path").alias("file_name"),
        get_bytes_column_name(uploads),
    )


def header_skip_audit(
    spark: SparkSession, data_dir: str, stages: Mapping[str, str] | None = None
) -> DataFrame:
    """Find data lines that are dropped because loads skip a fixed number of leading lines.

    Lines longer than one million characters are split across multiple rows.
    """
    files = _get_feed_files(read_uploads(spark, data_dir, stages))
    skipped_lines = archives.read_leading_lines(
        files, lambda file: FEED_BY_TABLE[file["table_name"]].format
    )
    dropped_data_lines = skipped_lines.filter(
        ~full_match("beginning", _NON_DATA_LINE_PATTERN)
    )
    return dropped_data_lines.select(
        "table_name", "file_name", "member", "line_no", col("text").alias("line")
    )


def file_layout_check(
    spark: SparkSession, data_dir: str, stages: Mapping[str, str] | None = None
) -> DataFrame:
    """Validate each CSV's header and field counts against the expected columns, which are mapped by position.

    The header is the first skipped line that names an expected column. Its ``verdict`` is 'match' if it starts with
    all expected columns in order, 'moved' if they are in other positions (which misaligns the loaded values), and
    'different' otherwise.
    """
    files = _get_feed_files(read_uploads(spark, data_dir, stages))
    return union_by_name(
        _detect_layouts(files.filter(col("stage") == feed.stage), feed)
        for feed in FEEDS
    )


def _detect_layouts(files: DataFrame, feed: Feed) -> DataFrame:
    expected_names = lit([name.lower() for name in feed.format.header])
    expected_width = len(feed.format.fields)
    is_accepted = col("outcome") == "accepted"
    header_names = col("names")
    normalized_line = translate(
        "raw_text", f'{ascii_uppercase}\ufeff" ', ascii_lowercase
    )
    verdict = (
        when(F.slice(header_names, 1, expected_width) == expected_names, "match")
        .when(F.size(array_except(expected_names, header_names)) == 0, "moved")
        .otherwise("different")
    )
    header = struct(
        col("line_no").cast("int").alias("line_no"),
        "piece_no",
        verdict.alias("verdict"),
    )
    return (
        read_records(files, feed.format, with_lead=True)
        .filter(col("outcome") != "file")
        .withColumn(
            "names", when(col("outcome") == "lead", split(normalized_line, ","))
        )
        .withColumn(
            "header", when(arrays_overlap(header_names, expected_names), header)
        )
        .groupBy("table_name", "file_name", "entry_no", "member", "header")
        .agg(
            count_if(is_accepted).alias("records"),
            count_if(is_accepted & (col("n_fields") < expected_width)).alias(
                "short_records"
            ),
            count_if(is_accepted & (col("n_fields") > expected_width)).alias(
                "long_records"
            ),
        )
        .groupBy("table_name", "file_name", "entry_no", "member")
        .agg(
            F.min("header")["line_no"].alias("header_line"),
            coalesce(F.min("header")["verdict"], lit("no_header")).alias("verdict"),
            *(
                F.sum(name).alias(name)
                for name in ("records", "short_records", "long_records")
            ),
        )
        .drop("entry_no")
    )


def pending_files(
    spark: SparkSession, data_dir: str, stages: Mapping[str, str] | None = None
) -> DataFrame:
    """List feed files that have no load attempt, were modified since the last attempt, or failed on that attempt."""
    files = get_latest_upload_keys(read_uploads(spark, data_dir, stages)).select(
        target_table().alias("table_name"),
        col("path").alias("file_name"),
        "modified_at",
    )
    attempt = struct(
        col("last_load_time").alias("time"),
        (col("status") != LOAD_FAILED).alias("succeeded"),
    )
    latest_attempts = (
        read_table(spark, data_dir, "load_history")
        .filter(col("status").isin(LOADED, PARTIALLY_LOADED, LOAD_FAILED))
        .groupBy(resolve_history_table().alias("table_name"), "file_name")
        .agg(F.max(attempt).alias("last"))
    )
    last_attempt_at = col("last.time")
    reason = (
        when(col("last").isNull(), "new")
        .when(col("modified_at") > last_attempt_at, "changed")
        .when(~col("last.succeeded"), "failed")
    )
    return (
        files.filter(col("table_name").isNotNull())
        .join(latest_attempts, ["table_name", "file_name"], "left")
        .select(
            "table_name",
            "file_name",
            reason.alias("reason"),
            "modified_at",
            last_attempt_at.alias("last_attempt"),
        )
        .filter(col("reason").isNotNull())
    )
