"""Incremental merge of newly loaded rows into a table with one row per ride.

A *load* is a city's rows with the same ``load_ts``, and a *batch* is the loads in one calendar quarter. The merge log
records each merged load's row count, so loads that are new or have grown are detected regardless of their timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    first,
    greatest,
    isnull,
    lag,
    lit,
    row_number,
    struct,
    when,
    year,
    zeroifnull,
)
from pyspark.sql.types import StructType

from spokelake import schemas
from spokelake.functions.calendar import timestamp_ntz_lit
from spokelake.functions.values import fingerprint
from spokelake.operators.frames import prefilter_by_hash, with_pushdown_barrier
from spokelake.operators.rides import PRECEDENCE, RIDE_KEY, precedence_order
from spokelake.session import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
)
from spokelake.sources.batches import BatchTable, KeyedTable
from spokelake.sources.lake import Lake
from spokelake.sources.tables import read_trips

_CHANGE_TYPES = ("inserted", "updated", "unchanged")
_LOAD_KEY = ["city", "load_ts"]
_FINGERPRINT_TYPE = "struct<high: bigint, low: bigint>"
# Stored with each ride's current row: its fingerprint, the fingerprint before that row's quarter, the first load time
# and a revision number. Each revision takes precedence over earlier ones, so that number alone identifies the latest.
_METADATA_SCHEMA = f"fingerprint {_FINGERPRINT_TYPE}, before {_FINGERPRINT_TYPE}, inserted_from timestamp_ntz, revision int"
_STORED_SCHEMA = f"city string, {schemas.TRIPS_SCHEMA}, {_METADATA_SCHEMA}"
_LOG_SCHEMA = "city string, load_ts timestamp_ntz, input_rows bigint, inserted bigint, updated bigint, unchanged bigint"


def _quarter(timestamp_col: str) -> Column:
    return concat(year(timestamp_col), lit("-Q"), F.quarter(timestamp_col)).alias(
        "quarter"
    )


def _deduplicate_by_key(
    rows: DataFrame, keys: list[str], order_by: list[Column]
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(col("rank") == 1).drop("rank")


def _get_latest_revisions(rows: DataFrame) -> DataFrame:
    return _deduplicate_by_key(rows, RIDE_KEY, [desc("revision")])


def _classify_change(before: str, after: str) -> Column:
    return (
        when(isnull(before), "inserted")
        .when(col(before) != col(after), "updated")
        .otherwise("unchanged")
    )


def _build_log_entries(changes: DataFrame, loads: DataFrame) -> DataFrame:
    """Return one log entry per load, with its input row count and net count for each change type."""

    def net_count(change_type: str) -> Column:
        return (
            count_if(col("change") == change_type)
            - count_if(col("undone") == change_type)
        ).alias(change_type)

    combined = changes.unionByName(loads, allowMissingColumns=True)
    return combined.groupBy(*_LOAD_KEY).agg(
        F.max("input_rows").alias("input_rows"), *map(net_count, _CHANGE_TYPES)
    )


class MergedRides:
    """The merged rides table and its merge log. A merge is committed once it is logged."""

    def __init__(self, lake: Lake) -> None:
        self.table = KeyedTable(
            lake.spark,
            lake.path("silver", "merged_trips"),
            _STORED_SCHEMA,
            _get_latest_revisions,
        )
        self.log = BatchTable(
            lake.spark, lake.path("silver", "merged_trips_log"), _LOG_SCHEMA
        )

    def catch_up(self, trips: DataFrame) -> None:
        """Merge loads that are new or have gained rows, one batch at a time.

        Regardless of the number of pending batches, the raw rows are scanned twice (once only for load timestamps) and
        the target table once. Changes are computed for all batches together, then each batch is upserted and logged.
        """
        spark = trips.sparkSession
        first_batch_id = max(self.log.batches(), default=0) + 1
        merged_loads = (
            self.log.read()
            .groupBy(*_LOAD_KEY)
            .agg(F.max("input_rows").alias("merged_rows"))
        )
        loads = (
            trips.groupBy(*_LOAD_KEY)
            .agg(count("*").alias("input_rows"))
            .join(merged_loads, _LOAD_KEY, "left")
        )
        pending, metrics = materialize_with_metrics(
            loads.filter(col("input_rows") > zeroifnull("merged_rows")).drop(
                "merged_rows"
            ),
            "due-loads",
            loads=count("*"),
            input_rows=F.sum("input_rows"),
            earliest=F.min("load_ts"),
            quarters=collect_set(_quarter("load_ts")),
        )
        if not metrics["quarters"]:
            return
        recent = trips.filter(
            col("ride_id").isNotNull()
            & (col("load_ts") >= timestamp_ntz_lit(metrics["earliest"]))
        )
        changes = self._changes(
            prefilter_by_hash(recent, pending, _LOAD_KEY, metrics["loads"]),
            metrics["input_rows"],
            first_batch_id,
        )
        staged = BatchTable(
            spark, create_scratch_folder(spark, "changes"), changes.schema.toDDL()
        )
        staged.write(0, changes, partition_by=["quarter"])

        entries = materialize(_build_log_entries(staged.read(), pending), "tallies")
        columns = StructType.fromDDL(_STORED_SCHEMA).names
        for batch_id, quarter in enumerate(
            sorted(metrics["quarters"]), start=first_batch_id
        ):
            self.table.upsert(
                batch_id, staged.read(partitions=f"quarter={quarter}").select(columns)
            )
            self.log.write(batch_id, entries.filter(_quarter("load_ts") == quarter))

    def _changes(
        self, rows: DataFrame, row_count: int, first_batch_id: int
    ) -> DataFrame:
        """Return one row per ride and quarter, with its ``change`` type, if it takes precedence over the stored row.

        Already merged rows and late-arriving older rows therefore have no effect. If a ride's quarter was merged
        before, ``undone`` holds the previously counted change to reverse, and the whole quarter is reclassified.
        """
        incoming = _deduplicate_by_key(
            rows.withColumn("quarter", _quarter("load_ts")),
            [*RIDE_KEY, "quarter"],
            precedence_order(),
        )
        if first_batch_id > 1:
            incoming = materialize(incoming, "arriving")
        stored = self.table.read(
            before=first_batch_id,
            only=lambda df: prefilter_by_hash(df, incoming, RIDE_KEY, row_count),
        )
        stored = stored.select(
            *RIDE_KEY, struct(*stored.drop(*RIDE_KEY).columns).alias("held")
        )

        takes_precedence = isnull("held") | (
            struct(*PRECEDENCE) > struct(*(f"held.{name}" for name in PRECEDENCE))
        )
        is_same_quarter = _quarter("held.load_ts") == col("quarter")
        ride_window = Window.partitionBy(*RIDE_KEY).orderBy("load_ts")
        baseline_fingerprint = when(is_same_quarter, col("held.before")).otherwise(
            col("held.fingerprint")
        )
        upserts = incoming.join(stored, RIDE_KEY, "left").filter(takes_precedence)
        return (
            with_pushdown_barrier(
                upserts, fingerprint=fingerprint(*schemas.RIDE_FIELDS)
            )
            .withColumn(
                "before",
                coalesce(lag("fingerprint").over(ride_window), baseline_fingerprint),
            )
            .withColumns(
                {
                    "inserted_from": coalesce(
                        "held.inserted_from", first("load_ts").over(ride_window)
                    ),
                    "revision": zeroifnull("held.revision")
                    + row_number().over(ride_window),
                    "change": _classify_change("before", "fingerprint"),
                    "undone": when(
                        is_same_quarter,
                        _classify_change("held.before", "held.fingerprint"),
                    ),
                }
            )
            .drop("held")
        )

    def report(self) -> DataFrame:
        """Return the change counts and cumulative table row count for each city and quarter with merged rides."""
        inserted_counts = (
            self.table.read().groupBy("city", _quarter("inserted_from")).count()
        )
        running_total = F.sum("count").over(
            Window.partitionBy("city").orderBy("quarter")
        )
        return (
            self.log.read()
            .groupBy("city", _quarter("load_ts"))
            .agg(*(F.sum(name).alias(name) for name in _CHANGE_TYPES))
            .filter(greatest(*_CHANGE_TYPES) > 0)
            .join(inserted_counts, ["city", "quarter"], "left")
            .select(
                "city",
                col("quarter").alias("batch"),
                *_CHANGE_TYPES,
                running_total.alias("table_rows"),
            )
        )


def silver_trips_merge(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge newly loaded rows into ``silver/merged_trips`` and return a report of all merges to date.

    New rides are inserted, existing rides are updated if any field differs, and nothing is deleted.
    """
    rides = MergedRides(Lake.at(spark, lake_dir))
    rides.catch_up(read_trips(spark, data_dir))
    return rides.report()
