"""The keyed task table: one current row per task_id, upserted by batch and stream writers.

The table is a folder of Parquet segments, ``<location>/segment=<name>/``, each holding
record rows with their version (``_ts``, ``_partition``, ``_offset``). Reading keeps the
row with the greatest version per key, so an upsert replaces a whole row, nulls
included. Every write goes to its own segment and overwrites only that segment: a
micro-batch that runs again after a failure rewrites the same segment with the same
rows, so replays change nothing. Rows imported without a message position carry a null
version and lose to any message. ``compact`` collapses the segments into one at a new
location while the old one stays readable.

Optionally the table is also registered in the session catalog
(``CREATE TABLE IF NOT EXISTS ... USING parquet PARTITIONED BY (segment)``) with its
key in the table properties; reads then refresh the catalog entry first, so rows a
stream appended after this session first read the table are seen.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskstream.operators.keyed import latest_by_key
from taskstream.schema import KEY, RECORD_FIELDS, TABLE_FILE_SCHEMA, VERSION_FIELDS
from taskstream.workspace import path_exists


def ensure_namespace(spark: SparkSession, name: str) -> None:
    """Create a catalog namespace if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


class KeyedTable:
    """A keyed table of task records at ``location`` (optionally also a catalog table)."""

    def __init__(self, spark: SparkSession, location: str, name: str | None = None,
                 key: str = KEY, fields: Sequence[str] = RECORD_FIELDS):
        self.spark = spark
        self.location = location.rstrip("/")
        self.name = name
        self.key = key
        self.fields = tuple(fields)

    # -- definition -------------------------------------------------------------------
    def ensure(self) -> "KeyedTable":
        """Create the table if absent, leaving an existing one and its rows untouched."""
        if not self._exists():
            empty = self.spark.createDataFrame([], TABLE_FILE_SCHEMA)
            empty.write.mode("errorifexists").parquet(self._segment_path("empty"))
        if self.name:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TABLE_FILE_SCHEMA.fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}, segment string) USING parquet "
                f"PARTITIONED BY (segment) LOCATION '{self.location}' "
                f"TBLPROPERTIES ('primary_key' = '{self.key}')"
            )
        return self

    def _exists(self) -> bool:
        return path_exists(self.spark, self.location)

    def _segment_path(self, segment: str) -> str:
        return f"{self.location}/segment={segment}"

    # -- writes -----------------------------------------------------------------------
    def write_segment(self, rows: DataFrame, segment: str) -> None:
        """Write rows (record fields plus version columns) as one segment, replacing it."""
        rows.select(*[F.col(f.name).cast(f.dataType) for f in TABLE_FILE_SCHEMA.fields]).write.mode(
            "overwrite"
        ).parquet(self._segment_path(segment))

    def import_rows(self, records: DataFrame, segment: str = "import") -> None:
        """Load rows that have no message version, such as an existing table's contents."""
        self.write_segment(
            records.select(
                *self.fields,
                F.lit(None).cast("timestamp").alias("_ts"),
                F.lit(None).cast("int").alias("_partition"),
                F.lit(None).cast("long").alias("_offset"),
            ),
            segment,
        )

    def upsert(self, records: DataFrame, segment: str | None = None, version_ts: Column | None = None) -> str:
        """Upsert conformed records: each replaces the whole row of its key.

        Records without a usable key (null or '') are skipped. Several different records
        for one key within the batch resolve to one of them, whole and deterministically.
        The write time is the version, so the batch outranks older messages. Passing the
        same ``segment`` again replaces that write and keeps its first version, so a retried
        upsert leaves later writes in force.
        """
        segment = segment or f"upsert-{uuid.uuid4().hex}"
        if version_ts is None:
            version_ts = F.current_timestamp()
            if path_exists(self.spark, self._segment_path(segment)):
                written = self.spark.read.schema(TABLE_FILE_SCHEMA).parquet(self._segment_path(segment))
                micros = written.agg(F.min(F.unix_micros("_ts"))).first()[0]
                version_ts = version_ts if micros is None else F.timestamp_micros(F.lit(micros))
        usable = records.where(F.col(self.key).isNotNull() & (F.col(self.key) != ""))
        values = [f for f in self.fields if f != self.key]
        one_per_key = usable.groupBy(self.key).agg(F.max(F.struct(*values)).alias("_r")).select(
            self.key, *[F.col("_r").getField(f).alias(f) for f in values]
        )
        self.write_segment(
            one_per_key.select(
                *self.fields,
                version_ts.alias("_ts"),
                F.lit(None).cast("int").alias("_partition"),
                F.lit(None).cast("long").alias("_offset"),
            ),
            segment,
        )
        return segment

    # -- reads ------------------------------------------------------------------------
    def versions(self) -> DataFrame:
        """Every stored row version, with its version columns and segment."""
        if self.name:
            self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
            self.spark.catalog.refreshTable(self.name)
            return self.spark.table(self.name)
        return self.spark.read.schema(TABLE_FILE_SCHEMA).parquet(self.location)

    def read(self, with_version: bool = False) -> DataFrame:
        """One current row per key: the version with the greatest (_ts, _partition, _offset)."""
        columns = [f for f in self.fields if f != self.key] + (list(VERSION_FIELDS) if with_version else [])
        latest = latest_by_key(self.versions(), self.key, VERSION_FIELDS, columns)
        return latest.select(self.key, *columns)

    def compact(self, new_location: str, name: str | None = None) -> "KeyedTable":
        """Write the current rows, with their versions, as the only segment of a new table."""
        target = KeyedTable(self.spark, new_location, name, self.key, self.fields)
        target.write_segment(self.read(with_version=True), "compacted")
        if name:
            target.ensure()
        return target
