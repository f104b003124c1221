"""Readers for lookups, source extracts and watermarks, and for a folder containing all inputs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.bounded import prepare_dimension, collect_at_most
from ridelake.sources.logs import FileLog, spread
from ridelake.sources.offsets import MAX_PARTITIONS, Watermarks
from ridelake.storage.files import Location

TRIP_LOG = "trip_log"
LOG_NAMES = ("customer_log", "driver_log", TRIP_LOG)

# Schemas of the source database tables.
EXTRACT_SCHEMAS = {
    "customers": (
        "id bigint, name string, email string, country string, created_at timestamp, phone string"
    ),
    "drivers": (
        "id bigint, name string, license_number string, rating decimal(3, 2), city string, "
        "active boolean, created_at timestamp"
    ),
}
WATERMARKS_SCHEMA = "log_name string, kafka_partition int, max_offset bigint"

BROADCAST_LOOKUP_BYTES = 4 * 1024**2
DATABASE_CONNECTIONS = 16
_JDBC_FETCH_SIZE = 10_000


def read_zones(
    spark: SparkSession, path: str, broadcast_bytes: int = BROADCAST_LOOKUP_BYTES
) -> DataFrame:
    """Read the zone lookup as ``location_id``, ``zone_name`` and, if present, ``borough``.

    The column names ``LocationID`` and ``Zone`` are also accepted. The lookup gets a broadcast hint
    if its size on disk is at most ``broadcast_bytes``; a larger lookup uses a salted join.
    """
    zones = spark.read.parquet(path)
    zones = zones.withColumnsRenamed({"LocationID": "location_id", "Zone": "zone_name"})
    optional_columns = ["borough"] if "borough" in map(str.lower, zones.columns) else []
    zones = zones.select("location_id", "zone_name", *optional_columns)
    return prepare_dimension(
        zones, "location_id", Location(spark, path).size() <= broadcast_bytes
    )


def read_extracts(
    spark: SparkSession, location: str, tables: Iterable[str] = EXTRACT_SCHEMAS
) -> Mapping[str, DataFrame]:
    """Read the source tables from a JDBC URL or a Parquet path with a ``{table}`` placeholder."""
    if location.startswith("jdbc:"):
        return _JdbcTables(spark, location, tuple(tables))
    return {
        table: spark.read.schema(EXTRACT_SCHEMAS[table]).parquet(
            location.replace("{table}", table)
        )
        for table in tables
    }


def count_source_rows(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Return one row with the table's row count as ``rows``. For JDBC, the count is pushed down."""
    if isinstance(tables, _JdbcTables):
        return tables.query(f"SELECT count(*) AS n FROM {name}").selectExpr(
            "bigint(n) AS rows"
        )
    return tables[name].agg(F.count("*").alias("rows"))


class _JdbcTables(Mapping):
    """JDBC tables read in parallel, partitioned by id range with one connection per partition."""

    def __init__(self, spark: SparkSession, url: str, tables: tuple[str, ...]):
        self._spark = spark
        self._url = url
        self._tables = tables

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            raise KeyError(table)
        min_id, max_id = self.query(
            f"SELECT min(id) AS low, max(id) AS high FROM {table}"
        ).first()
        reader = self._spark.read.option("fetchsize", _JDBC_FETCH_SIZE)
        return reader.jdbc(
            self._url, table, "id", min_id or 0, max_id or 0, DATABASE_CONNECTIONS
        )

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def query(self, sql: str) -> DataFrame:
        return self._spark.read.jdbc(self._url, f"({sql}) answer")


@dataclass(frozen=True)
class InputFolder:
    """A folder containing each input as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def log(self, name: str) -> FileLog:
        return FileLog(self.spark, self.path(name))

    def records(self, log_name: str) -> DataFrame:
        """Read all records of a log, partitioned for parsing."""
        return spread(self.log(log_name).read())

    def logs(self) -> dict[str, FileLog]:
        return {name: self.log(name) for name in LOG_NAMES}

    def zones(self) -> DataFrame:
        return read_zones(self.spark, self.path("zone_lookup"))

    def extract(self, table: str) -> DataFrame:
        return self.extracts([table])[table]

    def extracts(
        self, tables: Iterable[str] = EXTRACT_SCHEMAS
    ) -> Mapping[str, DataFrame]:
        return read_extracts(self.spark, self.path("source_{table}"), tables)

    def offset_marks(self) -> DataFrame:
        """Read the silver jobs' offset watermarks, one row per log and partition."""
        return self.spark.read.schema(WATERMARKS_SCHEMA).parquet(
            self.path("offset_marks")
        )

    def marks(self) -> dict[str, Watermarks]:
        """Return the offset watermarks for each of the three logs."""
        return collect_watermarks_by_log(self.offset_marks())


def collect_watermarks_by_log(watermarks_df: DataFrame) -> dict[str, Watermarks]:
    """Collect offset watermarks to the driver so that they can be used for predicate pushdown."""
    watermarks: dict[str, dict[int, int]] = {name: {} for name in LOG_NAMES}
    for row in collect_at_most(watermarks_df, MAX_PARTITIONS, "offset marks"):
        watermarks.setdefault(row.log_name, {})[row.kafka_partition] = row.max_offset
    return watermarks
