"""Upserts into a partitioned Parquet table."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from riskloom.frames import collect_if_small, local_frame, union_by_name
from riskloom.sources.workspace import exists, is_complete, write_small_file

PARTITION_COLUMN = "part"
DEFAULT_BUCKETS = 16
_MAX_LISTED_PARTITIONS = 10_000


def hash_bucket(key: str, num_buckets: int = DEFAULT_BUCKETS) -> Column:
    """Build a hash partition expression for tables that have no natural date partitioning."""
    return pmod(xxhash64(key), lit(num_buckets))


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Concurrent writers are not supported.

    Each upsert appends a *delta*, so its cost is proportional to the batch size. Reads return the
    latest row per key. Every ``max_deltas`` upserts, the deltas are compacted into the affected
    partitions. These are fully staged before being published, so the next call can complete an
    interrupted publish.

    ``partition`` must map each key to the same non-null value for the lifetime of the table.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    partition: Column
    max_deltas: int = 32

    def read(self) -> DataFrame:
        """Read the table as of the last completed upsert."""
        return self._current().drop(PARTITION_COLUMN)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.recover()
        self._write(
            self._partitioned(df).hint("rebalance", PARTITION_COLUMN),
            self._rows,
            "static",
        )
        self._reset_deltas()

    def upsert(self, changes: DataFrame) -> None:
        """Insert new keys and replace the rows of existing ones. This operation is idempotent.

        ``changes`` must not contain duplicate keys.
        """
        self.recover()
        delta_id = self._count_deltas()
        changes = self._partitioned(changes).persist()
        try:
            if changes.isEmpty():
                return
            changes.hint("rebalance").write.mode("overwrite").parquet(
                self._delta(delta_id)
            )
        finally:
            changes.unpersist()
        if delta_id + 1 >= self.max_deltas:
            self.compact()

    def upsert_news(self, df: DataFrame) -> None:
        """Upsert only new or changed rows, reading just the affected partitions.

        Intended for batches in which most rows are already stored.
        """
        self.recover()
        df = self._partitioned(df)
        self.upsert(df.subtract(self._partitions_of(df)))

    def compact(self) -> None:
        """Merge all deltas into the affected partitions."""
        self.recover()
        merged = self._partitions_of(self._latest_changes())
        self._write(merged.hint("rebalance", PARTITION_COLUMN), self._staged, "static")
        self.recover()

    def recover(self) -> None:
        """Publish fully staged partitions that are not yet marked as published."""
        marker_path = f"{self._staged}/_PUBLISHED"
        if is_complete(self.spark, self._staged) and not exists(
            self.spark, marker_path
        ):
            self._write(self._scan(self._staged), self._rows, "dynamic")
            self._reset_deltas()
            write_small_file(self.spark, marker_path, b"")

    @property
    def _rows(self) -> str:
        return f"{self.path}/rows"

    @property
    def _staged(self) -> str:
        return f"{self.path}/staged"

    def _delta(self, delta_id: int) -> str:
        return f"{self.path}/deltas/{delta_id}"

    def _count_deltas(self) -> int:
        """Count committed deltas. The next upsert overwrites any partially written delta."""
        return next(n for n in count() if not is_complete(self.spark, self._delta(n)))

    def _reset_deltas(self) -> None:
        if exists(self.spark, f"{self.path}/deltas"):
            self._write(self._no_rows(), f"{self.path}/deltas", "static")

    def _partitioned(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names, self.partition.alias(PARTITION_COLUMN))

    def _no_rows(self) -> DataFrame:
        return self._partitioned(local_frame(self.spark, [], self.schema))

    def _latest_changes(self) -> DataFrame:
        deltas = [self._scan(self._delta(n)) for n in range(self._count_deltas())]
        versioned_df = union_by_name(
            delta.select(struct("*").alias("row"), lit(delta_id).alias("number"))
            for delta_id, delta in enumerate(deltas or [self._no_rows()])
        )
        grouped = versioned_df.groupBy([col("row")[key] for key in self.keys])
        return grouped.agg(max_by("row", "number").alias("latest")).select("latest.*")

    def _current(self) -> DataFrame:
        changes = self._latest_changes()
        return union_by_name(
            [
                changes,
                self._scan(self._rows).join(changes, list(self.keys), "left_anti"),
            ]
        )

    def _partitions_of(self, df: DataFrame) -> DataFrame:
        """Return the current rows of the partitions in ``df``.

        Falls back to the full table if there are too many partitions to list.
        """
        partitions = collect_if_small(
            df.select(PARTITION_COLUMN).distinct(), _MAX_LISTED_PARTITIONS
        )
        if partitions is None:
            return self._current()
        return self._current().filter(
            col(PARTITION_COLUMN).isin([row[0] for row in partitions])
        )

    def _scan(self, path: str) -> DataFrame:
        empty_df = self._no_rows()
        if not exists(self.spark, path):
            return empty_df
        return self.spark.read.schema(empty_df.schema).parquet(path)

    @staticmethod
    def _write(df: DataFrame, path: str, overwrite_mode: str) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(PARTITION_COLUMN).parquet(path)
