"""Append-only catalog tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketmill.storage import catalog
from ticketmill.storage.files import HadoopDirectory
from ticketmill.storage.partitions import (
    PartitionValue,
    rebalance_by_partition,
    filter_partitions,
)


class AppendOnlyTable:
    """An append-only Parquet table with a declared schema."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.partition_by = partition_by
        self._folder = HadoopDirectory(spark, path)

    def create(self) -> None:
        """Create the table if it is not in the catalog, recovering any data written by an earlier session."""
        if not self.spark.catalog.tableExists(self.name):
            self._folder.create()
            catalog.register_table(
                self.spark, self.name, self.schema, self._folder.path, self.partition_by
            )
            if self.partition_by:
                self.spark.catalog.recoverPartitions(self.name)

    def exists(self) -> bool:
        """Return whether the table's directory exists."""
        return self._folder.exists()

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        if self.exists():
            self.create()
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def read_partitions(self, values: Collection[PartitionValue]) -> DataFrame:
        """Read only the given partitions, using partition pruning."""
        return filter_partitions(self.read(), self.partition_by, values)

    def read_stream(self) -> DataFrame:
        """Read the table as a stream that delivers each row once per checkpoint location."""
        self.create()
        return self.spark.readStream.table(self.name)

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table on first use."""
        self.create()
        rebalanced = rebalance_by_partition(
            df.selectExpr(*self.spark.table(self.name).columns), self.partition_by
        )
        rebalanced.write.insertInto(self.name)
