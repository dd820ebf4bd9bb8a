"""A catalog schema and the directory that stores its tables."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ticketmill.session import configure
from ticketmill.storage.files import HadoopDirectory
from ticketmill.storage.logs import AppendOnlyTable
from ticketmill.storage.scratch import shared_root, make_unique_name
from ticketmill.storage.tables import Table


class Warehouse:
    """Provides access to the tables of one schema, which is created on initialization if it does not exist."""

    def __init__(self, spark: SparkSession, schema: str, path: str):
        self.spark = configure(spark)
        self.schema = _validate_identifier(schema)
        self.folder = HadoopDirectory(spark, path)
        self._tables: list[Table] = []
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION ?",
            args=[self.folder.path],
        )

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        schema = make_unique_name(label)
        return cls(spark, schema, f"{shared_root(spark)}/{schema}")

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return a handle to the updatable table ``name``, which is created on first write."""
        self._tables.append(
            Table(
                self.spark, self._qualified(name), self.folder.child(name), partition_by
            )
        )
        return self._tables[-1]

    def expire_superseded(self) -> None:
        """Apply retention to all tables, deleting files that this run wrote and has since superseded."""
        for table in self._tables:
            table.expire_superseded()

    def log(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> AppendOnlyTable:
        """Return a handle to the append-only table ``name``, which is created on first write."""
        return AppendOnlyTable(
            self.spark,
            self._qualified(name),
            self.folder.child(name),
            schema,
            partition_by,
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, stored alongside the tables it writes."""
        return self.folder.child(f"_checkpoints/{_validate_identifier(stream_name)}")

    def _qualified(self, name: str) -> str:
        return f"{self.schema}.{_validate_identifier(name)}"


def _validate_identifier(name: str) -> str:
    """Allow only letters, digits and underscores, since names are interpolated into SQL and paths."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain schema or table name: {name!r}")
    return name
