"""Catalog helpers for registering external Parquet tables and updating their locations and metadata."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType


@dataclass(frozen=True)
class TableDescription:
    """Catalog comments for a table and its columns."""

    table: str
    columns: Mapping[str, str]

    def annotate(self, df: DataFrame) -> DataFrame:
        """Add the column comments to the DataFrame's schema, so a table created from it inherits them."""
        fields = (
            StructField(f.name, f.dataType, metadata={"comment": self.columns[f.name]})
            for f in df.schema
        )
        return df.to(StructType(list(fields)))


def register_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    partition_by: str | None,
) -> None:
    """Register a directory as an external table if the table does not already exist."""
    columns_ddl = schema.toNullable().toDDL()
    partition_clause = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet {partition_clause} LOCATION ?",
        args=[location],
    )


def set_table_location(spark: SparkSession, name: str, location: str) -> None:
    """Set the location of an unpartitioned table."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION ?", args=[location])


def set_partition_locations(
    spark: SparkSession, name: str, locations: Mapping[str, str]
) -> None:
    """Set the location of each ``column=value`` partition. New partitions are added in a single statement."""
    existing_partitions = {
        row.partition for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    add_clauses, add_args = [], {}
    for index, (partition, path) in enumerate(locations.items()):
        column, _, value = partition.partition("=")
        spec = f"PARTITION (`{column}` = :value{index})"
        location = f"LOCATION :folder{index}"
        partition_args = {f"value{index}": value, f"folder{index}": path}
        if partition in existing_partitions:
            spark.sql(f"ALTER TABLE {name} {spec} SET {location}", args=partition_args)
        else:
            add_clauses.append(f"{spec} {location}")
            add_args |= partition_args
    if add_clauses:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(add_clauses)}", args=add_args)


def get_property(spark: SparkSession, name: str, key: str) -> str | None:
    """Return a table property, or None if it is not set."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(key)


def set_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    """Set a table property."""
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES (? = ?)", args=[key, value])


def describe(spark: SparkSession, name: str, description: TableDescription) -> None:
    """Update any table or column comments in the catalog that are missing or differ from ``description``."""
    if spark.catalog.getTable(name).description != description.table:
        spark.sql(f"COMMENT ON TABLE {name} IS ?", args=[description.table])
    current_comments = {
        field.name: field.metadata.get("comment") for field in spark.table(name).schema
    }
    for column, comment in description.columns.items():
        if current_comments[column] != comment:
            spark.sql(
                f"ALTER TABLE {name} ALTER COLUMN `{column}` COMMENT ?", args=[comment]
            )
