"""Plain Parquet catalog tables that support overwrites and upserts.

Parquet has no ``MERGE``, and an in-place overwrite loses data if the job fails partway through. Each
change is therefore staged in a new *release* directory, committed with a marker file, and only then
published to the catalog. Superseded files remain until expired. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketmill.operators.joins import filter_by_keys
from ticketmill.operators.sizing import fits_broadcast
from ticketmill.storage import catalog
from ticketmill.storage.files import HadoopDirectory
from ticketmill.storage.partitions import (
    PartitionValue,
    rebalance_by_partition,
    filter_partitions,
    format_partition_name,
    get_partition_values,
)
from ticketmill.storage.scratch import materialize

_RELEASE_PREFIX = "release-"
_COMPLETION_MARKER = "_complete.json"
_RELEASE_PROPERTY = "ticketmill.release"

# Up to this many partitions, every task can write a reasonably sized file to each, so no shuffle is needed.
_FEW_PARTITIONS_THRESHOLD = 8


class DuplicateKeyError(ValueError):
    """Raised when upsert input contains duplicate keys, making the row to store ambiguous."""


class Table:
    """A table that can be overwritten or upserted by key.

    With ``partition_by`` (an integer or date column), a change rewrites only the affected partitions
    and leaves the files of the others untouched.
    """

    def __init__(
        self, spark: SparkSession, name: str, path: str, partition_by: str | None = None
    ):
        self.spark = spark
        self.name = name
        self.partition_by = partition_by
        self._folder = HadoopDirectory(spark, path)
        self._published = ""
        self._own_releases: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has a committed release."""
        self._publish_pending()
        return bool(self._published)

    def read(self) -> DataFrame:
        """Read the current rows from the catalog by table name."""
        self._publish_pending()
        return self.spark.table(self.name)

    def read_partitions(self, values: Collection[PartitionValue]) -> DataFrame:
        """Read the given partitions, pruning all others."""
        return filter_partitions(self.read(), self.partition_by, values)

    def last_batch(self) -> int | None:
        """Return the last committed ``batch_id``, which lets a job detect an already processed batch."""
        return self._marker(self._published)["batch_id"] if self.exists() else None

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.overwrite(self.spark.createDataFrame([], schema))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite all rows, creating the table if it does not exist."""
        release = self._stage(df)
        self._complete(release, df.schema, self._partition_homes())

    def overwrite_partitions(
        self,
        values: Collection[PartitionValue],
        df: DataFrame,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, whose rows must belong to those partitions or to new ones."""
        release = self._stage(
            df, gather=not 0 < len(values) <= _FEW_PARTITIONS_THRESHOLD
        )
        self._complete(
            release,
            df.schema,
            (format_partition_name(self.partition_by, value) for value in values),
            batch_id,
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        keys_checked: bool = False,
        when_staged: Callable[[], None] = lambda: None,
    ) -> None:
        """Replace existing rows that match ``df`` on ``keys`` and insert the rest.

        Key matching is null-safe, and unmatched existing rows are retained. Creates the table if needed.
        Duplicate keys raise :class:`DuplicateKeyError`; set ``keys_checked`` to skip the check when keys
        are known to be unique. ``when_staged`` is called after ``df`` is staged, before the table changes.
        """
        release = self._stage(df)
        incoming_df = self._staged(release, df.schema)
        if not keys_checked:
            duplicate = (
                incoming_df.groupBy(*keys)
                .agg(F.expr("count(*) AS _copies"))
                .filter("_copies > 1")
                .first()
            )
            if duplicate:
                raise DuplicateKeyError(
                    f"upsert into {self.name} repeats a key: {duplicate.asDict()}"
                )
        when_staged()
        self._complete(
            release,
            df.schema,
            self._carry_over(release, incoming_df, incoming_df.select(*keys)),
        )

    def replace_groups(self, group_keys_df: DataFrame, df: DataFrame) -> None:
        """Delete existing rows that match ``group_keys_df`` on all of its columns, and insert ``df``."""
        release = self._stage(df)
        incoming_df = self._staged(release, df.schema)
        self._complete(
            release, df.schema, self._carry_over(release, incoming_df, group_keys_df)
        )

    def describe(self, description: catalog.TableDescription) -> None:
        """Ensure the table and column descriptions are set in the catalog."""
        self._publish_pending()
        catalog.describe(self.spark, self.name, description)

    def superseded_folders(self) -> list[str]:
        """List release directories that no longer hold current data, for a retention job to expire."""
        self._publish_pending()
        active_releases = set(self._partition_homes().values())
        superseded = (
            release
            for release in self._releases()
            if release < self._published and release not in active_releases
        )
        return [self._folder.child(release) for release in superseded]

    def expire_superseded(self) -> None:
        """Delete superseded files written by this instance. Readers of older releases must have finished.

        Files from earlier runs are never deleted here; use :meth:`superseded_folders` to list them.
        """
        if not self._own_releases:
            return
        self._publish_pending()
        release_by_partition = self._partition_homes()
        for release in sorted(
            release for release in self._own_releases if release < self._published
        ):
            if release not in release_by_partition.values():
                self._folder.remove(release)
                self._own_releases.remove(release)
            for partition in self._folder.entries(release):
                if release_by_partition.get(partition, release) != release:
                    self._folder.remove(f"{release}/{partition}")

    def _stage(self, df: DataFrame, gather: bool = True) -> str:
        """Write ``df`` to a new release directory, numbered after any left by an interrupted job."""
        if self.exists() and dict(self.spark.table(self.name).dtypes) != dict(
            df.dtypes
        ):
            raise ValueError(
                f"the columns {df.dtypes} do not match those of {self.name}"
            )
        latest_number = max(
            (
                int(release.removeprefix(_RELEASE_PREFIX))
                for release in self._releases()
            ),
            default=0,
        )
        release = f"{_RELEASE_PREFIX}{latest_number + 1:09d}"
        self._own_releases.add(release)
        self._write(release, df, gather)
        return release

    def _staged(self, release: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._folder.child(release))

    def _write(self, release: str, df: DataFrame, gather: bool = True) -> None:
        writer = (rebalance_by_partition(df, self.partition_by) if gather else df).write
        writer.parquet(
            self._folder.child(release), mode="append", partitionBy=self.partition_by
        )

    def _carry_over(
        self, release: str, incoming_df: DataFrame, replaced_keys_df: DataFrame
    ) -> list[str]:
        """Copy existing rows that are not being replaced into the release; return the rewritten partitions."""
        if not self.exists():
            return []
        existing_df, affected_partitions = self.read(), set()
        if column := self.partition_by:
            replaced_df = (
                replaced_keys_df
                if column in replaced_keys_df.columns
                else filter_by_keys(existing_df, replaced_keys_df, "left_semi")
            )
            affected_partitions = get_partition_values(
                incoming_df.select(column).union(replaced_df.select(column)), column
            )
            existing_df = filter_partitions(existing_df, column, affected_partitions)
        retained_df = _exclude_replaced_keys(existing_df, replaced_keys_df).selectExpr(
            *incoming_df.columns
        )
        self._write(
            release,
            retained_df,
            gather=len(affected_partitions) > _FEW_PARTITIONS_THRESHOLD,
        )
        return [format_partition_name(column, value) for value in affected_partitions]

    def _complete(
        self,
        release: str,
        schema: StructType,
        partitions: Iterable[str],
        batch_id: int | None = None,
    ) -> None:
        """Commit a release, creating an empty directory for each listed partition that has no rows."""
        batch_id = self.last_batch() if batch_id is None else batch_id
        for partition in partitions:
            self._folder.create(f"{release}/{partition}")
        self._folder.write_json(
            f"{release}/{_COMPLETION_MARKER}",
            {"schema": schema.jsonValue(), "batch_id": batch_id},
        )
        self._publish_pending()

    def _publish_pending(self) -> None:
        """Point the catalog at the latest committed release, including one left by an interrupted job."""
        latest_release = next(
            filter(self._is_complete, reversed(self._releases(after=self._published))),
            None,
        )
        if latest_release is None:
            return
        spark, name = self.spark, self.name
        is_registered = spark.catalog.tableExists(name)
        catalog_release = (
            catalog.get_property(spark, name, _RELEASE_PROPERTY)
            if is_registered
            else None
        )
        if catalog_release == latest_release:
            spark.catalog.refreshTable(name)
        else:
            location = (
                self._folder.path
                if self.partition_by
                else self._folder.child(latest_release)
            )
            if not is_registered:
                schema = StructType.fromJson(self._marker(latest_release)["schema"])
                catalog.register_table(spark, name, schema, location, self.partition_by)
            if self.partition_by:
                release_by_partition = self._partition_homes(
                    after=catalog_release or ""
                )
                locations = {
                    partition: self._folder.child(f"{release}/{partition}")
                    for partition, release in release_by_partition.items()
                }
                catalog.set_partition_locations(spark, name, locations)
            elif is_registered:
                catalog.set_table_location(spark, name, location)
            catalog.set_property(spark, name, _RELEASE_PROPERTY, latest_release)
        self._published = latest_release

    def _partition_homes(self, after: str = "") -> dict[str, str]:
        """Map each partition to its latest committed release, considering only releases newer than ``after``."""
        if not self.partition_by:
            return {}
        prefix = f"{self.partition_by}="
        releases = filter(self._is_complete, self._releases(after))
        return {
            name: release
            for release in releases
            for name in self._folder.entries(release)
            if name.startswith(prefix)
        }

    def _releases(self, after: str = "") -> list[str]:
        return [
            name
            for name in self._folder.entries()
            if name.startswith(_RELEASE_PREFIX) and name > after
        ]

    def _is_complete(self, release: str) -> bool:
        return self._folder.exists(f"{release}/{_COMPLETION_MARKER}")

    def _marker(self, release: str) -> dict:
        return self._folder.read_json(f"{release}/{_COMPLETION_MARKER}")


def _exclude_replaced_keys(
    existing_df: DataFrame, replaced_keys_df: DataFrame
) -> DataFrame:
    """Return the existing rows whose key is not in ``replaced_keys_df``.

    A load with too many keys to broadcast is usually a rebuild that retains few existing rows. In that
    case the retained keys are computed first, to avoid shuffling the other columns of the whole table.
    """
    if fits_broadcast(replaced_keys_df):
        return filter_by_keys(existing_df, replaced_keys_df, "left_anti")
    retained_keys_df = materialize(
        filter_by_keys(
            existing_df.select(*replaced_keys_df.columns), replaced_keys_df, "left_anti"
        ),
        "survivors",
    )
    return filter_by_keys(existing_df, retained_keys_df, "left_semi")
