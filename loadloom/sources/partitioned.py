"""Date-partitioned Parquet tables, written in full or updated incrementally by partition."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadloom.sources.folders import Folder, Manifest
from loadloom.sources.scratch import materialize

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]


def clustered(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files; Spark splits large partitions."""
    return rows.hint("rebalance", *columns)


def write_partitioned(rows: DataFrame, table: Folder, columns: Sequence[str]) -> None:
    """Write a partitioned table, overwriting the output of any earlier call."""
    clustered(rows, columns).write.partitionBy(*columns).parquet(
        table.claim().path, "overwrite"
    )


class DatePartitionedTable:
    """A table where each update writes only the affected partitions, once each.

    It is partitioned by string columns such as ``date`` and ``hour``. Each partition has two slots,
    and a manifest records the active one. An update writes the inactive slots and then replaces
    the manifest, so it is atomic for readers. Concurrent writers are not supported.

    Set ``combine_clusters`` to skip a shuffle when merged rows are already clustered by partition.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        partition_cols: Sequence[str] = ("date",),
        combine_clusters: bool = False,
    ):
        self._spark = folder.spark
        self._schema = schema
        self._partitions = partition_cols
        self._rows = folder / "rows"
        self._combine_clusters = combine_clusters
        self._manifest = Manifest(folder / "manifest")

    def exists(self) -> bool:
        return self._manifest.get() is not None

    def read(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Read all partitions, or only those in ``touched_by``. Empty before the first write."""
        slots = self._current()["slots"]
        return self._scan(
            slots, slots if touched_by is None else self._keys_of(touched_by)
        )

    def merge(
        self, updates_df: DataFrame, merge_fn: MergeFn, batch_id: int | None = None
    ) -> None:
        """Replace the partitions in ``updates_df`` with ``merge_fn(existing_df, updates_df)``.

        The first merge writes the updates as is. If ``batch_id`` is given, the merge is skipped
        when that batch or a later one has already been committed.
        """
        manifest = self._current()
        if batch_id is not None and batch_id <= manifest["batch"]:
            return
        if manifest["slots"]:
            new_slots = self._revise(
                manifest["slots"], materialize(updates_df), merge_fn
            )
        else:
            new_slots = self._create(clustered(updates_df, self._partitions))
        last_batch_id = manifest["batch"] if batch_id is None else batch_id
        self._manifest.set(
            {"batch": last_batch_id, "slots": manifest["slots"] | new_slots}
        )

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing ones with the same keys. A key can't change partition."""
        self.merge(
            rows,
            lambda old, new: old.join(new, list(keys), "left_anti").unionByName(new),
        )

    def fill(self, rows: DataFrame) -> None:
        """Initialize the table without a shuffle; each task writes a file per partition it has."""
        if self.exists():
            raise FileExistsError(f"the table at {self._rows.path} exists already")
        self._manifest.set(self._current() | {"slots": self._create(rows)})

    def _create(self, rows: DataFrame) -> dict[str, int]:
        self._write(rows.withColumn("slot", F.lit(0)), "static")
        written_df = self._spark.read.schema(self._schema).parquet(self._rows.path)
        return dict.fromkeys(self._keys_of(written_df), 0)

    def _revise(
        self, slots: dict[str, int], updates_df: DataFrame, merge_fn: MergeFn
    ) -> dict[str, int]:
        new_slots = {key: 1 - slots.get(key, 1) for key in self._keys_of(updates_df)}
        if new_slots:
            slot = (
                self._key()
                .isin([key for key in new_slots if new_slots[key]])
                .cast("int")
            )
            merged_df = merge_fn(self._scan(slots, new_slots), updates_df)
            if not self._combine_clusters:
                merged_df = clustered(merged_df, self._partitions)
            self._write(merged_df.withColumn("slot", slot), "dynamic")
        return new_slots

    def _write(self, rows: DataFrame, overwrite_mode: str) -> None:
        writer = rows.write.partitionBy(*self._partitions, "slot")
        writer = writer.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(self._rows.claim().path, mode="overwrite")

    def _scan(self, slots: dict[str, int], keys: Iterable[str]) -> DataFrame:
        paths = [
            f"{self._rows.path}/{key}/slot={slots[key]}" for key in keys if key in slots
        ]
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._rows.path
        )
        return reader.parquet(*paths).drop("slot")

    def _current(self) -> dict:
        return self._manifest.get() or {"batch": -1, "slots": {}}

    def _key(self) -> Column:
        """Return an expression for each row's relative partition path."""
        pattern = "/".join(f"{name}=%s" for name in self._partitions)
        return F.format_string(pattern, *self._partitions)

    def _keys_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition paths, bounded by the date range rather than row count."""
        partitions_df = rows.select(*self._partitions).distinct()
        return [key for (key,) in partitions_df.select(self._key()).collect()]


def collect_distinct_dates(rows: DataFrame) -> list[str]:
    """Collect the distinct dates to the driver: one value per day, regardless of row count."""
    return [row.date for row in rows.select("date").distinct().collect()]
