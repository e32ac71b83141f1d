"""Small-file compaction for tables written by a streaming sink.

Every micro-batch adds a file to each partition it writes to, and late data keeps adding files to
old partitions. Spark's file sink tracks its files in a metadata log that only the stream may
modify, so compacted files go to a separate folder and a manifest records which sink files they
replace. The manifest swap is the only step visible to readers, and the stream never has to stop.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.session import parallelism
from loadloom.sources.folders import Folder, Manifest
from loadloom.sources.scratch import ScratchTable

MAX_FILE_ROWS = 1_000_000


@dataclass(frozen=True)
class CompactionResult:
    """The number of ``partitions`` rewritten and ``files`` produced by a compaction.

    ``replaced`` lists the files and folders that reads started after the compaction no longer open.
    """

    partitions: int = 0
    files: int = 0
    replaced: Sequence[str] = ()


@dataclass(frozen=True)
class _Snapshot:
    """The active and replaced sink files, and the generation of each compacted partition."""

    appended: list[str]
    replaced: list[str]
    generations: dict[str, str]


class StreamingSinkTable:
    """A partitioned Parquet sink combined with the compacted files that replace some of its files.

    Partition values must be valid in a path without escaping, such as dates and hours. Only one
    compaction may run at a time, but it can run concurrently with the stream and any readers.
    """

    def __init__(
        self,
        sink_folder: Folder,
        compacted_folder: Folder,
        schema: str,
        partition_cols: Sequence[str],
    ):
        self._spark = sink_folder.spark
        self._sink = sink_folder
        self._merged = compacted_folder / "rows"
        self._schema = schema
        self._partitions = list(partition_cols)
        self._manifest = Manifest(compacted_folder / "manifest")

    def read(self) -> DataFrame:
        """Return every row committed by the stream exactly once."""
        if self._manifest.get() is None:
            return self._sink_rows()
        return self._scan(self._snapshot()).drop("_file", "_row")

    def file_counts(self) -> DataFrame:
        """Count the ``files`` and ``rows`` in each partition."""
        by_partition = self._file_sizes(self._snapshot()).groupBy(*self._partitions)
        return by_partition.agg(
            F.count("*").cast("int").alias("files"), F.sum("rows").alias("rows")
        )

    def compact(
        self, max_file_rows: int = MAX_FILE_ROWS, order_cols: Sequence[str] = ()
    ) -> CompactionResult:
        """Compact each partition into the fewest files of at most ``max_file_rows`` rows.

        No files are deleted. Partitions that are already compact or have a null partition value
        are skipped. Each new file is sorted by ``order_cols``, and large partitions are written
        with one task per output file.
        """
        if max_file_rows < 1:
            raise ValueError("a file must be allowed at least one row")
        snapshot = self._snapshot()
        generation = f"generation=g{uuid.uuid4().hex}"
        with ScratchTable(self._spark, "file-sizes") as scratch_table:
            files_df = scratch_table.replace(
                self._untidy_files(snapshot, max_file_rows)
            )
            target_file_counts = dict(
                files_df.select(self._key(), "wanted").distinct().collect()
            )
            if not target_file_counts:
                return CompactionResult()
            to_compact = _Snapshot(
                [
                    name
                    for name in snapshot.appended
                    if name.rpartition("/")[0] in target_file_counts
                ],
                snapshot.replaced,
                {
                    key: old_gen
                    for key, old_gen in snapshot.generations.items()
                    if key in target_file_counts
                },
            )
            # Derive each row's index in its partition from the file offset, so no task has to count rows.
            df = self._scan(to_compact).join(files_df, [*self._partitions, "_file"])
            output_file_index = F.expr(f"(_first + _row) div {max_file_rows}")
            num_tasks = max(
                parallelism(self._spark),
                sum(target_file_counts.values()) - len(target_file_counts),
            )
            writer = (
                df.repartition(num_tasks, *self._partitions, output_file_index)
                .drop("_file", "_row", "_first", "wanted")
                .sortWithinPartitions(*self._partitions, *order_cols)
                .write.option("maxRecordsPerFile", max_file_rows)
                .partitionBy(*self._partitions)
            )
            self._merged.publish_once(generation, writer.parquet)
        self._manifest.set(
            {
                "replaced": snapshot.replaced + to_compact.appended,
                "generations": snapshot.generations
                | dict.fromkeys(target_file_counts, generation),
            }
        )
        replaced_paths = [
            path for _, paths in self._paths(to_compact) for path in paths
        ]
        return CompactionResult(
            len(target_file_counts), sum(target_file_counts.values()), replaced_paths
        )

    def _untidy_files(self, snapshot: _Snapshot, max_file_rows: int) -> DataFrame:
        """List files to compact, with row offset (``_first``) and target file count (``wanted``)."""
        partition_window = Window.partitionBy(*self._partitions)
        target_file_count = F.ceil(F.sum("rows").over(partition_window) / max_file_rows)
        has_too_many_files = F.count("*").over(partition_window) > target_file_count
        return (
            self._file_sizes(snapshot)
            .dropna(subset=self._partitions)
            .withColumns(
                {
                    "_first": F.sum("rows").over(partition_window.orderBy("_file"))
                    - F.col("rows"),
                    "wanted": target_file_count,
                    "is_untidy": has_too_many_files
                    | (F.max("rows").over(partition_window) > max_file_rows),
                }
            )
            .filter("is_untidy")
            .drop("rows", "is_untidy")
        )

    def _file_sizes(self, snapshot: _Snapshot) -> DataFrame:
        by_file = self._scan(snapshot).groupBy(*self._partitions, "_file")
        return by_file.agg(F.count("*").alias("rows"))

    def _snapshot(self) -> _Snapshot:
        manifest = self._manifest.get() or {"replaced": [], "generations": {}}
        depth = len(self._partitions) + 1
        committed_files = {
            "/".join(uri.split("/")[-depth:]) for uri in self._sink_rows().inputFiles()
        }
        return _Snapshot(
            sorted(committed_files - set(manifest["replaced"])), **manifest
        )

    def _sink_rows(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._sink.path)

    def _paths(self, snapshot: _Snapshot) -> list[tuple[str, list[str]]]:
        """Return the snapshot's (base path, data paths) for the sink and compacted folders."""
        compacted_paths = [
            f"{generation}/{key}" for key, generation in snapshot.generations.items()
        ]
        return [
            (folder.path, [f"{folder.path}/{name}" for name in names])
            for folder, names in (
                (self._sink, snapshot.appended),
                (self._merged, compacted_paths),
            )
        ]

    def _scan(self, snapshot: _Snapshot) -> DataFrame:
        """Read the snapshot with each row's file name (``_file``) and in-file index (``_row``)."""
        dfs = [
            self._spark.read.schema(self._schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .selectExpr(
                "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
            )
            .drop("generation")
            for base_path, paths in self._paths(snapshot)
            if paths
        ]
        if not dfs:
            return self._spark.createDataFrame(
                [], f"{self._schema}, _file string, _row long"
            )
        return reduce(DataFrame.unionByName, dfs)

    def _key(self) -> Column:
        """Return an expression for the row's relative partition path."""
        path_format = "/".join(f"{name}=%s" for name in self._partitions)
        return F.format_string(path_format, *self._partitions)
