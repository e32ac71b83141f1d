"""Store intermediate results on the cluster's shared storage so they survive executor loss."""

import tempfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadloom.sources.folders import Folder, Run, TemporaryFolder


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if conf_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = (
            conf_dir
            or Folder(spark, f"file://{tempfile.gettempdir()}")
            .temporary("loadloom")
            .path
        )
        sc.setCheckpointDir(root)
    return conf_dir or sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create an empty directory under the checkpoint root that is deleted on application exit."""
    return Folder(spark, get_checkpoint_root(spark)).temporary(label)


def create_scratch_run(spark: SparkSession, label: str) -> Run:
    """Create a run that writes its outputs to a new scratch directory."""
    return Run(create_scratch_folder(spark, label))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, for consumers that read it in full."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, label: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize the DataFrame as Parquet, so consumers can prune columns and push down filters."""
    return _write_and_read_back(
        rows, create_scratch_folder(rows.sparkSession, label).path, partition_by
    )


class ScratchTable:
    """A :func:`stored` table scoped to a ``with`` block, retaining only its latest version."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._label = label
        self._versions = []

    def __enter__(self) -> "ScratchTable":
        return self

    def __exit__(self, *_) -> None:
        while self._versions:
            self._versions.pop().discard()

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write a new version of the table, which may be derived from the version it replaces."""
        self._versions.append(create_scratch_folder(self._spark, self._label))
        written_df = _write_and_read_back(rows, self._versions[-1].path)
        while len(self._versions) > 1:
            self._versions.pop(0).discard()
        return written_df


def _write_and_read_back(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    # Computed doubles rarely repeat, so dictionary encoding them would be wasted work.
    options = {
        f"parquet.enable.dictionary#{name}": False
        for name, dtype in rows.dtypes
        if dtype == "double"
    }
    rows.write.options(**options).partitionBy(*partition_by).parquet(
        path, mode="append"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
