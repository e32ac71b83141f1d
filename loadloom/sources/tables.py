"""Schemas and readers for the input tables, each a ``<name>.parquet`` file or folder."""

import re

from pyspark.sql import DataFrame, SparkSession

from loadloom.schema import BASE_DDL, LOG_PREDICTION_COL, PREDICTION_COL
from loadloom.session import max_trigger_bytes
from loadloom.sources.folders import Folder

READINGS_DDL = f"seq_no bigint, {BASE_DDL}"
MESSAGES_DDL = "msg_offset bigint, broker_time timestamp, payload string"
NODES_DDL = (
    "array<struct<feature: string, threshold: double, category: string, missing_left: boolean,"
    " left_node: int, right_node: int, leaf_value: double>>"
)
SCHEMAS = {
    "load_history": READINGS_DDL,
    "warmup_history": READINGS_DDL,
    "load_messages": MESSAGES_DDL,
    "demand_messages": MESSAGES_DDL,
    "csv_files": "file_id bigint, file_name string, content string",
    "prediction_log": f"{READINGS_DDL}, global_predicted_load_mw double",
    "prediction_export": (
        "state_code string, timestamp_utc string, gross_load_mw double, predicted_load_mw double,"
        " avg_temp_c double, avg_humidity_pct double, is_weekend int"
    ),
    "state_names": "state_code string, state_name string",
    "state_regions": "entry_no bigint, region_name string, state_code string",
    "holidays": "holiday_month int, holiday_day int, holiday_name string",
    "global_model": f"tree_no bigint, nodes {NODES_DDL}",
    "state_models": f"file_name string, trees array<{NODES_DDL}>",
}


def table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    return Folder(spark, f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, in_any_order: bool = False
) -> DataFrame:
    """Read a table as a stream that also picks up files added later."""
    return stream_parquet(
        table_folder(spark, data_dir, name), SCHEMAS[name], in_any_order
    )


def stream_parquet(
    folder: Folder, schema: str, in_any_order: bool = False
) -> DataFrame:
    """Stream a single Parquet file, or the non-hidden files and subfolders of a folder.

    Spark can limit a micro-batch only by taking the oldest files first, so the limit applies only
    with ``in_any_order``. Other jobs receive all new files and split them into polls by offset.
    """
    # The file stream source rejects a single file's path, but accepts a glob that matches only it.
    file_glob = re.sub(r"(.)$", r"[\1]", folder.path)
    pattern = file_glob if folder.is_file() else f"{folder.path}/[!_.]*"
    options = (
        {"maxBytesPerTrigger": max_trigger_bytes(folder.spark)} if in_any_order else {}
    )
    return folder.spark.readStream.schema(schema).options(**options).parquet(pattern)


def normalize_prediction_log(log_df: DataFrame) -> DataFrame:
    """Rename the prediction column of ``prediction_log`` to the name that reports expect."""
    return log_df.withColumnRenamed(LOG_PREDICTION_COL, PREDICTION_COL)
