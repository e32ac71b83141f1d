"""Small synthetic corpora, including the edge cases that every operator must handle."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.definitions import load_sql_definitions

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": "i8", "text": "str", "lang": "str", "source": "str", "n_chars": "i8"}
    ),
    "labels": pa.schema({"doc_id": "i8", "toxic": "i4"}),
    "benchmark": pa.schema({"item_id": "i8", "text": "str"}),
    "pages": pa.schema({"page_id": "i8", "url": "str", "html": "str"}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "anchor bucket cell clean copies count data digest document epoch fingerprint found key leaf"
    " lot payload position rank score seeds shard size spans target vector"
).split()


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abdegilmnorstu"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def make_edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Build documents with nulls, blank or very long text, unusual characters, and duplicate rows and IDs."""
    rng = random.Random(first_id)
    duplicate_text = generate_text(rng, 120)
    texts = [None, "", " \t\r\n", "one", "Ünï\x00cödé 😀 İ x ", "z" * 70_000]
    texts += [generate_text(rng, 60_000), duplicate_text]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (first_id, generate_text(rng, 9)),
        (None, generate_text(rng, 30)),
        (None, None),
    ]


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Create an Arrow table using the named table's schema; omitted trailing columns are null."""
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, rows: list[tuple], table_name: str = "documents"
) -> DataFrame:
    """Create a DataFrame with three partitions and extra columns to test for name collisions."""
    extra_cols = dict.fromkeys([*CONFLICTING_COLUMNS, "dotted.name"], F.lit("extra"))
    return (
        spark.createDataFrame(make_arrow_table(table_name, rows))
        .repartition(3)
        .withColumns(extra_cols)
    )


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to a data directory; omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def run_sql(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").to_view(table_name)
        return conn.sql(load_sql_definitions()[query_name]).to_arrow_table()


def to_multiset(rows: DataFrame | list) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
