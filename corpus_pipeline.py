"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and order.

Every stage takes the Spark session, the previous stage's output and the data directory. All but
the last preserve the input schema. Null text is treated as empty throughout, rows with null or
duplicate ids are evaluated on their own text, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from loadloom.llm.curriculum import (
    plan_curriculum,
    assign_schedules_round_robin,
    sort_for_training,
)
from loadloom.llm.decontamination import drop_contaminated
from loadloom.llm.queries import SOURCE_SCHEDULES, read_corpus_table, toxicity_model
from loadloom.llm.secret_scan import SecretScanner, redact_secrets
from loadloom.llm.simhash import drop_near_duplicates
from loadloom.llm.toxicity import drop_toxic
from loadloom.sources.scratch import stored


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text matches the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No documents are dropped."""
    return redact_secrets(docs, SecretScanner())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence, in training order, with ``epoch`` and ``position``.

    A null source is treated as a separate source. Documents without words are excluded.
    """
    return sort_for_training(
        plan_curriculum(docs, assign_schedules_round_robin(docs, SOURCE_SCHEDULES))
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
