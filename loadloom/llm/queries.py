"""Queries that run each corpus operator on the full tables of a data directory and return flat rows.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.llm import curriculum, toxicity, warc
from loadloom.llm.adaptive_prefixes import PrefixJoin
from loadloom.llm.capture_index import build_capture_index
from loadloom.llm.clustering import k_means, quantise_vectors
from loadloom.llm.decontamination import compute_benchmark_overlap
from loadloom.llm.jaccard import group_by_jaccard
from loadloom.llm.language import train_language_model
from loadloom.llm.licences import UNKNOWN, select_primary_notice, train_licence_model
from loadloom.llm.neighbours import knn_search_by_dimension
from loadloom.llm.repeats import remove_duplicate_substrings
from loadloom.llm.simhash import find_near_duplicates
from loadloom.operators.ordering import with_global_row_number
from loadloom.sources.scratch import create_scratch_folder, stored

# Source weight schedules: decaying, late ramp-up and constant. Their means are 3, 1 and 2.
SOURCE_SCHEDULES = ((4, 3, 2), (0.5, 0.5, 2.5), (2, 2, 2))


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents, holding out a quarter of them."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_in_fold(2, of=4)
    )
    return toxicity.train_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def warc_capture_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back, and index the captures by URL key and time."""
    archive_dir = create_scratch_folder(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return build_capture_index(warc.read_captures(archive_dir)).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "timestamp", "position", "capture_no"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    scored_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        _in_fold(2, of=4).alias("held_out"),
        toxicity_model(spark, data_dir).score("text").alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def licence_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary licence family, all confirmed families, and notice counts.

    The primary family comes from :func:`select_primary_notice`.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    notices_df = docs.select(
        "doc_id", train_licence_model(docs).notices("text").alias("notices")
    )
    confirmed = F.filter("notices", lambda notice: notice.confirmed)
    primary_notice = select_primary_notice(F.col("confirmed"))
    return notices_df.withColumn("confirmed", confirmed).select(
        "doc_id",
        F.coalesce(primary_notice["family"], F.lit(UNKNOWN)).alias("family"),
        primary_notice["probability"].alias("probability"),
        primary_notice["similarity"].alias("similarity"),
        F.array_join(F.sort_array(F.array_distinct("confirmed.family")), ",").alias(
            "families"
        ),
        F.size("confirmed").alias("n_confirmed"),
        (F.size("notices") - F.size("confirmed")).alias("n_unconfirmed"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 approximate nearest neighbours of each embedding with an id divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return knn_search_by_dimension(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document and its first and last training step."""
    sizes_df = stored(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id",
            "source",
            curriculum.word_count("text").alias("size"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "sizes",
    )
    schedules = curriculum.assign_schedules_round_robin(sizes_df, SOURCE_SCHEDULES)
    plan_df = stored(
        curriculum.plan_curriculum(sizes_df, schedules, size=F.col("size")), "plan"
    )
    samples_df = curriculum.explode_plan(plan_df).select("document", "position")
    usage_df = (
        with_global_row_number(samples_df, curriculum.TRAINING_SORT_COLUMNS, "step")
        .groupBy("document.row")
        .agg(
            F.sum("document.size").alias("taken"),
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
        )
    )
    docs = plan_df.select(
        "document.row", "document.doc_id", "size", "source_size", "target"
    )
    return docs.join(usage_df, "row", "left").drop("row").fillna(0, "taken")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language spans, holding a third out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    prediction = train_language_model(docs.filter(~held_out)).identify("text")
    spans = F.transform(
        "found.spans", lambda s: F.concat_ws(":", s.lang, s.start, s.end)
    )
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        F.array_join(spans, ",").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all 400-byte substrings that occur more than once."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return compute_benchmark_overlap(docs.select("doc_id", "text"), benchmark).select(
        "document.doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each 64-dimensional embedding to one of 40 clusters using five k-means iterations."""
    points = quantise_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), dimensions=64, scale=256
    )
    clustering = k_means(points, clusters=40, rounds=5, seed=2)
    inertia = clustering.assignments.agg(F.sum("distance")).first()[0]
    clusters_df = clustering.clusters().select(
        "cluster",
        "cluster_inertia",
        F.lit(inertia).cast("long").alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    joined_df = clustering.assignments.join(F.broadcast(clusters_df), "cluster")
    return joined_df.select(*clustering.assignments.columns, *clusters_df.columns[1:])


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 85% over four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return group_by_jaccard(docs, shingle_words=4, join=PrefixJoin(percent=85))


def _in_fold(fold: int, of: int) -> Column:
    """Test whether the CRC-32 of the id string modulo ``of`` equals ``fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
