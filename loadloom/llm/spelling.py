"""Map the spelling variants in a corpus to their more frequent canonical forms."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.variable_grams import GramDictionary, find_single_edit_pairs
from loadloom.sources.scratch import stored

# ASCII letters plus the Latin-1 range U+00C0 to U+00FF.
LATIN_LETTERS = r"A-Za-z\xC0-\xFF"


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return one (``doc_id``, ``word``) row per maximal run of letters, with A-Z lowercased.

    Words shorter than ``min_length`` are dropped. Null and empty texts produce no rows, duplicate
    rows are tokenised separately, and other columns are ignored. A task holds the words of one
    text in memory at a time.
    """
    tokens = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{min_length},}}+"), 0)
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(tokens).alias("word")).withColumn(
        "word", lowercased
    )


def find_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    min_ratio: int = 10,
    dictionary: GramDictionary | None = None,
) -> DataFrame:
    """Build a vocabulary from the ``word`` column and map likely misspellings to corrections.

    The vocabulary contains words of at least ``min_length`` code points that occur ``n`` >=
    ``min_count`` times. ``n_near`` counts a word's vocabulary neighbours at edit distance 1.
    ``form`` is the most frequent neighbour (ties broken by lowest code point order), provided its
    count ``form_n`` is at least ``min_ratio`` times ``n``; otherwise both are null. ``root`` is the
    last word in the chain of ``form`` links.

    Null words and other columns are ignored, and empty input gives empty output. A very long word
    needs memory linear in its length, and quadratic time only if a similar word exists.
    """
    if min_length < 2 or min_ratio <= 1:
        raise ValueError("min_length must be at least 2, and ratio above 1")
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    in_vocabulary = (F.col("n") >= min_count) & (F.length("word") >= min_length)
    # coalesce blocks predicate pushdown past the count, so the filter runs once per distinct word.
    words = stored(counts.filter(F.coalesce(in_vocabulary, F.lit(False))), "vocabulary")
    pairs = find_single_edit_pairs(words, dictionary)
    symmetric_pairs = pairs.union(pairs.select("other", "other_n", "word", "n"))
    best_neighbour = F.min(
        F.struct((-F.col("other_n")).alias("rank"), "other", "other_n")
    ).alias("best")
    neighbour_stats = symmetric_pairs.groupBy("word").agg(
        F.count("*").alias("n_near"), best_neighbour
    )
    form = F.when(F.col("best.other_n") >= min_ratio * F.col("n"), F.col("best"))
    word_forms = words.join(neighbour_stats, "word", "left").select(
        "word",
        form["other"].alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        form["other_n"].alias("form_n"),
    )
    word_forms = stored(word_forms, "forms")
    return word_forms.join(_roots(word_forms), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _roots(word_forms: DataFrame) -> DataFrame:
    """Resolve roots by pointer jumping. Counts grow geometrically per link, so few passes suffice."""
    roots = word_forms.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        with_next = stored(
            roots.join(roots.toDF("root", "next"), "root", "left"), "roots"
        )
        roots = with_next.select("word", F.coalesce("next", "root").alias("root"))
        if with_next.filter(F.col("next").isNotNull()).isEmpty():
            return roots
