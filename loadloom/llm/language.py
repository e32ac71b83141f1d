"""Span-level language identification.

A word is a run of letters in one script. The script restricts the candidate languages, and the
word's character n-grams score each candidate. Viterbi decoding then finds the best label sequence,
with a penalty for every language switch: a loanword keeps the language of its sentence, while a
quoted sentence gets its own span.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.batches import (
    to_list_array,
    to_valid_utf8,
    sizes_to_offsets,
    run_start_mask,
    slice_by_bytes,
    batched_text_udf,
    segment_indices,
)
from loadloom.llm.linear import softmax

UNDETERMINED = "und"
RESULT_DDL = (
    "struct<lang: string, score: double,"
    " spans: array<struct<start: long, end: long, lang: string>>>"
)
# Unicode blocks of the major scripts, as inclusive code point ranges. All other letters share one
# catch-all script.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_NUM_SCRIPTS = _OTHER_SCRIPT + 1
_NUM_CODE_POINTS = 0x34000
_MAX_NGRAM_SIZE = 4
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
# A language uses a script if that script accounts for at least this fraction of its letters.
_MIN_SCRIPT_SHARE = 0.05
_EXCLUDED_SCRIPT_SCORE = -1000.0
# Size limit for one decoding batch, measured as text bytes times the number of languages.
_DECODE_BATCH_BYTES = 16 << 20


@dataclass(frozen=True)
class _CodePointTable:
    """Script id and lower-case form of each code point; both are 0 unless it is a letter or mark."""

    scripts: np.ndarray
    folded: np.ndarray

    @classmethod
    def build(cls) -> _CodePointTable:
        characters = map(chr, range(_NUM_CODE_POINTS))
        folded = np.array(
            [
                ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
                for c in characters
            ],
            np.uint32,
        )
        scripts = np.full(_NUM_CODE_POINTS, _OTHER_SCRIPT, np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
            for first, last in ranges:
                scripts[first : last + 1] = script_id
        return cls(scripts * (folded > 0), folded)

    def read(self, texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the script ids and n-gram hash buckets of the texts, each prefixed with a space.

        There is one bucket array per n-gram size. An n-gram ends at each letter and just after each
        word, and never extends into the previous word. Bucket 0 means no n-gram.
        """
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        letters = self.folded.take(code_points, mode="clip")
        hashes = np.zeros_like(letters)
        buckets = []
        is_letter = letters > 0
        for _ in range(_MAX_NGRAM_SIZE):
            hashes = (np.roll(hashes * is_letter, 1) + letters) * _GOLDEN_RATIO
            hashes ^= hashes >> 15
            buckets.append(
                (hashes * _GOLDEN_RATIO >> 32 - _BUCKET_BITS).astype(np.intp)
            )
            # Offset the letters for each n, so an n-gram truncated at the start of a word hashes
            # differently from the shorter n-gram with the same letters.
            letters += is_letter * np.uint32(_NUM_CODE_POINTS)
        return self.scripts.take(code_points, mode="clip"), buckets


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of n-gram buckets, and penalties for unused scripts."""

    languages: list[str]
    gram_scores: np.ndarray
    script_scores: np.ndarray
    alphabet: _CodePointTable

    def identify(self, text: Column | str, switch_penalty: float = 12.0) -> Column:
        """Return the full text's main language, its score and all language spans as ``RESULT_DDL``.

        The main language is the one with the most letters; ties go to the first in ``languages``.
        Its score is its fraction of the letters times its probability on those letters. Spans are
        zero-based code point offsets with exclusive ends. A script that no language uses excludes
        no language. Null texts and texts without letters are ``UNDETERMINED`` with score 0, as is
        every text if the model has no languages.
        """
        decode = partial(self._identify, penalty=switch_penalty)
        max_batch_bytes = _DECODE_BATCH_BYTES // max(len(self.languages), 4)
        return batched_text_udf(decode, RESULT_DDL, max_batch_bytes)(
            to_valid_utf8(text)
        )

    def _identify(self, texts: pa.Array, penalty: float) -> pa.Array | list[tuple]:
        num_texts = len(texts)
        if not self.languages:
            return [(UNDETERMINED, 0.0, [])] * num_texts
        texts = pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, "")
        scored_chunks = [
            self._score_words(texts[chunk].to_pylist())
            for chunk in slice_by_bytes(texts)
        ]
        sizes, starts, ends, scores = (
            np.concatenate(values, axis=-1) for values in zip(*scored_chunks)
        )
        labels = viterbi(scores, sizes, penalty)
        text_ids = segment_indices(sizes)[0]

        letter_counts = np.bincount(
            labels * num_texts + text_ids, ends - starts, len(scores) * num_texts
        )
        letter_counts = letter_counts.reshape(-1, num_texts)
        main_labels = letter_counts.argmax(axis=0)
        total_letters = letter_counts.sum(axis=0)
        is_main = labels == main_labels[text_ids]
        logits = np.array(
            [np.bincount(text_ids, row * is_main, num_texts) for row in scores]
        )
        confidence = softmax(logits)[main_labels, np.arange(num_texts)]
        score = confidence * letter_counts.max(axis=0) / np.maximum(total_letters, 1)

        label_names = pa.array([*self.languages, UNDETERMINED])
        is_span_start = run_start_mask(labels) | run_start_mask(text_ids)
        spans = pa.StructArray.from_arrays(
            [
                starts[is_span_start],
                ends[np.roll(is_span_start, -1)],
                label_names.take(labels[is_span_start]),
            ],
            ["start", "end", "lang"],
        )
        language = label_names.take(
            np.where(total_letters > 0, main_labels, len(self.languages))
        )
        columns = [
            language,
            score,
            to_list_array(spans, text_ids[is_span_start], num_texts),
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "spans"])

    def _score_words(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Return each text's word count, and each word's start, end and per-language scores."""
        scripts, buckets = self.alphabet.read(texts)
        run_starts = np.flatnonzero(run_start_mask(scripts))
        is_word = scripts[run_starts[:-1]] > 0
        starts = run_starts[:-1][is_word]
        ends = run_starts[1:][is_word]
        scores = self.script_scores.take(scripts[starts], axis=1)
        for row, bucket_scores in zip(scores, self.gram_scores):
            # The n-grams overlap, so their sum would count each letter several times.
            row += (
                np.add.reduceat(sum(map(bucket_scores.take, buckets)), starts)
                / _MAX_NGRAM_SIZE
            )
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        sizes = np.diff(np.searchsorted(starts, text_starts))
        text_offsets = np.repeat(text_starts[:-1], sizes)
        return sizes, starts - text_offsets, ends - text_offsets, scores


def train_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Train a model from the n-gram and script counts of ``text``, grouped by ``lang``.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    The model takes 512 KiB per language regardless of corpus size. Raises ``ValueError`` if there
    are more than ``max_languages`` languages.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), to_valid_utf8("text").alias("text")
    )
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"the documents name more than {max_languages} languages")
    alphabet = _CodePointTable.build()
    count_partition = partial(_count_ngrams, languages=languages, alphabet=alphabet)
    totals = (
        labelled.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_BUCKETS + _NUM_SCRIPTS), np.float32)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    counts[:, [0, _NUM_BUCKETS]] = 0
    nonempty_rows = np.flatnonzero(counts.any(axis=1))
    ngram_freqs, script_freqs = (
        block / block.sum(axis=1, keepdims=True)
        for block in np.hsplit(counts[nonempty_rows], [_NUM_BUCKETS])
    )
    # Smooth with the pooled distribution so that one foreign n-gram can't decide a word's language.
    pooled_freqs = ngram_freqs.sum(axis=0) / max(len(nonempty_rows), 1) + 1e-7
    gram_scores = np.log(0.99 * ngram_freqs / pooled_freqs + 0.01)
    gram_scores -= gram_scores.max(axis=0, initial=np.log(0.01))
    uses_script = script_freqs >= _MIN_SCRIPT_SHARE
    script_scores = np.where(
        uses_script | ~uses_script.any(axis=0), 0, _EXCLUDED_SCRIPT_SCORE
    ).astype(np.float32)
    return LanguageModel(
        [languages[row] for row in nonempty_rows], gram_scores, script_scores, alphabet
    )


def viterbi(scores: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """Return the labels that maximise total ``scores[label, word]`` minus ``penalty`` per switch.

    The words belong to consecutive texts of the given ``sizes``. They are packed in time-major
    order, longest text first, so that each step is vectorised over the n-th words of all texts.
    """
    text_ids, positions = segment_indices(sizes)
    length_ranks = np.argsort(np.argsort(-sizes, kind="stable"))
    step_offsets = sizes_to_offsets(np.bincount(positions))
    packed_indices = step_offsets[positions] + length_ranks[text_ids]
    path_scores = np.empty_like(scores, order="C")
    path_scores[:, packed_indices] = scores
    steps = list(
        zip(
            step_offsets.tolist(),
            step_offsets[1:].tolist(),
            np.diff(step_offsets)[1:].tolist(),
        )
    )
    for prev_start, start, width in steps:
        prev_scores = path_scores[:, prev_start : prev_start + width]
        path_scores[:, start : start + width] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -penalty
        )
    labels = path_scores.argmax(axis=0)
    word_indices = np.arange(len(packed_indices))
    can_keep_label = path_scores >= path_scores.max(axis=0) - penalty
    for prev_start, start, width in reversed(steps):
        next_labels = labels[start : start + width]
        prev_slice = slice(prev_start, prev_start + width)
        np.copyto(
            labels[prev_slice],
            next_labels,
            where=can_keep_label[next_labels, word_indices[prev_slice]],
        )
    return labels[packed_indices]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str], alphabet: _CodePointTable
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's non-zero n-gram and script counts.

    ``cell`` is a flat index into a matrix with one row per language: buckets first, then scripts.
    """
    counts = np.zeros((len(languages), _NUM_BUCKETS + _NUM_SCRIPTS), np.int64)
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            row = counts[languages.index(language)]
            for chunk in slice_by_bytes(texts):
                scripts, buckets = alphabet.read(texts[chunk].to_pylist())
                row[:_NUM_BUCKETS] += np.bincount(
                    np.concatenate(buckets), minlength=_NUM_BUCKETS
                )
                row[_NUM_BUCKETS:] += np.bincount(scripts, minlength=_NUM_SCRIPTS)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "n": counts.flat[cells]})
