"""Run-length Burrows-Wheeler index of one shard of texts (based on Gagie, Navarro and Prezza, 2018).

The BWT lists the byte preceding each suffix, in suffix array order. Repeated text produces long
runs, so the index stores only each run's byte, its length and its first and last suffix.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from loadloom.llm.batches import sizes_to_offsets, run_start_mask, segment_indices
from loadloom.llm.words import sliding_uint64_view

# Suffix sorting must pack a position and at least two ranks into a 64-bit key.
MAX_BYTES = (1 << 21) - 256


@dataclass(frozen=True)
class _ConcatenatedTexts:
    """Texts in one buffer: text i starts at ``data[bounds[i]]`` and ends with a separator byte."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> _ConcatenatedTexts:
        return cls(
            b"\0".join([*texts, bytes(8)]),
            sizes_to_offsets([len(text) + 1 for text in texts]),
        )

    @property
    def ends(self) -> np.ndarray:
        return self.bounds[1:] - 1

    def symbols(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8, self.bounds[-1]).astype(np.int64)

    def bytes_left(self) -> np.ndarray:
        """Return the number of bytes from each position to the end of its text."""
        return np.repeat(self.ends, np.diff(self.bounds)) - np.arange(self.bounds[-1])


@dataclass(frozen=True)
class RunLengthBWTIndex:
    """Runs stored in BWT order. Text i is terminated by the unique sentinel symbol 256 + i."""

    texts: _ConcatenatedTexts
    run_symbols: np.ndarray
    run_lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> RunLengthBWTIndex:
        concatenated = _ConcatenatedTexts.of(texts)
        if not 0 < concatenated.bounds[-1] <= MAX_BYTES:
            raise ValueError(f"a shard must hold between 1 and {MAX_BYTES} bytes")
        symbols = concatenated.symbols()
        symbols[concatenated.ends] = 256 + np.arange(len(texts))
        suffix_array = _build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        first_rows = np.flatnonzero(run_start_mask(bwt))
        lengths = np.diff(first_rows, append=len(bwt))
        last_rows = first_rows + lengths - 1
        return cls(
            concatenated,
            bwt[first_rows],
            lengths,
            suffix_array[first_rows],
            suffix_array[last_rows],
        )

    def matching_statistics(
        self, patterns: list[bytes] | None = None, text_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the longest match length at each pattern position, including separators.

        ``text_ids`` gives each pattern's index among the indexed texts, so that self-matches are
        excluded, or -1 if it is not indexed. ``patterns`` defaults to the indexed texts.

        A suffix has its longest common prefix with its predecessor or successor in sorted order.
        Patterns are scanned backwards. A neighbour preceded by the same byte remains a neighbour,
        and its match grows by one byte. Otherwise the new neighbour is the suffix sampled at the
        boundary of that byte's nearest run, and is compared directly (based on Boucher et al., 2021).
        """
        queries = self.texts if patterns is None else _ConcatenatedTexts.of(patterns)
        if text_ids is None:
            num_queries = len(queries.ends)
            text_ids = (
                np.arange(num_queries) if patterns is None else np.full(num_queries, -1)
            )
        runs = _RunsBySymbol.of(self)
        rows = self.texts.bounds[-1] - np.where(
            text_ids < 0, 0, len(self.texts.ends) - text_ids
        )
        positions, keys, run_ids = runs.stream(queries, rows)
        next_keys = keys + np.repeat(text_ids >= 0, np.diff(queries.bounds))[positions]
        next_run_ids = run_ids + (next_keys >= runs.end_keys[run_ids])
        pred_changed = (keys <= runs.start_keys[run_ids]) & (
            keys != runs.end_keys[run_ids - 1]
        )
        succ_changed = next_keys < runs.start_keys[next_run_ids]
        predecessors = self.last_suffixes[runs.order[run_ids[pred_changed] - 1]] - 1
        successors = self.first_suffixes[runs.order[next_run_ids[succ_changed]]] - 1
        match_ends = np.maximum(
            self._reach(queries, positions[pred_changed], predecessors),
            self._reach(queries, positions[succ_changed], successors),
        )
        return match_ends - np.arange(len(match_ends))

    def long_matches(
        self, patterns: list[bytes], text_ids: np.ndarray, min_bytes: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pattern index, start and end of each maximal match of at least ``min_bytes``."""
        lengths = self.matching_statistics(patterns, text_ids)
        offsets = sizes_to_offsets([len(pattern) + 1 for pattern in patterns])
        match_ends = np.arange(len(lengths)) + lengths
        starts = np.flatnonzero((lengths >= min_bytes) & run_start_mask(match_ends))
        pattern_ids = np.searchsorted(offsets, starts, "right") - 1
        return (
            pattern_ids,
            starts - offsets[pattern_ids],
            match_ends[starts] - offsets[pattern_ids],
        )

    def _reach(
        self,
        queries: _ConcatenatedTexts,
        change_positions: np.ndarray,
        neighbours: np.ndarray,
    ) -> np.ndarray:
        """Return each position's match end against one neighbour, given where that neighbour changes."""
        match_ends = np.repeat(queries.ends, np.diff(queries.bounds))
        neighbours = neighbours % self.texts.bounds[-1]
        match_ends[change_positions] = change_positions + _common_prefix_lengths(
            queries, change_positions, self.texts, neighbours
        )
        return np.minimum.accumulate(match_ends[::-1])[::-1]


@dataclass(frozen=True)
class _RunsBySymbol:
    """BWT runs sorted by symbol and row, so that a rank query is a single binary search.

    A *key* is ``symbol * stride + row``. ``targets`` holds the last-to-first (LF) mapping of each
    run's first row. A trailing sentinel run sorts after all keys.
    """

    order: np.ndarray
    stride: int
    start_keys: np.ndarray
    end_keys: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, index: RunLengthBWTIndex) -> _RunsBySymbol:
        rows = sizes_to_offsets(index.run_lengths)
        num_runs = len(index.run_lengths)
        order = np.sort(index.run_symbols * num_runs + np.arange(num_runs)) % num_runs
        stride = rows[-1] + 2
        starts = index.run_symbols[order] * stride + rows[order]
        lengths = index.run_lengths[order]
        keys = (
            np.append(bounds, np.iinfo(np.int64).max)
            for bounds in (starts, starts + lengths)
        )
        return cls(order, stride, *keys, sizes_to_offsets(lengths))

    def stream(self, patterns: _ConcatenatedTexts, rows: np.ndarray) -> np.ndarray:
        """Scan all patterns backwards by LF mapping, starting from the BWT rows of their ends.

        Returns each byte's position, its key, and the index of the first run ending after that key.
        """
        sizes = np.diff(patterns.bounds) - 1
        longest_first = np.argsort(-sizes)
        active_counts = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
        steps, pattern_ranks = segment_indices(active_counts)
        positions = patterns.ends[longest_first][pattern_ranks] - steps - 1
        keys = patterns.symbols()[positions] * self.stride
        run_ids = np.empty_like(positions)
        rows = rows[longest_first]
        for start, stop in pairwise(sizes_to_offsets(active_counts).tolist()):
            step_keys = keys[start:stop]
            step_keys += rows[: stop - start]
            run_ids[start:stop] = step_runs = self.end_keys.searchsorted(
                step_keys, "right"
            )
            rows = self.targets[step_runs] + np.maximum(
                step_keys - self.start_keys[step_runs], 0
            )
        return np.array([positions, keys, run_ids])


def _common_prefix_lengths(
    left: _ConcatenatedTexts,
    left_starts: np.ndarray,
    right: _ConcatenatedTexts,
    right_starts: np.ndarray,
) -> np.ndarray:
    """Return each suffix pair's common prefix length within its texts, comparing 8 bytes at a time."""
    max_lengths = np.minimum(
        left.bytes_left()[left_starts], right.bytes_left()[right_starts]
    )
    left_words = sliding_uint64_view(left.data)
    right_words = sliding_uint64_view(right.data)
    lengths = np.zeros(len(left_starts), np.int64)
    active_pairs = np.arange(len(left_starts))
    offset = 0
    while len(active_pairs):
        diff_bits = (
            left_words[left_starts[active_pairs] + offset]
            ^ right_words[right_starts[active_pairs] + offset]
        )
        equal_low_bits = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        lengths[active_pairs] += equal_low_bits >> 3
        offset += 8
        active_pairs = active_pairs[
            (diff_bits == 0) & (max_lengths[active_pairs] > offset)
        ]
    return np.minimum(lengths, max_lengths)


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by generalised prefix doubling (Manber and Myers, 1993)."""
    num_symbols = len(symbols)
    positions = np.arange(num_symbols)
    position_bits = num_symbols.bit_length()
    ranks, prefix_length = symbols, 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        ranks_per_key = (63 - position_bits) // rank_bits
        keys = ranks.copy()
        for offset in range(
            prefix_length, ranks_per_key * prefix_length, prefix_length
        ):
            keys <<= rank_bits
            keys[:-offset] |= ranks[offset:]
        keys = np.sort(keys << position_bits | positions)
        suffix_array = keys & (1 << position_bits) - 1
        is_new_rank = run_start_mask(keys >> position_bits)
        if is_new_rank.all():
            return suffix_array
        ranks = np.empty(num_symbols, np.int64)
        ranks[suffix_array] = np.cumsum(is_new_rank)
        prefix_length *= ranks_per_key
