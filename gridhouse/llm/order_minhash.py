"""Word shingling, Order MinHash sketches (Marçais et al.), and shingle edit distance."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_HASH_BATCH_SIZE = 1 << 20
_STRIP_ROWS = 1024


def _mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


_MULTIPLIERS = _mix64(np.arange(1, 1025, dtype=np.uint64) * _GOLDEN_GAMMA) | 1
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return 32-bit hashes of each text's lower-cased words, split on non-alphanumeric ASCII."""
    encoded = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    text_bytes = np.frombuffer(b" ".join(encoded), np.uint8)
    in_word = _IS_WORD_BYTE[text_bytes]
    starts, stops = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    lengths = stops - starts
    word_offsets = np.cumsum(lengths) - lengths
    positions = np.arange(lengths.sum()) - np.repeat(word_offsets, lengths)
    terms = text_bytes[in_word] * _MULTIPLIERS[positions & len(_MULTIPLIERS) - 1]
    hashes = (_mix64(np.add.reduceat(terms, word_offsets)) >> 32).astype(np.uint32)
    text_ends = np.cumsum([len(text) + 1 for text in encoded])
    return np.split(hashes, np.searchsorted(starts, text_ends[:-1]))


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    The similarity of two texts is 1 - edit distance / longer length, over their sequences of
    `width`-word shingles. A sketch has `bands` keys. Each key combines the `picks` lowest-ranked
    shingles under a random permutation, in the order they appear in the text.

    With the defaults, texts right at the threshold share two thirds of their shingles and have a
    false negative rate (no shared key) of about 2e-4. If they share four fifths, the rate is 3e-8.
    """

    width: int = 5
    threshold: float = 0.8
    bands: int = 24
    picks: int = 3

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Hash each sliding window of `width` words. A shorter text yields a single shingle."""
        num_shingles = max(1, len(words) - self.width + 1)
        hashes = np.zeros(num_shingles, np.uint64)
        for offset in range(min(self.width, len(words))):
            hashes = (hashes + words[offset : offset + num_shingles]) * _GOLDEN_GAMMA
        return _mix64(hashes)

    def sketch(self, words: np.ndarray) -> np.ndarray:
        """Compute the Order MinHash sketch, with one LSH key per band."""
        shingles = with_occurrence_index(self.shingles(words))
        min_indices = np.empty((self.bands, min(self.picks, len(shingles))), np.intp)
        bands_per_batch = max(1, _HASH_BATCH_SIZE // len(shingles))
        for start in range(0, self.bands, bands_per_batch):
            band_slice = slice(start, min(start + bands_per_batch, self.bands))
            ranks = _MULTIPLIERS[band_slice, None] * shingles
            for indices in min_indices[band_slice].T:
                indices[:] = ranks.argmin(axis=1)
                ranks[np.arange(len(ranks)), indices] = np.iinfo(np.uint64).max
        min_indices.sort(axis=1)
        keys = (shingles[min_indices] * _MULTIPLIERS[-min_indices.shape[1] :]).sum(
            axis=1
        )
        return (keys + _MULTIPLIERS[: self.bands]).view(np.int64)

    def matches_needed(self, size: str) -> str:
        """Return SQL for the minimum overlap of a text of `size` shingles with a near duplicate."""
        return f"ceil({self.threshold!r}D * {size} - 1e-9)"

    def holds(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Return whether two shingle sequences meet the similarity threshold."""
        max_length = max(len(a), len(b))
        return within_edit_distance(
            a, b, max_length - math.ceil(self.threshold * max_length - 1e-9)
        )


def with_occurrence_index(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct by mixing each one's occurrence index into its hash."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return shingles
    occurrence_index = np.empty(len(shingles), np.uint64)
    run_starts = np.searchsorted(sorted_shingles, sorted_shingles)
    occurrence_index[np.argsort(shingles, kind="stable")] = (
        np.arange(len(shingles)) - run_starts
    )
    return shingles ^ _mix64(occurrence_index * _GOLDEN_GAMMA)


def within_edit_distance(a: np.ndarray, b: np.ndarray, max_distance: int) -> bool:
    """Return whether the edit distance between two sequences is at most `max_distance`.

    Narrow bands around the diagonal are tried first, so long texts with few edits are cheap.
    """
    for _ in range(2):
        min_length = min(len(a), len(b))
        prefix_length = np.append(a[:min_length] != b[:min_length], True).argmax()
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
    length_diff = abs(len(a) - len(b))
    if length_diff > max_distance or max(len(a), len(b)) <= max_distance:
        return length_diff <= max_distance
    # Any alignment that deviates further from the diagonal costs more than `max_distance`.
    max_radius = (max_distance + length_diff) // 2
    radius = min(length_diff + _STRIP_ROWS // 4, max_radius)
    rows, columns = a.tolist(), b.tolist()
    while _banded_edit_distance(rows, columns, radius) > max_distance:
        if radius == max_radius:
            return False
        radius = min(4 * radius, max_radius)
    return True


def _banded_edit_distance(a: Sequence[int], b: Sequence[int], radius: int) -> int:
    """Return an upper bound on the edit distance, exact if an optimal alignment is within `radius`.

    Runs Myers's bit-parallel algorithm on strips of rows. Bit vectors mark the cells of a column
    that are one more (`v_pos`) or one less (`v_neg`) than the cell above. `h_deltas` holds the
    horizontal differences along the last computed row, starting from `corner_distance`.
    """
    h_deltas = [1] * len(b)
    corner_distance = corner_column = 0
    for start_row in range(0, len(a), _STRIP_ROWS):
        strip = a[start_row : start_row + _STRIP_ROWS]
        start_column = max(0, start_row - radius)
        corner_distance += sum(h_deltas[corner_column:start_column]) + len(strip)
        corner_column = start_column
        match_masks: dict[int, int] = {}
        for row, value in enumerate(strip):
            match_masks[value] = match_masks.get(value, 0) | 1 << row
        last_row = len(strip) - 1
        full_mask = (1 << len(strip)) - 1
        v_pos, v_neg = full_mask, 0
        for column in range(start_column, min(len(b), start_row + len(strip) + radius)):
            h_delta = h_deltas[column]
            match_mask = match_masks.get(b[column], 0)
            vertical = match_mask | v_neg
            match_mask |= h_delta < 0
            horizontal = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask
            h_pos = v_neg | full_mask & ~(horizontal | v_pos)
            h_neg = v_pos & horizontal
            h_deltas[column] = (h_pos >> last_row) - (h_neg >> last_row)
            h_pos = h_pos << 1 | (h_delta > 0)
            h_neg = h_neg << 1 | (h_delta < 0)
            v_pos = full_mask & (h_neg | ~(vertical | h_pos))
            v_neg = h_pos & vertical
    return corner_distance + sum(h_deltas[corner_column:])
