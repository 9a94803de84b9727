"""MinHash signatures of word shingles, and a sequential Bayesian test to prune candidate pairs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardbook.llm.batches import (
    changes,
    lengths_to_offsets,
    segment_positions,
    to_struct_array,
)

SKETCH_SCHEMA = "n_shingles long, digest binary, bands array<long>, signature binary"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Signatures store one byte per MinHash value, so distinct values collide with this probability.
_COLLISION_PROBABILITY = 1 / 256
_GRID_POINTS = 4_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false negative budget for near-duplicate detection.

    Texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. Half of ``miss_probability`` sets the number of LSH bands.
    The other half is split across the batches of the sequential test as its posterior bound.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-6
    band_hashes: int = 5
    batch_hashes: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "percent must lie between 0 and 100, miss_probability between 0 and 1"
            )
        if min(self.shingle_words, self.band_hashes, self.batch_hashes) < 1:
            raise ValueError("shingles, bands and batches can't be empty")

    @cached_property
    def bands(self) -> int:
        """The number of LSH bands needed to meet the false negative budget at the threshold."""
        band_mismatch_prob = 1 - (self.percent / 100) ** self.band_hashes
        return math.ceil(
            math.log(self.miss_probability / 2) / math.log(band_mismatch_prob)
        )

    @cached_property
    def batches(self) -> int:
        return math.ceil(self.bands * self.band_hashes / self.batch_hashes)

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative match count a pair needs to remain a candidate after each batch.

        With fewer matches and a uniform prior, the posterior probability that the similarity meets
        the threshold falls below the allowed bound (Satuluri and Parthasarathy, 2012).
        """
        similarity = (np.arange(_GRID_POINTS) + 0.5) / _GRID_POINTS
        p_match = similarity + (1 - similarity) * _COLLISION_PROBABILITY
        bounds = []
        for batch in range(1, self.batches + 1):
            n_hashes = batch * self.batch_hashes
            matches = np.arange(n_hashes + 1)[:, None]
            log_likelihood = matches * np.log(p_match) + (
                n_hashes - matches
            ) * np.log1p(-p_match)
            weight = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
            posterior = weight[:, 100 * similarity >= self.percent].sum(
                axis=1
            ) / weight.sum(axis=1)
            bounds.append(
                int(np.argmax(posterior >= self.miss_probability / 2 / self.batches))
            )
        return bounds

    def survivors(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the candidate pairs that pass the sequential test, pruning after each batch."""
        match_counts = np.zeros(len(pairs), np.int64)
        for batch, min_matches in zip(
            np.hsplit(signatures, self.batches), self.least_matches
        ):
            match_counts += np.count_nonzero(
                batch[pairs[:, 0]] == batch[pairs[:, 1]], axis=1
            )
            is_candidate = match_counts >= min_matches
            pairs = pairs[is_candidate]
            match_counts = match_counts[is_candidate]
        return pairs

    def links(self, overlap: int, left_size: int, right_size: int) -> bool:
        """Check whether exact Jaccard similarity meets the threshold, given set and overlap sizes."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)

    def hashed_sets(self, texts: pa.Array) -> pa.Array:
        """Return the hashes of each text's distinct shingles."""
        shingles = Shingles(texts, self.shingle_words)
        return pa.ListArray.from_arrays(
            shingles.offsets, shingles.hashes().view(np.int64)
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Build a ``SKETCH_SCHEMA`` struct per text. Identical shingle sets share a ``digest``."""
        shingles = Shingles(texts, self.shingle_words)
        hashes = shingles.hashes()
        sizes = np.diff(shingles.offsets)
        starts = shingles.offsets[:-1][sizes > 0]

        n_hashes = self.batches * self.batch_hashes
        factors = np.random.default_rng(self.seed).integers(
            1 << 32, size=n_hashes, dtype=np.uint32
        )
        values = hashes.astype(np.uint32)
        minhashes = np.zeros((len(texts), n_hashes), np.uint32)
        minhashes[sizes > 0] = np.column_stack(
            [np.minimum.reduceat(values * factor, starts) for factor in factors | 1]
        )
        band_keys = np.tile(
            _mix64(np.arange(1, self.bands + 1, dtype=np.uint64)), (len(texts), 1)
        )
        for row in np.hsplit(
            minhashes[:, : self.bands * self.band_hashes], self.band_hashes
        ):
            band_keys = _mix64(band_keys ^ row)
        hash_sets = np.split(hashes, shingles.offsets[1:-1])
        return to_struct_array(
            n_shingles=sizes,
            digest=pa.array(
                [xxhash.xxh3_128_digest(np.sort(s).tobytes()) for s in hash_sets]
            ),
            bands=pa.array(list(band_keys.view(np.int64))),
            signature=pa.array(
                [row.tobytes() for row in _mix64(minhashes).astype(np.uint8)]
            ),
        )


class Shingles:
    """The distinct shingles of each text in a batch, dictionary-encoded as collision-free ``ids``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    has one shingle, and a text without words has none. The shingles of text i are
    ``ids[offsets[i]:offsets[i + 1]]``.
    """

    def __init__(self, texts: pa.Array, width: int):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).dictionary_encode()
        parent_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        n_words = np.bincount(parent_indices, minlength=len(texts))

        # Pad after each text so that a short text still produces one full-width shingle.
        padded = np.full(
            len(words) + width * len(texts), len(words.dictionary), np.int32
        )
        padded[np.arange(len(words)) + width * parent_indices] = (
            words.indices.to_numpy()
        )
        text_indices, positions = segment_positions(
            np.maximum(n_words - width + 1, n_words > 0)
        )
        windows = np.lib.stride_tricks.sliding_window_view(padded, width)
        windows = windows[lengths_to_offsets(n_words + width)[text_indices] + positions]
        encoded = pa.Array.from_buffers(
            pa.binary(4 * width), len(windows), [None, pa.py_buffer(windows.tobytes())]
        ).dictionary_encode()

        packed_keys = np.sort(text_indices << 32 | encoded.indices.to_numpy())
        packed_keys = packed_keys[changes(packed_keys)]
        self.ids = packed_keys.astype(np.int32)
        self.offsets = np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1))
        self.count = len(encoded.dictionary)
        self._vocabulary = words.dictionary
        self._words = np.empty((self.count, width), np.int32)
        self._words[encoded.indices.to_numpy()] = windows

    def of(self, text_index: int) -> np.ndarray:
        return self.ids[self.offsets[text_index] : self.offsets[text_index + 1]]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each entry in ``ids``, based only on the shingle's words."""
        vocab = [
            *self._vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
            b"",
        ]
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        hashes = np.zeros(self.count, np.uint64)
        for word_ids in self._words.T:
            hashes = _mix64(hashes ^ word_hashes[word_ids])
        return hashes[self.ids]


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    values = values * _MULTIPLIER
    return values ^ values >> np.uint64(32)
