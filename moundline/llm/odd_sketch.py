"""Shingling, MinHash signatures, LSH banding and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Samples shared by
two sets cancel in the XOR of their sketches, so its popcount estimates how many differ. Accuracy
improves as fewer samples differ, which makes 128 bytes nearly as good as all 512 samples here.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import xxhash

N_SAMPLES = 512
SKETCH_BITS = 1024

# Maximum probability that LSH banding misses a pair exactly at the threshold. It is far lower above the threshold.
_FALSE_NEGATIVE_RATE = 1e-5
_MAX_BANDS = 40
_SAFETY_DEVIATIONS = 5.5
_SHINGLE_BATCH_SIZE = 512

_MULTIPLIERS = np.array(
    [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(N_SAMPLES)], np.uint32
)
_SAMPLE_TAGS = np.arange(N_SAMPLES, dtype=np.uint64) << np.uint64(32)
_MIX_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate criteria: a Jaccard similarity of at least ``threshold`` on ``shingle_words``-word shingles."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0.3 <= self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie between 0.3 and 1"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes: one if the text is shorter than a shingle, none if blank."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        shingle_size = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - shingle_size + 1]
        for offset in range(1, shingle_size):
            hashes = _mix_hashes(hashes) + word_hashes[offset : offset + len(hashes)]
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def holds(self, n_shared: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold in integer arithmetic, given the intersection size and the sum of set sizes."""
        return (
            n_shared * self._ratio.denominator
            >= (size_sum - n_shared) * self._ratio.numerator
        )

    def band_keys(self, signature: np.ndarray) -> np.ndarray:
        """Return one LSH key per band of the signature. Near-duplicates share a key with high probability."""
        n_bands, band_size = self._banding
        return (
            signature[: n_bands * band_size]
            .reshape(n_bands, band_size)
            .sum(axis=1)
            .view(np.int64)
        )

    @cached_property
    def max_sketch_distance(self) -> int:
        """Hamming distance cutoff for sketches, exceeded by fewer than one in a million near-duplicate pairs."""
        n_differing = N_SAMPLES * (1 - self.threshold)
        # Each differing sample flips two bits. ``bias`` is P(even) - P(odd) for a bit's flip count.
        bias = math.exp(-4 * n_differing / SKETCH_BITS)
        sampling_var = 4 * bias**2 * n_differing * self.threshold
        parity_var = SKETCH_BITS / 4 * (1 - bias**2) - 2 * n_differing * bias**2
        return math.ceil(
            SKETCH_BITS / 2 * (1 - bias)
            + _SAFETY_DEVIATIONS * math.sqrt(sampling_var + parity_var)
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @cached_property
    def _banding(self) -> tuple[int, int]:
        """Band count and size that meet the false negative target, preferring larger bands, then fewer bands."""
        return next(
            (n_bands, band_size)
            for band_size in range(N_SAMPLES, 0, -1)
            for n_bands in range(1, min(_MAX_BANDS, N_SAMPLES // band_size) + 1)
            if (1 - self.threshold**band_size) ** n_bands <= _FALSE_NEGATIVE_RATE
        )


def minhash(shingles: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature: the minimum element under each permutation, hashed with the permutation index."""
    elements = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    minima = np.full(N_SAMPLES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(elements), _SHINGLE_BATCH_SIZE):
        np.minimum(
            minima,
            (elements[start : start + _SHINGLE_BATCH_SIZE, None] * _MULTIPLIERS).min(
                axis=0
            ),
            out=minima,
        )
    return _mix_hashes(_mix_hashes(minima | _SAMPLE_TAGS))


def odd_sketch(signature: np.ndarray) -> np.ndarray:
    """Build a bitmap, packed into 64-bit words, of the buckets that contain an odd number of samples."""
    counts = np.bincount(
        (signature % np.uint64(SKETCH_BITS)).view(np.int64), minlength=SKETCH_BITS
    )
    return np.packbits(counts & 1).view(np.uint64)


def sketch_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from ``sketch`` to each sketch in ``others``."""
    return np.bitwise_count(sketch ^ others).sum(axis=1)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _MIX_MULTIPLIER
    return values ^ (values >> np.uint64(29))
