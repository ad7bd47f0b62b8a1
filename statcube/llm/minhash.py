"""Shingle sets and their b-bit MinHash sketches (Li and Koenig, "b-Bit Minwise Hashing", 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from statcube.llm.texts import (
    TextBatch,
    mix64,
    generate_hash_multipliers,
    offsets,
    to_struct_array,
)

SKETCH_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "signature": pa.binary(),
        "bands": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and MinHash parameters for near-duplicate detection.

    The number of LSH bands is derived from `miss_probability`. For a pair exactly at the threshold,
    it bounds both the probability of sharing no band and that of failing the signature check.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    bits: int = 2
    miss_probability: float = 1e-6

    @cached_property
    def bands(self) -> int:
        band_miss_prob = max(
            1 - (self.percent / 100) ** self.band_rows, self.miss_probability
        )
        return math.ceil(math.log(self.miss_probability, band_miss_prob))

    @cached_property
    def permutations(self) -> int:
        return 64 * math.ceil(self.bands * self.band_rows / 64)

    @cached_property
    def least_estimate(self) -> float:
        """Minimum estimated similarity for a candidate pair.

        A pair at the threshold falls below this cutoff with probability at most `miss_probability`.
        """
        n = self.permutations
        mismatch_prob = (1 - self.percent / 100) * (1 - 2.0**-self.bits)
        binomial_pmf = accumulate(
            range(n),
            lambda prob, k: prob
            * (n - k)
            / (k + 1)
            * mismatch_prob
            / (1 - mismatch_prob),
            initial=(1 - mismatch_prob) ** n,
        )
        max_mismatches = sum(
            cdf < 1 - self.miss_probability for cdf in accumulate(binomial_pmf)
        )
        return self._corrected(max_mismatches)

    def shingle_sets(self, texts: list[str]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        Texts are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
        `shingle_words` words yields a single shingle, and a text with no words yields none.
        """
        words = TextBatch(texts).folded_words
        shingles, shingle_starts = words.grams(self.shingle_words)
        multipliers = generate_hash_multipliers(self.shingle_words)
        sets = []
        for i, (start, end) in enumerate(
            pairwise(np.searchsorted(shingle_starts, words.bounds))
        ):
            if start < end:
                hashes = np.sort(shingles[start:end])
                sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
            else:
                hashes = words.hashes[words.bounds[i] : words.bounds[i + 1]]
                sets.append(
                    mix64((hashes * multipliers[: len(hashes)]).sum(keepdims=True))[
                        : len(hashes)
                    ]
                )
        return sets

    def sketches(self, texts: list[str]) -> pa.Array:
        """Compute each text's shingle count, 128-bit fingerprint, packed signature and band keys."""
        sets = self.shingle_sets(texts)
        padded_sets = [
            hashes if len(hashes) else np.zeros(1, np.uint64) for hashes in sets
        ]
        shingles = np.concatenate(padded_sets)
        starts = offsets(list(map(len, padded_sets)))[:-1]
        fingerprints = np.add.reduceat(
            np.stack([shingles, mix64(shingles)]), starts, axis=1
        ).T

        hashes32 = shingles.astype(np.uint32)
        multipliers = generate_hash_multipliers(self.permutations, seed=1)
        minhashes = [
            np.minimum.reduceat(hashes32 * m, starts)
            for m in multipliers.astype(np.uint32)
        ]
        minhashes = mix64(np.column_stack(minhashes) * multipliers)
        bit_planes = np.stack(
            [minhashes >> bit & 1 for bit in range(self.bits)], axis=1
        )
        signatures = np.packbits(bit_planes.astype(np.uint8), axis=-1)
        banded = minhashes[:, : self.bands * self.band_rows].reshape(
            len(texts), self.bands, -1
        )
        return to_struct_array(
            SKETCH_TYPE,
            list(map(len, sets)),
            [row.tobytes() for row in fingerprints],
            [row.tobytes() for row in signatures],
            list(banded.sum(axis=2).view(np.int64)),
        )

    def unpacked(self, signatures: pa.ChunkedArray | pa.Array) -> np.ndarray:
        """Deserialize signatures into an array indexed by (document, bit plane, 64-bit word)."""
        words = np.frombuffer(b"".join(signatures.to_pylist()), np.uint64)
        return words.reshape(len(signatures), self.bits, -1)

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity for pairs of unpacked signatures by counting mismatches."""
        mismatch_bits = np.bitwise_or.reduce(left ^ right, axis=1)
        return self._corrected(np.bitwise_count(mismatch_bits).sum(axis=1))

    def _corrected(self, num_mismatches: np.ndarray | int) -> np.ndarray | float:
        """Convert a mismatch count to a similarity, correcting for collisions in the low bits."""
        collision_prob = 2.0**-self.bits
        return (1 - num_mismatches / self.permutations - collision_prob) / (
            1 - collision_prob
        )
