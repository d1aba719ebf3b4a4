"""Hamming distance search using the generalised pigeonhole principle (Qin et al., 2018).

The 64 bits are split into m partitions, each with a threshold of at least -1. If the thresholds sum to
``distance - m + 1``, any two fingerprints within ``distance`` are within the threshold on at least one partition. Every
such allocation gives exact results, so each fingerprint uses the one with the lowest estimated cost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np

BITS = 64

# Approximate cost of shuffling one probe, relative to verifying one candidate.
_PROBE_COST = 40

# Maximum width of the blocks a partition is split into. Candidate counts are estimated from exact per-block histograms.
BLOCK_BITS = 16


def unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def choose_partition_count(n_fingerprints: int, distance: int) -> int:
    """Return the partition count with the lowest estimated cost, assuming uniformly distributed fingerprints."""

    def estimate_cost(n_partitions: int) -> float:
        width = BITS // n_partitions
        thresholds = [
            (distance + 1 + partition) // n_partitions - 1
            for partition in range(n_partitions)
        ]
        return sum(_hamming_ball_size(width, radius) for radius in thresholds) * (
            _PROBE_COST + n_fingerprints / 2**width
        )

    return min(range(2, max(distance, 1) + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, n_fingerprints: int, n_partitions: int
) -> list[list[int]]:
    """Build equal-width partitions by greedily adding the bit most correlated with a partition's current bits.

    ``cooccurrence[i, j]`` is the number of fingerprints with both bits i and j set. Grouping correlated bits makes some
    partitions less selective and leaves the others highly selective. Per-partition thresholds exploit this skew.
    """
    joint_probs = cooccurrence / max(n_fingerprints, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std_devs = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    affinity = (covariance / np.outer(std_devs, std_devs)) ** 2
    np.fill_diagonal(affinity, 0)
    unassigned, partitions = list(range(BITS)), []
    for remaining in range(n_partitions, 0, -1):
        width, members = len(unassigned) // remaining, []
        while len(members) < width:
            scores = affinity[np.ix_(unassigned, members or unassigned)].sum(axis=1)
            members.append(unassigned.pop(int(scores.argmax())))
        partitions.append(members)
    return partitions


@dataclass(frozen=True)
class BitPartitioning:
    """The bit positions in each partition, and the maximum Hamming distance at which two fingerprints match."""

    partitions: list[list[int]]
    distance: int

    @property
    def masks(self) -> list[int]:
        """The bitmask of each partition, as a signed 64-bit integer."""
        return [
            _to_signed_int64(sum(1 << bit for bit in bits)) for bits in self.partitions
        ]

    @property
    def blocks(self) -> list[tuple[int, list[int]]]:
        """The partition index and bit positions of each block."""
        return [
            (partition, bits[start : start + BLOCK_BITS])
            for partition, bits in enumerate(self.partitions)
            for start in range(0, len(bits), BLOCK_BITS)
        ]

    def block_values(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the integer value of each block's bits, indexed by block and fingerprint."""
        bits = unpack_bits(fingerprints)
        return np.stack(
            [bits[:, block] @ (1 << np.arange(len(block))) for _, block in self.blocks]
        )


class ProbeGenerator:
    """Allocates thresholds and generates probes for fingerprints, based on histograms of block values."""

    def __init__(self, partitioning: BitPartitioning, histograms: np.ndarray):
        self._partitioning = partitioning
        self._n = max(int(histograms[0].sum()), 1)
        self._shares = [
            _shares_by_distance(
                histogram[: 1 << len(bits)] / self._n, partitioning.distance
            )
            for histogram, (_, bits) in zip(histograms, partitioning.blocks)
        ]

    def candidate_counts(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the number of candidates within each threshold, indexed by partition, threshold and fingerprint.

        Blocks within a partition are assumed to be independent, so their distance distributions are convolved.
        """
        n_radii = self._partitioning.distance + 1
        pmf = np.zeros((len(self._partitioning.partitions), n_radii, len(fingerprints)))
        pmf[:, 0] = 1
        block_values = self._partitioning.block_values(fingerprints)
        for (partition, _), table, values in zip(
            self._partitioning.blocks, self._shares, block_values
        ):
            block_pmf = table[:, values]
            pmf[partition] = [
                (pmf[partition, : radius + 1] * block_pmf[radius::-1]).sum(axis=0)
                for radius in range(n_radii)
            ]
        return self._n * pmf.cumsum(axis=1)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the lowest-cost valid thresholds, indexed by partition and fingerprint.

        A threshold of t uses t + 1 units from a budget of ``distance + 1``. The dynamic program adds one partition at
        a time and tracks the minimum cost for each number of units used so far.
        """
        budget = self._partitioning.distance + 1
        n_fingerprints = len(fingerprints)
        min_costs = np.full((budget + 1, n_fingerprints), np.inf)
        min_costs[0] = 0
        choices = []
        for bits, candidate_counts in zip(
            self._partitioning.partitions, self.candidate_counts(fingerprints)
        ):
            probe_counts = np.array(
                [_hamming_ball_size(len(bits), radius) for radius in range(budget)],
                float,
            )
            costs = np.vstack(
                [
                    np.zeros(n_fingerprints),
                    candidate_counts + _PROBE_COST * probe_counts[:, None],
                ]
            )
            options = [
                min_costs[used::-1] + costs[: used + 1] for used in range(budget + 1)
            ]
            choices.append(np.stack([option.argmin(axis=0) for option in options]))
            min_costs = np.stack([option.min(axis=0) for option in options])
        remaining = np.full(n_fingerprints, budget)
        allocations = []
        for choice in reversed(choices):
            allocations.append(choice[remaining, np.arange(n_fingerprints)])
            remaining = remaining - allocations[-1]
        return np.stack(allocations[::-1]) - 1

    def probes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield batches of (partition index, lookup keys, query fingerprint for each key)."""
        partition_specs = zip(
            self._partitioning.partitions,
            self._partitioning.masks,
            self.thresholds(fingerprints),
        )
        for partition, (bits, mask, thresholds) in enumerate(partition_specs):
            for radius in range(thresholds.max(initial=-1) + 1):
                queries = fingerprints[thresholds >= radius]
                flip_masks = np.array(
                    [
                        _to_signed_int64(sum(1 << bit for bit in subset))
                        for subset in combinations(bits, radius)
                    ]
                )
                for batch in np.array_split(
                    queries, 1 + len(queries) * len(flip_masks) // (1 << 20)
                ):
                    yield partition, (
                        (batch & mask)[:, None] ^ flip_masks
                    ).ravel(), np.repeat(batch, len(flip_masks))


def _to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, n_flipped) for n_flipped in range(radius + 1))


def _shares_by_distance(frequencies: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a table whose entry ``[d, v]`` is the total frequency of values at Hamming distance exactly d from v."""
    table = np.zeros((max_distance + 1, len(frequencies)), np.float32)
    table[0] = frequencies
    values = np.arange(len(frequencies))
    for bit in range(len(frequencies).bit_length() - 1):
        table[1:] += table[:-1, values ^ 1 << bit]
    return table
