"""Bin packing over a length histogram using the configuration linear program (LP).

A *configuration* is a multiset of lengths that fits in one sequence. The LP minimizes the fractional number of
configurations needed to cover the histogram. It is solved with multiplicative weights: each length has a price that
decays as its demand is covered, and a knapsack solver finds the highest-value configurations at those prices. The
fractional solution is then rounded to integer counts. Runtime depends on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

Configuration = tuple[int, ...]

# The solver covers each length's demand in this many equal phases, re-solving the knapsack for each phase.
_NUM_PHASES = 32

# Fully covering a length's demand multiplies its price by exp(-_PRICE_DECAY).
_PRICE_DECAY = 0.8

# Maximum number of solve-and-round passes. Each pass handles the demand left over by the previous one.
_ROUNDING_PASSES = 6

_EPSILON = 1e-9


def plan_sequences(histogram: dict[int, int], capacity: int) -> Counter[Configuration]:
    """Return the number of sequences per configuration such that every item is packed exactly once."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be between 1 and {capacity}")
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    plan = Counter()
    for _ in range(_ROUNDING_PASSES):
        rounded = _round_solution(solve_fractional(remaining), remaining)
        if not rounded:
            break
        plan += rounded
    return plan + _pack_best_fit(remaining)


def solve_fractional(demand: np.ndarray) -> dict[Configuration, float]:
    """Return fractional configuration counts that cover ``demand[length]`` items of each length."""
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)[::-1].tolist()
    prices = np.where(demand > 0, np.arange(capacity + 1.0), -np.inf)
    uncovered = demand.astype(float)
    solution = defaultdict(float)
    for phase in range(_NUM_PHASES if lengths else 0):
        best_values = _solve_knapsack(prices)
        for length in lengths:
            max_uncovered = demand[length] * (1 - (phase + 1) / _NUM_PHASES)
            while (deficit := uncovered[length] - max_uncovered) > demand[
                length
            ] * _EPSILON:
                counts = _best_configuration(length, prices, best_values, demand)
                limits = [
                    min(uncovered[size], demand[size] / _NUM_PHASES) / n
                    for size, n in counts.items()
                ]
                amount = min(deficit / counts[length], *limits)
                solution[tuple(sorted(counts.elements(), reverse=True))] += amount
                for size, n in counts.items():
                    uncovered[size] -= amount * n
                    prices[size] *= np.exp(-_PRICE_DECAY * amount * n / demand[size])
                    if uncovered[size] <= demand[size] * _EPSILON:
                        prices[size] = -np.inf
    return solution


def _solve_knapsack(prices: np.ndarray) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the maximum total price for each capacity."""
    best_values = np.zeros(len(prices))
    for capacity in range(1, len(prices)):
        best_values[capacity] = max(
            best_values[capacity - 1],
            (prices[capacity:0:-1] + best_values[:capacity]).max(),
        )
    return best_values


def _best_configuration(
    length: int, prices: np.ndarray, best_values: np.ndarray, demand: np.ndarray
) -> Counter[int]:
    """Backtrack through the knapsack table at current prices to find the best configuration containing ``length``.

    Ties go to the longest item, and no length is used more times than its demand.
    """
    candidate_prices = prices.copy()
    counts, free_space = Counter(), len(prices) - 1
    while True:
        counts[length] += 1
        free_space -= length
        if counts[length] >= demand[length]:
            candidate_prices[length] = -np.inf
        values = candidate_prices[free_space::-1] + best_values[: free_space + 1]
        best_index = int(values.argmax())
        if values[best_index] == -np.inf:
            return counts
        length = free_space - best_index


def _round_solution(
    solution: dict[Configuration, float], remaining: np.ndarray
) -> Counter[Configuration]:
    """Round a fractional solution to integer counts, subtracting the packed items from ``remaining`` in place.

    All counts are rounded down first, then rounded up in order of largest remainder while items are available.
    Configurations with below-average fill are not rounded up, since their items may pack better in the next pass.
    """
    rounded = Counter()

    def allocate(configuration: Configuration, n_requested: int) -> None:
        counts = Counter(configuration)
        n_sequences = min(
            n_requested, *(int(remaining[length]) // n for length, n in counts.items())
        )
        if n_sequences:
            rounded[configuration] += n_sequences
            for length, n in counts.items():
                remaining[length] -= n_sequences * n

    for configuration, amount in solution.items():
        allocate(configuration, int(amount + 1e-6))
    total = sum(solution.values())
    mean_fill = sum(
        sum(configuration) * amount for configuration, amount in solution.items()
    ) / (total or 1)
    for configuration, amount in sorted(
        solution.items(), key=lambda item: (-(item[1] % 1), item[0])
    ):
        if sum(configuration) >= mean_fill - 1e-6:
            allocate(configuration, 1)
    return rounded


def _pack_best_fit(remaining: np.ndarray) -> Counter[Configuration]:
    """Pack the items left after rounding with best-fit decreasing, filling identical sequences as a batch."""
    capacity = len(remaining) - 1
    open_bins: list[tuple[int, Configuration, int]] = []
    for length in np.flatnonzero(remaining)[::-1].tolist():
        n_items = int(remaining[length])
        while n_items:
            index = bisect_left(open_bins, (length,))
            free_space, contents, n_bins = (
                open_bins.pop(index) if index < len(open_bins) else (capacity, (), None)
            )
            items_per_bin = min(free_space // length, n_items)
            n_filled = min(n_bins or n_items, n_items // items_per_bin)
            insort(
                open_bins,
                (
                    free_space - items_per_bin * length,
                    contents + (length,) * items_per_bin,
                    n_filled,
                ),
            )
            if n_bins and n_bins > n_filled:
                insort(open_bins, (free_space, contents, n_bins - n_filled))
            n_items -= n_filled * items_per_bin
    plan = Counter()
    for _, contents, n_bins in open_bins:
        plan[contents] += n_bins
    return plan
