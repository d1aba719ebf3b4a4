"""Gibbs sampling of table counts in a hierarchical Pitman-Yor process, for the contexts in one task (Teh, 2006).

In Chinese restaurant process terms, a *restaurant* is a context, a *dish* is a word following it, and each occurrence
is a *customer*. A dish's customers are partitioned into *tables*, and every table is a customer of the same word in the
parent restaurant, whose context is one word shorter. With discount d and strength s, in a restaurant of C customers at
T tables, the predictive probability of a dish with c customers at t tables is::

    (c - d * t + (s + d * T) * P(word | parent)) / (s + C)

This depends on the seating arrangement only through the table counts, so only those are stored. A Gibbs step removes
all customers of a dish and reseats them: the total weight of all arrangements with t tables is a generalised Stirling
number times the weight of opening t tables (Gasthaus and Teh, 2010). Dishes with the same context length are resampled
in parallel.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from loanlens.llm.arrays import sum_by_group

# Grids from which each context length's discount and strength are sampled, and the indices of the initial values.
DISCOUNTS = np.concatenate(
    [np.arange(1, 7) / 10, np.arange(13, 17) / 20, np.arange(83, 100, 2) / 100]
)
STRENGTHS = 2.0 ** np.arange(-4, 17)
INITIAL_GRID_INDICES = (8, 4)

# A dish with more customers is split into groups of this size, which share no tables and have identical seatings.
# Every customer still counts; this bounds the Stirling number lookup table and the work on a very frequent n-gram.
MAX_GROUP_CUSTOMERS = 256

# The prior on the strength is log-normal around 1, and the prior on the discount is uniform.
_LOG_PRIOR = -np.log(STRENGTHS) ** 2 / 8

# Finite substitute for infinity: negated for log(0), and used as a fixed parent's customer count so that new tables
# cannot change its probabilities.
_LARGE_COUNT = 1e18


def log_stirling_numbers() -> np.ndarray:
    """Return log generalised Stirling numbers: per discount, the total weight of seating c customers at t tables."""
    log_stirling = np.full(
        (len(DISCOUNTS), MAX_GROUP_CUSTOMERS + 1, MAX_GROUP_CUSTOMERS + 1),
        -_LARGE_COUNT,
    )
    log_stirling[:, 1, 1] = 0
    for n in range(1, MAX_GROUP_CUSTOMERS):
        previous = log_stirling[:, n, : n + 1]
        log_join_weight = previous[:, 1:] + np.log(
            n - np.outer(DISCOUNTS, np.arange(1, n + 1))
        )
        log_stirling[:, n + 1, 1 : n + 1] = np.logaddexp(
            log_join_weight, previous[:, :-1]
        )
        log_stirling[:, n + 1, n + 1] = 0
    return log_stirling.astype(np.float32)


class FixedParent(NamedTuple):
    """A parent distribution with fixed probabilities."""

    given: np.ndarray

    def all_probabilities(self) -> np.ndarray:
        return self.given

    def probabilities(self, dishes: np.ndarray) -> np.ndarray:
        return self.given[dishes]

    def odds_without(
        self, dishes: np.ndarray, n_removed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.given[dishes] * _LARGE_COUNT, np.full(len(dishes), _LARGE_COUNT)

    def admit(self, dishes: np.ndarray, deltas: np.ndarray) -> None:
        """Do nothing, as fixed probabilities do not depend on customer counts."""


class Restaurants:
    """Sampler state for the restaurants of one context length, or for the part of each that is local to this task.

    Dish i belongs to restaurant ``homes[i]``, and its tables are customers of dish ``parent_dishes[i]`` in ``parent``.
    ``customers`` and ``tables`` are local counts. ``dish_totals`` (per dish) and ``totals`` (per restaurant) each have
    a row of customer counts and a row of table counts, to which the caller adds the non-local counts.
    """

    def __init__(
        self,
        homes: np.ndarray,
        parent_dishes: np.ndarray,
        customers: np.ndarray,
        tables: np.ndarray,
        log_stirling: np.ndarray,
    ):
        self.homes = homes
        self.parent_dishes = parent_dishes
        self.customers = customers
        self.tables = tables
        self.parent: Restaurants | FixedParent | None = None
        self.choice = INITIAL_GRID_INDICES
        self._log_stirling = log_stirling
        self.dish_totals = np.stack([customers, tables])
        self.totals = np.stack(
            [sum_by_group(homes, row, homes.max() + 1) for row in self.dish_totals]
        )

    @property
    def discount(self) -> float:
        return DISCOUNTS[self.choice[0]]

    @property
    def strength(self) -> float:
        return STRENGTHS[self.choice[1]]

    def all_probabilities(self) -> np.ndarray:
        """Return the predictive probability of every dish under the current seating arrangement."""
        numerator = self.parent.all_probabilities().take(self.parent_dishes)
        numerator *= (self.strength + self.discount * self.totals[1]).take(self.homes)
        numerator += self.dish_totals[0] - self.discount * self.dish_totals[1]
        return numerator / (self.strength + self.totals[0]).take(self.homes)

    def probabilities(self, dishes: np.ndarray) -> np.ndarray:
        numerator, denominator = self.odds_without(dishes, 0)
        return numerator / denominator

    def odds_without(
        self, dishes: np.ndarray, n_removed: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the numerator and denominator of each dish's probability, excluding ``n_removed`` of its customers."""
        restaurant_ids = self.homes[dishes]
        customers = self.dish_totals[0][dishes] - n_removed
        tables = np.minimum(self.dish_totals[1][dishes], customers + 1)
        backoff_weight = self.strength + self.discount * self.totals[1][restaurant_ids]
        numerator = (
            customers
            - self.discount * tables
            + backoff_weight * self.parent.probabilities(self.parent_dishes[dishes])
        )
        return numerator, self.strength + self.totals[0][restaurant_ids] - n_removed

    def admit(self, dishes: np.ndarray, deltas: np.ndarray) -> None:
        """Add the children's table count changes to the customer counts. :meth:`reseat` must be called afterwards."""
        np.add.at(self.customers, dishes, deltas)
        np.add.at(self.dish_totals[0], dishes, deltas)
        np.add.at(self.totals[0], self.homes[dishes], deltas)

    def reseat(self, rng: np.random.Generator) -> None:
        """Run one Gibbs step for every dish whose table count can change."""
        dishes = np.flatnonzero((self.customers > 1) | (self.tables > 1))
        exponents = np.frexp(self.customers[dishes].clip(2, MAX_GROUP_CUSTOMERS) - 1)[1]
        deltas = -self.tables[dishes]
        for exponent in np.flatnonzero(np.bincount(exponents)):
            bucket = np.flatnonzero(exponents == exponent)
            deltas[bucket] += self._draw_tables(dishes[bucket], 1 << exponent, rng)
        dishes = dishes[deltas != 0]
        deltas = deltas[deltas != 0]
        self.tables[dishes] += deltas
        self.dish_totals[1, dishes] += deltas
        np.add.at(self.totals[1], self.homes[dishes], deltas)
        self.parent.admit(self.parent_dishes[dishes], deltas)

    def _draw_tables(
        self, dishes: np.ndarray, max_group_size: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample new table counts for dishes whose groups have at most ``max_group_size`` customers."""
        customers = self.customers[dishes]
        tables = self.tables[dishes]
        group_size = np.minimum(customers, MAX_GROUP_CUSTOMERS)
        n_groups = customers / group_size
        n_opened = np.outer(np.arange(1, max_group_size), n_groups)
        numerator, denominator = self.parent.odds_without(
            self.parent_dishes[dishes], tables
        )
        new_table_weight = self.strength + self.discount * (
            self.totals[1][self.homes[dishes]] - tables + n_opened
        )
        new_table_weight *= (
            (numerator + n_opened)
            / (denominator + n_opened)
            * (group_size / self.dish_totals[0][dishes])
        )

        log_weights = (
            self._log_stirling[self.choice[0]]
            .T[1 : max_group_size + 1]
            .take(group_size, axis=1)
        )
        log_weights[1:] += _cumsum_in_place(np.log(new_table_weight, dtype=np.float32))
        cum_weights = _cumsum_in_place(
            np.exp((log_weights - log_weights.max(axis=0)).clip(min=-80))
        )
        tables_per_group = 1 + (
            cum_weights < cum_weights[-1] * rng.random(len(dishes), np.float32)
        ).sum(axis=0)
        return np.rint(tables_per_group * n_groups).astype(np.int64)

    def draw_parameters(
        self, is_fully_local: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run a Gibbs step for the discount and strength, conditioned on the seating of the fully local restaurants."""
        informative_ids = np.flatnonzero(is_fully_local & (self.totals[0] > 1))
        customer_counts, customer_freqs = np.unique(
            self.totals[0][informative_ids], return_counts=True
        )
        table_counts, table_freqs = np.unique(
            self.totals[1][informative_ids], return_counts=True
        )
        strengths = STRENGTHS[:, None]
        discounts = DISCOUNTS[:, None, None]
        log_posterior = (
            _log_rising_factorial(strengths + discounts, discounts, table_counts - 1)
            @ table_freqs
        )
        log_posterior += (
            _LOG_PRIOR
            - _log_rising_factorial(strengths + 1, 1, customer_counts - 1)
            @ customer_freqs
        )

        dishes = np.flatnonzero(self.customers > 1)
        dishes = dishes[is_fully_local[self.homes[dishes]]]
        group_size = np.minimum(self.customers[dishes], MAX_GROUP_CUSTOMERS)
        n_groups = self.customers[dishes] / group_size
        seating_freqs = np.bincount(
            group_size * (MAX_GROUP_CUSTOMERS + 1)
            + np.rint(self.tables[dishes] / n_groups).astype(int),
            n_groups,
        )
        observed = np.flatnonzero(seating_freqs)
        log_posterior += (
            self._log_stirling.reshape(len(DISCOUNTS), -1)[:, observed]
            @ seating_freqs[observed]
        )[:, None]
        self.choice = np.unravel_index(
            np.argmax(log_posterior + rng.gumbel(size=log_posterior.shape)),
            log_posterior.shape,
        )


def _cumsum_in_place(matrix: np.ndarray) -> np.ndarray:
    """Compute the cumulative sum along axis 0 in place. On a few long rows this is several times faster than ``cumsum``."""
    for previous_row, row in pairwise(matrix):
        row += previous_row
    return matrix


def _log_rising_factorial(
    start: np.ndarray, step: np.ndarray | float, n: np.ndarray
) -> np.ndarray:
    """Return the log of the product of ``n`` factors that increase from ``start`` by ``step``."""
    return n * np.log(step) + _log_gamma(start / step + n) - _log_gamma(start / step)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log-gamma by Stirling's series, omitting the constant term. Accurate to 4e-6 for x >= 1."""
    shifted = x + 2
    return (
        (shifted - 0.5) * np.log(shifted)
        - shifted
        + (1 - 1 / (30 * shifted**2)) / (12 * shifted)
        - np.log(x * (x + 1))
    )
