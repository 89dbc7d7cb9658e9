"""Seating arrangements for the Pitman-Yor Chinese restaurant process, and the Gibbs step that resamples them.

A restaurant is a context, a dish is a word that follows it, and a customer is one occurrence. Predictions depend
on the seating arrangement only through the table count for each dish, so only those counts are sampled.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tallyhouse.llm.arrays import run_offsets

# Stirling numbers are tabulated for dishes with up to this many customers.
MAX_TABULATED_CUSTOMERS = 256


@dataclass(frozen=True)
class Seating:
    """Customer and table counts, either per dish (n-gram) or per restaurant (context)."""

    customers: np.ndarray
    tables: np.ndarray

    def __getitem__(self, index: np.ndarray) -> Seating:
        return Seating(self.customers[index], self.tables[index])


@dataclass(frozen=True)
class PitmanYorPrior:
    """The Pitman-Yor prior shared by all contexts of the same length."""

    discount: float = 0.75
    concentration: float = 1.0

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.concentration > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the concentration above 0"
            )

    def predict(
        self, ngrams: Seating, contexts: Seating, parent_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return each word's predictive probability in its context, with ``parent_probs`` as the base distribution."""
        existing_table_weight = ngrams.customers - self.discount * ngrams.tables
        new_table_weight = self.concentration + self.discount * contexts.tables
        return (existing_table_weight + new_table_weight * parent_probs) / (
            self.concentration + contexts.customers
        )

    def draw_shares(
        self,
        ngrams: Seating,
        contexts: Seating,
        parent_probs: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample each n-gram's probability from a posterior whose mean is :meth:`predict`.

        N-grams with fewer than two customers stay at the mean, because their children's table counts are fixed.
        """
        probs = self.predict(ngrams, contexts, parent_probs)
        repeated_idx = np.flatnonzero(ngrams.customers > 1)
        precision = self.concentration + contexts.customers[repeated_idx]
        probs[repeated_idx] = rng.beta(
            probs[repeated_idx] * precision,
            np.maximum(1 - probs[repeated_idx], 1e-12) * precision,
        )
        return probs

    def draw_tables(
        self,
        customers: np.ndarray,
        context_ids: np.ndarray,
        context_tables: np.ndarray,
        parent_probs: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Resample each n-gram's table count in one blocked Gibbs step, given its ``customers`` and context.

        One auxiliary gamma variable per context, sampled given its current table count, makes its n-grams
        conditionally independent.
        """
        tables = np.minimum(customers, 1)
        repeated_idx = np.flatnonzero(customers > 1)
        unique_contexts, inverse = np.unique(
            context_ids[repeated_idx], return_inverse=True
        )
        context_rates = self.discount * rng.gamma(
            self.concentration / self.discount + context_tables[unique_contexts]
        )
        rates = np.maximum(context_rates[inverse] * parent_probs[repeated_idx], 1e-100)
        tables[repeated_idx] = sample_table_counts(
            customers[repeated_idx], rates, self.discount, rng
        )
        return tables


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``t`` tables for ``c`` customers with weight ``S(c, t) * rate ** t``; S is a generalized Stirling number."""
    tables = np.empty(len(customers), np.int64)
    use_approx = customers > MAX_TABULATED_CUSTOMERS
    tables[use_approx] = _sample_approx_table_counts(
        customers[use_approx], rates[use_approx], discount, rng
    )

    exact_idx = np.flatnonzero(~use_approx)
    exact_idx = exact_idx[
        np.argsort(customers[exact_idx].astype(np.int16), kind="stable")
    ]
    stirling = log_stirling(int(customers[exact_idx].max(initial=1)), discount)
    for start, end in pairwise(run_offsets(customers[exact_idx])):
        group_idx = exact_idx[start:end]
        count = customers[exact_idx[start]]
        log_weights = stirling[count, 1 : count + 1, None] + np.outer(
            np.arange(count), np.log(rates[group_idx])
        )
        cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        tables[group_idx] = 1 + (
            cumulative < rng.random(len(group_idx)) * cumulative[-1]
        ).sum(axis=0)
    return tables


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate the log generalized Stirling numbers ``log S(c, t)`` for ``c`` up to ``max_customers``.

    ``S(c, t)`` is the total weight of all arrangements of ``c`` customers at ``t`` tables.
    """
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = 0
    for customers in range(max_customers):
        tables = np.arange(1, customers + 1)
        log_s[customers + 1, 1:] = log_s[customers, :-1]
        existing_table_term = log_s[customers, tables] + np.log(
            customers - discount * tables
        )
        log_s[customers + 1, tables] = np.logaddexp(
            log_s[customers + 1, tables], existing_table_term
        )
    return log_s


def _sample_approx_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Approximate :func:`sample_table_counts` with a binomial matched to the saddle-point moments.

    The running time is independent of the customer count. Tables other than the first customer's form a compound
    Poisson process, whose ``tilt`` is found by bisection so that the expected customer count equals the observed one.
    """
    low = np.full(len(customers), -60.0)
    high = np.full(len(customers), 60.0)
    for _ in range(50):
        mid = (low + high) / 2
        tilt = np.exp(mid)
        first_table_customers = (1 - discount) * tilt
        other_customers = rates * tilt * (1 + tilt) ** -discount
        above_target = first_table_customers + other_customers > customers - 1
        low = np.where(above_target, low, mid)
        high = np.where(above_target, mid, high)
    mean = -rates * np.expm1(-discount * np.log1p(tilt)) / discount
    explained_variance = other_customers**2 / (
        first_table_customers * (1 + tilt)
        + other_customers * (1 + first_table_customers)
    )
    trials = np.clip(np.ceil(mean**2 / explained_variance), 1, customers - 1).astype(
        np.int64
    )
    return 1 + rng.binomial(trials, np.minimum(mean / trials, 1))
