"""Learn interpretable row rejection rules from labelled statistics by sequential covering.

Based on Cohen, "Fast Effective Rule Induction" (1995). Each rule is grown one threshold at a time
by information gain on two thirds of the rows, then pruned on the held-out third. The rows it covers
are removed before the next rule is learned. Every step is a single aggregation over all labelled
rows, and only one histogram per statistic is collected to the driver. The result is a single CASE
expression.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import and_, attrgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    lit,
    log2,
    pmod,
    posexplode,
    signum,
    when,
    xxhash64,
)

from touchline.functions.columns import column
from touchline.functions.numbers import finite_or_null

logger = logging.getLogger(__name__)

# Histogram bins per power of two. Thresholds fall between bins, so their resolution is about 9%.
_BINS_PER_OCTAVE = 8


@dataclass(frozen=True)
class Threshold:
    statistic: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value:g}"

    def holds(self) -> Column:
        """Return the threshold predicate, which is false for null or non-finite values."""
        finite_value = finite_or_null(self.statistic)
        return (
            finite_value > self.value if self.above else finite_value <= self.value
        ).eqNullSafe(True)


Rule = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules. A row is rejected by the first rule whose thresholds all hold, or else kept."""

    rules: tuple[Rule, ...] = ()

    def describe(self) -> list[str]:
        """Return each rule as a SQL condition."""
        return [" AND ".join(map(str, rule)) for rule in self.rules]

    def rejected_by(self) -> Column:
        """Return the description of the first rule that rejects a row, or null if none does."""
        reason = lit(None).cast("string")
        for rule, description in reversed(list(zip(self.rules, self.describe()))):
            reason = when(_rule_condition(rule), description).otherwise(reason)
        return reason


def learn_decision_list(
    examples: DataFrame,
    statistics: Sequence[str],
    is_bad: Column,
    max_rules: int = 10,
    max_thresholds: int = 4,
    min_precision: float = 0.8,
    min_covered: int = 3,
) -> DecisionList:
    """Learn rules over the ``statistics`` columns that reject the rows where ``is_bad`` is true.

    Learning stops at the first rule that covers fewer than ``min_covered`` bad rows or has a
    precision below ``min_precision``. ``examples`` is scanned many times, so it should be
    materialised first.

    For readability, the list is capped at ``max_rules`` rules of ``max_thresholds`` thresholds
    each. A warning is logged when either limit stops learning early.

    Rows where ``is_bad`` is null are ignored, and a null or NaN statistic satisfies no threshold.
    Duplicate rows are counted individually. Ties in gain are broken by the widest gap between
    values, then by the order of ``statistics``. Other columns are ignored. Input that is empty or
    has no bad rows produces no rules.
    """
    in_grow_set = pmod(xxhash64(*map(column, statistics)), 3) > 0
    remaining = examples.filter(is_bad.isNotNull())
    rules = []
    while True:
        unpruned_rule = _grow_rule(
            remaining.filter(in_grow_set), statistics, is_bad, max_thresholds
        )
        if not unpruned_rule:
            break
        rule, n_bad, n_good = _prune_rule(
            remaining, unpruned_rule, is_bad, ~in_grow_set
        )
        if len(rule) == max_thresholds and n_good:
            logger.warning(
                "max_thresholds ends a rule that still covers %d good rows", n_good
            )
        if n_bad < min_covered or n_bad < min_precision * (n_bad + n_good):
            break
        if len(rules) == max_rules:
            logger.warning("max_rules leaves out a rule for %d more bad rows", n_bad)
            break
        rules.append(rule)
        remaining = remaining.filter(~_rule_condition(rule))
    return DecisionList(tuple(rules))


def _rule_condition(rule: Rule) -> Column:
    return reduce(and_, (threshold.holds() for threshold in rule), lit(True))


def _grow_rule(
    df: DataFrame, statistics: Sequence[str], is_bad: Column, max_thresholds: int
) -> Rule:
    """Greedily add thresholds until the rule covers no good rows or no split has positive gain."""
    rule = ()
    while len(rule) < max_thresholds:
        bins = _compute_histograms(df.filter(_rule_condition(rule)), statistics, is_bad)
        candidates = (
            candidate
            for stat_index, histogram in groupby(bins, attrgetter("place"))
            for candidate in _candidate_splits(statistics[stat_index], list(histogram))
        )
        best = max(candidates, key=lambda candidate: candidate[:2], default=None)
        if best is None or best[0] <= 0:
            break
        *_, n_good, threshold = best
        rule = (*rule, threshold)
        if not n_good:
            break
    return rule


def _compute_histograms(
    df: DataFrame, statistics: Sequence[str], is_bad: Column
) -> list[Row]:
    """Collect each bin's value range and bad and good row counts, sorted by statistic and bin."""
    finite_values = array(*(finite_or_null(name).cast("double") for name in statistics))
    values = df.select(
        is_bad.alias("is_bad"), posexplode(finite_values).alias("place", "value")
    )
    log_bin = floor(log2(F.abs("value")) * _BINS_PER_OCTAVE)
    bins = values.groupBy("place", signum("value"), log_bin).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count_if("is_bad").alias("n_bad"),
        count_if(~col("is_bad")).alias("n_good"),
    )
    return sorted(bins.collect(), key=lambda row: (row.place, row.low is None, row.low))


def _candidate_splits(
    statistic: str, histogram: list[Row]
) -> Iterator[tuple[float, float, int, Threshold]]:
    """Yield (gain, relative gap, good rows covered, threshold) for both sides of each bin boundary."""

    def sum_counts(bins: list[Row]) -> tuple[int, int]:
        return sum(row.n_bad for row in bins), sum(row.n_good for row in bins)

    def log_precision(n_bad: int, n_good: int) -> float:
        return math.log2(n_bad / (n_bad + n_good))

    non_null_bins = [row for row in histogram if row.low is not None]
    total_counts, (non_null_bad, non_null_good) = sum_counts(histogram), sum_counts(
        non_null_bins
    )
    bad_below = good_below = 0
    for lower, upper in pairwise(non_null_bins):
        bad_below = bad_below + lower.n_bad
        good_below = good_below + lower.n_good
        gap = (upper.low - lower.high) / (abs(upper.low) + abs(lower.high))
        counts_by_side = {
            False: (bad_below, good_below),
            True: (non_null_bad - bad_below, non_null_good - good_below),
        }
        for above, (n_bad, n_good) in counts_by_side.items():
            if n_bad:
                gain = n_bad * (
                    log_precision(n_bad, n_good) - log_precision(*total_counts)
                )
                threshold = Threshold(
                    statistic, above, _rounded_midpoint(lower.high, upper.low)
                )
                yield gain, gap, n_good, threshold


def _rounded_midpoint(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the range's middle half."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(value for value in rounded if abs(value - midpoint) <= (high - low) / 4)


def _prune_rule(
    df: DataFrame, rule: Rule, is_bad: Column, is_holdout: Column
) -> tuple[Rule, int, int]:
    """Prune a rule to the shortest prefix that scores best on the holdout rows.

    Returns the prefix and the numbers of bad and good rows it covers in all of ``df``.
    """
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    subsets = (is_holdout & is_bad, is_holdout & ~is_bad, is_bad, ~is_bad)
    count_exprs = (
        array(*(count_if(_rule_condition(prefix) & subset) for subset in subsets))
        for prefix in prefixes
    )
    counts = dict(zip(prefixes, df.agg(*count_exprs).first()))
    best = max(prefixes, key=lambda prefix: counts[prefix][0] - counts[prefix][1])
    return best, *counts[best][2:]
