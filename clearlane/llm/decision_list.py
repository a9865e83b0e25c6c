"""Learn an ordered list of threshold rules by sequential covering (Fuernkranz and Widmer's IREP, 1994).

Each rule is grown one condition at a time on two thirds of the examples and pruned on the other third.
The examples it covers are then removed and the next rule is learned from the remainder. Each step is a
single aggregation over the remaining examples, and only a histogram is collected to the driver.
"""

import math
import operator
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    floor,
    lit,
    log10,
    pmod,
    some,
    try_divide,
    when,
    xxhash64,
)


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = col(self.feature)
        return value.isNotNull() & (
            value >= self.threshold if self.at_least else value < self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each rejecting rows that match all its conditions. A null feature never matches a condition."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null if none matches."""
        case = when(lit(False), lit(""))
        for rule in self.rules:
            case = case.when(_matches_rule(rule), " AND ".join(map(str, rule)))
        return case


def learn_decision_list(examples: DataFrame, features: Sequence[str]) -> DecisionList:
    """Learn rules that cover the positive examples, meaning those whose boolean `reject` column is true.

    `examples` is scanned many times, so it should be materialized. Only pruning limits rule length and count:
    learning stops at the first rule with no more true positives than false positives on the pruning set.
    Once the pruning set has no positives left, a rule that covers none of its negatives is evaluated on the
    growing set instead. Thresholds have two significant digits. Ties between conditions go to the earlier feature.
    """
    labelled = examples.filter(col("reject").isNotNull())
    remaining = labelled.select(
        *features, "reject", is_in_pruning_set(features).alias("for_pruning")
    )
    rules = []
    while rule := _prune_rule(
        _grow_rule(remaining.filter(~col("for_pruning")), features), remaining
    ):
        rules.append(rule)
        remaining = remaining.filter(~_matches_rule(rule))
    return DecisionList(tuple(rules))


def is_in_pruning_set(features: Sequence[str]) -> Column:
    """Select a third of the examples by hashing their features, so duplicates land in the same fold."""
    return pmod(xxhash64(*features), lit(3)) == 0


def _matches_rule(rule: Rule) -> Column:
    return reduce(operator.and_, (condition.column() for condition in rule), lit(True))


def _grow_rule(examples: DataFrame, features: Sequence[str]) -> Rule:
    """Greedily add conditions by information gain until the rule covers no negatives or there is no further gain."""
    rule = ()
    while True:
        histograms = _build_histograms(examples.filter(_matches_rule(rule)), features)
        candidates = [
            split
            for feature in features
            for split in _candidate_splits(feature, histograms[feature])
        ]
        gain, condition, n_negatives = max(
            candidates, key=lambda split: split[0], default=(0, None, 0)
        )
        if gain <= 0 or condition in rule:
            return rule
        rule += (condition,)
        if not n_negatives:
            return rule


def _build_histograms(
    examples: DataFrame, features: Sequence[str]
) -> dict[str, list[tuple[float, int, int]]]:
    """Return ascending (value, positives, negatives) bins per feature, with values floored to two significant digits."""
    values = examples.select("reject", *(col(name).cast("double") for name in features))
    values = values.unpivot("reject", list(features), "feature", "value").filter(
        F.abs("value") < math.inf
    )
    bin_width = F.pow(lit(10), floor(log10(F.abs("value"))) - 1)
    rounded = coalesce(
        floor(try_divide("value", bin_width) + 1e-9) * bin_width, lit(0.0)
    )
    counts = values.groupBy("feature", rounded).agg(
        count_if("reject"), count_if(~col("reject"))
    )
    histograms = defaultdict(list)
    for feature, value, pos, neg in sorted(counts.collect()):
        histograms[feature].append((float(f"{value:.2g}"), pos, neg))
    return histograms


def _candidate_splits(
    feature: str, histogram: list[tuple[float, int, int]]
) -> Iterator[tuple[float, Condition, int]]:
    """Yield (information gain, condition, negatives covered) for each candidate split on a feature."""
    total_pos = sum(pos for _, pos, _ in histogram)
    total_neg = sum(neg for _, _, neg in histogram)
    pos_below = neg_below = 0
    for (lower, bin_pos, bin_neg), (upper, _, _) in zip(histogram, histogram[1:]):
        pos_below = pos_below + bin_pos
        neg_below = neg_below + bin_neg
        midpoint = float(f"{(lower + upper) / 2:.2g}")
        threshold = midpoint if midpoint > lower else upper
        for at_least, pos, neg in (
            (True, total_pos - pos_below, total_neg - neg_below),
            (False, pos_below, neg_below),
        ):
            if pos:
                gain = pos * (
                    math.log2(pos / (pos + neg))
                    - math.log2(total_pos / (total_pos + total_neg))
                )
                yield gain, Condition(feature, at_least, threshold), neg


def _prune_rule(rule: Rule, examples: DataFrame) -> Rule:
    """Return the shortest prefix that maximizes true minus false positives, or an empty rule if none scores above 0."""
    if not rule:
        return rule
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    signed_label = when(col("reject"), 1).otherwise(-1)
    scores_expr = array(
        *(
            F.sum(when(_matches_rule(prefix), signed_label).otherwise(0))
            for prefix in prefixes
        )
    )
    folds = {
        fold: stats
        for fold, *stats in examples.groupBy("for_pruning")
        .agg(scores_expr, some("reject"))
        .collect()
    }
    scores, has_positives = folds.get(True, ([0], False))
    if not has_positives:
        scores = [
            0 if prune_score else grow_score
            for prune_score, grow_score in zip_longest(scores, folds[False][0])
        ]
    return prefixes[scores.index(max(scores))] if max(scores) > 0 else ()
