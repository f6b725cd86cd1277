"""Train a classifier from the votes of noisy labelers, without ground-truth labels.

A candidate has a `kind` number, an array of `votes` and an array of hashed `features`. For each
kind, expectation-maximisation estimates each labeler's sensitivity and specificity
(Dawid and Skene, 1979). It needs only the candidate count per vote pattern, and there are at most
3**n patterns for n labelers. The resulting soft labels then train a logistic regression, which
can generalise to candidates that the labelers do not cover.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    explode,
    get,
    least,
    lit,
    size,
    transform,
    zip_with,
)

from tillhouse.llm.columns import constant_array

NO, ABSTAIN, YES = range(3)
FEATURE_BITS = 11

_EM_STEPS = 100
# Prior strength is a fixed pseudo-count plus a fraction of all candidates. It must scale with the
# data, since only the priors resolve what the votes cannot, such as which class is the positive one.
_PRIOR_CANDIDATES, _PRIOR_SHARE = 20, 0.05
_NEWTON_STEPS, _RIDGE, _LONGEST_STEP = 5, 4.0, 0.5
# The most that a word-list miss can subtract from the final log odds. It is capped because word
# lists are incomplete and the features already capture their signal.
_MAX_ERROR_RATE = 0.5


class Reliability(NamedTuple):
    """A labeler's accuracy on positive and on negative candidates, excluding abstentions."""

    sensitivity: float
    specificity: float

    def evidence(self) -> list[float]:
        """Return the log-likelihood ratios of a NO, an ABSTAIN and a YES vote."""
        no_ratio = (1 - self.sensitivity) / self.specificity
        yes_ratio = self.sensitivity / (1 - self.specificity)
        return [math.log(no_ratio), 0.0, math.log(yes_ratio)]


class LabelModel(NamedTuple):
    """The positive class prior (`share`) and the reliability of all `labelers` for one kind."""

    share: float
    labelers: Sequence[Reliability]

    def base_odds(self) -> float:
        return math.log(self.share / (1 - self.share))

    def belief(self, votes: Sequence[int]) -> float:
        evidence = sum(
            labeler.evidence()[vote] for labeler, vote in zip(self.labelers, votes)
        )
        return 1 / (1 + math.exp(-self.base_odds() - evidence))


def estimate_reliabilities(
    pattern_counts: Mapping[tuple[int, ...], int], priors: Sequence[Reliability]
) -> LabelModel:
    """Fit a label model to vote pattern counts with EM, starting from the prior reliabilities."""
    pseudo_count = (_PRIOR_CANDIDATES + _PRIOR_SHARE * sum(pattern_counts.values())) / 2

    def estimate_accuracy(
        labeler_idx: int, correct_vote: int, counts: Sequence[float], prior: float
    ) -> float:
        vote_counts = [0.0] * 3
        for votes, count in zip(pattern_counts, counts):
            vote_counts[votes[labeler_idx]] += count
        return (vote_counts[correct_vote] + prior * pseudo_count) / (
            vote_counts[NO] + vote_counts[YES] + pseudo_count
        )

    model = LabelModel(0.5, priors)
    for _ in range(_EM_STEPS):
        pos_counts = [
            count * model.belief(votes) for votes, count in pattern_counts.items()
        ]
        neg_counts = [
            count - pos_count
            for count, pos_count in zip(pattern_counts.values(), pos_counts)
        ]
        model = LabelModel(
            (sum(pos_counts) + pseudo_count)
            / (sum(pattern_counts.values()) + 2 * pseudo_count),
            [
                Reliability(
                    estimate_accuracy(i, YES, pos_counts, sensitivity),
                    estimate_accuracy(i, NO, neg_counts, specificity),
                )
                for i, (sensitivity, specificity) in enumerate(priors)
            ],
        )
    return model


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def _feature_buckets(candidate: Column) -> Column:
    return transform(
        candidate["features"],
        lambda feature: candidate["kind"] * 2**FEATURE_BITS + feature,
    )


class Classifier(NamedTuple):
    """A logistic regression over vote evidence and hashed features.

    `lexical` holds the indices of the labelers based on word lists. Each kind has its own slice
    of `weights`, so that frequent kinds do not dominate rare ones.
    """

    label_models: Sequence[LabelModel]
    lexical: Sequence[int]
    weights: Sequence[float]

    def evidence(self, candidate: Column) -> Column:
        """Return each vote's contribution to the candidate's log odds."""
        tables = [
            [labeler.evidence() for labeler in model.labelers]
            for model in self.label_models
        ]
        table = get(constant_array(tables, "array<array<double>>"), candidate["kind"])
        return zip_with(table, candidate["votes"], get)

    def vote_margin(self, candidate: Column) -> Column:
        prior_log_odds = constant_array(
            [model.base_odds() for model in self.label_models], "double"
        )
        return get(prior_log_odds, candidate["kind"]) + _array_sum(
            self.evidence(candidate)
        )

    def feature_margin(self, candidate: Column) -> Column:
        weights = constant_array(self.weights, "double")
        return _array_sum(
            transform(_feature_buckets(candidate), lambda bucket: get(weights, bucket))
        )

    def score(self, candidate: Column) -> Column:
        """Return the probability that the candidate is positive."""
        margin = self.vote_margin(candidate) + self.feature_margin(candidate)
        for labeler_idx in self.lexical:
            margin -= least(
                self.evidence(candidate)[labeler_idx] + _MAX_ERROR_RATE, lit(0.0)
            )
        return _sigmoid(margin)


def _newton_step(examples: DataFrame, model: Classifier) -> Classifier:
    """Take one Newton step towards the soft labels, using a single aggregation over all examples.

    The lexical labelers' votes are excluded from the prediction, so the features learn their signal.
    """
    candidate = col("candidate")
    probability = col("chance")
    count = col("count")
    lexical_evidence = sum(
        model.evidence(candidate)[labeler_idx] for labeler_idx in model.lexical
    )
    margin = col("vote_margin") - lexical_evidence + model.feature_margin(candidate)
    gradient = count * (probability - _sigmoid(col("vote_margin")))
    # All of an example's features are updated at once, so scale the step down by their number.
    hessian = count * probability * (1 - probability) * size(candidate["features"])
    bucket_totals = (
        examples.withColumn("vote_margin", model.vote_margin(candidate))
        .withColumn("chance", _sigmoid(margin))
        .withColumns({"slope": gradient, "curvature": hessian})
        .select(
            explode(_feature_buckets(candidate)).alias("bucket"), "slope", "curvature"
        )
        .groupBy("bucket")
        .sum("slope", "curvature")
    )
    weights = list(model.weights)
    for bucket, total_gradient, total_hessian in bucket_totals.collect():
        step = (total_gradient + _RIDGE * weights[bucket]) / (total_hessian + _RIDGE)
        weights[bucket] = round(
            weights[bucket] - max(-_LONGEST_STEP, min(step, _LONGEST_STEP)), 4
        )
    return model._replace(weights=weights)


def fit_classifier(
    examples: DataFrame,
    num_kinds: int,
    priors: Sequence[Reliability],
    lexical: Sequence[int],
) -> Classifier:
    """Fit label models and feature weights to examples with `candidate` and `count` columns."""
    pattern_counts: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    counts = examples.groupBy("candidate.kind", "candidate.votes").sum("count")
    for kind, votes, count in sorted(counts.collect()):
        pattern_counts[kind][tuple(votes)] = count
    label_models = [
        estimate_reliabilities(pattern_counts[kind], priors)
        for kind in range(num_kinds)
    ]
    model = Classifier(label_models, lexical, [0.0] * num_kinds * 2**FEATURE_BITS)
    for _ in range(_NEWTON_STEPS):
        model = _newton_step(examples, model)
    return model
