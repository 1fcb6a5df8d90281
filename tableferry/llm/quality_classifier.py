"""Weakly supervised quality classifier that needs no labelled data.

Heuristic labellers vote on every document. Expectation-maximisation estimates each labeller's
accuracy from their agreement (Dawid and Skene, 1979). The posterior labels then train a hashed
linear scorer, which uses text features and so generalises to texts where the labellers abstain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from tableferry.llm.columns import make_elementwise_udf, to_utf8, expand_struct
from tableferry.llm.hashed_linear import LinearScorer, train_scorer
from tableferry.llm.labellers import BAD, GOOD, LABELLERS, votes

# Priors and their weight, as a pseudocount of documents. Low-quality text varies widely, so any
# single labeller is expected to have low recall on it.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_OUTLIER_SHARE = 0.25
_PRIOR_ACCURACY_ON_GOOD = 0.99
_PRIOR_ACCURACY_ON_BAD = 0.5
_PRIOR_PSEUDOCOUNT = 4
_MAX_STEPS = 5000

# Clip estimates this far from 0 and 1 so that one labeller cannot outweigh all the others.
_MIN_PROBABILITY = 0.005


@dataclass(frozen=True)
class LabelModel:
    """Per-labeller accuracy on good texts and on typical bad texts.

    A `stray_share` fraction of the bad texts are outliers, whose votes are modelled as uniformly
    random. Without this class, one dominant type of bad text would define the whole bad class.
    """

    good_share: float
    stray_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Run expectation-maximisation on distinct vote patterns and their counts."""
        priors = (_PRIOR_ACCURACY_ON_GOOD, _PRIOR_ACCURACY_ON_BAD)
        accuracies = (np.full(patterns.shape[1], prior) for prior in priors)
        model = cls(_PRIOR_GOOD_SHARE, _PRIOR_OUTLIER_SHARE, *accuracies)
        voted_good = patterns == GOOD
        voted_bad = patterns == BAD
        posteriors = model._class_chances(patterns)
        for _ in range(_MAX_STEPS):
            good, bad, outlier = counts * posteriors
            model = cls(
                _smoothed_share(
                    good.sum(), bad.sum() + outlier.sum(), _PRIOR_GOOD_SHARE
                ),
                _smoothed_share(outlier.sum(), bad.sum(), _PRIOR_OUTLIER_SHARE),
                _smoothed_share(
                    good @ voted_good, good @ voted_bad, _PRIOR_ACCURACY_ON_GOOD
                ),
                _smoothed_share(
                    bad @ voted_bad, bad @ voted_good, _PRIOR_ACCURACY_ON_BAD
                ),
            )
            posteriors, previous_posteriors = model._class_chances(patterns), posteriors
            if np.allclose(posteriors, previous_posteriors, rtol=0, atol=1e-7):
                break
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each vote pattern."""
        return self._class_chances(patterns)[0]

    def _class_chances(self, patterns: np.ndarray) -> np.ndarray:
        """Return the good, typical bad and outlier class posteriors for each vote pattern."""
        bad_share = 1 - self.good_share
        priors = [
            self.good_share,
            bad_share * (1 - self.stray_share),
            bad_share * self.stray_share,
        ]
        uniform = np.full(len(self.accuracy_on_good), 0.5)
        p_good_vote = np.column_stack(
            [self.accuracy_on_good, 1 - self.accuracy_on_bad, uniform]
        )
        likelihood = np.exp(
            (patterns == GOOD) @ np.log(p_good_vote)
            + (patterns == BAD) @ np.log(1 - p_good_vote)
        )
        joint = (priors * likelihood).T
        return joint / joint.sum(axis=0)


def fit_label_model(documents: DataFrame, text_column: str = "text") -> LabelModel:
    """Estimate the labellers' accuracies from their votes on all documents.

    Duplicate texts add no evidence, so they count once. Only each text's hash and votes are
    shuffled, and only the count per distinct vote pattern is collected (at most 3^10 rows).
    """
    text = to_utf8(text_column)
    pattern = make_elementwise_udf(votes, "array<tinyint>")(text).alias("pattern")
    votes_by_text = documents.select(xxhash64(text), pattern).distinct()
    rows = sorted(votes_by_text.groupBy("pattern").count().collect())
    patterns = np.array([row["pattern"] for row in rows]).reshape(-1, len(LABELLERS))
    return LabelModel.fit(patterns, np.array([row["count"] for row in rows]))


def train_quality_classifier(
    documents: DataFrame, *, text_column: str = "text", max_examples: int = 6000
) -> LinearScorer:
    """Train a scorer on the posterior labels of at most `max_examples` distinct texts.

    The texts with the lowest hashes are sampled, so duplicates count once and the sample is
    independent of partitioning.
    """
    model = fit_label_model(documents, text_column)
    texts = documents.select(to_utf8(text_column).alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    sampled_hashes = texts.select("draw").distinct().orderBy("draw").limit(max_examples)
    sample = texts.join(broadcast(sampled_hashes), "draw").select("text").distinct()
    label_udf = make_elementwise_udf(
        lambda text: float(model.posterior(np.array(votes(text)))), "double"
    )
    return train_scorer(sample.withColumn("label", label_udf(col("text"))))


def classify_quality(
    documents: DataFrame,
    scorer: LinearScorer,
    *,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add `quality_score` (0 to 1) and `kept` by scoring each full text, without a shuffle.

    Null or blank texts score 0. The threshold is inclusive. Rows are scored independently, so
    duplicates get the same result and empty input gives empty output. Existing columns with either
    output name are overwritten; all others pass through.
    """

    def classify_text(text: bytes) -> tuple[float, bool]:
        score = scorer.probability(text) if text.strip() else 0.0
        return score, score >= threshold

    classify_udf = make_elementwise_udf(
        classify_text, "quality_score double, kept boolean"
    )
    return expand_struct(documents, classify_udf(to_utf8(text_column)))


def _smoothed_share(
    successes: np.ndarray, failures: np.ndarray, prior: float
) -> np.ndarray:
    share = (successes + prior * _PRIOR_PSEUDOCOUNT) / (
        successes + failures + _PRIOR_PSEUDOCOUNT
    )
    return np.clip(share, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
