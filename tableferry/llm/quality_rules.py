"""Rule-based quality filter with fixed thresholds on length, repetition and model probability."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from tableferry.llm.columns import make_elementwise_udf, to_utf8, expand_struct
from tableferry.llm.hashed_linear import LinearScorer, train_scorer

_SYMBOLS = b"#*$%&|<>"
_SPACES_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 3
_QUALITY_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, quality_probability double
"""


@dataclass(frozen=True)
class QualityThresholds:
    """Inclusive thresholds that a document must meet to be kept."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_examples: int = 6000,
) -> LinearScorer:
    """Train calibrated logistic regression on at most `max_examples` labelled documents.

    Labels are 1 for good and 0 for bad. Other values, nulls and labels without a text are ignored.
    For duplicate ids, the labels are averaged and the lexicographically greatest text is used.
    Sampling is by id hash, so it is independent of row order. Identical texts are deduplicated
    into one example with their mean label, so that duplicates cannot bias the calibration.
    """
    sampled_labels = (
        labels.select(id_column, col(label_column).cast("double"))
        .toDF("id", "label")
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64("id"))
        .limit(max_examples)
    )
    examples = (
        documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
        .filter("text IS NOT NULL")
        .join(broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(to_utf8(F.max("text")).alias("text"))
        .groupBy("text")
        .agg(avg("label").alias("label"))
    )
    return train_scorer(examples)


def apply_quality_rules(
    documents: DataFrame,
    scorer: LinearScorer,
    limits: QualityThresholds = QualityThresholds(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Compute quality metrics and a score for each full text in Arrow batches, without a shuffle.

    Words are split on ASCII whitespace. Null text is treated as empty: it has zero counts and
    fails. Rows are evaluated independently, so duplicates get the same result and empty input gives
    empty output. Existing columns with an output name are overwritten; all others pass through.

    Returns:
        `documents` with `n_words`; `word_chars`, the code points in words; `n_symbols`, the
        characters among `#*$%&|<>`; `n_dup_lines`, the non-blank lines that repeat an earlier one;
        `n_repeat_words`, the words covered by a repeated word trigram; `base_failed`, whether the
        text is too short or too repetitive; `quality_probability`; and `kept`, whether it meets
        all thresholds.
    """
    evaluate_udf = make_elementwise_udf(
        partial(_evaluate_text, scorer, limits), _QUALITY_RESULT_SCHEMA
    )
    return expand_struct(documents, evaluate_udf(to_utf8(text_column)))


def _evaluate_text(
    scorer: LinearScorer, limits: QualityThresholds, text: bytes
) -> dict:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_repeat_words = _count_repeated_words(words)
    base_failed = len(
        words
    ) < limits.min_words or 100 * n_repeat_words > limits.max_repeat_percent * len(
        words
    )
    probability = scorer.probability(text)
    return {
        "n_words": len(words),
        "word_chars": len(text.translate(None, _SPACES_AND_CONTINUATION_BYTES)),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": not base_failed and probability >= limits.min_probability,
        "quality_probability": probability,
    }


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(_REPEAT_WINDOW))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = (
        np.fromiter(map(counts.__getitem__, ngrams), np.int64, len(ngrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(_REPEAT_WINDOW))))
