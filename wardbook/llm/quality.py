"""Quality filtering by weak supervision.

Each rule labels a document good or bad, or abstains. Expectation-maximisation estimates each
rule's per-class accuracy from the agreement between rules alone (Dawid and Skene, 1979).
Documents are filtered on their posterior probability of being good, so a single unreliable rule
does not reject a document, as it would if every rule had to pass.

Metrics, votes and scores are Spark SQL expressions. The model is fitted to vote pattern counts
aggregated over all documents: at most 3 ** len(rules) rows, regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.expressions import (
    SYMBOL,
    WORD,
    bind,
    count_matches,
    total_span_length,
    extract_matches,
    merge_spans,
    text_or_empty,
    window_at,
)
from wardbook.llm.steps import materialize_with_shuffle_cleanup

MAX_RULES = 12
REPEAT_WINDOW = 8

# The most common function words in English, French, German and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by are this at from "
    "de la le et les en des un du une que est pour par dans avec qui pas sur au "
    "der die und den von zu das sich mit auf für ist im nicht dem ein eine als "
    "el y los las se del por con no una su para es al lo"
).split()

# Priors: rule accuracy on good and on bad documents, the fraction of good documents, and the
# strength of these priors as a pseudo-count of documents.
_PRIOR_ACCURACY = (0.97, 0.4)
_PRIOR_GOOD = 0.8
_PRIOR_WEIGHT = 10
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelingRule:
    """Votes bad or good when the corresponding SQL condition on the metrics holds, else abstains."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


RULES = (
    LabelingRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    LabelingRule(
        "repeated_passages",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
    LabelingRule(
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_lines > 2 AND n_dup_lines = 0",
    ),
    LabelingRule(
        "stutter", "n_stutters > 0.2 * n_words", "n_stutters < 0.08 * n_words"
    ),
    LabelingRule(
        "variety",
        "n_distinct < least(n_words / 4, 200)",
        "n_distinct > least(n_words / 2, 400)",
    ),
    LabelingRule(
        "stop_words", "n_stop_words < 0.02 * n_words", "n_stop_words > 0.1 * n_words"
    ),
    LabelingRule(
        "plain_words",
        "n_plain_words < 0.65 * n_words",
        "n_plain_words > 0.85 * n_words",
    ),
    LabelingRule(
        "capitals", "n_capitals > 0.4 * word_chars", "n_capitals < 0.15 * word_chars"
    ),
    LabelingRule(
        "sentences",
        "n_finished_lines < 0.2 * n_lines",
        "n_finished_lines > 0.6 * n_lines",
    ),
    LabelingRule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "n_words > 0 AND word_chars <= 8 * n_words",
    ),
)


@dataclass(frozen=True)
class QualityModel:
    """Label model holding the class prior and each rule's accuracy on good and bad documents."""

    rules: Sequence[LabelingRule]
    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds and per-rule log-likelihood ratios for good and bad votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.right_on_good / (1 - self.right_on_bad)),
            np.log((1 - self.right_on_good) / self.right_on_bad),
        )

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its metrics."""
        prior, good_weights, bad_weights = self.log_odds()
        evidence = (
            F.lit([float(bad_weight), 0.0, float(good_weight)])[rule.vote() + 1]
            for rule, good_weight, bad_weight in zip(
                self.rules, good_weights, bad_weights, strict=True
            )
        )
        return 1 / (1 + F.exp(-sum(evidence, F.lit(prior))))


def assess_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = RULES,
    min_words: int = 20,
    max_repeated_percent: int = 30,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each document's metrics, failed rules (``objections``), ``quality`` and ``kept`` flag.

    ``base_failed`` flags documents with fewer than ``min_words`` words (including empty and null
    texts) or too many words in repeated passages. These are never kept. Other documents are kept
    if ``quality`` is at least ``threshold``. Duplicate rows each count when fitting the model.
    """
    metrics = materialize_with_shuffle_cleanup(compute_text_metrics(docs))
    failed_rules = F.array(*(F.when(rule.vote() < 0, rule.name) for rule in rules))
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeated_percent * F.col(
        "n_words"
    )
    return metrics.withColumns(
        {
            "base_failed": (F.col("n_words") < min_words) | too_repetitive,
            "objections": F.array_compact(failed_rules),
            "quality": fit(metrics, rules).probability(),
        }
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Compute the metrics used by the rules. Lines without words are excluded from ``n_lines``."""
    words = F.col("words")
    lines = F.col("lines")
    text = F.col("text")
    tokenized = docs.select(
        "doc_id",
        text_or_empty(docs).alias("text"),
        extract_matches(text_or_empty(docs), WORD).alias("words"),
        F.filter(
            F.split(text_or_empty(docs), "\n"), lambda line: line.rlike(WORD)
        ).alias("lines"),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_matches(text, SYMBOL),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_finished_lines": count_matches(text, r"""(?m)[.!?…。]["'”’»)]?[ \t]*$"""),
        "n_distinct": F.size(F.array_distinct(words)),
        "n_stutters": F.size(
            F.filter(words, lambda word, index: word == F.get(words, index - 1))
        ),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
        "n_plain_words": count_matches(
            text, r"""(?<!\S)["“(¿¡]?\p{L}[\p{L}\p{M}'’-]*+[.,;:!?]?["”)]?(?!\S)"""
        ),
        "n_capitals": count_matches(text, r"\p{Lu}"),
    }
    return tokenized.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def fit(metrics: DataFrame, rules: Sequence[LabelingRule] = RULES) -> QualityModel:
    """Estimate the rules' accuracies from their votes on all documents in ``metrics``."""
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    patterns = sorted(
        metrics.groupBy(F.array(*(rule.vote() for rule in rules))).count().collect()
    )
    votes = np.array([pattern for pattern, _ in patterns]).reshape(-1, len(rules))
    counts = np.array([count for _, count in patterns])
    good_votes = (votes > 0).astype(float)
    bad_votes = (votes < 0).astype(float)

    def estimate_accuracy(
        class_counts: np.ndarray, correct_votes: np.ndarray, prior: float
    ) -> np.ndarray:
        total_votes = class_counts @ (good_votes + bad_votes)
        return (class_counts @ correct_votes + _PRIOR_WEIGHT * prior) / (
            total_votes + _PRIOR_WEIGHT
        )

    def m_step(good_counts: np.ndarray, bad_counts: np.ndarray) -> QualityModel:
        good_share = (good_counts.sum() + _PRIOR_WEIGHT * _PRIOR_GOOD) / (
            (good_counts + bad_counts).sum() + _PRIOR_WEIGHT
        )
        accuracy_on_good = estimate_accuracy(
            good_counts, good_votes, _PRIOR_ACCURACY[0]
        )
        # Clamp so that a rule can be uninformative, but a bad vote never raises a document's score.
        accuracy_on_bad = np.maximum(
            estimate_accuracy(bad_counts, bad_votes, _PRIOR_ACCURACY[1]),
            1 - accuracy_on_good,
        )
        return QualityModel(rules, good_share, accuracy_on_good, accuracy_on_bad)

    posterior = np.zeros(len(counts))
    model = m_step(posterior, posterior)
    for _ in range(_MAX_ITERATIONS):
        prior, good_weights, bad_weights = model.log_odds()
        previous_posterior = posterior
        posterior = 1 / (
            1 + np.exp(-(prior + good_votes @ good_weights + bad_votes @ bad_weights))
        )
        model = m_step(counts * posterior, counts * (1 - posterior))
        if np.allclose(posterior, previous_posterior, rtol=0, atol=1e-9):
            break
    return model


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    Hashes identify candidate duplicate n-grams, and only those are compared exactly.
    """
    index_mask = (1 << 32) - 1

    def resolve_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(index_mask).cast("int")
        passage = F.concat_ws(" ", *window_at(words, start, REPEAT_WINDOW))
        span = F.struct(start.alias("start"), (start + REPEAT_WINDOW).alias("end"))
        return F.struct(passage.alias("passage"), span.alias("span"))

    def count_covered_words(hashes: Column) -> Column:
        packed_keys = F.transform(
            hashes,
            lambda ngram_hash, index: ngram_hash.bitwiseAND(~index_mask).bitwiseOR(
                index
            ),
        )
        candidates = F.transform(
            _keep_duplicates(
                packed_keys, lambda packed_key: F.shiftright(packed_key, 32)
            ),
            resolve_ngram,
        )
        repeated_spans = _keep_duplicates(
            candidates, lambda candidate: candidate.passage
        )["span"]
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            total_span_length(merge_spans(repeated_spans))
        )

    return bind(_window_hashes(words, REPEAT_WINDOW), count_covered_words)


def _window_hashes(words: Column, width: int) -> Column:
    """Hash each sliding window of ``width`` words by recursively combining its halves' hashes."""
    if width == 1:
        return words
    step = width // 2

    def combine_hashes(half_hashes: Column) -> Column:
        count = F.greatest(F.size(half_hashes) - step, F.lit(0))
        left_hashes, right_hashes = (
            F.slice(half_hashes, start, count) for start in (1, 1 + step)
        )
        return F.zip_with(
            left_hashes, right_hashes, lambda left, right: F.xxhash64(left, right)
        )

    return bind(_window_hashes(words, width - step), combine_hashes)


def _keep_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate ``key``. Sorting the items must make equal keys adjacent."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, index - 1)), key(F.get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return bind(F.sort_array(items), find_adjacent_duplicates)
