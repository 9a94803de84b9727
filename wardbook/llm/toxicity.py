"""Toxicity scoring with weak supervision.

1. Voters (labelling functions) flag documents using built-in lexicons and patterns, plus lexicons
   of words and stems mined from labelled documents, if available.
2. A generative label model learns the voters' accuracies and correlations from their votes on the
   whole corpus, and converts each document's votes into a posterior label.
3. A logistic regression on the individual cues is trained on those labels and produces the scores.

A mined lexicon overfits the documents it was mined from. To avoid label leakage, documents are
split into folds, and each fold's votes use only the lexicons mined from the other folds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.common.scratch import working_folder
from wardbook.llm import label_model
from wardbook.llm.batches import to_list_array, batched_text_udf, to_struct_array
from wardbook.llm.expressions import row_key, text_or_empty
from wardbook.llm.label_model import UNKNOWN, LabelModel, logistic
from wardbook.llm.steps import materialize_with_shuffle_cleanup
from wardbook.llm.toxic_cues import LEXICONS, PATTERNS, STEM_MARK, TokenizedTexts

_NUM_FOLDS = 5

# Minimum precision (the toxic fraction of documents with the cue) for the "likely" and "sure"
# lexicons, measured at the lower bound of a Wilson interval of two standard deviations.
_LIKELY, _SURE = 0.35, 0.7
_WILSON_Z = 2.0

# A cue becomes a classifier feature if its precision has this much lift over the base rate, and
# its support relative to the most frequent cue is high enough to rule out chance.
_MIN_LIFT = 2.0
_MIN_SUPPORT = 0.01

# A lexicon is dense in a text if it matches at least twice, and at least once per this many words.
_DENSE_WORDS = 200

_MINED_LEXICONS = ("likely_words", "sure_words", "likely_stems", "sure_stems")
VOTERS = (
    *LEXICONS,
    *_MINED_LEXICONS,
    *(f"dense_{name}" for name in ("abuse", *_MINED_LEXICONS)),
    *PATTERNS,
)

# Summary features that precede the per-cue features: intercept, text length, total built-in
# lexicon matches, and whether any pattern matches.
_NUM_SUMMARY_FEATURES = 4
_PRIOR_WEIGHTS = (-3.0, 0.0, 2.0, 4.0)

_REG_PARAM = 0.1
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.2


class SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format with one row per text, sorted by ``rows``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, num_texts: int) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns] * self.values, num_texts)


@dataclass(frozen=True)
class Voters:
    """Word and stem cues; ``members[f, l, c]`` is true if cue c is in lexicon l for fold f."""

    cues: pa.Array
    members: np.ndarray

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, SparseFeatures]:
        """Return each text's votes under each fold's lexicons, and its sparse features."""
        tokenized = TokenizedTexts(texts)
        num_texts = len(texts)
        matches = tokenized.find(self.cues)
        membership = self.members[:, :, matches.cues].transpose(2, 0, 1)
        hit_counts = np.zeros((num_texts, *membership.shape[1:]), np.int64)
        np.add.at(hit_counts, matches.texts, membership * matches.counts[:, None, None])

        def pool_built_in(hits: np.ndarray) -> np.ndarray:
            built_in, mined = np.split(hits, [len(LEXICONS)], axis=2)
            return np.concatenate([built_in.sum(axis=2, keepdims=True), mined], axis=2)

        is_dense = (pool_built_in(hit_counts) > 1) & (
            _DENSE_WORDS * pool_built_in(hit_counts) >= tokenized.counts[:, None, None]
        )
        pattern_hits = np.column_stack(
            [
                pc.match_substring_regex(tokenized.lowered, pattern)
                for pattern in PATTERNS.values()
            ]
        )
        votes = np.concatenate(
            [hit_counts > 0, is_dense, pattern_hits[:, None].repeat(_NUM_FOLDS, 1)],
            axis=2,
        )

        summary_features = np.column_stack(
            [
                np.ones(num_texts),
                np.log1p(tokenized.counts / _DENSE_WORDS),
                np.sqrt(pool_built_in(hit_counts)[:, 0, 0]),
                pattern_hits.any(axis=1),
            ]
        )
        rows, columns = np.nonzero(summary_features)
        text_indices = np.concatenate([rows, matches.texts])
        order = np.argsort(text_indices, kind="stable")
        feature_indices = np.concatenate(
            [columns, matches.cues + _NUM_SUMMARY_FEATURES]
        )
        values = np.concatenate(
            [summary_features[rows, columns], np.sqrt(matches.counts)]
        )
        return votes, SparseFeatures(
            text_indices[order], feature_indices[order], values[order]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The voters, the fitted label model and the classifier weights."""

    voters: Voters
    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null is treated as empty text."""

        def classify(texts: pa.Array) -> pa.Array:
            _, features = self.voters.evidence(texts)
            return pa.array(logistic(features.times(self.weights, len(texts))))

        return batched_text_udf(classify, "double")(F.coalesce(text, F.lit("")))

    def describe(self) -> Iterator[tuple[str, float, str | None, float]]:
        """Yield each voter's name, accuracy, parent voter and correlation with that parent."""
        accuracies = self.label_model.accuracies
        correlations = self.label_model.correlations
        for voter, parent in enumerate(self.label_model.parents):
            if parent is None:
                yield VOTERS[voter], accuracies[voter], None, 0.0
            else:
                yield VOTERS[voter], accuracies[voter], VOTERS[parent], correlations[
                    voter, parent
                ]


def fit(
    docs: DataFrame,
    labels: DataFrame | None = None,
    max_labels: int = 30_000,
    max_unlabelled: int = 70_000,
    max_cues: int = 100_000,
) -> ToxicityModel:
    """Fit a model on a corpus and optional ``labels`` with ``doc_id`` and ``toxic`` columns.

    The label model uses the votes on every document. Three limits keep the rest small enough for
    one machine: lexicons are mined from a sample of ``max_labels`` labelled documents, candidates
    are the ``max_cues`` most frequent cues in its toxic documents, and the classifier is trained on
    that sample plus ``max_unlabelled`` other documents. Sampling is hash-based and deterministic.

    Labels that contain a null or match no document are ignored. A document with several labels is
    toxic if any of them is. Duplicate rows count once per occurrence. With an empty corpus, the
    model falls back to the built-in cues.
    """
    if labels is None:
        labels = docs.select("doc_id", F.lit(0).alias("toxic")).limit(0)
    with working_folder(docs.sparkSession, "toxicity") as folder:
        doc_labels = (
            labels.select(
                "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
            )
            .dropna()
            .groupBy("doc_id")
            .agg(F.max("label").alias("label"))
        )
        sample = materialize_with_shuffle_cleanup(
            _sample_by_hash(doc_labels, "doc_id", max_labels), folder
        )
        base_rate = sample.agg(F.avg("label")).first()[0] or 0.0
        docs_with_folds = docs.select(
            "doc_id",
            row_key(docs).alias("key"),
            text_or_empty(docs).alias("text"),
            # Assign duplicate texts to the same fold to avoid label leakage.
            F.pmod(F.xxhash64(text_or_empty(docs)), F.lit(_NUM_FOLDS))
            .cast("int")
            .alias("fold"),
        ).join(F.broadcast(sample), "doc_id", "left")
        voters = _mine_voters(
            docs_with_folds.dropna(subset="label"), base_rate, max_cues
        )
        doc_votes = materialize_with_shuffle_cleanup(
            _compute_votes(docs_with_folds, voters), folder
        )
        vote_counts = doc_votes.groupBy("votes", "label").count().toArrow()
        unlabelled = _sample_by_hash(
            doc_votes.filter(F.col("label") == UNKNOWN), "key", max_unlabelled
        )
        labelled = _sample_by_hash(
            doc_votes.filter(F.col("label") != UNKNOWN), "key", max_labels
        )
        examples = pa.concat_tables([labelled.toArrow(), unlabelled.toArrow()])

    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    generative_model = label_model.fit_anchored(
        _unpack_votes(vote_counts["votes"]),
        vote_counts["count"].to_numpy(),
        vote_counts["label"].to_numpy(),
    )
    known_labels = examples["label"].to_numpy()
    soft_labels = generative_model.posterior(_unpack_votes(examples["votes"]))
    weights = _train_classifier(
        examples,
        np.where(known_labels == UNKNOWN, soft_labels, known_labels),
        len(voters.cues),
    )
    return ToxicityModel(voters, generative_model, weights)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``."""
    return docs.filter(model.score(docs["text"]) < threshold)


def _sample_by_hash(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to ``size`` rows by a hash of ``key``, pre-filtering to keep the sort small."""
    hash_bucket = F.pmod(F.xxhash64(key), F.lit(max(df.count(), 1)))
    return df.filter(hash_bucket < 2 * size).orderBy(hash_bucket, key).limit(size)


def _mine_voters(labelled: DataFrame, base_rate: float, max_cues: int) -> Voters:
    """Build voters from the built-in lexicons and out-of-fold lexicons mined from the labels."""

    def extract_cues(texts: pa.Array) -> pa.Array:
        tokenized = TokenizedTexts(texts)
        cues = tokenized.all_cues()
        matches = tokenized.find(cues)
        return to_list_array(cues.take(matches.cues), matches.texts, len(texts))

    frequent_cues = (
        labelled.filter("label = 1")
        .select(
            F.explode(batched_text_udf(extract_cues, "array<string>")("text")).alias(
                "cue"
            )
        )
        .groupBy("cue")
        .count()
        .filter("count > 1")
        .orderBy(F.desc("count"), "cue")
        .limit(max_cues)
        .toArrow()["cue"]
    )
    built_in = [pa.array(words.split()) for words in LEXICONS.values()]
    candidates = pc.unique(
        pa.chunked_array([*built_in, *frequent_cues.cast(pa.string()).chunks])
    )

    counts = _document_counts(labelled, candidates)
    clean_counts, toxic_counts = counts.sum(axis=1, keepdims=True) - counts
    precision = _wilson_lower_bound(toxic_counts, clean_counts + toxic_counts)
    is_stem = pc.ends_with(candidates, STEM_MARK).to_numpy(zero_copy_only=False)
    lexicons = [
        np.tile(pc.is_in(candidates, words), (_NUM_FOLDS, 1)) for words in built_in
    ]
    # When the base rate is high, a cue's precision must still exceed it by a wide margin.
    lexicons += [
        (is_stem == use_stems)
        & (precision >= np.maximum(min_precision, np.sqrt(base_rate)))
        for use_stems in (False, True)
        for min_precision in (_LIKELY, _SURE)
    ]
    members = np.stack(lexicons, axis=1)
    # The classifier also uses cues that correlate with toxicity but are too weak for a lexicon.
    support = counts[1].sum(axis=0)
    has_lift = (
        _wilson_lower_bound(support, counts.sum(axis=(0, 1))) > _MIN_LIFT * base_rate
    )
    is_selected = members.any(axis=(0, 1)) | has_lift & (
        support >= _MIN_SUPPORT * support.max()
    )
    return Voters(candidates.filter(is_selected), members[:, :, is_selected])


def _document_counts(labelled: DataFrame, cues: pa.Array) -> np.ndarray:
    """Return the document frequency of each cue, by label and fold."""

    def find_cue_indices(texts: pa.Array) -> pa.Array:
        matches = TokenizedTexts(texts).find(cues)
        return to_list_array(pa.array(matches.cues), matches.texts, len(texts))

    cells = range(2 * _NUM_FOLDS)
    counts_by_cue = (
        labelled.select(
            (F.col("label") * _NUM_FOLDS + F.col("fold")).alias("cell"),
            F.explode(batched_text_udf(find_cue_indices, "array<int>")("text")).alias(
                "cue"
            ),
        )
        .groupBy("cue")
        .agg(*(F.count_if(F.col("cell") == cell).alias(str(cell)) for cell in cells))
        .toArrow()
    )
    counts = np.zeros((len(cells), len(cues)))
    counts[:, counts_by_cue["cue"].to_numpy()] = [
        counts_by_cue[str(cell)].to_numpy() for cell in cells
    ]
    return counts.reshape(2, _NUM_FOLDS, len(cues))


def _wilson_lower_bound(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    variance = (
        successes * (trials - successes) / np.maximum(trials, 1) + _WILSON_Z**2 / 4
    )
    return (successes + _WILSON_Z**2 / 2 - _WILSON_Z * np.sqrt(variance)) / (
        trials + _WILSON_Z**2
    )


def _compute_votes(docs: DataFrame, voters: Voters) -> DataFrame:
    """Return each row's ``votes`` bitmask (one bit per voter), ``label`` and sparse features."""

    def extract_evidence(texts: pa.Array) -> pa.Array:
        votes, features = voters.evidence(texts)
        return to_struct_array(
            votes=pa.array(list(votes @ (1 << np.arange(len(VOTERS))))),
            features=to_list_array(
                features.columns.astype(np.int32), features.rows, len(texts)
            ),
            values=to_list_array(
                features.values.astype(np.float32), features.rows, len(texts)
            ),
        )

    evidence_udf = batched_text_udf(
        extract_evidence, "votes array<long>, features array<int>, values array<float>"
    )
    return docs.withColumn("found", evidence_udf("text")).select(
        "key",
        F.coalesce("label", F.lit(UNKNOWN)).alias("label"),
        F.col("found.votes")[F.col("fold")].alias("votes"),
        "found.features",
        "found.values",
    )


def _unpack_votes(votes: pa.ChunkedArray) -> np.ndarray:
    return votes.to_numpy()[:, None] >> np.arange(len(VOTERS)) & 1


def _train_classifier(
    examples: pa.Table, targets: np.ndarray, num_cues: int
) -> np.ndarray:
    """Train a logistic regression on soft labels with Adam, regularized towards the prior weights.

    Cue weights are constrained to be non-negative, so adding abuse cannot help evade the filter.
    """
    features = SparseFeatures(
        pc.list_parent_indices(examples["features"].combine_chunks()).to_numpy(),
        *(
            pc.list_flatten(examples[name]).to_numpy()
            for name in ("features", "values")
        ),
    )
    prior = np.concatenate([_PRIOR_WEIGHTS, np.zeros(num_cues)])
    weights, (first_moment, second_moment) = prior.copy(), np.zeros((2, len(prior)))
    for step in range(1, _TRAINING_STEPS + 1):
        errors = logistic(features.times(weights, len(targets))) - targets
        loss_gradient = np.bincount(
            features.columns, errors[features.rows] * features.values, len(prior)
        )
        gradient = loss_gradient + _REG_PARAM * (weights - prior)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        learning_rate = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
        weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
        weights[2:] = np.maximum(weights[2:], 0)
    return weights
