"""Pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. All stages but the last preserve the input schema, and handle nulls, empty
texts and duplicate rows the same way as the underlying operators in ``wardbook.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.common.scratch import working_folder
from wardbook.llm import (
    decontamination,
    mixing,
    near_duplicates,
    pseudonyms,
    queries,
    toxicity,
)
from wardbook.llm.steps import materialize_with_shuffle_cleanup
from wardbook.sources.folder import TableFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on ``docs`` and the training labels, then drop toxic documents."""
    return toxicity.drop_toxic(
        docs, toxicity.fit(docs, queries.read_training_labels(spark, sf_dir))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (80% Jaccard similarity on five-word shingles)."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, TableFolder(spark, sf_dir).read("benchmark")
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms of the same length, so ``n_chars`` remains accurate."""
    return pseudonyms.pseudonymise(docs, queries.get_pseudonym_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, with its ``size`` and ``epoch``."""
    weights = mixing.assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.repeat(
        mixing.allocate_copies(mixing.with_size_and_quality(docs), weights)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("pseudonyms", pseudonymise),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = queries.read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with working_folder(spark, "corpus") as scratch_dir:
        for _, stage in cleaning_stages:
            docs = materialize_with_shuffle_cleanup(
                stage(spark, docs, sf_dir), scratch_dir
            )
        return materialize_with_shuffle_cleanup(final_stage(spark, docs, sf_dir))
