"""Named queries that run each operator with its production settings on the corpus tables.

The data directory contains ``documents``, ``labels`` and ``benchmark`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm import (
    chat,
    decontamination,
    licenses,
    mixing,
    near_duplicates,
    pseudonyms,
    quality,
    repeats,
    token_counts,
    toxicity,
)
from wardbook.llm.expressions import text_or_empty
from wardbook.llm.minhash import SimilarityConfig
from wardbook.llm.steps import materialize_with_shuffle_cleanup
from wardbook.sources.folder import TableFolder

SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 512

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.wardbook.pseudonyms.secret"

# Fallback when no key is configured. It is public, so anyone can reverse its pseudonyms.
DEMO_KEY = "wardbook demonstration key"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return TableFolder(spark, data_dir).read("documents")


def held_out() -> Column:
    """Flag the 20% of document ids whose labels are held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, excluding the holdout set."""
    return TableFolder(spark, data_dir).read("labels").filter(~held_out())


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymisation key from the session config, defaulting to ``DEMO_KEY``."""
    return spark.conf.get(PSEUDONYM_KEY_CONF, DEMO_KEY)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on training labels only."""
    docs = read_documents(spark, data_dir)
    model = toxicity.fit(docs, read_training_labels(spark, data_dir))
    scored = docs.select(
        "doc_id", held_out().alias("held_out"), model.score(docs["text"]).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized data mixture."""
    doc_stats = mixing.with_size_and_quality(read_documents(spark, data_dir))
    doc_stats = materialize_with_shuffle_cleanup(
        doc_stats.select("doc_id", "source", "size", "quality")
    )
    return mixing.allocate_copies(
        doc_stats, mixing.assign_round_robin_weights(doc_stats, SOURCE_WEIGHTS)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 200-byte substrings repeated in the corpus."""
    return repeats.remove_repeated_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and the number of notices needing manual review."""
    altered = F.filter("findings", lambda finding: finding.verdict == "altered")
    return licenses.scan(read_documents(spark, data_dir)).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        "family",
        F.size("findings").cast("long").alias("n_findings"),
        F.size(altered).cast("long").alias("n_altered"),
        F.to_json("findings").alias("findings"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and replacement counts by PII type."""
    docs = read_documents(spark, data_dir)
    annotated = docs.select(
        "doc_id", "text", pseudonyms.detect_pii_types(docs["text"]).alias("kinds")
    )
    counts = (
        (F.size("kinds") - F.size(F.array_remove("kinds", name)))
        .cast("long")
        .alias(f"n_{name}")
        for name in (fmt.name for fmt in pseudonyms.PII_FORMATS)
    )
    return pseudonyms.pseudonymise(annotated, get_pseudonym_key(spark)).select(
        "doc_id", "text", F.size("kinds").cast("long").alias("n_replaced"), *counts
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and how many characters fit in the context window."""
    docs = token_counts.with_prefix_counts(read_documents(spark, data_dir))
    prefix_counts = docs["prefix_tokens"]
    return docs.select(
        "doc_id",
        F.octet_length(text_or_empty(docs)).cast("long").alias("n_bytes"),
        token_counts.total_tokens(prefix_counts).alias("n_tokens"),
        (token_counts.total_tokens(prefix_counts) > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.max_prefix_length(prefix_counts, CONTEXT_TOKENS).alias(
            "fitting_chars"
        ),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then parse the output to compute per-conversation stats and checksums.

    SHA-256 can't be merged from partial results, so this audit, unlike the formatting, needs each
    conversation's text in one row.
    """
    formatted = F.col("formatted")
    pages = chat.render(turns).withColumn("turns", chat.read_turns(formatted))
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed_page = F.struct(
        "page",
        F.array_join(lines, "").alias("spoken"),
        chat.read_loss_text(formatted, F.col("loss_spans")).alias("trained"),
    )
    loss_text = F.array_join("pages.trained", "")
    return (
        pages.groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sort_array(F.collect_list(parsed_page)).alias("pages"),
            F.sum(F.length(formatted)).alias("formatted_chars"),
            F.bool_and(~F.array_contains("faults", "out of turn")).alias("in_order"),
            F.bool_and(~F.array_contains("faults", "unfinished")).alias("finished"),
        )
        .select(
            "conv_id",
            "n_turns",
            F.sha2(F.array_join("pages.spoken", ""), 256).alias("turns_sha256"),
            F.length(loss_text).cast("long").alias("loss_chars"),
            F.sha2(loss_text, 256).alias("loss_sha256"),
            "formatted_chars",
            "in_order",
            "finished",
        )
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and an 80% similarity threshold."""
    docs = read_documents(spark, data_dir)
    return near_duplicates.group_near_duplicates(
        docs, SimilarityConfig(shingle_words=4)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's word 10-gram overlap with the benchmark and the items it matches."""
    benchmark = TableFolder(spark, data_dir).read("benchmark")
    return decontamination.find_overlaps(
        read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics, quality score and ``kept`` flag."""
    return quality.assess_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
        F.array_join("objections", ",").alias("objections"),
    )
