"""Mix sources to target weights using Efraimidis-Spirakis sampling.

A source whose target exceeds its size is first repeated for as many full epochs as fit. The
remainder is a weighted sample without replacement: each document gets the exponential key
``-ln(u) / quality``, and the lowest keys are selected until their sizes add up to the remainder.

Only sources, keys and sizes are sorted. They are range-partitioned so that the cumulative sum of a
large source is spread across many tasks. This yields one cutoff key per source, which is then
compared with each document's key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.common.joins import null_safe_join
from wardbook.common.ranking import preceding_window, range_partitioned_row_number
from wardbook.common.scratch import working_folder
from wardbook.llm.expressions import SYMBOL, WORD, count_matches, text_or_empty
from wardbook.llm.steps import materialize_with_shuffle_cleanup

_MIN_QUALITY = 1e-9
_UNIFORM_BITS = 52


def with_size_and_quality(docs: DataFrame) -> DataFrame:
    """Set ``size`` to the word count and ``quality`` to a sampling weight that penalises markup.

    The weight is 1 for plain prose and 0.5 at one markup symbol per ten words.
    """
    sized_docs = docs.withColumn("size", count_matches(text_or_empty(docs), WORD))
    symbol_rate = count_matches(text_or_empty(docs), SYMBOL) / F.greatest(
        "size", F.lit(1)
    )
    return sized_docs.withColumn("quality", 1 / (1 + 10 * symbol_rate))


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` the next ``weight`` in ``cycle``, in code point order, nulls last."""
    order = [F.asc_nulls_last("source")]
    sources = docs.select("source", F.lit(0).alias("everything")).distinct()
    ranked = range_partitioned_row_number(sources, ["everything"], order, "place")
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", weights[(F.col("place") - 1) % len(cycle)].alias("weight")
    )


def allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and the number of ``copies`` of each row in the mix.

    ``docs`` requires ``doc_id``, ``source``, ``size`` and ``quality``; ``weights`` requires
    ``source`` and ``weight``. ``budget`` defaults to the total size and is split across sources by
    weight. Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed by weight. Documents are never split, so a source can miss its target by up to
    half a document.

    A null source is treated like any other, and sources without a positive weight get no copies.
    Null or negative sizes count as 0. Rows without a positive quality are sampled last. Rows with
    the same id, size and quality share a key, so either all or none are selected. Existing columns
    with the output names are replaced. The result is deterministic for the same rows and ``seed``.
    """
    size = F.greatest(docs["size"].cast("long"), F.lit(0))
    key = _exponential_key(docs, seed)
    with working_folder(docs.sparkSession, "mix") as temp_dir:
        key_sizes = docs.groupBy("source", key.alias("key")).agg(
            F.sum(size).alias("size")
        )
        key_sizes = materialize_with_shuffle_cleanup(key_sizes, temp_dir)
        sources = null_safe_join(
            key_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            weights.groupBy("source").agg(F.max("weight").alias("weight")),
            ["source"],
            "left",
        ).withColumn("weight", _clamp_min(F.col("weight"), 0.0))
        targets = _compute_source_targets(
            materialize_with_shuffle_cleanup(sources, temp_dir), budget, max_epochs
        )
        cutoffs = _compute_sampling_cutoffs(key_sizes, targets, temp_dir)
        plan = materialize_with_shuffle_cleanup(
            null_safe_join(targets, cutoffs, ["source"], "left")
        )
    is_sampled = F.coalesce(key <= plan["cutoff"], F.lit(False))
    new_columns = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": plan["epochs"] + is_sampled.cast("int"),
    }
    return docs.join(plan, docs["source"].eqNullSafe(plan["source"]), "left").select(
        *(
            docs[f"`{name}`"]
            for name in docs.columns
            if name.lower() not in new_columns
        ),
        *(column.alias(name) for name, column in new_columns.items()),
    )


def repeat(allocated_docs: DataFrame) -> DataFrame:
    """Explode each allocated document into one row per copy, with a 1-based ``epoch``."""
    selected_docs = allocated_docs.filter("copies > 0")
    return selected_docs.withColumn("epoch", F.explode(F.sequence(F.lit(1), "copies")))


def _clamp_min(value: Column, min_value: float) -> Column:
    return F.greatest(F.nanvl(value.cast("double"), F.lit(min_value)), F.lit(min_value))


def _exponential_key(docs: DataFrame, seed: int) -> Column:
    row_hash = F.xxhash64(F.lit(seed), docs["doc_id"], docs["size"])
    uniform = (
        F.shiftrightunsigned(row_hash, 64 - _UNIFORM_BITS) + 0.5
    ) / 2.0**_UNIFORM_BITS
    return -F.log(uniform) / _clamp_min(docs["quality"], _MIN_QUALITY)


def _compute_source_targets(
    sources: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a remainder, ``rest``.

    Uses water-filling: the allocation per unit of weight rises until the sources still below their
    cap absorb the remaining budget.
    """
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight:
            break
        next_level = (
            (total_size if budget is None else budget) - capped_size
        ) / uncapped_weight
        if next_level <= level:
            break
        level = next_level
    return (
        sources.withColumn("target", F.least(F.col("weight") * level, cap))
        .withColumn(
            "epochs", F.expr("int(zeroifnull(floor(try_divide(target, source_size))))")
        )
        .withColumn("rest", F.expr("target - epochs * source_size"))
    )


def _compute_sampling_cutoffs(
    key_sizes: DataFrame, targets: DataFrame, temp_dir: str
) -> DataFrame:
    """Return each source's highest key whose cumulative size midpoint is below ``rest``."""
    ranges = key_sizes.repartitionByRange("source", "key").withColumn(
        "range", F.spark_partition_id()
    )
    ranges = materialize_with_shuffle_cleanup(ranges, temp_dir)
    range_offset = F.zeroifnull(
        F.sum("size").over(preceding_window(["source"], "range"))
    )
    range_totals = ranges.groupBy("source", "range").agg(F.sum("size").alias("size"))
    range_budgets = null_safe_join(range_totals, targets, ["source"]).select(
        "source", "range", (F.col("rest") - range_offset).alias("room")
    )
    local_offset = F.zeroifnull(
        F.sum("size").over(preceding_window(["source", "range"], "key"))
    )
    return (
        null_safe_join(ranges, range_budgets.filter("room > 0"), ["source", "range"])
        .withColumn("middle", local_offset + F.col("size") / 2)
        .filter("middle < room")
        .groupBy("source")
        .agg(F.max("key").alias("cutoff"))
    )
