"""Mix sources into a single training order with curriculum-based proportions. No step runs Python on executors.

A schedule defines a source's weight at evenly spaced points in training, with linear interpolation between them.

1. The integral of the schedule is the source's overall weight, which determines its target word count.
2. The source's documents are shuffled by hash and concatenated, once per epoch. A document is sampled whenever
   its midpoint falls below the target, so the source misses its target by at most half a document.
3. A source's cumulative word demand is proportional to the cumulative integral of its schedule. Inverting that
   function gives the training progress at which each draw is scheduled.
4. All draws are range-sorted by progress, and each draw's position is the number of words before it.

Sources and documents stay in DataFrames throughout, so this scales to both very large and very many sources.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    WORD_PATTERN,
    deduplicate_documents,
    document_key,
    unique_column_name,
    sanitize_text,
)
from tallyhouse.operators.joins import join_salted
from tallyhouse.operators.ordering import ascending, number_rows, with_running_total
from tallyhouse.sources.scratch import materialize

MAX_EPOCHS = 3


@dataclass(frozen=True)
class MixPlan:
    """The two DataFrames that describe a data mix.

    ``documents`` has one ``row`` per input row, with its ``key``, ``source`` and ``size`` in words, and its
    source's ``source_size`` and ``target``. ``draws`` has one row each time a document is sampled: its ``row``,
    ``key``, ``source`` and ``size``, the ``epoch``, training ``progress`` from 0 to 1, and the ``position`` in words.
    """

    documents: DataFrame
    draws: DataFrame


def build_tiered_schedules(docs: DataFrame, tiers: int = 3) -> DataFrame:
    """Build schedules with equal initial weights and overall weights that cycle through 1, 2, ... ``tiers``.

    Tiers are assigned round-robin to sources sorted by code point, with null last.
    """
    sources = number_rows(
        docs.select("source").distinct(), ascending(["source"]), "turn", start=0
    )
    weight = (F.col("turn") % tiers + 1).cast("double")
    return sources.select(
        "source", F.array(F.lit(2.0), weight, 2 * weight - 2).alias("weights")
    )


def _cumulative_integrals(weights: Column) -> Column:
    """Return the cumulative integral of a schedule at each of its points, using the trapezoidal rule."""
    num_steps = F.size(weights) - 1

    def append_integral(acc: Column, step: Column) -> Column:
        return F.array_append(
            acc, acc[step] + (weights[step] + weights[step + 1]) / (2 * num_steps)
        )

    return F.aggregate(
        F.sequence(F.lit(0), num_steps - 1),
        F.array(F.lit(0.0)).cast("array<double>"),
        append_integral,
    )


def _progress_at_share(weights: Column, integrals: Column, share: Column) -> Column:
    """Return the training progress at which a schedule reaches ``share`` of its total integral (0 < share < 1)."""
    num_steps = F.size(weights) - 1
    target_area = share * integrals[num_steps]
    step = F.size(F.filter(integrals, lambda integral: integral < target_area)) - 1
    remainder = (target_area - integrals[step]) * num_steps
    weight = weights[step]
    slope = weights[step + 1] - weights[step]
    # Solve weight * x + slope * x^2 / 2 = remainder, using the form that is also valid when the slope is zero.
    return (
        step
        + 2
        * remainder
        / (
            weight
            + F.sqrt(F.greatest(weight * weight + 2 * slope * remainder, F.lit(0.0)))
        )
    ) / num_steps


def _validate_schedules(schedules: DataFrame) -> DataFrame:
    """Return one schedule per source, padded to at least two points. Invalid or conflicting schedules fail the job."""
    raw_weights = F.col("weights").cast("array<double>")
    deduplicated = schedules.groupBy("source").agg(
        F.min(raw_weights).alias("weights"), F.max(raw_weights).alias("rival")
    )
    weights = F.col("weights")
    is_valid = F.forall(
        weights,
        lambda weight: weight.isNotNull() & (weight >= 0) & (weight < float("inf")),
    )
    validation_error = F.raise_error(
        "A source needs one schedule, of finite weights that are not negative"
    )
    validated = F.when(
        (weights != F.col("rival")) | ~is_valid, validation_error
    ).otherwise(weights)
    padded = F.when(F.size(validated) == 1, F.concat(validated, validated)).when(
        F.size(validated) > 1, validated
    )
    return deduplicated.select(
        F.col("source").alias("scheduled"), padded.alias("weights")
    )


def _allocate_word_targets(
    sources: DataFrame, total_words: float | None, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weight, capping sources at ``max_epochs`` and iteratively redistributing the excess."""
    weight = F.element_at("integrals", -1)
    max_words = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = weight * words_per_weight > max_words
        capped_count, capped_words, uncapped_weight, corpus_words = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight).cast("decimal(38, 18)")),
            F.sum("source_size"),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, max_words)
            )
        budget = corpus_words if total_words is None else total_words
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / float(uncapped_weight)
        )
        prev_capped_count = capped_count


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    total_words: float | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> MixPlan:
    """Deterministically plan how often and when each row of ``docs`` is sampled. Requires a ``source`` column.

    ``schedules`` has a ``source`` and its ``weights`` over time; a single weight is constant. The mix targets
    ``total_words`` (default: the corpus word count), capped at ``max_epochs`` of all weighted sources.

    Null is treated as a regular source. A source with no schedule or no words has a target of zero. Documents
    are never truncated, and those with no words are never sampled. Duplicate rows count as separate documents.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be positive")
    word_count = F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = materialize(
        docs.select(document_key("source"), "source", word_count.alias("size"))
    )
    sort_keys = [F.col("source"), F.xxhash64(F.lit(seed), "key"), F.col("key.doc_id")]
    running_totals = with_running_total(doc_sizes, sort_keys, "size")
    word_offset = (F.col("running_total") - F.col("size")).alias("before")
    doc_offsets = materialize(
        running_totals.select(
            F.monotonically_increasing_id().alias("row"),
            *doc_sizes.columns,
            word_offset
        )
    )

    source_totals = doc_offsets.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("before").alias("source_start")
    )
    source_schedules = source_totals.join(
        _validate_schedules(schedules),
        F.col("source").eqNullSafe(F.col("scheduled")),
        "left",
    )
    source_weights = source_schedules.withColumn(
        "weights", F.coalesce("weights", F.array(F.lit(0.0), F.lit(0.0)))
    )
    source_integrals = materialize(
        source_weights.withColumn(
            "integrals", _cumulative_integrals(F.col("weights"))
        ).drop("scheduled")
    )
    documents = join_salted(
        doc_offsets,
        _allocate_word_targets(source_integrals, total_words, max_epochs),
        "source",
        F.col("row"),
    )

    doc_epochs = documents.filter(F.col("size") > 0).withColumn(
        "epoch", F.explode(F.lit(list(range(max_epochs))))
    )
    midpoint = (
        F.col("epoch") * F.col("source_size")
        + F.col("before")
        - F.col("source_start")
        + F.col("size") / 2
    )
    progress = _progress_at_share(
        F.col("weights"), F.col("integrals"), midpoint / F.col("target")
    ).alias("progress")
    draws = doc_epochs.filter(midpoint < F.col("target")).select(
        "row", "key", "source", "size", "epoch", progress
    )
    ordered_draws = with_running_total(
        draws, [F.col("progress"), F.col("source")], "size"
    )
    return MixPlan(
        documents.select("row", "key", "source", "size", "source_size", "target"),
        ordered_draws.select(
            *draws.columns, (F.col("running_total") - F.col("size")).alias("position")
        ),
    )


def summarize_sampled_words(mix: MixPlan) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``source_size``, ``target`` and sampled word count (``taken``).

    These are followed by ``source``, ``n_draws`` and ``first_position``, which is null if the row is never sampled.
    """
    draw_stats = mix.draws.groupBy("row").agg(
        F.count("*").alias("count"), F.min("position").alias("first_position")
    )
    draw_count = F.coalesce("count", F.lit(0))
    return mix.documents.join(draw_stats, "row", "left").select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (draw_count * F.col("size")).alias("taken"),
        "source",
        draw_count.alias("n_draws"),
        "first_position",
    )


def sample_in_training_order(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return the sampled rows of ``docs``, one per draw, range-sorted by position.

    ``mix`` must have been planned for ``docs``. Rows with the same id, text and source are interchangeable.
    """
    key_col = unique_column_name(docs, "key")
    position_col = unique_column_name(docs, "position")
    draws = materialize(mix.draws.select("key", "position")).toDF(key_col, position_col)
    sampled_docs = deduplicate_documents(docs, document_key("source"), key_col).join(
        draws, key_col
    )
    return sampled_docs.orderBy(position_col).drop(key_col, position_col)
