"""Mix sources to target weights by weighted fair queueing.

Each source queues its documents in shuffled order, once per epoch. A document's virtual finish time
is its source's cumulative word count divided by the source's target. Sorting all queues by finish
time interleaves them so that every segment of the mix has the target proportions, and the mix is
truncated at the word budget (Demers, Keshav and Shenker, "Analysis and simulation of a fair
queueing algorithm", SIGCOMM 1989). The schedule holds only ids and sizes and uses built-in Spark
functions. Running totals are computed over sorted ranges, so no source has to fit in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.columns import WORD, join_rows_by_key, null_safe_key, unpack_columns
from tillroll.operators.ordering import with_running_totals_by_range
from tillroll.operators.skew import skew_join
from tillroll.sources.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. ``weights`` has the source column and ``weight``; null is a valid source.

    The budget is ``budget_share`` times the corpus word count. Each source is capped at
    ``max_epochs`` times its word count, and any shortfall is redistributed to the others by weight.
    Sources without a positive weight are excluded. If a source has several, the largest is used.
    """

    weights: DataFrame
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    id_column: str = "doc_id"
    source_column: str = "source"
    text_column: str = "text"

    def key(self) -> Column:
        """Return a composite key that identifies documents even with null or duplicate ids."""
        return null_safe_key(
            self.id_column, self.source_column, xxhash64(self.text_column)
        )


def mix_sources(
    docs: DataFrame, config: MixConfig, *, positions: bool = False
) -> DataFrame:
    """Return the ordered mix, one row per draw. ``positions`` adds ``epoch`` and ``words_before``.

    Documents are never split, so sources miss their targets by about one document. Null, empty and
    zero-word texts are never sampled, and duplicate rows are queued independently. The result is
    deterministic for the same rows and seed, regardless of partitioning: ties in finish time are
    broken by the shuffled order. Null ids are treated like any other id, all columns are preserved,
    and empty input produces empty output. Rows with the same id, source and text are duplicates,
    and one representative row is used for all their draws.
    """
    sampled = (
        _build_schedule(docs, config)
        .filter("drawn")
        .select("key", "epoch", "words_before")
    )
    mixed = join_rows_by_key(docs, config.key(), sampled).orderBy("words_before")
    return (
        unpack_columns(mixed, "epoch", "words_before")
        if positions
        else unpack_columns(mixed)
    )


def mix_report(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Report how ``mix_sources`` samples each input row, without shuffling any text.

    The columns are the id, the source, the row's ``size`` in words, ``source_size``, the source's
    ``target``, the number of times the row is sampled (``draws``) and the total words ``taken``.
    """
    return (
        _build_schedule(docs, config)
        .groupBy("row_no", "key", "size", "source_size", "target")
        .agg(count_if("drawn").alias("draws"))
        .select(
            col("key.part_0").alias(config.id_column),
            col("key.part_1").alias(config.source_column),
            "size",
            "source_size",
            "target",
            "draws",
            (col("draws") * col("size")).alias("taken"),
        )
    )


def _build_schedule(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per document and queued epoch, flagged ``drawn`` if within the budget."""
    word_count = zeroifnull(regexp_count(config.text_column, lit(WORD))).cast("bigint")
    doc_sizes = materialize(
        docs.select(
            config.key().alias("key"),
            null_safe_key(config.source_column).alias("queue"),
            word_count.alias("size"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    targets, budget = _compute_targets(doc_sizes, config)

    epochs_needed = ceil(try_divide("target", "source_size"))
    epochs = least(
        greatest(epochs_needed, lit(1)), lit(max(config.max_epochs, 1))
    ).cast("int")
    queued = (
        skew_join(doc_sizes, targets, "queue")
        .withColumn("epoch", explode(sequence(lit(0), epochs - 1)))
        .withColumn("lot", xxhash64(lit(config.seed), "epoch", "key"))
    )
    # The row number only breaks ties between otherwise identical rows.
    sort_keys = ["epoch", "lot", "key", "row_no"]
    with_totals = with_running_totals_by_range(
        queued, ["queue"], sort_keys, totals={"served": "size"}
    )
    with_finish = with_totals.withColumn(
        "finish", coalesce(try_divide("served", "target"), lit(float("inf")))
    ).drop("queue", "served")
    merged = with_running_totals_by_range(
        with_finish, [], ["finish", *sort_keys], totals={"reached": "size"}
    )
    # Include the document that crosses the budget if at least half of it fits.
    within_budget = col("reached") - col("size") / 2 <= budget
    return merged.withColumns(
        {
            "words_before": col("reached") - col("size"),
            "drawn": within_budget & (col("size") > 0) & (col("target") > 0),
        }
    )


def _compute_targets(
    doc_sizes: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Return each queue's ``source_size`` and ``target``, and the total word budget."""
    weights = config.weights.groupBy(
        null_safe_key(config.source_column).alias("queue")
    ).agg(F.max("weight").cast("double").alias("weight"))
    source_sizes = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = materialize(source_sizes.join(weights, "queue", "left"))
    weight = greatest("weight", lit(0.0))
    capacity = col("source_size") * config.max_epochs

    # Water-filling: raise the words per unit of weight until no more sources reach their cap.
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = capacity <= weight * words_per_weight
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            zeroifnull(F.sum("source_size")),
            count_if(is_capped),
            zeroifnull(F.sum(when(is_capped, capacity))),
            F.sum(when(~is_capped, weight.cast("decimal(38,18)"))),
        ).first()
        budget = config.budget_share * total_words
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        words_per_weight = (budget - capped_words) / float(uncapped_weight)
        prev_num_capped = num_capped
    target = least(capacity.cast("double"), weight * words_per_weight).alias("target")
    return sources.select("queue", "source_size", target), budget
