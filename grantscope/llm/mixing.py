"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
its source's cumulative token count, including that document, divided by the source's target.
Sorting by finish time interleaves the queues so that every prefix of the mix has the target
proportions. The mix is truncated at the token budget. Only keys and sizes are sorted, not texts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.documents import document_key, word_count
from grantscope.operators.skew import broadcast_if_small, with_running_total
from grantscope.workspace import materialize, materialize_and_count

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> Weighting:
    """Weight sources by name, defaulting to ``others`` for unlisted and null sources."""
    weight_map = F.create_map(
        *(
            F.lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    ).cast("map<string, double>")
    weight = F.coalesce(
        F.try_element_at(weight_map, F.col("source")), F.lit(float(others))
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to sources sorted in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_running_total(
            sources, "place", F.lit(1), [F.asc_nulls_last("source")]
        )
        index = ((F.col("place") - 1) % len(weights)).cast("int")
        return numbered.withColumn("weight", F.lit([*map(float, weights)])[index]).drop(
            "place"
        )

    return add_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix.

    Attributes:
        sources: One row per ``source``, with its ``source_size``, ``weight`` and ``target``.
        sized: One row per ``document``, with its ``size``, number of input ``rows`` and its
            source's columns.
        schedule: One row per sample, with its ``document``, ``size``, zero-based ``epoch``,
            virtual ``finish`` time and ``position`` (token offset in the mix).
    """

    sources: DataFrame
    sized: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return every document with its number of ``copies`` in the mix and tokens ``taken``."""
        sample_counts = self.schedule.groupBy("document").count()
        copies = F.coalesce("count", F.lit(0))
        return self.sized.join(sample_counts, "document", "left").select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            "source",
            copies.alias("copies"),
        )

    def rows(self, docs: DataFrame) -> DataFrame:
        """Return the sampled ``docs`` rows in mix order, with ``mix_epoch`` and ``mix_position``.

        Existing columns with those names are overwritten. Each text is shuffled once for the join
        with the schedule, then once per sample to its output partition. Positions are token
        offsets, so equal-width ranges give balanced partitions without sampling the texts.
        """
        schedule = materialize(self.schedule.select("document", "epoch", "position"))
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        range_size = (
            schedule.agg(F.max("position")).first()[0] or 0
        ) // num_partitions + 1
        row = F.col("row").withField("mix_epoch", F.col("epoch"))
        return (
            self._single_rows(docs)
            .join(schedule, "document")
            .repartitionById(
                num_partitions, (F.col("position") / range_size).cast("int")
            )
            .sortWithinPartitions("position")
            .select(row.withField("mix_position", F.col("position")).alias("row"))
            .select("row.*")
        )

    def _single_rows(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one ``row`` per ``document``, shuffling only the known duplicates."""
        keyed = docs.select(document_key(docs), F.struct("*").alias("row"))
        keys, count = materialize_and_count(
            self.sized.filter(F.col("rows") > 1).select("document")
        )
        if not count:
            return keyed
        duplicate_keys = broadcast_if_small(keys, count)
        deduped = keyed.join(duplicate_keys, "document", "left_semi").dropDuplicates(
            ["document"]
        )
        return keyed.join(duplicate_keys, "document", "left_anti").union(deduped)


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing whatever exceeds a source's capacity."""
    weight = F.greatest("weight", F.lit(0.0))
    capacity = F.col("source_size") * float(max_epochs)
    tokens_per_weight = 0.0
    while True:
        exhausted = weight * tokens_per_weight >= capacity
        allocated, remaining_weight = sources.agg(
            F.sum(F.when(exhausted, capacity).otherwise(0.0)),
            F.sum(F.when(~exhausted, weight)),
        ).first()
        if (
            not remaining_weight
            or (budget - allocated) / remaining_weight <= tokens_per_weight
        ):
            return sources.withColumn(
                "target", F.least(weight * tokens_per_weight, capacity)
            )
        tokens_per_weight = (budget - allocated) / remaining_weight


def _build_schedule(sized_docs: DataFrame, budget: float, seed: int) -> DataFrame:
    size, target = F.col("size"), F.col("target")
    epochs = F.sequence(F.lit(0), F.ceil(target / F.col("source_size")).cast("int") - 1)
    queues = (
        sized_docs.filter((size > 0) & (target > 0))
        .select("document", "source", size, target, F.explode(epochs).alias("epoch"))
        .withColumn("draw", F.xxhash64("document", "epoch", F.lit(seed)))
    )
    finish_times = (
        with_running_total(
            queues, "served", size, ["epoch", "draw", "document"], ["source"]
        )
        .filter(F.col("served") - size < target)
        .select("document", size, "epoch", (F.col("served") / target).alias("finish"))
    )
    return (
        with_running_total(finish_times, "spent", size, ["finish", "document", "epoch"])
        .filter(F.col("spent") <= budget)
        .select(*finish_times.columns, (F.col("spent") - size).alias("position"))
    )


def plan_mix(
    docs: DataFrame,
    weigh: Weighting,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    size_of: Callable[[Column], Column] = word_count,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of whole documents from rows of ``doc_id``, ``text`` and ``source``.

    The mix never exceeds the budget, and each source misses its target by less than one of its
    documents. The result is deterministic for a given input and seed, regardless of partitioning;
    ties in finish time are broken by id. A null source is treated like any other. Documents of
    size 0, such as null and blank texts, are never sampled. Rows with the same id and text are
    deduplicated and assigned to the source that sorts first; null ids are allowed. Long texts are
    counted in full and never truncated: the mix ends before a document that would exceed the
    budget. Empty input produces an empty mix.

    Args:
        docs: The input documents.
        weigh: Assigns source weights. Sources without a positive weight are excluded.
        budget_share: The token budget, as a multiple of the total size of all documents.
        max_epochs: The maximum number of times a document can be sampled.
        size_of: Computes the token count of a text.
        seed: The random seed for document order.
    """
    size = F.coalesce(size_of(docs["text"]), F.lit(0)).cast("long")
    doc_sizes = materialize(
        docs.select(
            document_key(docs), docs["source"].cast("string"), size.alias("size")
        )
        .groupBy("document", "size")
        .agg(F.min("source").alias("source"), F.count("*").alias("rows"))
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted_sources = materialize(weigh(source_sizes))
    budget = budget_share * (weighted_sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = _with_targets(weighted_sources, budget, max_epochs)
    sized_docs = doc_sizes.join(
        sources.withColumnRenamed("source", "name"),
        F.col("source").eqNullSafe(F.col("name")),
    ).drop("name")
    return MixPlan(sources, sized_docs, _build_schedule(sized_docs, budget, seed))
