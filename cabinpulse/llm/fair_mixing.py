"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
its source's cumulative word count through that document, divided by the source's target. All
queues are merged by finish time and truncated at the budget, so every prefix of the mix is also
balanced. Only keys and sizes are sorted, never texts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from cabinpulse.llm.columns import (
    pack_rows,
    text_or_empty,
    unpack_rows,
    whole_row_key,
    extract_words,
)
from cabinpulse.llm.prefix_sums import with_prefix_sum
from cabinpulse.llm.workspace import Workspace, materialize_result
from cabinpulse.operators.joins import LookupTable, salted_join
from cabinpulse.sources.scratch import create_local_dataframe

# A non-null queue key per source. It sorts by code point, with the null source last.
_QUEUE_KEY_SQL = "coalesce(concat('0', source), '1') AS queue"


@dataclass(frozen=True)
class Recipe:
    """Configuration for a dataset mix.

    ``weights`` is either a mapping from source (including None) to weight, with 0 for unlisted
    sources, or a sequence assigned cyclically to the sources in code point order, null last. The
    total budget is ``budget_share`` times the corpus word count. No document is sampled more than
    ``max_epochs`` times, and a source's shortfall is redistributed among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or not all(
            0 <= value < math.inf for value in (*values, self.budget_share)
        ):
            raise ValueError(
                "Give some weights; they and the budget must be finite, not negative."
            )
        if self.max_epochs < 1:
            raise ValueError("max_epochs must be 1 or more.")


class DatasetMix:
    """A weighted mix of ``docs`` by ``source``, deterministic across runs and partitionings.

    ``schedule`` has one row per sample: ``doc_id``, ``source``, ``epoch``, ``size`` (in words),
    ``finish`` and ``mix_start``, its word offset in the mix. Ties in finish time are broken by
    source, then by shuffled order. The document that crosses the budget is included if at least
    half of it fits.

    Null is treated as a regular source. A null or empty text has size 0 and is scheduled normally;
    a source with no words or zero weight is never sampled. Duplicate rows and rows with null ids
    are queued separately, and empty input yields an empty mix.
    """

    def __init__(self, docs: DataFrame, config: Recipe):
        self._docs = docs
        sizes = docs.select(
            whole_row_key(docs).alias("key"),
            monotonically_increasing_id().alias("serial"),
            "doc_id",
            col("source").cast("string"),
            size(extract_words(text_or_empty())).cast("long").alias("size"),
        )
        self._sizes = materialize_result(
            sizes.selectExpr("*", _QUEUE_KEY_SQL), "mix-sizes"
        )
        with Workspace(docs.sparkSession, "mix") as workspace:
            self._targets, budget = _targets(self._sizes, config, workspace)
            queued_docs = self._targets.join_to(self._sizes, ["queue"]).where(
                "target > 0"
            )
            self._takes = materialize_result(
                _schedule_within_budget(queued_docs, budget, config, workspace),
                "mix-schedule",
            )
        self.schedule = self._takes.drop("key", "serial")

    def usage(self) -> DataFrame:
        """Return per input row: ``doc_id``, ``size``, ``source_size``, the source's ``target``,
        ``taken`` (words sampled), ``n_takes`` (times sampled) and ``source``."""
        sample_counts = self._takes.groupBy("serial").agg(count("*").alias("n_takes"))
        usage_df = self._targets.join_to(self._sizes, ["queue"]).join(
            sample_counts, "serial", "left"
        )
        return usage_df.fillna(0, "n_takes").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * n_takes taken",
            "n_takes",
            "source",
        )

    def documents(self, with_order: bool = True) -> DataFrame:
        """Return each sample's input row; ``with_order`` adds or replaces sort key ``mix_start``."""
        distinct_docs = pack_rows(self._docs, whole_row_key(self._docs)).dropDuplicates(
            ["key"]
        )
        sampled_docs = salted_join(
            self._takes.select("key", "mix_start"), distinct_docs, ["key"]
        )
        return unpack_rows(
            sampled_docs, **({"mix_start": col("mix_start")} if with_order else {})
        )


def _targets(
    sizes: DataFrame, config: Recipe, workspace: Workspace
) -> tuple[LookupTable, float]:
    """Compute each queue's ``source_size`` and ``target``, and the sum of the targets."""
    sources = workspace.store(
        sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    )
    sources = workspace.store(_with_weights(sources, config.weights, workspace))
    capacity = config.max_epochs * col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_exhausted = capacity <= words_per_weight * weight
        total_words, exhausted_words, active_weight = sources.agg(
            coalesce(F.sum("source_size"), lit(0)),
            coalesce(F.sum(when(is_exhausted, capacity)), lit(0)),
            F.sum(when(~is_exhausted, weight)),
        ).first()
        budget = config.budget_share * total_words if active_weight else exhausted_words
        if (
            not active_weight
            or (budget - exhausted_words) / active_weight <= words_per_weight
        ):
            break
        words_per_weight = (budget - exhausted_words) / active_weight
    target = least(capacity.cast("double"), words_per_weight * weight).alias("target")
    return LookupTable(sources.select("queue", "source_size", target)), budget


def _with_weights(sources: DataFrame, weights, workspace: Workspace) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_local_dataframe(
            sources.sparkSession, rows, "source string, weight double"
        )
        return sources.join(
            weights_df.selectExpr(_QUEUE_KEY_SQL, "weight"), "queue", "left"
        ).fillna(0.0)
    with_ones = sources.withColumn("one", lit(1))
    ranked = with_prefix_sum(with_ones, "one", "place", ["queue"], workspace)
    weight_array = lit([float(weight) for weight in weights])
    return ranked.withColumn("weight", weight_array[col("place") % len(weights)])


def _schedule_within_budget(
    queued_docs: DataFrame, budget: float, config: Recipe, workspace: Workspace
) -> DataFrame:
    with_epochs = queued_docs.withColumn(
        "epoch", explode(lit(list(range(config.max_epochs))))
    )
    shuffled = with_epochs.withColumn(
        "draw", xxhash64(lit(config.seed), "epoch", "key")
    )
    # "serial" only breaks ties between identical rows, so it cannot change the mix's contents.
    queue_order = ["epoch", "draw", "key", "serial"]
    with_offsets = with_prefix_sum(
        shuffled, "size", "served", queue_order, workspace, within=["queue"]
    )
    with_finish_times = workspace.store(
        with_offsets.selectExpr(
            "doc_id",
            "source",
            "size",
            "queue",
            *queue_order,
            "(served + size) / target AS finish",
        )
    )
    merged = with_prefix_sum(
        with_finish_times,
        "size",
        "mix_start",
        ["finish", "queue", *queue_order],
        workspace,
    )
    return merged.where(col("mix_start") + col("size") / 2 <= budget).select(
        "key", "serial", "doc_id", "source", "epoch", "size", "finish", "mix_start"
    )
