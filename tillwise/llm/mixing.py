"""Mix sources to target weights on a low-discrepancy schedule.

The mix is a sequence of slots, each holding one block of words. Slot ``i`` is assigned to the
source whose cumulative weight interval contains the ``i``-th golden-ratio point, so even short
ranges of the mix stay close to the target proportions. Each source's documents are shuffled once
per epoch and split into blocks; its ``n``-th slot gets its ``n``-th block.

Only ids and sizes are shuffled. Ranks and offsets are computed per range partition, so neither a
dominant source nor a large number of sources ends up in a single task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.errors import ConfigurationError
from tillwise.llm.columns import (
    integer_divide,
    row_digest,
    unique_column_name,
    word_count,
)
from tillwise.llm.lookups import skew_join
from tillwise.operators.ranking import with_rank, with_running_totals
from tillwise.runtime.scratch import materialize

GOLDEN_RATIO_CONJUGATE = (math.sqrt(5) - 1) / 2
# Points are matched to sources with an equi-join on chunks of this many cells.
CELLS_PER_CHUNK = 256


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix of sources.

    ``documents``: ``row_id``, ``row_key``, ``doc_id``, ``source`` and ``size`` of each input row.
    ``sources``: ``source``, ``n_documents``, ``source_size`` and ``target``.
    ``spans``: ``n_words`` of a document starting at ``first_word``, placed at ``offset`` in a
    ``slot`` for a given ``epoch`` of that document. All indices are zero-based.
    """

    documents: DataFrame
    sources: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row with its source's size and target, and the word count ``taken``."""
        row_usage = self.spans.groupBy("row_id").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        enriched = _join_source_columns(
            self.documents, self.sources, "source_size", "target"
        )
        return enriched.join(row_usage, "row_id", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
            "first_slot",
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` selected by the plan, once per use and in mix order.

        Texts are never truncated: the document at which a source reaches its target is included
        if the plan uses at least half of it.
        """
        key_col = unique_column_name(docs, "key")
        position_col = unique_column_name(docs, "place")
        samples = (
            self.spans.groupBy("row_id", "row_key", "size", "epoch")
            .agg(
                F.sum("n_words").alias("taken"),
                F.min(F.struct("slot", "offset")).alias(position_col),
            )
            .filter(2 * F.col("taken") >= F.col("size"))
            .select(F.col("row_key").alias(key_col), position_col)
        )
        deduped = docs.withColumn(key_col, row_digest()).dropDuplicates([key_col])
        return (
            deduped.join(samples, key_col)
            .orderBy(position_col)
            .drop(key_col, position_col)
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``docs``, using a ``weight`` per ``source``.

    No source is read more than ``max_epochs`` times; any shortfall is redistributed to the others
    by weight. Every source meets its target to the nearest word, and the plan is deterministic.

    Null is a valid source. Sources without a positive weight are not sampled, and multiple weights
    for a source are summed. Null and empty texts have size 0 and are never sampled. Duplicate rows
    and rows with null or duplicate ids are separate documents. Long texts span multiple blocks.
    Empty input produces an empty mix.
    """
    if share < 0 or max_epochs <= 0 or block_words < 1:
        raise ConfigurationError(
            "a mix needs share >= 0, max_epochs > 0 and block_words >= 1"
        )
    documents = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row_id"),
            row_digest().alias("row_key"),
            "doc_id",
            "source",
            word_count("text").alias("size"),
        )
    )
    targets = _compute_source_targets(documents, weights, share, max_epochs)
    sources = materialize(_with_cell_ranges(targets, block_words))
    blocks = _build_shuffled_blocks(documents, sources, block_words, seed)
    spans = blocks.join(_rank_slots(sources), ["first_cell", "block"])
    return MixPlan(documents, sources, spans.drop("first_cell", "block"))


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with null last."""
    sources = with_rank(docs.select("source").distinct(), [F.asc_nulls_last("source")])
    position = ((F.col("rank") - 1) % len(weights)).cast("int")
    return sources.select("source", F.lit(list(weights))[position].alias("weight"))


def golden_stride(n_cells: int) -> int:
    """Return a stride near the golden section of ``n_cells`` that visits each cell exactly once.

    A rotation's discrepancy is bounded by the sum of its continued fraction terms, so the coprime
    candidate with the smallest sum is chosen.
    """

    def sum_partial_quotients(stride: int) -> int:
        dividend, divisor, total = n_cells, stride, 0
        while divisor:
            dividend, divisor, total = (
                divisor,
                dividend % divisor,
                total + dividend // divisor,
            )
        return total

    ideal = round(n_cells * GOLDEN_RATIO_CONJUGATE)
    candidates = sorted(
        range(max(1, ideal - 64), ideal + 65), key=lambda s: abs(s - ideal)
    )
    return min(
        (s for s in candidates if math.gcd(s, n_cells) == 1), key=sum_partial_quotients
    )


def _join_source_columns(
    documents: DataFrame, sources: DataFrame, *columns: str
) -> DataFrame:
    key = F.struct("source")
    key_counts = sources.select(key, "n_documents")
    lookup = sources.select(key.alias("key"), *columns)
    return skew_join(documents, key, lookup, F.col("row_id"), key_counts)


def _compute_source_targets(
    documents: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by water-filling: in proportion to weight, up to each source's limit.

    Sources saturate in order of limit / weight. Assuming that all sources before a given one are
    saturated yields a candidate level for the rest, and the true level is the highest candidate.
    """
    sources = materialize(
        documents.select("source", "size")
        .unionByName(weights.filter("weight > 0").select("source", "weight"), True)
        .groupBy("source")
        .agg(
            F.count("size").alias("n_documents"),
            F.sum("size").alias("source_size"),
            F.coalesce(F.sum("weight").cast("double"), F.lit(0.0)).alias("weight"),
        )
        .filter("n_documents > 0")
        .withColumn("limit", F.col("source_size") * float(max_epochs))
    )
    limit, weight = F.col("limit"), F.col("weight")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cumulative = with_running_totals(
        sources.filter(weight > 0),
        [limit / weight, F.col("source")],
        {"limit": limit, "weight": weight},
    )
    remaining_budget = budget - (F.col("running_limit") - limit)
    remaining_weight = (
        F.greatest(F.col("total_weight") - F.col("running_weight"), F.lit(0.0)) + weight
    )
    level = cumulative.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    return sources.withColumn("target", F.least(limit, weight * level))


def _with_cell_ranges(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's cumulative weight interval in blocks: ``cells`` long, at ``first_cell``."""
    quota = F.least(F.round("target").cast("long"), F.floor("limit"))
    with_quotas = sources.withColumns(
        {
            "quota": quota,
            "cells": integer_divide(quota + (block_words - 1), block_words),
        }
    )
    cumulative = with_running_totals(
        with_quotas, [F.col("source")], {"cells": F.col("cells")}
    )
    first_cell = F.col("running_cells") - F.col("cells")
    return cumulative.select(*with_quotas.columns, first_cell.alias("first_cell"))


def _rank_slots(sources: DataFrame) -> DataFrame:
    """Map each ``slot`` to its source's ``first_cell`` and a ``block`` index within that source."""
    n_cells = sources.agg(F.sum("cells")).first()[0] or 0
    modulus = max(n_cells, 1)
    point = (F.col("id").cast("decimal(19)") * golden_stride(modulus) % modulus).cast(
        "long"
    )
    points = sources.sparkSession.range(n_cells).select(
        F.col("id").alias("slot"),
        point.alias("point"),
        integer_divide(point, CELLS_PER_CHUNK).alias("stretch"),
    )
    first = F.col("first_cell")
    last = F.col("first_cell") + F.col("cells") - 1
    chunk_ids = F.sequence(
        integer_divide(first, CELLS_PER_CHUNK), integer_divide(last, CELLS_PER_CHUNK)
    )
    source_chunks = sources.filter("cells > 0").select(
        first, "cells", F.explode(chunk_ids).alias("stretch")
    )
    slots = points.join(source_chunks, "stretch").filter(
        F.col("point").between(first, last)
    )
    ranked = with_rank(slots.select("slot", first), [F.col("slot")], ["first_cell"])
    return ranked.select("slot", first, (F.col("rank") - 1).alias("block"))


def _build_shuffled_blocks(
    documents: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents per epoch and pack them into blocks, up to its quota."""
    last_epoch = integer_divide(F.col("quota") - 1, F.col("source_size")).cast("int")
    doc_epochs = (
        _join_source_columns(
            documents.filter("size > 0"), sources, "source_size", "quota", "first_cell"
        )
        .filter("quota > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
    )
    sort_keys = [
        F.col("epoch"),
        F.xxhash64(F.lit(seed), "epoch", "row_key"),
        F.col("row_id"),
    ]
    cumulative = with_running_totals(
        doc_epochs, sort_keys, {"size": F.col("size")}, ["first_cell"]
    )
    start = F.col("running_size") - F.col("size")
    end = F.least("running_size", "quota")
    blocks = F.sequence(
        integer_divide(start, block_words), integer_divide(end - 1, block_words)
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest(start, block_start)
    return (
        cumulative.filter(start < end)
        .withColumn("block", F.explode(blocks))
        .select(
            *documents.columns,
            "first_cell",
            "block",
            "epoch",
            (span_start - block_start).alias("offset"),
            (span_start - start).alias("first_word"),
            (F.least(end, block_start + block_words) - span_start).alias("n_words"),
        )
    )
