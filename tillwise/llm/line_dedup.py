"""Remove runs of lines that already occurred earlier in the corpus.

Winnowing (Schleimer, Wilkerson and Aiken) selects the minimum line hash in each window of lines as
a fingerprint. The window size is the minimum run length, so two copies of a qualifying run are
guaranteed to share a fingerprint. Positions are joined on fingerprint, and each match is extended
backwards and forwards. Overlapping extensions together cover a duplicate run of any length.

Positions are never compared pairwise. Those that extend to the same lines form a group, which is
partially aggregated to its earliest position before the shuffle.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.errors import ConfigurationError
from tillwise.llm.columns import (
    WORD,
    array_sum,
    let,
    split_lines,
    unique_column_name,
    word_count,
)
from tillwise.llm.lookups import skew_join
from tillwise.runtime.scratch import materialize


@dataclass(frozen=True)
class MinRunLength:
    """The length, in either ``lines`` or ``words``, at which a duplicate run is removed.

    Boilerplate is often a single short line, so by default every duplicate line is removed.
    """

    lines: int = 1
    words: int = 50

    def __post_init__(self):
        if self.lines < 1 or self.words < 1:
            raise ConfigurationError("a run has at least one line and one word")

    def is_reached_by(self, run: Column) -> Column:
        return (F.size(run) >= self.lines) | (array_sum(run["words"]) >= self.words)


def delete_repeated_runs(
    docs: DataFrame, shortest: MinRunLength = MinRunLength(), sweep: bool = False
) -> DataFrame:
    """Remove duplicate runs of lines from ``text`` and add columns that record the removals.

    ``removed_lines`` lists the zero-based line numbers, and ``repeats_doc_ids`` the documents where
    they first occurred. Occurrences are ordered by ``doc_id``, then line number, and the first
    occurrence of every line is kept. Comparison ignores leading and trailing whitespace. Blank
    lines neither count towards nor break a run, and are removed only between two removed lines.

    With ``sweep``, a second pass deduplicates the remaining lines individually to catch shorter
    duplicates. ``run_lines`` lists only the lines removed as part of a run in the first pass.

    Returns one row per input row. Texts without duplicates, including null and empty ones, are
    unchanged. Null ids sort last, and different texts with the same id are ordered by hash. Rows
    with the same id and text are treated as one document and get the same result.
    """
    duplicates_col = unique_column_name(docs, "repeats")
    empty = F.array()
    return (
        _remove_duplicate_runs(docs, shortest, duplicates_col, sweep)
        .withColumn("removed_lines", F.coalesce(F.col(duplicates_col)["lines"], empty))
        .withColumn(
            "repeats_doc_ids", F.coalesce(F.col(duplicates_col)["doc_ids"], empty)
        )
        .withColumn("run_lines", F.coalesce(F.col(duplicates_col)["run_lines"], empty))
        .drop(duplicates_col)
    )


def drop_repeated_text(
    docs: DataFrame, shortest: MinRunLength = MinRunLength()
) -> DataFrame:
    """Like `delete_repeated_runs`, but add no columns and drop documents that become empty."""
    duplicates_col = unique_column_name(docs, "repeats")
    deduped = _remove_duplicate_runs(docs, shortest, duplicates_col)
    return deduped.filter(
        F.col(duplicates_col).isNull() | F.col("text").rlike(WORD)
    ).drop(duplicates_col)


def _remove_duplicate_runs(
    docs: DataFrame, shortest: MinRunLength, duplicates_col: str, sweep: bool = False
) -> DataFrame:
    def sort_distinct(values: Column) -> Column:
        return F.sort_array(F.array_distinct(values))

    key_col = unique_column_name(docs, "document")
    runs = _repeats(_select_fingerprints(docs, shortest), shortest).withColumn(
        "is_run", F.lit(True)
    )
    if sweep:
        runs = materialize(runs)
        runs = runs.unionByName(
            _find_remaining_duplicate_lines(docs, runs).withColumn(
                "is_run", F.lit(False)
            )
        )
    span = F.sequence("first", "last")
    duplicates = runs.groupBy(F.col("document").alias(key_col)).agg(
        F.struct(
            sort_distinct(F.flatten(F.collect_set(span))).alias("lines"),
            sort_distinct(
                F.flatten(F.collect_set(F.when(F.col("is_run"), span)))
            ).alias("run_lines"),
            sort_distinct(F.collect_set("earliest.document.doc_id")).alias("doc_ids"),
        ).alias(duplicates_col)
    )

    deduped_text = let(
        split_lines("text"),
        lambda lines: _remove_lines(lines, F.col(duplicates_col)["lines"]),
    )
    text = F.when(F.col(duplicates_col).isNull(), F.col("text")).otherwise(deduped_text)
    joined = docs.withColumn(key_col, _document_key()).join(
        _materialize_for_shuffle_join(duplicates), key_col, "left"
    )
    return joined.withColumn("text", text).drop(key_col)


def _repeats(positions: DataFrame, shortest: MinRunLength) -> DataFrame:
    return _exclude_first_occurrences(
        materialize(
            _extend_matches(_find_fingerprint_matches(materialize(positions)), shortest)
        )
    )


def _find_remaining_duplicate_lines(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Find single duplicate lines outside ``runs``, which never cover a line's first occurrence."""
    single_line = MinRunLength(lines=1)
    covered = runs.select(
        "document", F.explode(F.sequence("first", "last")).alias("number")
    )
    lines = _select_fingerprints(docs, single_line).withColumn(
        "number", F.col("around")[0]["number"]
    )
    remaining = lines.join(covered.hint("merge"), ["document", "number"], "left_anti")
    return _repeats(remaining.drop("number"), single_line)


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    """Rebuild the text without ``line_numbers`` and without all-blank segments between them."""

    def slice_between(after: Column, before: Column) -> Column:
        segment = F.slice(lines, after + 2, before - after - 1)
        is_boundary = (after < 0) | (before == F.size(lines))
        return F.when(
            is_boundary | F.exists(segment, lambda line: line.rlike(WORD)), segment
        )

    segments = F.zip_with(
        F.array_prepend(line_numbers, -1),
        F.array_append(line_numbers, F.size(lines)),
        slice_between,
    )
    return F.array_join(F.flatten(F.array_compact(segments)), "\n")


def _materialize_for_shuffle_join(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and hint a sort-merge join, since its size grows with the corpus."""
    return materialize(df).hint("merge")


def _document_key() -> Column:
    """Build a key that identifies a document and sorts earlier documents first."""
    return F.struct(
        F.isnull("doc_id").alias("is_last"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text").alias("content"),
    )


def _select_fingerprints(docs: DataFrame, shortest: MinRunLength) -> DataFrame:
    """Return each winnowed line's hash, the lines ``around`` it and its ``index`` among them."""
    context_size = shortest.lines - 1

    def build_line_struct(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.xxhash64(F.btrim(line, F.lit(string.whitespace))).alias("hash"),
            word_count(line).alias("words"),
        )

    def find_min_hash_offset(lookahead: Column) -> Column:
        runs = F.array(
            *(F.slice(lookahead, 1, size + 1) for size in range(shortest.lines))
        )
        window = F.get(F.filter(runs, shortest.is_reached_by), 0)["hash"]
        return let(
            window, lambda hashes: F.array_position(hashes, F.array_min(hashes)) - 1
        )

    def winnow(lines: Column) -> Column:
        def with_context(pos: Column) -> Column:
            index = F.least(pos, F.lit(context_size))
            return F.struct(
                lines[pos]["hash"].alias("fingerprint"),
                F.slice(lines, pos - index + 1, index + 1 + context_size).alias(
                    "around"
                ),
                index.alias("index"),
            )

        min_positions = F.transform(
            lines,
            lambda _, pos: pos
            + let(F.slice(lines, pos + 1, shortest.lines), find_min_hash_offset),
        )
        selected = F.array_distinct(F.array_compact(min_positions)).cast("array<int>")
        return F.transform(selected, with_context)

    lines = F.filter(
        F.transform(split_lines("text"), build_line_struct),
        lambda line: line["words"] > 0,
    )
    keyed = docs.select(_document_key().alias("document"), "text")
    return keyed.select("document", F.inline(let(lines, winnow)))


def _find_fingerprint_matches(positions: DataFrame) -> DataFrame:
    """Return the positions whose fingerprint occurs more than once."""
    match_counts = _materialize_for_shuffle_join(
        positions.groupBy("fingerprint").count().filter("count > 1")
    )
    salt_source = F.struct("document", "around")
    return skew_join(
        positions,
        F.col("fingerprint"),
        match_counts,
        salt_source,
        match_counts,
        "inner",
    )


def _extend_matches(matches: DataFrame, shortest: MinRunLength) -> DataFrame:
    """Extend each match to all runs that meet the minimum length, up to one full window."""
    context = F.col("around")
    index = F.col("index")
    run = F.col("run")
    runs = (
        F.when(
            (index >= n_before) & (index + n_after < F.size(context)),
            F.slice(context, index - n_before + 1, n_before + 1 + n_after),
        )
        for n_before in range(shortest.lines)
        for n_after in range(shortest.lines - n_before)
    )
    return (
        matches.select(
            "document", F.explode(F.array_compact(F.array(*runs))).alias("run")
        )
        .filter(shortest.is_reached_by(run))
        .select(
            F.xxhash64(run["hash"]).alias("content"),
            "document",
            run[0]["number"].alias("first"),
            F.element_at(run, -1)["number"].alias("last"),
        )
    )


def _exclude_first_occurrences(runs: DataFrame) -> DataFrame:
    position = F.struct("document", "first")
    groups = _materialize_for_shuffle_join(
        runs.groupBy("content")
        .agg(F.min(position).alias("earliest"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    key_counts = groups.select("content", "count")
    joined = skew_join(
        runs, F.col("content"), groups.drop("count"), position, key_counts, "inner"
    )
    return joined.filter(position != F.col("earliest"))
