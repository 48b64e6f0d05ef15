"""Filter low-quality lines from documents, and reject documents that lose too much text.

A good page with a menu and a cookie notice loses only those lines, while a page made up of such
lines is rejected entirely. Rows are evaluated independently, so no shuffle is needed.
"""

import functools
import operator
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import (
    WORD,
    array_sum,
    let,
    split_lines,
    count_matches,
    with_struct_fields,
    word_count,
)
from tillwise.llm.word_lists import NAVIGATION_LINES, NOTICE_PHRASES
from tillwise.llm.words import Words, iter_text_slices

LINE_RULES = ("navigation", "boilerplate", "punctuation")
SYMBOL = r"[#*$%&|<>]"
_SEPARATOR = r" [|>»›·•] "
_NOISE = r"[!?#*$%&~^=]{2,}"
_PUNCTUATION = r"[.!?:;,…。！？，؟।]"


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    # A line is navigation or noise if it has a separator or a run of symbols per this many words.
    words_per_separator: int = 4
    words_per_noise: int = 3
    # Longer lines that contain a notice phrase are treated as content, not boilerplate.
    longest_notice_words: int = 30
    navigation_lines: Sequence[str] = NAVIGATION_LINES
    notice_phrases: Sequence[str] = NOTICE_PHRASES
    max_lost_percent: int = 40
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20


def evaluate_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality statistics, ``clean_text`` and a ``kept`` flag to each document.

    These are computed on the full ``text``: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines that contain a word and duplicate an earlier line) and ``n_repeat_words``
    (words covered by a repeated n-gram). ``base_failed`` flags too short or too repetitive texts.

    A line that fails any of `LINE_RULES` is removed and counted in ``n_<rule>_lines`` for the first
    rule it fails; blank lines are preserved. A document is kept unless ``base_failed`` is true or
    ``lost_chars``, the length of the removed lines, exceeds the allowed share of total line length.

    Null and empty texts get zero counts and an empty ``clean_text``, and are not kept. Texts are
    never truncated. Ids, duplicate rows and row order do not affect the result.
    """
    stats_df = with_struct_fields(docs_df, _word_statistics(rules.repeat_window))
    cleaned_df = with_struct_fields(
        stats_df, let(split_lines("text"), lambda lines: _clean_lines(lines, rules))
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    exceeds_loss_limit = 100 * F.col("lost_chars") > rules.max_lost_percent * F.col(
        "line_chars"
    )
    return cleaned_df.withColumns(
        {
            "n_symbols": count_matches("text", SYMBOL),
            "base_failed": base_failed,
            "kept": ~base_failed & ~exceeds_loss_limit,
        }
    )


def _clean_lines(lines: Column, rules: QualityRules) -> Column:
    def count_elements(values: Column) -> Column:
        return F.size(values).cast("long")

    def count_duplicates(values: Column) -> Column:
        return count_elements(values) - count_elements(F.array_distinct(values))

    def build_summary(violations: Column) -> Column:
        valid_lines = F.zip_with(
            lines, violations, lambda line, violation: F.when(violation.isNull(), line)
        )
        removed_lengths = F.zip_with(
            lines,
            violations,
            lambda line, violation: F.when(violation.isNull(), 0).otherwise(
                F.length(line)
            ),
        )
        lines_with_words = F.filter(lines, lambda line: line.rlike(WORD))
        return F.struct(
            let(lines_with_words, count_duplicates).alias("n_dup_lines"),
            *(
                (
                    count_elements(violations)
                    - count_elements(F.array_remove(violations, rule))
                ).alias(f"n_{rule}_lines")
                for rule in LINE_RULES
            ),
            array_sum(F.transform(lines, lambda line: F.length(line))).alias(
                "line_chars"
            ),
            array_sum(removed_lengths).alias("lost_chars"),
            F.array_join(valid_lines, "\n").alias("clean_text"),
        )

    def find_violation(line: Column) -> Column:
        return let(
            word_count(line), lambda n_words: _first_failed_rule(line, n_words, rules)
        )

    return let(F.transform(lines, find_violation), build_summary)


def _first_failed_rule(line: Column, n_words: Column, rules: QualityRules) -> Column:
    def is_dense(pattern: str, words_per_match: int) -> Column:
        return count_matches(line, pattern) >= F.greatest(
            n_words / words_per_match, F.lit(2)
        )

    def has_notice(lowercase_line: Column) -> Column:
        phrase_matches = (
            lowercase_line.contains(phrase) for phrase in rules.notice_phrases
        )
        return functools.reduce(
            operator.or_, phrase_matches, lowercase_line.startswith("©")
        )

    is_short = n_words <= rules.longest_notice_words
    normalized_line = F.lower(
        F.btrim(line, F.lit(string.whitespace + string.punctuation + "«»…"))
    )
    is_nav_label = is_short & normalized_line.isin(*rules.navigation_lines)
    navigation, boilerplate, punctuation = LINE_RULES
    return (
        F.when(n_words == 0, None)
        .when(
            is_nav_label | is_dense(_SEPARATOR, rules.words_per_separator), navigation
        )
        .when(is_short & let(F.lower(line), has_notice), boilerplate)
        .when(
            ~line.rlike(_PUNCTUATION) | is_dense(_NOISE, rules.words_per_noise),
            punctuation,
        )
    )


def _word_statistics(ngram_size: int) -> Column:
    @F.arrow_udf("n_words long, word_chars long, n_repeat_words long")
    def word_stats_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            words = Words.of(texts)
            repeat_counts = [
                _count_repeated_words(hashes, ngram_size)
                for hashes in words.shingles(ngram_size)
            ]
            columns = [
                words.counts,
                words.totals(pc.utf8_length(words.vocabulary)),
                repeat_counts,
            ]
            yield pa.StructArray.from_arrays(
                [pa.array(column, pa.int64()) for column in columns],
                ["n_words", "word_chars", "n_repeat_words"],
            )

    return word_stats_udf("text")


def _count_repeated_words(hashes: np.ndarray, ngram_size: int) -> int:
    """Count the words covered by an n-gram whose hash occurs more than once."""
    sorted_hashes = np.sort(hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(
        duplicates.take(duplicates.searchsorted(hashes), mode="clip") == hashes
    )
    return int(np.minimum(np.diff(starts), ngram_size).sum()) + ngram_size
