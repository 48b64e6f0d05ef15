"""Extract the main text of web pages with two-pass, rule-based block classification.

The first pass classifies each block by length, link density and stop word density. That is not
enough for short and borderline blocks, so the second pass labels them from their nearest resolved
neighbours (Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora"). Only
segmenting a page into blocks runs in Python, and no shuffle is needed.
"""

from collections.abc import Callable, Iterator, Set
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillwise.llm.columns import let
from tillwise.llm.html_blocks import HEADINGS, extract_text_blocks
from tillwise.llm.word_lists import STOP_WORDS
from tillwise.llm.words import iter_text_slices

# A page's labels are encoded as a string with one of these characters per block.
GOOD, BAD, NEARLY_GOOD, SHORT, HEADING, NOT_PROSE = "GBnshx"

_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "link_share": pa.float64(),
            "tag": pa.string(),
            "is_in_article": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds: lengths in characters and densities from 0 to 1."""

    short_length: int = 70
    long_length: int = 200
    few_stop_words: float = 0.1
    many_stop_words: float = 0.18
    most_links: float = 0.3
    most_links_in_article: float = 0.6
    stop_words: Set[str] = STOP_WORDS


def extract_main_text(
    pages_df: DataFrame, rules: BlockRules = BlockRules()
) -> DataFrame:
    """Add the main ``text`` of each page's full ``html``, one block per line, and its ``n_chars``.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    Scripts, styles, hidden elements and anything marked up as a menu, header, footer, sidebar,
    notice, advert, form or comment are removed. More lenient rules apply inside a marked-up article
    (falling back to the headline's container) and on pages with no plain prose. This preserves
    tables, verse and languages not covered by the stop word list. An article may continue outside
    that container, so prose there is kept, even if it is a user comment not marked up as one.

    Null or empty HTML yields empty text, and malformed markup is parsed on a best-effort basis.
    Rows are processed independently in linear time, so IDs, duplicates and row order have no effect.
    """

    @F.arrow_udf(from_arrow_type(_BLOCKS_TYPE))
    def extract_blocks_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch_slice in iter_text_slices(batches):
            yield pa.array(
                [extract_text_blocks(html) for html in batch_slice.to_pylist()],
                _BLOCKS_TYPE,
            )

    def build_main_text(blocks: Column) -> Column:
        initial_labels = F.array_join(
            F.transform(blocks, lambda block: _classify_block(block, rules)), ""
        )
        final_labels = F.split(
            let(initial_labels, lambda labels: _resolve_labels(labels, blocks)), ""
        )
        good_texts = F.zip_with(
            blocks,
            final_labels,
            lambda block, label: F.when(label == GOOD, block["text"]),
        )
        return F.array_join(good_texts, "\n")

    extracted_df = pages_df.withColumn("text", extract_blocks_udf("html"))
    extracted_df = extracted_df.withColumn("text", build_main_text(F.col("text")))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def _classify_block(block: Column, rules: BlockRules) -> Column:
    text = block["text"]
    in_article = block["is_in_article"]

    def compute_stop_word_density(words: Column) -> Column:
        stop_words = F.filter(
            words, lambda word: F.btrim(word, F.lit(".,;:!?")).isin(*rules.stop_words)
        )
        return F.size(stop_words) / F.size(words)

    def classify_by_stop_words(density: Column) -> Column:
        is_long_enough = in_article | (F.length(text) > rules.long_length)
        return (
            F.when(is_long_enough & (density >= rules.many_stop_words), GOOD)
            .when(density >= rules.few_stop_words, NEARLY_GOOD)
            .otherwise(NOT_PROSE)
        )

    max_link_density = F.when(in_article, rules.most_links_in_article).otherwise(
        rules.most_links
    )
    short_label = F.when(text.rlike("[.!?…。][\"'”»)]?$"), NEARLY_GOOD).otherwise(SHORT)
    return (
        F.when(in_article & (block["tag"] == "h1"), GOOD)
        .when(
            (block["link_share"] > max_link_density)
            | (~in_article & text.contains("©")),
            BAD,
        )
        .when(block["tag"].isin(*HEADINGS), HEADING)
        .when(F.length(text) < rules.short_length, short_label)
        .otherwise(
            let(
                let(F.split(F.lower(text), " "), compute_stop_word_density),
                classify_by_stop_words,
            )
        )
    )


def _resolve_labels(labels: Column, blocks: Column) -> Column:
    """Resolve the labels of the article's blocks in isolation, then those of the rest of the page."""
    article_mask = blocks["is_in_article"]
    article_start = F.greatest(F.array_position(article_mask, True), F.lit(1)).cast(
        "int"
    )
    article_size = F.size(F.array_remove(article_mask, False))

    def is_prose(tag: Column, label: Column) -> Column:
        return label.eqNullSafe(GOOD) & (tag != "h1")

    def resolve_page_labels(article_labels: Column) -> Column:
        has_prose = F.array_contains(
            F.zip_with(blocks["tag"], F.split(labels, ""), is_prose), True
        )
        page_labels = F.overlay(labels, article_labels, article_start, article_size)
        resolved_labels = let(
            page_labels,
            lambda merged_labels: _propagate_labels(merged_labels, ~has_prose),
        )
        return F.when(article_size == F.size(blocks), article_labels).otherwise(
            resolved_labels
        )

    return let(
        _propagate_labels(
            F.substring(labels, article_start, article_size), F.lit(True)
        ),
        resolve_page_labels,
    )


def _propagate_labels(labels: Column, is_lenient: Column) -> Column:
    """Resolve every label to good or bad based on its neighbours.

    Nearly good blocks need one good neighbour, and then count as good themselves. Short blocks need
    two, and headings need a good neighbour after them. Both ends are padded with a sentinel label
    that acts as a neighbour: good if ``is_lenient``, otherwise bad.
    """

    def to_label(is_good: Column) -> Column:
        return F.when(is_good, GOOD).otherwise(BAD)

    def resolve_nearly_good(
        run: Column, is_prev_good: Column, is_next_good: Column
    ) -> Column:
        return F.replace(run, F.lit(NEARLY_GOOD), to_label(is_prev_good | is_next_good))

    def resolve_remaining(
        run: Column, is_prev_good: Column, is_next_good: Column
    ) -> Column:
        headings_resolved = F.replace(run, F.lit(HEADING), to_label(is_next_good))
        return F.replace(
            headings_resolved, F.lit(SHORT), to_label(is_prev_good & is_next_good)
        )

    def pad_labels(sentinel: str, not_prose_label: str) -> Column:
        return F.concat(
            F.lit(sentinel),
            F.translate(labels, NOT_PROSE, not_prose_label),
            F.lit(sentinel),
        )

    padded_labels = F.when(is_lenient, pad_labels(GOOD, NEARLY_GOOD)).otherwise(
        pad_labels(BAD, BAD)
    )
    resolved_labels = _relabel_by_neighbours(
        _relabel_by_neighbours(padded_labels, resolve_nearly_good), resolve_remaining
    )
    return F.substring(resolved_labels, 2, F.length(labels))


def _relabel_by_neighbours(
    labels: Column, rule: Callable[[Column, Column, Column], Column]
) -> Column:
    """Apply ``rule`` to each unresolved run, passing whether the previous and next blocks are good."""

    def relabel_runs(runs: Column) -> Column:
        def relabel_run(run: Column, index: Column) -> Column:
            return rule(
                run, F.get(runs, index - 1) == GOOD, F.get(runs, index + 1) == GOOD
            )

        return F.array_join(F.transform(runs, relabel_run), "")

    runs = F.regexp_extract_all(labels, F.lit(f"[{GOOD}{BAD}]|[^{GOOD}{BAD}]+"), 0)
    return let(runs, relabel_runs)
