import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    assert_matches_sql_definition,
    keeps_clashing_columns,
    random_sentence,
    collect_records,
    table,
    value_counts,
    with_conflicting_columns,
    split_words,
)
from tillwise.llm.count_tree import CountTree, verify_candidate_pairs
from tillwise.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tillwise.llm.paged_index import PagedIndex
from tillwise.llm.queries import near_duplicate_classes

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_clusters(rows: list[tuple], width: int, threshold: Fraction) -> Counter:
    def build_shingles(text: str | None) -> set:
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        return {
            tuple(words[n : n + width]) for n in range(max(len(words) - width, 0) + 1)
        } - {()}

    shingles = [build_shingles(text) for _, text in rows]
    link_counts = Counter()
    components = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= threshold * len(
            shingles[a] | shingles[b]
        ):
            link_counts.update((a, b))
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    component_ids = [
        min({rows[n][0] for n in members} - {None}, default=None)
        for members in components
    ]
    return Counter(
        (row[0], len(shingles[n]), component_ids[n], link_counts[n])
        for n, row in enumerate(rows)
    )


def generate_near_duplicates(
    rng: random.Random, n_words: int, n_copies: int
) -> list[str]:
    """Generate texts by editing earlier versions, so similarities straddle any threshold."""
    versions = [random_sentence(rng, n_words).split()]
    for _ in range(n_copies):
        words, pos = list(rng.choice(versions[-3:])), rng.randrange(n_words)
        words[pos : pos + rng.randint(0, 2)] = [random_sentence(rng, 1)] * rng.randint(
            0, 1
        )
        versions.append(words)
    return [" ".join(words) for words in versions]


@pytest.mark.parametrize(
    ("width", "threshold", "page_sets"),
    [(5, Fraction(3, 4), 7), (2, Fraction(1, 2), 256)],
)
def test_clusters_match_brute_force(spark, width, threshold, page_sets):
    rng = random.Random(1)
    shared_prefix = random_sentence(rng, 30)
    base_words = random_sentence(rng, 12).split()
    texts = [
        text
        for length in (6, 20, 45, 70, 200)
        for text in generate_near_duplicates(rng, length, 30)
    ]
    texts += [f"{shared_prefix} {random_sentence(rng, n % 15)}" for n in range(40)]
    texts += [" ".join(base_words[:count]) for count in (12, 10, 8)]
    texts += [
        None,
        None,
        "",
        " \n",
        "a b",
        "A\tB ",
        "b a",
        "É",
        "é",
        "x " * 9,
        "x " * 5,
    ]
    texts += [*generate_near_duplicates(rng, 30_000, 2), *["the same"] * 300]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (None, "a b"), (None, "alone"), (3, "a used id")]
    rows += [(999, "twice")] * 2
    docs = with_conflicting_columns(table(spark, rows), "block", "copies", "n_links")
    expected = brute_force_clusters(rows, width, threshold)
    assert (
        value_counts(
            cluster_near_duplicates(docs, width, threshold, page_sets), *RESULT_COLUMNS
        )
        == expected
    )
    clusters_only = cluster_near_duplicates(
        docs, width, threshold, page_sets, count_links=False
    )
    assert value_counts(clusters_only, *RESULT_COLUMNS[:3]) == Counter(
        row[:3] for row in expected.elements()
    )


@pytest.fixture
def visits(monkeypatch) -> list[int]:
    """Record the number of tree probes in each index search."""

    def search_spy(
        index, assigned_texts, page_pairs, original_search=PagedIndex._search
    ):
        probe_counts.append(
            assigned_texts.join(page_pairs.distinct(), ["home", "page"]).count()
        )
        return original_search(index, assigned_texts, page_pairs)

    probe_counts = []
    monkeypatch.setattr(PagedIndex, "_search", search_spy)
    return probe_counts


def test_counts_links_in_dense_cluster_without_pairwise_page_search(spark, visits):
    rng = random.Random(4)
    words = random_sentence(rng, 120).split()
    texts = []
    for pos in rng.choices(range(len(words)), k=600):
        texts.append(
            " ".join([*words[:pos], random_sentence(rng, 1), *words[pos + 1 :]])
        )
    # Exact duplicates add to a text's weight. The longer texts match all, some or none of the rest.
    texts += [
        *texts[:50],
        *(
            " ".join([*words, random_sentence(rng, n_extra)])
            for n_extra in (24, 30, 45)
        ),
    ]
    rows = list(enumerate(texts))
    actual = cluster_near_duplicates(table(spark, rows), page_sets=10)
    assert value_counts(actual, *RESULT_COLUMNS) == brute_force_clusters(
        rows, 5, Fraction(3, 4)
    )
    assert sum(visits) < 8 * len(rows)


def test_merges_large_cluster_without_pairwise_page_search(spark, visits):
    rng = random.Random(3)
    text = random_sentence(rng, 100)
    rows = [
        (n, f"{text} {random_sentence(rng, 32 if n >= 2000 else 2)}")
        for n in range(2003)
    ]
    actual = cluster_near_duplicates(
        table(spark, rows), page_sets=20, count_links=False
    )
    assert value_counts(actual, "component_id") == {
        (0,): 2000,
        (2000,): 1,
        (2001,): 1,
        (2002,): 1,
    }
    assert sum(visits) < 6 * len(rows)


def test_keeps_one_document_per_cluster(spark):
    text = random_sentence(random.Random(2), 80)
    rows = [
        (5, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (2, "other"),
    ]
    rows += [(7, ""), (8, None), (None, "alone")]
    docs = with_conflicting_columns(table(spark, rows), "_copy")
    deduplicated = collect_records(drop_near_duplicates(docs))
    assert (
        keeps_clashing_columns(deduplicated) and list(deduplicated[0]) == docs.columns
    )
    expected = [(2, f"{text} more"), (2, "other"), (7, ""), (8, None), (None, "alone")]
    assert value_counts(deduplicated, "doc_id", "text") == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_records(cluster_near_duplicates(table(spark, []))) == []


def test_count_tree_keeps_similar_pairs_and_prunes_most_others():
    rng = np.random.default_rng(1)
    threshold = Fraction(3, 4)
    shingle_sets = []
    for _ in range(50):
        hashes = rng.integers(-(2**63), 2**63 - 1, 330)
        shingle_sets += [hashes[:300], hashes[30:]]
    candidates = CountTree(shingle_sets).candidates(threshold)
    assert len(candidates) < 60
    actual = sorted(
        map(
            sorted, verify_candidate_pairs(shingle_sets, candidates, threshold).tolist()
        )
    )
    assert actual == [[n, n + 1] for n in range(0, 100, 2)]


def test_query_matches_sql_definition(spark, sample):
    assert_matches_sql_definition(spark, near_duplicate_classes, sample)
