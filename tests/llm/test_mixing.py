import random
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    is_native,
    keeps_clashing_columns,
    random_sentence,
    collect_records,
    table,
    value_counts,
    with_conflicting_columns,
    split_words,
)
from tillwise.errors import ConfigurationError
from tillwise.llm.mixing import golden_stride, mix_sources
from tillwise.llm.queries import build_standard_mix

DOCS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_source_targets(sizes: dict, weights: dict, max_epochs: float = 3) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if scale * uncapped[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    sources = (
        ["hot"] * 120 + ["Z"] * 30 + ["é"] * 20 + [None] * 20 + ["😀", "\uffff", ""]
    )
    base_rows = [
        (n, source, random_sentence(rng, rng.randint(1, 90)))
        for n, source in enumerate(sources)
    ]
    edge_cases = [
        (None, "Z", "no id"),
        (1, "Z", "a used id"),
        (900, "mute", None),
        (901, "Z", " \n"),
    ]
    return [
        *base_rows,
        *base_rows[:3],
        *edge_cases,
        (902, "hot", random_sentence(rng, 5000)),
    ]


def test_sources_meet_redistributed_targets_regardless_of_row_order(spark, rows):
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_source_targets(
        sizes, {source: 1 + n % 3 for n, source in enumerate(sorted_sources)}
    )

    usage = build_standard_mix(table(spark, rows, DOCS_SCHEMA)).usage()
    actual = collect_records(usage)
    sampled_words = Counter()
    assert is_native(usage)
    assert value_counts(actual, "doc_id", "size") == Counter(
        (r[0], len(split_words(r[2]))) for r in rows
    )
    for row in actual:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 3 * row["size"]
        sampled_words[row["source"]] += row["taken"]
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    reordered_usage = build_standard_mix(
        table(spark, rows[::-1], DOCS_SCHEMA).repartition(3)
    ).usage()
    assert value_counts(reordered_usage) == value_counts(actual)


def test_slots_are_full_and_every_prefix_matches_source_weights(spark):
    rng = random.Random(2)
    docs = [(n, "abcd"[n % 4], random_sentence(rng, 25)) for n in range(400)]
    weights = table(
        spark,
        [("a", 1.0), ("b", 2.0), ("c", 3.0), ("c", 2.0), ("x", 9.0)],
        WEIGHTS_SCHEMA,
    )
    input_df = with_conflicting_columns(
        table(spark, docs, DOCS_SCHEMA), "size", "slot", "row_id"
    )
    mix = mix_sources(input_df, weights, block_words=10)
    spans_by_slot = defaultdict(list)
    for span in collect_records(mix.spans):
        spans_by_slot[span["slot"]].append(span)
    assert sorted(spans_by_slot) == list(range(1000))
    slot_counts = Counter()
    for slot in range(1000):
        assert sum(span["n_words"] for span in spans_by_slot[slot]) == 10
        (source,) = {span["source"] for span in spans_by_slot[slot]}
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[s] - (slot + 1) * w / 8) < 4
            for s, w in zip("abcd", (1, 2, 5, 0))
        )

    mixed = collect_records(mix.whole_documents(input_df))
    assert value_counts(mixed, "source") == {("a",): 50, ("b",): 100, ("c",): 250}
    assert set(value_counts(mixed, "doc_id", "source", "text")) <= set(docs)
    assert (
        keeps_clashing_columns(mixed) and len(value_counts(mixed[:30], "source")) == 3
    )


def test_empty_input_returns_empty_mix(spark):
    assert (
        collect_records(build_standard_mix(table(spark, [], DOCS_SCHEMA)).usage()) == []
    )


@pytest.mark.parametrize("cells", [1, 2, 6, 89, 1000, 30030])
def test_golden_stride_visits_every_cell(cells):
    stride = golden_stride(cells)
    assert len({slot * stride % cells for slot in range(cells)}) == cells


def test_rejects_zero_block_size(spark):
    with pytest.raises(ConfigurationError):
        mix_sources(
            table(spark, [], DOCS_SCHEMA),
            table(spark, [], WEIGHTS_SCHEMA),
            block_words=0,
        )
