"""The toxic texts in this module are synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    keeps_clashing_columns,
    random_sentence,
    read,
    collect_records,
    table,
    value_counts,
    with_conflicting_columns,
)
from tillwise.llm.queries import toxicity_scores
from tillwise.llm.toxicity import fit_toxicity
from tillwise.llm.toxicity_features import FEATURES, extract_text_features
from tillwise.runtime.concurrency import map_concurrently

LABELS_SCHEMA = "doc_id long, toxic int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_features_match_hand_computed_values():
    texts = [
        "You ARE an 1d10t!",
        f"zorkish fine zorkful {'fine ' * 5}you",
        "zorks",
        None,
    ]
    lexicon = {"zork": 0.7, "fine ": 0.5}
    rows = extract_text_features(pa.array(texts), lexicon)
    insult, slang, single_word, empty = (dict(zip(FEATURES, row)) for row in rows)
    assert (
        insult["insult_density"]
        == insult["obfuscation_rate"]
        == insult["capitals_rate"]
        == 0.25
    )
    assert insult["exclamation_rate"] == insult["second_person_density"] == 0.25
    assert insult["second_person_proximity"] == insult["certain_peak"] == 1
    assert (slang["suspect_peak"], slang["likely_peak"], slang["certain_peak"]) == (
        8,
        2,
        0,
    )
    assert (
        slang["second_person_proximity"] == single_word["second_person_proximity"] == 0
    )
    assert set(empty.values()) == {0}


def test_held_out_documents_are_classified_with_calibrated_scores(spark, large):
    labels = {row["doc_id"]: row["toxic"] for row in read(large, "labels")}
    scored_rows = collect_records(toxicity_scores(spark, large))
    assert len(scored_rows) == len(read(large, "documents"))
    for row in scored_rows:
        assert row["held_out"] == is_held_out(row["doc_id"])
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    held_out_rows = [
        row for row in scored_rows if row["held_out"] and row["doc_id"] in labels
    ]
    toxic, predicted, score = np.array(
        [
            (labels[row["doc_id"]], row["predicted"], row["score"])
            for row in held_out_rows
        ]
    ).T
    assert predicted[toxic == 1].mean() > 0.9 and predicted[toxic == 0].mean() < 0.01
    assert ((score - toxic) ** 2).mean() < 0.1 * toxic.var()


def test_only_texts_and_training_labels_affect_scores(spark, tiny, tmp_path):
    labels = [
        r | {"toxic": r["toxic"] ^ is_held_out(r["doc_id"])}
        for r in read(tiny, "labels")
    ]
    docs = [row | {"lang": "xx", "source": "other"} for row in read(tiny, "documents")]
    for name, rows in (("labels", labels), ("documents", docs[::-1])):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    baseline, perturbed = map_concurrently(
        spark,
        lambda folder: value_counts(toxicity_scores(spark, folder)),
        [tiny, str(tmp_path)],
    )
    assert baseline == perturbed


def test_learns_unlisted_slang_and_scores_edge_case_rows(spark):
    rng = random.Random(1)

    def make_toxic_text(length: int) -> str:
        return random_sentence(rng, length) + "".join(
            f" zorkle{random_sentence(rng, 1)}" for _ in range(3)
        )

    texts = [
        random_sentence(rng, 5 * n % 700) if n % 4 else make_toxic_text(5 * n % 700)
        for n in range(300)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(300)]
    edge_case_labels = [(0, 0), (1, None), (2, 7), (None, 1), (999, 1), (300, 0)]
    train_df = table(spark, [*enumerate([*texts, None]), (None, "x"), (0, texts[0])])
    model = fit_toxicity(
        with_conflicting_columns(train_df, "toxic", "label"),
        with_conflicting_columns(
            table(spark, labels + edge_case_labels, LABELS_SCHEMA), "text"
        ),
    )
    non_toxic_rows = [
        (1, None),
        (1, None),
        (2, ""),
        (None, random_sentence(rng, 40)),
        (3, random_sentence(rng, 100_000)),
    ]
    rows = [*non_toxic_rows, (4, make_toxic_text(40)), (5, make_toxic_text(100_000))]
    docs_df = with_conflicting_columns(
        table(spark, rows), "score", "probability", "prediction", "_raw"
    )
    actual = collect_records(model.harmless(docs_df))
    assert keeps_clashing_columns(actual) and list(actual[0]) == docs_df.columns
    assert [(row["doc_id"], row["text"]) for row in actual] == non_toxic_rows
    assert collect_records(model.score(docs_df.limit(0))) == []


@pytest.mark.parametrize(
    "labels", [[], [(n, 0) for n in range(20)]], ids=["none", "one class"]
)
def test_scores_are_low_without_toxic_training_examples(spark, labels):
    docs_df = table(spark, [(n, f"text {n}") for n in range(20)])
    model = fit_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))
    assert all(row["score"] < 0.1 for row in collect_records(model.score(docs_df)))
