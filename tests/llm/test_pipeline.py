import random
from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, run
from tests.llm.support import (
    keeps_clashing_columns,
    random_sentence,
    read,
    collect_records,
    table,
    value_counts,
    with_conflicting_columns,
)
from tillwise.llm import pieces
from tillwise.runtime.scratch import materialize

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC, CLEAN, COPY, QUOTING, NEAR_COPY, LONG = range(9001, 9007)


@pytest.fixture(scope="module")
def outputs(spark, tiny) -> dict[str, list[dict]]:
    rng = random.Random(1)
    passage = random_sentence(rng, 120)
    injected_docs = [
        # Synthetic toxic text for this test.
        (TOXIC, "you stupid idiot, what a moron you are"),
        *[(CLEAN, passage)] * 2,
        (COPY, passage),
        (QUOTING, f"words of its own\n{passage}"),
        (NEAR_COPY, f"{passage} and more"),
        (LONG, random_sentence(rng, 20_000)),
        (None, None),
        (None, ""),
    ]
    rows = [tuple(row.values()) for row in read(tiny, "documents")]
    rows += [(doc_id, text, None, None, None) for doc_id, text in injected_docs]
    docs = input_df = with_conflicting_columns(
        table(spark, rows, DOCS_SCHEMA), "score", "slot"
    )
    stage_outputs = {}
    for name, stage in STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, tiny))
        stage_outputs[name] = collect_records(docs)
    return stage_outputs | {
        "decoded": collect_records(pieces.decode(docs, pieces.read_model()))
    }


def count_injected_ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows if (row["doc_id"] or 0) >= TOXIC)


def test_each_filter_stage_removes_expected_documents(outputs):
    remaining = Counter([CLEAN, CLEAN, COPY, QUOTING, NEAR_COPY, LONG])
    assert count_injected_ids(outputs["toxicity"]) == remaining
    assert count_injected_ids(outputs["line_dedup"]) == remaining - Counter([COPY])
    texts = value_counts(outputs["line_dedup"], "doc_id", "text", "n_chars")
    assert (QUOTING, "words of its own", 16) in texts
    assert count_injected_ids(outputs["near_duplicates"]) == Counter(
        [CLEAN, QUOTING, LONG]
    )
    assert all(map(keeps_clashing_columns, outputs.values()))


def test_mix_upsamples_and_downsamples_whole_documents(outputs):
    before, after = (
        value_counts(outputs[n], "doc_id", "text")
        for n in ("near_duplicates", "source_mix")
    )
    assert set(after) < set(before) and 1 < max(after.values()) <= 3


def test_token_ids_decode_to_mixed_documents(outputs):
    decoded, mixed = (
        value_counts(outputs[name], "doc_id", "text")
        for name in ("decoded", "source_mix")
    )
    assert decoded == mixed


def test_empty_input_returns_no_rows(spark, tmp_path):
    for name, schema_ddl in (
        ("documents", DOCS_SCHEMA),
        ("labels", "doc_id long, toxic int"),
    ):
        table(spark, [], schema_ddl).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert collect_records(run(spark, str(tmp_path))) == []


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    def flaky_stage(_, docs, data_dir):
        calls.append(data_dir)
        if len(calls) == 2:
            raise OSError("lost")
        return docs.union(docs)

    calls = []
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "output")
    with_conflicting_columns(table(spark, [(1, "text")])).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", flaky_stage), ("second", flaky_stage)]
    )
    with pytest.raises(OSError, match="lost"):
        run(spark, data_dir, output_dir)
    assert (
        len(collect_records(run(spark, data_dir, output_dir))) == 4 and len(calls) == 3
    )
