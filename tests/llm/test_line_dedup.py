import random
from itertools import pairwise

import pytest

from tests.llm.support import (
    keeps_clashing_columns,
    random_sentence,
    read,
    collect_records,
    table,
    value_counts,
    with_conflicting_columns,
    split_words,
)
from tillwise.llm.line_dedup import (
    MinRunLength,
    delete_repeated_runs,
    drop_repeated_text,
)
from tillwise.llm.queries import deduplicated_lines


def brute_force_line_dedup(docs: list[tuple], min_run: MinRunLength) -> dict[int, str]:
    """Deduplicate lines by exhaustively checking runs of every length."""
    seen, result = set(), {}
    for doc_id, text in sorted(docs):
        lines, removed = text.split("\n"), set()
        nonblank_indices = [
            index for index, line in enumerate(lines) if split_words(line)
        ]
        word_counts = [len(split_words(line)) for line in lines]
        for start, first in enumerate(nonblank_indices):
            run, n_words = (), 0
            for last in nonblank_indices[start:]:
                run = (*run, lines[last].strip())
                n_words = n_words + word_counts[last]
                if run in seen and (
                    len(run) >= min_run.lines or n_words >= min_run.words
                ):
                    removed.update(range(first, last + 1))
                seen.add(run)
        for first, last in pairwise(nonblank_indices):
            removed.update(range(first, last) if {first, last} <= removed else ())
        result[doc_id] = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
    return result


@pytest.mark.parametrize(
    "shortest", [MinRunLength(), MinRunLength(3), MinRunLength(5, 70)], ids=str
)
def test_duplicate_run_removal_matches_brute_force(spark, shortest):
    rng = random.Random(1)
    pool = [random_sentence(rng, count) for count in (1, 2, 3, 4, 20, 30, 49, 50)] + [
        "",
        " \r",
    ]
    pool += [f" {pool[0]}\r", *[pool[1]] * 4]
    docs = [(n, "\n".join(rng.choices(pool, k=rng.randint(1, 14)))) for n in range(250)]
    actual = collect_records(delete_repeated_runs(table(spark, docs), shortest))
    assert {row["doc_id"]: row["text"] for row in actual} == brute_force_line_dedup(
        docs, shortest
    )


@pytest.mark.parametrize("clean", [delete_repeated_runs, drop_repeated_text])
def test_keeps_only_first_occurrence_of_short_runs(spark, clean):
    rows = [
        (1, "mill\nRead more\nShare this"),
        (2, "river\nRead more\nwheel"),
        (3, "Read more\nShare this\nflour\nsack\nflour"),
    ]
    actual = {
        row["doc_id"]: row["text"] for row in collect_records(clean(table(spark, rows)))
    }
    assert actual == {1: rows[0][1], 2: "river\nwheel", 3: "flour\nsack"}


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    passage = random_sentence(rng, 51)
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    rows = [
        *[(1, f"intro\n{passage}")] * 2,
        (None, f"{passage}\nown words"),
        (2, passage),
        (3, None),
        (4, ""),
        (5, long_text),
        (6, f"before\n{long_text}\nafter"),
        (7, "\n".join(["again"] * 9)),
    ]
    docs = with_conflicting_columns(
        table(spark, rows), "document", "_repeats", "removed_lines"
    )
    actual = collect_records(delete_repeated_runs(docs))
    assert keeps_clashing_columns(actual) and len(actual) == len(rows)
    assert {
        row["doc_id"]: (row["text"], row["removed_lines"][:2], row["repeats_doc_ids"])
        for row in actual
    } == {
        1: (f"intro\n{passage}", [], []),
        None: ("own words", [0], [1]),
        2: ("", [0], [1]),
        3: (None, [], []),
        4: ("", [], []),
        5: (long_text, [], []),
        6: ("before\nafter", [1, 2], [5]),
        7: ("again", [1, 2], [7]),
    }
    remaining = drop_repeated_text(docs.filter("doc_id < 5"))
    assert remaining.columns == docs.columns
    assert value_counts(remaining, "doc_id") == {(1,): 2, (3,): 1, (4,): 1}


def test_empty_input_returns_no_rows(spark):
    assert collect_records(delete_repeated_runs(table(spark, []))) == []


def test_query_deduplicates_lines_in_every_document(spark, sample):
    docs = [(row["doc_id"], row["text"]) for row in read(sample, "documents")]
    actual = {
        row["doc_id"]: row["text"]
        for row in collect_records(deduplicated_lines(spark, sample))
    }
    assert actual == brute_force_line_dedup(docs, MinRunLength()) != dict(docs)


def test_query_detects_runs_by_winnowing_and_removes_shorter_duplicates(
    spark, tmp_path
):
    rows = [
        (1, "mill\nriver\nwheel\nRead more"),
        (2, "Read more\nflour\nmill\nriver\nwheel"),
    ]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        row["doc_id"]: (row["text"], row["removed_lines"], row["run_lines"])
        for row in collect_records(deduplicated_lines(spark, str(tmp_path)))
    } == {1: (rows[0][1], [], []), 2: ("flour", [0, 2, 3, 4], [2, 3, 4])}
