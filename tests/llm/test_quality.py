import random
import re
from collections import Counter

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
from tillwise.llm.quality import evaluate_quality
from tillwise.llm.queries import quality_verdicts

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_statistics_match_reference_implementation(spark):
    rng = random.Random(1)
    parts = [
        "a ",
        "b ",
        "a ",
        "A\t",
        "#é😀",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "\x1c",
        "\x85",
        "\x00",
    ]
    texts = ["".join(rng.choices(parts[: 3 + n % 10], k=n % 90)) for n in range(300)]
    boundary_text = f"a b c d e {random_sentence(rng, 40)} a b c d e"
    rows = [
        *enumerate([*texts, None, boundary_text, random_sentence(rng, 90_000) * 2]),
        *[(None, "x")] * 2,
    ]
    docs = with_conflicting_columns(table(spark, rows), "n_words", "kept", "lost_chars")
    actual = collect_records(evaluate_quality(docs))
    assert value_counts(actual, "doc_id", *BASE_COLUMNS) == Counter(
        (n, *base(text)) for n, text in rows
    )
    assert keeps_clashing_columns(actual)
    assert not any(row["kept"] and row["base_failed"] for row in actual)
    assert collect_records(evaluate_quality(docs.limit(0))) == []


def test_filters_lines_then_rejects_documents_with_excessive_text_loss(spark):
    rng = random.Random(2)
    junk_lines = [
        "Home | Shop | About | Help.",
        "  Read more...",
        "© 2020 Nobody.",
        "This site uses cookies.",
        "BUY!! NOW!! CHEAP!!",
        "a line that is no sentence",
    ]
    policy_prose = f"Their privacy policy | {random_sentence(rng, 60)}"
    short_text = random_sentence(rng, 12)
    texts = [
        "\n".join([*junk_lines[:3], policy_prose, "", *junk_lines[3:]]),
        "\n".join([short_text, *junk_lines]),
        None,
    ]
    good, bad, empty = collect_records(evaluate_quality(table(spark, enumerate(texts))))
    assert (good["clean_text"], good["kept"]) == (f"{policy_prose}\n", True)
    assert (bad["clean_text"], bad["kept"], bad["base_failed"]) == (
        short_text,
        False,
        False,
    )
    assert (empty["clean_text"], empty["kept"]) == ("", False)
    assert good["n_navigation_lines"] == good["n_boilerplate_lines"] == 2
    assert good["n_punctuation_lines"] == 2 and good["lost_chars"] == sum(
        map(len, junk_lines)
    )


def test_query_keeps_high_quality_and_rejects_low_quality_documents(spark, large):
    rows_by_id = {
        row["doc_id"]: row for row in collect_records(quality_verdicts(spark, large))
    }
    confusion_matrix = Counter(
        (label["quality"], rows_by_id[label["doc_id"]]["kept"])
        for label in read(large, "labels")
        if not rows_by_id[label["doc_id"]]["base_failed"]
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]
