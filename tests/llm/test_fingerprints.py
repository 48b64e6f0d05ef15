import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    is_native,
    random_sentence,
    collect_records,
    table,
    with_conflicting_columns,
)
from tillwise.llm import fingerprints as prints
from tillwise.llm.fingerprints import fingerprint, estimate_jaccard


def reference_fingerprint(*texts: str | None) -> list[int]:
    lines = [line for text in texts for line in (text or "").split("\n") if line]
    digests = [hashlib.sha512(line.encode()).hexdigest() for line in lines]
    lanes = range(prints.LANES)
    return [
        sum(2 * int(d[lane], 16) - 15 for d in digests) % prints.MODULUS
        for lane in lanes
    ]


def test_fingerprint_is_sum_of_paragraph_vectors(spark):
    long_text = "\n".join(f"paragraph {n}" for n in range(3000))
    texts = [
        None,
        "",
        "\n",
        "a",
        "a\na",
        "a\nb",
        "b\n\na",
        "é😀\r\nb",
        long_text,
        long_text + ".",
    ]
    result = table(spark, enumerate(texts)).select(
        "text", fingerprint("text").alias("lanes")
    )
    assert is_native(result)
    actual = {row["text"]: row["lanes"] for row in collect_records(result)}
    assert actual == {text: reference_fingerprint(text) for text in texts}
    assert (
        actual["a\nb"] == actual["b\n\na"]
        and actual[long_text] != actual[long_text + "."]
    )


def test_adds_and_removes_paragraphs_incrementally(spark):
    docs = table(spark, [(1, "one\ntwo\ntwo")]).select(
        fingerprint("text").alias("lanes")
    )
    (row,) = collect_records(
        docs.select(
            prints.add_paragraphs("lanes", F.lit("three\nfour")).alias("more"),
            prints.remove_paragraphs("lanes", F.lit("two")).alias("less"),
            prints.from_hex(prints.to_hex("lanes")).alias("same"),
        )
    )
    assert row["more"] == reference_fingerprint("three\none\ntwo\nfour\ntwo")
    assert row["less"] == reference_fingerprint("two\none") and row[
        "same"
    ] == reference_fingerprint("one\ntwo\ntwo")


def test_jaccard_estimate_approximates_paragraph_overlap(spark):
    rng = random.Random(1)
    lines = [random_sentence(rng, 5) for _ in range(200)]
    cases = [
        ("\n".join(lines[:100]), "\n".join(lines[n : n + 100]))
        for n in (0, 10, 50, 100)
    ]
    pairs = table(
        spark, [*cases, (None, ""), ("", "a"), ("a", "a\na")], "a string, b string"
    )
    scored = pairs.select(
        estimate_jaccard(fingerprint("a"), fingerprint("b")).alias("likeness")
    )
    similarities = [row["likeness"] for row in collect_records(scored)]
    assert similarities[:4] == pytest.approx([1, 90 / 110, 50 / 150, 0], abs=0.15)
    assert similarities[0] == 1 and similarities[4:] == pytest.approx([1, 0, 2 / 3])


def test_group_fingerprint_sums_all_rows(spark):
    rows = [(1, "a\nb"), (1, "c"), (1, "c"), (None, "d"), (2, None)]
    docs = with_conflicting_columns(table(spark, rows), "_lanes", "fingerprint")
    groups = collect_records(prints.group_fingerprints(docs, ["doc_id"]))
    actual = {row["doc_id"]: row["fingerprint"] for row in groups}
    assert actual == {
        1: reference_fingerprint("c\nb\nc\na"),
        None: reference_fingerprint("d"),
        2: reference_fingerprint(),
    }
    assert collect_records(prints.group_fingerprints(docs.limit(0), [])) == [
        {"fingerprint": reference_fingerprint()}
    ]
