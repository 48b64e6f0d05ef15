"""Homomorphic multiset fingerprints of texts.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of these vectors modulo a
power of two (Bellare and Micciancio, "A New Paradigm for Collision-free Hashing"). Fingerprints are
therefore independent of paragraph order and can be updated incrementally on insert or delete.

The vector entries are small and zero-centred, so the sum is also a random projection of the
paragraph counts, which `estimate_jaccard` uses to estimate the similarity of two texts. The hash
protects against accidental collisions, not adversarial ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import array_sum, let, split_lines, unique_column_name

# One lane for each hexadecimal digit of a SHA-512 digest.
LANES = 128
DIGITS_PER_LANE = 6
MODULUS = 16**DIGITS_PER_LANE


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text as an array of `LANES` integers.

    A paragraph is a non-empty line, and every occurrence counts. Null and empty texts have an
    all-zero fingerprint.
    """

    def add_paragraph_hash(acc: Column, paragraph: Column) -> Column:
        # Map hex digits 0 to f to consecutive ASCII characters, then to the odd numbers -15 to 15.
        digits = F.split(F.translate(F.sha2(paragraph, 512), "abcdef", ":;<=>?"), "")
        offset = 2 * ord("0") + 15
        return F.zip_with(
            acc, digits, lambda total, digit: total + (2 * F.ascii(digit) - offset)
        )

    paragraphs = F.array_remove(split_lines(text), "")
    zeros = F.array_repeat(F.lit(0).cast("long"), LANES)
    return F.transform(
        F.aggregate(paragraphs, zeros, add_paragraph_hash), _reduce_modulo
    )


def add_paragraphs(base: Column | str, paragraphs: Column | str) -> Column:
    """Update the fingerprint ``base`` for the text ``paragraphs`` added anywhere in its document."""
    return F.zip_with(base, fingerprint(paragraphs), lambda a, b: _reduce_modulo(a + b))


def remove_paragraphs(base: Column | str, paragraphs: Column | str) -> Column:
    """Update the fingerprint ``base`` for the text ``paragraphs`` removed from its document."""
    return F.zip_with(base, fingerprint(paragraphs), lambda a, b: _reduce_modulo(a - b))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' paragraphs from their fingerprints.

    The result is 1 only for equal fingerprints, 0 for an empty text against a non-empty one, and
    otherwise has a standard error of up to 0.06. It is null if either fingerprint is null.
    """

    def sum_lanes(term) -> Column:
        return array_sum(
            F.zip_with(left, right, lambda a, b: term(_to_signed(a), _to_signed(b)))
        )

    def to_similarity(sums: Column) -> Column:
        intersection = F.greatest(sums[0], F.lit(0))
        sym_diff = sums[1]
        return F.when(sym_diff == 0, 1.0).otherwise(
            intersection / (intersection + sym_diff)
        )

    return let(
        F.array(
            sum_lanes(lambda a, b: a * b), sum_lanes(lambda a, b: (a - b) * (a - b))
        ),
        to_similarity,
    )


def to_hex(lanes: Column | str) -> Column:
    return F.array_join(
        F.transform(lanes, lambda x: F.lpad(F.hex(x), DIGITS_PER_LANE, "0")), ""
    )


def from_hex(text: Column | str) -> Column:
    lanes = F.regexp_extract_all(text, F.lit(f".{{{DIGITS_PER_LANE}}}"), 0)
    return F.transform(lanes, lambda digits: F.conv(digits, 16, 10).cast("int"))


def group_fingerprints(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate texts into one ``fingerprint`` per group, such as a source or a whole snapshot.

    The result does not depend on row order or partitioning. Null is a valid group key, and
    duplicate rows all count. Each task shuffles one partial sum per group, whatever its size.
    """
    lanes_col = unique_column_name(docs, "lanes")
    lane_sums = (
        F.coalesce(F.sum(F.col(lanes_col)[lane]), F.lit(0)) for lane in range(LANES)
    )
    group_fingerprint = F.array(*map(_reduce_modulo, lane_sums)).alias("fingerprint")
    return (
        docs.withColumn(lanes_col, fingerprint("text"))
        .groupBy(*keys)
        .agg(group_fingerprint)
    )


def _reduce_modulo(value: Column) -> Column:
    return F.pmod(value, F.lit(MODULUS)).cast("int")


def _to_signed(lane: Column) -> Column:
    return (lane.bitwiseXOR(MODULUS // 2) - MODULUS // 2).cast("long")
