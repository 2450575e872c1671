"""Incremental document fingerprints based on a homomorphic multiset hash of paragraphs.

Each paragraph is hashed to a vector of 128 lanes, and a fingerprint is the sum of those vectors modulo 2^30 (Bellare
and Micciancio, 1997). It depends on how often each paragraph occurs but not on paragraph order. A paragraph is inserted
or deleted by adding or subtracting its vector, without reading the rest of the document.

The first 64 lanes are uniform 16-bit values, so accidental collisions are extremely unlikely, and no string is long
enough to repeat a paragraph until its sum wraps to zero. The other 64 are +1 or -1. Their sums stay small, which allows
similarity estimation. The hash is too narrow to resist deliberate collision attacks.

Fingerprints are computed as column expressions, use only built-in Spark functions, and require no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.text import WHITESPACE, null_to_empty

_LANE_BITS = 16
_MODULUS = 2**30
_UNIFORM_LANES = 64


def with_fingerprints(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a ``fingerprint`` column, hashing each row independently. See :func:`fingerprint`."""
    return docs.withColumn("fingerprint", fingerprint(text_col))


def fingerprint(text: str | Column) -> Column:
    """Compute the fingerprint of a text as an array of ints, one per lane.

    A paragraph is a non-blank line, trimmed of surrounding whitespace. Null, empty or blank text hashes to all zeros.
    """
    lines = F.transform(
        F.split(null_to_empty(text), "\n"),
        lambda line: F.btrim(line, F.lit(WHITESPACE)),
    )
    return F.aggregate(
        F.array_remove(lines, ""),
        F.array_repeat(F.lit(0), 2 * _UNIFORM_LANES),
        lambda acc, paragraph: combine_fingerprints(acc, _hash_paragraph(paragraph)),
    )


def combine_fingerprints(left: str | Column, right: str | Column) -> Column:
    """Merge two fingerprints into the fingerprint of their combined texts. Return null if either is null."""
    return F.zip_with(left, right, lambda a, b: (a + b).bitwiseAND(_MODULUS - 1))


def add_to_fingerprint(fingerprint_col: str | Column, text: str | Column) -> Column:
    """Add the paragraphs of ``text`` to a fingerprint."""
    return combine_fingerprints(fingerprint_col, fingerprint(text))


def delete(fingerprint_col: str | Column, text: str | Column) -> Column:
    """Remove the paragraphs of ``text`` from a fingerprint. They must be present in the fingerprinted document."""
    return F.zip_with(
        fingerprint_col,
        fingerprint(text),
        lambda a, b: (a - b).bitwiseAND(_MODULUS - 1),
    )


def estimate_similarity(left: str | Column, right: str | Column) -> Column:
    """Estimate the fraction of paragraphs that two texts share, from 0 to 1. Return 1 only if all are shared.

    The estimate is the Tanimoto coefficient of the signed lanes. Its standard error is at most about 0.08.
    """

    def sum_over_lanes(term_fn: Callable[[Column, Column], Column]) -> Column:
        terms = F.zip_with(_signed_lanes(left), _signed_lanes(right), term_fn)
        return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)

    def compute_tanimoto(dot_product: Column) -> Column:
        return dot_product / (
            dot_product
            + F.greatest(sum_over_lanes(lambda a, b: (a - b) * (a - b)), F.lit(1.0))
        )

    is_identical = F.forall(
        F.zip_with(left, right, lambda a, b: a == b), lambda is_equal: is_equal
    )
    estimate = _let(
        F.greatest(sum_over_lanes(lambda a, b: a * b), F.lit(0.0)), compute_tanimoto
    )
    return F.when(is_identical, 1.0).when(~is_identical, estimate)


def to_hex(fingerprint_col: str | Column) -> Column:
    """Format a fingerprint as 1,024 lowercase hexadecimal digits."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint_col, lambda lane: F.lpad(F.hex(lane), 8, "0")), ""
        )
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), func)[0]


def _hash_paragraph(paragraph: Column) -> Column:
    """Derive the uniform lanes from two chained SHA-512 digests, and a signed lane from each uniform lane's top bit."""

    def parse_longs(digest: Column) -> Column:
        starts = F.sequence(F.lit(1), F.lit(128), F.lit(16))
        return F.transform(
            starts,
            lambda start: F.conv(F.substring(digest, start, 16), 16, -10).cast(
                "bigint"
            ),
        )

    def unpack_lanes(bits: Column) -> Column:
        shifts = range(64 - _LANE_BITS, -1, -_LANE_BITS)
        return F.array(
            *(
                F.shiftright(bits, shift).bitwiseAND(2**_LANE_BITS - 1).cast("int")
                for shift in shifts
            )
        )

    def append_signed_lanes(uniform: Column) -> Column:
        return F.concat(
            uniform,
            F.transform(
                uniform, lambda lane: 1 - 2 * F.shiftright(lane, _LANE_BITS - 1)
            ),
        )

    digests = _let(
        F.sha2(paragraph, 512),
        lambda digest: F.array(digest, F.sha2(F.concat(F.lit("\n"), digest), 512)),
    )
    return _let(
        F.flatten(
            F.transform(F.flatten(F.transform(digests, parse_longs)), unpack_lanes)
        ),
        append_signed_lanes,
    )


def _signed_lanes(fingerprint_col: str | Column) -> Column:
    sums = F.slice(fingerprint_col, _UNIFORM_LANES + 1, _UNIFORM_LANES)
    return F.transform(
        sums,
        lambda lane: (lane.bitwiseXOR(_MODULUS // 2) - _MODULUS // 2).cast("double"),
    )
