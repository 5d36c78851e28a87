"""Threshold-scaled sketches of texts: every shingle hash below a fixed share of the range.

The share is the same for all texts, so a sketch grows with its text and a short
note can be found inside a book: sketches estimate containment as well as
likeness, and merging two of them gives the sketch of both texts.  The smallest
hash is always kept, so short texts have a sketch too.  Everything is built from
Spark SQL functions.

Defined cases: a null or blank text has the sketch of the empty text; a text of
fewer than ``SHINGLE_WORDS`` words is one shingle; equal texts have equal
sketches; repeated shingles count once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from revscope.llm.text import whole_text

SHINGLE_WORDS = 5
KEPT_SHARE = 1 / 8


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Apply ``use`` to a value that is computed only once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _keep(hashes: Column, share: float) -> Column:
    limit = F.lit(int(-(2**63) + share * 2**64))
    # The minimum is added once: inside the filter it would be sought again for every hash.
    return _once(
        hashes,
        lambda h: F.sort_array(
            F.array_distinct(F.concat(F.filter(h, lambda x: x < limit), F.array(F.array_min(h))))
        ),
    )


def sketch(text: Column, share: float = KEPT_SHARE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The sketch of a text, as a sorted array of hashes."""
    words = F.split(F.trim(F.regexp_replace(whole_text(text), r"\s+", " ")), " ")

    def shingle_hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (shingle_words - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, shingle_words)))

    return _keep(_once(words, shingle_hashes), share)


def merged(one: Column, two: Column, share: float = KEPT_SHARE) -> Column:
    """The sketch of two texts together, from their sketches."""
    return _keep(F.concat(one, two), share)


def likeness(one: Column, two: Column) -> Column:
    """Estimated share of common shingles among all shingles of two texts, 0 to 1."""
    return F.size(F.array_intersect(one, two)) / F.size(F.array_union(one, two))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the first text's shingles that the second has, 0 to 1."""
    return F.size(F.array_intersect(part, whole)) / F.size(part)


def as_text(kept: Column) -> Column:
    """A sketch as one string of 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(kept, lambda h: F.lpad(F.hex(h), 16, "0")), "")
