"""Column expressions shared by the review operators.

Everything here returns a ``Column`` built from Spark SQL functions, so it runs
inside whole-stage code generation and behaves the same with ANSI mode on or
off: casts go through ``try_cast``, array access through ``get`` and
divisions through ``try_divide``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Star-rating classes and their indexes.
STAR_NEGATIVE, STAR_NEUTRAL, STAR_POSITIVE = "Negative", "Neutral", "Positive"

# Predicted text-sentiment labels; ``Unknown`` marks text with no tokens.
NEGATIVE, NEUTRAL, POSITIVE, UNKNOWN = "negative", "neutral", "positive", "Unknown"

# Whole price text of ASCII digits with an optional dot and more digits.
STRICT_PRICE_PATTERN = r"\A[0-9]+(?:\.[0-9]*)?\z"

# Price text with outer white space, an optional sign, a decimal point and an
# exponent; the first group is the number itself.
LENIENT_PRICE_PATTERN = r"\A\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"

# Decimal number with outer white space and an optional sign, no exponent.
DECIMAL_PATTERN = r"\A\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*\z"

# Category paths: a list of lists of quoted strings, as a whole text.
_QUOTED = r"""(?:'(?:[^'\\]|\\[\s\S])*+'|"(?:[^"\\]|\\[\s\S])*+")"""
_PATH = rf"\[\s*+(?:{_QUOTED}\s*+(?:,\s*+{_QUOTED}\s*+)*+)?\]\s*+"
CATEGORY_LIST_PATTERN = rf"\A\s*+\[\s*+(?:{_PATH}(?:,\s*+{_PATH})*+)?\]\s*+\z"
CATEGORY_SCHEMA = "array<array<string>>"

SECONDS_PER_DAY = 86400


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def star_sentiment(overall: str | Column = "overall", strict: bool = False) -> Column:
    """Star class: 1 to 2 stars Negative, 3 Neutral, anything else Positive.

    Null, 0.0 and 2.5 all fall through to Positive; with ``strict`` only 4 and
    5 stars are Positive and any other rating gives null.
    """
    o = col(overall)
    if strict:
        return (
            F.when(o.isin(1.0, 2.0), F.lit(STAR_NEGATIVE))
            .when(o == 3, F.lit(STAR_NEUTRAL))
            .when(o.isin(4.0, 5.0), F.lit(STAR_POSITIVE))
        )
    return (
        F.when(o.between(1, 2), F.lit(STAR_NEGATIVE))
        .when(o == 3, F.lit(STAR_NEUTRAL))
        .otherwise(F.lit(STAR_POSITIVE))
    )


def star_sentiment_index(label: str | Column = "sentiment") -> Column:
    lab = col(label)
    return (
        F.when(lab == STAR_NEGATIVE, F.lit(0))
        .when(lab == STAR_NEUTRAL, F.lit(1))
        .otherwise(F.lit(2))
        .cast("int")
    )


def predicted_sentiment_index(label: str | Column = "predicted_sentiment", strict: bool = False) -> Column:
    """0 for negative, 1 for neutral, 2 otherwise (Unknown included).

    With ``strict`` only ``positive`` gives 2 and any other label gives null.
    """
    lab = col(label)
    rest = F.when(lab == POSITIVE, F.lit(2)) if strict else F.lit(2)
    return (
        F.when(lab == NEGATIVE, F.lit(0))
        .when(lab == NEUTRAL, F.lit(1))
        .otherwise(rest)
        .cast("int")
    )


def vote_count(helpful: str | Column = "helpful") -> Column:
    """Second element of ``[helpful, total]``; null when absent."""
    return F.get(col(helpful), 1).try_cast("int")


def text_length(text: str | Column = "reviewText") -> Column:
    """Length in Unicode code points, white space included."""
    return F.length(col(text)).cast("int")


def strict_price(price: str | Column = "price") -> Column:
    """Price when the whole text is a plain unsigned decimal, else null."""
    p = col(price)
    return F.when(p.rlike(STRICT_PRICE_PATTERN), p.try_cast("double"))


def lenient_price(price: str | Column = "price") -> Column:
    """Price read as a number allowing outer blanks, sign, point and exponent."""
    p = col(price)
    number = F.regexp_extract(p, LENIENT_PRICE_PATTERN, 1)
    return F.when(p.rlike(LENIENT_PRICE_PATTERN), number.try_cast("double"))


def decimal_number(text: str | Column) -> Column:
    """Text read as a signed decimal number without exponent, else null."""
    t = col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), F.regexp_extract(t, DECIMAL_PATTERN, 1).try_cast("double"))


# Prices up to here are summed as exact decimals; products and sums of them fit.
EXACT_PRICE_LIMIT = 1e9


def price_sums(price: str | Column, weight: str | Column) -> list[Column]:
    """Aggregates for ``mean_price``: weighted sums of ordinary and of huge prices, and the weight.

    Ordinary prices are summed exactly, so neither row order nor binary
    fractions move a mean across a rounding boundary.
    """
    p, w = col(price), col(weight)
    ordinary = F.abs(p) < EXACT_PRICE_LIMIT
    return [
        F.sum(F.when(ordinary, p.try_cast("decimal(19,10)") * w.try_cast("decimal(12,0)"))).alias("price_exact"),
        F.sum(F.when(~ordinary, p * w)).alias("price_huge"),
        F.sum(F.when(p.isNotNull(), w)).cast("decimal(20,0)").alias("price_weight"),
    ]


def mean_price() -> Column:
    """The mean of ``price_sums`` rounded half up to 2 decimals, once; null without a price."""
    cents = F.expr(
        "sign(price_exact) * ((cast(abs(price_exact) as decimal(33,10)) * 200 + price_weight) div (2 * price_weight))"
    )
    total = F.coalesce(F.col("price_exact").cast("double"), F.lit(0.0)) + F.col("price_huge")
    with_huge = F.round(F.try_divide(total, F.col("price_weight").cast("double")), 2)
    return F.when(F.col("price_huge").isNotNull(), with_huge).when(F.col("price_weight") > 0, cents / 100)


def category_paths(categories: str | Column = "categories") -> Column:
    """Category paths as a list of lists.

    The text is a list of lists of quoted strings (single or double quotes).
    Null, malformed text, a flat list or a null inner list give null, so an
    ``explode`` of the result yields no row.
    """
    c = col(categories)
    return F.when(c.rlike(CATEGORY_LIST_PATTERN), F.from_json(c, CATEGORY_SCHEMA))


def parse_categories(categories: str | Column = "categories") -> Column:
    """All names of ``category_paths`` in one list, repeats kept."""
    return F.flatten(category_paths(categories))


def utc_date(epoch_seconds: str | Column = "unixReviewTime") -> Column:
    """Calendar date of an epoch second in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(col(epoch_seconds) / SECONDS_PER_DAY).cast("int"))


def zoned_date(epoch_seconds: str | Column, zone: str) -> Column:
    """Calendar date of an epoch second as local time in ``zone`` (DST included)."""
    utc_wall = F.timestamp_add("SECOND", col(epoch_seconds), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    local_wall = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    return local_wall.cast("date")


def period(epoch_seconds: str | Column = "unixReviewTime", grain: str = "month", zone: str = "UTC") -> Column:
    """``yyyy-MM`` or ``yyyy`` of an epoch second; null time gives null."""
    fmt = {"month": "yyyy-MM", "year": "yyyy"}[grain]
    d = utc_date(epoch_seconds) if zone == "UTC" else zoned_date(epoch_seconds, zone)
    return F.date_format(d, fmt)


def round_half_up(value: str | Column, digits: int) -> Column:
    """Round half up on the decimal form (Spark's ``round``)."""
    return F.round(col(value), digits)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; null when the denominator is zero or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation aggregate; null, never NaN, when undefined.

    Built from ``regr_sxy``/``regr_sxx``/``regr_syy`` (numerically stable
    co-moments) and ``try_divide`` so zero variance gives null under ANSI mode.
    """
    xc, yc = col(x).cast("double"), col(y).cast("double")
    sxy = F.regr_sxy(yc, xc)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when(~F.isnan(r), r)


def issue_list(checks: list[tuple[str, Column]]) -> Column:
    """Names of the failed checks, in order; an empty array when all pass."""
    tagged = F.array(*[F.when(failed, F.lit(name)) for name, failed in checks])
    return F.filter(tagged, lambda x: x.isNotNull())
