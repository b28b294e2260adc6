"""Counts, ratios and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64


def round_scaled(value: Column, places: int = 4) -> Column:
    """Scale a double, round half away from zero, and scale it back.

    `F.round(value, places)` rounds the double's decimal representation instead, so it sometimes
    differs from the published rates: 57/800 gives 0.0712 here but 0.0713 with `F.round`.
    """
    scale = float(10**places)
    return F.round(value * scale) / scale


def rounded_mean(total: Column, count: Column, places: int = 4) -> Column:
    """Return the mean rounded half away from zero, or null if there are no values.

    Floating-point sums depend on summation order. Rounding to 13 places first removes that
    noise, so a mean on a rounding boundary gives the same result in every run.
    """
    return F.round(F.round(safe_divide(total, count), 13), places)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null unless the denominator is positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )


def inclusion_rate(num_decks: Column, potential_decks: Column) -> Column:
    """Return the fraction of eligible decks containing a card, to four decimals and unclamped."""
    return round_scaled(safe_divide(num_decks, potential_decks))


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two bigints as decimals to avoid overflow and precision loss."""
    return left.cast("decimal(19,0)") * right.cast("decimal(19,0)")


def fraction_sort_keys(numerator: Column, denominator: Column) -> list[Column]:
    """Return two sort keys that order fractions exactly for counts below 2^38.

    A single double does not have enough precision.
    """
    scaled = numerator * (1 << 23)
    return [
        F.call_function("div", scaled, denominator),
        scaled % denominator / denominator,
    ]


def bit_mask(index: Column) -> Column:
    """Return the mask for bit `index` within bitmap word `index // WORD_BITS`."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), (index % WORD_BITS).cast("int")
    )


def coalesce_zero(name: str) -> Column:
    """Replace nulls in column `name` with 0, e.g. for unmatched rows after an outer join."""
    return F.coalesce(F.col(name), F.lit(0)).alias(name)
