"""Rendering floating-point run ids as the digit strings used as run keys."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_TWO_32 = 4294967296.0
_LONG_BELOW = 2.0 ** 63
#: Up to here the digits are worked out in long arithmetic.
_EXACT_BELOW = 3.8e25


def _rounded_text(digits: Column, ndigits: Column, p: int) -> Column:
    """Integer text of the exact digits rounded half up to ``p`` significant digits (same magnitude)."""
    head = F.substring(digits, 1, p).cast("long")
    up = (F.substring(digits, p + 1, 1) >= F.lit("5")).cast("long")
    zeros = F.repeat(F.lit("0"), F.greatest(ndigits - F.lit(p), F.lit(0)))
    return F.when(ndigits <= p, digits).otherwise(F.concat((head + up).cast("string"), zeros))


def _text_digits(d: Column) -> Column:
    """Digits of the double's own text form, expanded without exponent."""
    s = F.abs(d).cast("string")
    mant = F.substring_index(s, "E", 1)
    exp = F.substring_index(s, "E", -1).cast("int")
    whole = F.substring_index(mant, ".", 1)
    frac = F.regexp_replace(F.substring_index(mant, ".", -1), "0+$", "")
    return F.concat(whole, frac, F.repeat(F.lit("0"), exp - F.length(frac)))


def _told_apart(a: Column) -> Column:
    """A whole id below 2**63, its last one or two digits rounded away where a double can't tell them."""
    unit = F.when(a >= F.lit(1 << 61), F.lit(100)).when(a >= F.lit(1 << 58), F.lit(10)).otherwise(F.lit(1))
    unit = unit.cast("long")
    rest = F.pmod(a, unit)
    return a - rest + F.when(rest * 2 > unit, unit).otherwise(F.lit(0).cast("long"))


def _long_text(d: Column) -> Column:
    """Ids below 2**63: the exact value, as far as a double can tell its digits."""
    return _told_apart(F.round(F.abs(d)).cast("long")).cast("string")


def _id_text(d: Column, digits: Column) -> Column:
    """Text of an id, given its exact digits for ids between 2**63 and 3.8e25; null for null, NaN and infinity."""
    size = F.abs(d)
    text = (F.when(size < F.lit(_LONG_BELOW), _long_text(d))
            .when(size < F.lit(_EXACT_BELOW), shortest_from_digits(d, digits)).otherwise(_text_digits(d)))
    return _signed(d, text)


def _signed(d: Column, text: Column) -> Column:
    """The text of an id's size with its sign; null for null, NaN and infinity."""
    sign = F.when(d < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), F.concat(sign, text))


def render_run_id(d: Column) -> Column:
    """Decimal digits of a float id as an integer, without exponent or fraction.

    From 2**63 on these are the fewest significant digits (15, 16 or 17) that
    read back to the same double, followed by zeros: ``1.2405186538561671e19``
    becomes ``'12405186538561671000'``. Smaller ids give their exact value,
    rounded to hundreds from 2**61 and to tens from 2**58, so
    ``7.5822930809914696e18`` becomes ``'7582293080991469600'``. Distinct
    integral doubles give distinct texts. Null, NaN and infinite ids give
    null; a fractional id is rounded half up first.
    """
    return _id_text(d, exact_digits(d))


def exact_digits(d: Column) -> Column:
    """Decimal digits of the exact integer value of round(|d|), for |d| < 2**85, in long arithmetic.

    With a = hi * 2**32 + lo (both parts exact), split hi = h1 * 1e9 + h0; then
    a = (h1 * 2**32 + carry) * 1e9 + rest, and every partial product fits in a long.
    """
    a = F.round(F.abs(d))
    hi = F.floor(a / F.lit(_TWO_32)).cast("long")
    lo = (a - F.floor(a / F.lit(_TWO_32)) * F.lit(_TWO_32)).cast("long")
    billion = F.lit(1_000_000_000).cast("long")
    # Exact multiples of 1e9 divided in floating point and rounded give the exact quotient.
    h0 = F.pmod(hi, billion)
    h1 = F.round((hi - h0) / billion).cast("long")
    low = h0 * F.lit(4294967296).cast("long") + lo
    rest = F.pmod(low, billion)
    high = h1 * F.lit(4294967296).cast("long") + F.round((low - rest) / billion).cast("long")
    big = F.concat(high.cast("string"), F.lpad(rest.cast("string"), 9, "0"))
    return F.when(a < F.lit(9.2e18), a.cast("long").cast("string")).otherwise(big)


def shortest_from_digits(d: Column, digits: Column) -> Column:
    """Shortest round-trip text of ``d`` given its exact integer digits (a cheap column reference)."""
    nd = F.length(digits)
    a = F.round(F.abs(d))
    candidates = []
    for p in (15, 16):
        r = _rounded_text(digits, nd, p)
        candidates.append(F.when(r.cast("double") == a, r))
    return F.coalesce(*candidates, _rounded_text(digits, nd, 17))


def render_run_id_frame(df, column: str = "run_uuid"):
    """Replace a double id column of a DataFrame by its text, the same as :func:`render_run_id` gives.

    For whole tables: the digits are worked out as numbers, in steps that each
    use the columns of the one before. As one expression the steps would be
    repeated within each other, and the method that Spark generates would be
    too long for the JVM to compile, which then interprets it for every row.
    """
    d = F.col(column)
    whole, low, high, zeros, unit = (F.col(f"__id_{c}") for c in ("whole", "low", "high", "zeros", "unit"))
    trillion = F.lit(1e12)
    large = (whole >= F.lit(_LONG_BELOW)) & (whole < F.lit(_EXACT_BELOW))
    steps = {
        # From 2**52 on a double has no fraction to round.
        "__id_whole": F.when(F.abs(d) < F.lit(2.0 ** 52), F.round(F.abs(d))).otherwise(F.abs(d)),
        "__id_long": F.floor(whole),
        # A large id is high * 1e12 + low. It ends in zeros after 17 digits, the last of which counts units.
        "__id_low": F.when(large, whole % trillion),
        "__id_high": F.floor((whole - low) / trillion + 0.5),
        "__id_zeros": F.length(high.cast("string")) - 5,
        "__id_unit": F.pow(F.lit(10.0), zeros),
    }
    # The units in low with 17, 16 and 15 digits of the id kept; the fewest that read back to the same double count.
    units = F.floor(low / unit + 0.5)
    for k in (10, 100):
        steps[f"__id_units_{k}"] = F.floor(low / (unit * k) + 0.5) * k
        fewer = F.col(f"__id_units_{k}")
        units = F.when(whole + (fewer * unit - low) == whole, fewer).otherwise(units)
    number = F.when(low.isNull(), _told_apart(F.col("__id_long"))).otherwise(high * F.floor(trillion / unit + 0.5) + units)
    text = F.concat(number.cast("string"), F.repeat(F.lit("0"), F.coalesce(zeros, F.lit(0))))
    text = F.when(whole < F.lit(_EXACT_BELOW), text).otherwise(_text_digits(d))
    staged = df
    for name, value in steps.items():
        staged = staged.withColumn(name, value)
    return staged.withColumn(column, _signed(d, text)).drop(*steps)
