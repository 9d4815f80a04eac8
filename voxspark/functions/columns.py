"""Column expressions shared by the operators; all run inside the JVM."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

NAN = float("nan")


def nan_to_null(c: Column) -> Column:
    """NaN as null, so that max, min and comparisons never pick NaN (Spark orders NaN highest)."""
    return F.when(F.isnan(c), None).otherwise(c)


def sigmoid(x: Column) -> Column:
    """1 / (1 + exp(-x)) in double: NaN stays NaN, large magnitudes give exactly 0 or 1."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def softplus(x: Column) -> Column:
    """log(1 + exp(x)) without overflow."""
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


# A decimal number as text: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(text: Column) -> Column:
    """Text parsed as a double after trimming, null when it is not a decimal number."""
    t = strip_ws(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def seeded_hash(seed: int, *parts: Column | str, salt: str = "") -> Column:
    """md5 hex digest of ``seed:salt:part...``; the same text in Spark and DuckDB."""
    pieces = [F.lit(f"{seed}:{salt}")]
    for p in parts:
        pieces.append(F.lit(":"))
        pieces.append((F.col(p) if isinstance(p, str) else p).cast("string"))
    return F.md5(F.concat(*pieces))


def hash_unit(seed: int, *parts: Column | str, salt: str = "") -> Column:
    """A uniform draw in [0, 1) from the first 13 hex digits (52 bits) of ``seeded_hash``."""
    h = seeded_hash(seed, *parts, salt=salt)
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / F.lit(float(2 ** 52))



def gaussian_from_hash(h: Column) -> Column:
    """Standard normal draw by Box-Muller from the two 32-bit halves of a 64-bit hash."""
    u1 = (F.shiftrightunsigned(h, 32).cast("double") + F.lit(0.5)) / F.lit(4294967296.0)
    u2 = h.bitwiseAND(F.lit(0xFFFFFFFF)).cast("double") / F.lit(4294967296.0)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a lambda variable.

    Catalyst inlines a projected column into every use inside a higher-order
    function's lambda, so an array or an ``array_max`` referenced in a
    ``transform`` would be recomputed per element. Binding it through a
    one-element ``transform`` keeps the work linear in the array size.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def zeros(n: Column | int) -> Column:
    """A float array of n zeros."""
    return F.array_repeat(F.lit(0.0).cast("float"), n if isinstance(n, Column) else F.lit(n))
