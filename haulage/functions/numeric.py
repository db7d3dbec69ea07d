"""Exact rounding of means and ratios.

Money and measures are ``decimal(10,2)``. Reports show means and percentages rounded half
away from zero to two places. Rounding an already rounded mean (Spark's ``avg`` keeps a
fixed number of places; doubles are binary fractions) can move a result by one cent, so
the quotients here are computed in whole numbers: for ``n / d`` in hundredths,
``sign * floor((2|n| * m + |d|) / (2|d|))``. Every intermediate value is an integer held
in ``decimal(38,0)``, so the result is exact and the expression stays inside whole-stage
code generation (no Python).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

WHOLE = "decimal(38,0)"
RESULT = "decimal(20,2)"
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _floor_div(n: Column, d: Column) -> Column:
    """Exact floor(n / d) for n >= 0, d > 0 held as whole decimals."""
    return ((n - F.pmod(n, d)) / d).cast(WHOLE)


def rounded_quotient(num: Column, den: Column, mult: int = 1) -> Column:
    """``num * mult / den`` rounded half away from zero to a whole number
    (``decimal(38,0)``); null when ``den`` is 0 or null.

    ``num`` and ``den`` must be whole numbers (counts, cents, microseconds).
    """
    n = num.cast(WHOLE)
    d = den.cast(WHOLE)
    twice_d = F.abs(d) * 2
    q = _floor_div(F.abs(n) * (2 * mult) + F.abs(d), twice_d)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed)


def hundredths(num: Column, den: Column, mult: int = 1) -> Column:
    """``num * mult / den`` in hundredths: the whole quotient of ``rounded_quotient``
    shown as ``decimal(20,2)`` (so ``mult=100`` gives a ratio to two places)."""
    return (rounded_quotient(num, den, mult) / 100).cast(RESULT)


def cents(col: Column) -> Column:
    """A two-place decimal (or an integer) as whole hundredths."""
    return (col * 100).cast(WHOLE)


def mean2(col: Column | str) -> Column:
    """Aggregate: exact mean of the non-null values of a two-place decimal, rounded half
    away from zero to two places; null when there are none."""
    col = F.col(col) if isinstance(col, str) else col
    return hundredths(cents(F.sum(col)), F.count(col), 1)


def ratio_pct2(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` rounded half away from zero to two places; both whole
    numbers or both two-place decimals. Null when ``whole`` is 0 or null."""
    return hundredths(cents(part), cents(whole), 10_000)


def mean_whole(col: Column | str) -> Column:
    """Aggregate: exact mean of a two-place decimal rounded half away from zero to a
    whole number (``decimal(38,0)``); null when there are no values."""
    col = F.col(col) if isinstance(col, str) else col
    return rounded_quotient(cents(F.sum(col)), F.count(col) * 100, 1)


def round2(value: Column) -> Column:
    """A two-place-or-finer exact decimal rounded half away from zero to two places."""
    return F.round(value, 2).cast(RESULT)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Signed microseconds from ``start`` to ``end`` (zone-less timestamps)."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", start, end).cast(WHOLE)


def mean_elapsed(micros: Column, unit_micros: int) -> Column:
    """Aggregate: mean of elapsed microseconds in the given unit (hours, days), rounded
    half away from zero to two places; null when there are no values."""
    return hundredths(F.sum(micros), F.count(micros) * F.lit(unit_micros).cast(WHOLE), 100)


def sql_hundredths(num: str, den: str, mult: int = 1) -> str:
    """The same rounding as SQL text (integer arithmetic), for hand-written SQL."""
    n, d = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(CAST("
        f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END) * "
        f"((2 * {mult} * abs({n}) + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END)"
    )


def sql_mean2(col: str) -> str:
    return sql_hundredths(f"sum({col}) * 100", f"count({col})", 1)


def sql_pct2(part: str, whole: str) -> str:
    return sql_hundredths(f"({part}) * 100", f"({whole}) * 100", 10_000)


def sql_mean_elapsed(micros: str, unit_micros: int) -> str:
    return sql_hundredths(f"sum({micros})", f"count({micros}) * {unit_micros}", 100)
