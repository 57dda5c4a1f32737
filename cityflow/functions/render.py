"""Text renderings of values as the original jobs print them.

Floats are written the way ``java.lang.Float.toString`` does on current JVMs: the
shortest decimal that reads back as the same 32-bit float, with at least one digit
after the point, plain notation from 0.001 up to 10^7 and ``d.dddE<n>`` notation
outside that range, ``NaN`` and ``Infinity`` spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _shortest_scientific(f: Column) -> Column:
    """Shortest round-tripping ``d.dddE<n>`` text of a finite float other than zero.

    Spark's own float-to-string cast follows the JVM, and older JVMs can print one or
    two digits more than needed outside the plain range. Here each precision is tried in
    turn, with the nearest decimal and the next one above it (at powers of two only the
    latter may fit), and the first that reads back as ``f`` wins.
    """
    size = F.abs(f)
    exact = size.cast("double")
    first = F.floor(F.log10(exact))  # the power of ten of the first digit
    candidates = []
    for more in range(1, 9):
        nearest = F.bround(exact * F.pow(F.lit(10.0), more - first)).cast("long")
        for digits in (nearest, nearest + 1):
            text = F.concat(digits, F.lit("E"), first - more)
            candidates.append(F.when(text.try_cast("float") == size, text))
    parts = F.split(F.coalesce(*candidates), "E")
    digits = F.get(parts, F.lit(0))
    rest = F.rtrim(F.substring(digits, 2, 9), F.lit("0"))
    exponent = F.get(parts, F.lit(1)).cast("int") + F.length(digits) - 1
    return F.concat(F.when(f < 0, "-").otherwise(""), F.left(digits, F.lit(1)), F.lit("."),
                    F.when(rest == "", "0").otherwise(rest), F.lit("E"), exponent)


def java_float_text(value) -> Column:
    """Text of ``value`` cast to a 32-bit float, as the JVM prints floats; null stays null."""
    f = _col(value).cast("float")
    plain = f.cast("string")
    size = F.abs(f).cast("double")
    scientific = ((size >= 1.0e7) & (size < float("inf"))) | ((size > 0) & (size < 0.001))
    return F.when(scientific, _shortest_scientific(f)).otherwise(plain)


def tuple_line(*fields: Column) -> Column:
    """``(a,b,c)``: the text form of a printed tuple."""
    return F.concat(F.lit("("), F.concat_ws(",", *fields), F.lit(")"))
