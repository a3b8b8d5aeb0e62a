"""Lenient text-to-number casts that behave the same whether ANSI mode is on or off.

The cleaner reads every field as text. A measure that does not parse becomes
null instead of failing the job, and a fractional storey or unit count keeps
its integer part, as a non-ANSI Spark cast does. Each cast is one regular
expression test plus one ``try_cast`` so that the expressions stay small
enough for whole-stage code generation when several are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space allowed around a number: space, tab, LF, VT, FF, CR.
_WS = r"[ \t\n\x0B\f\r]*"
# An optional sign, then digits with an optional fraction; at least one digit.
_PLAIN = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"
INT_TEXT = rf"^{_WS}{_PLAIN}{_WS}$"
# Decimal or scientific notation, or the words for NaN and infinity in any case.
DOUBLE_TEXT = rf"^{_WS}({_PLAIN}([eE][+-]?[0-9]+)?|(?i:nan)|[+-]?(?i:inf|infinity)){_WS}$"
NAN_TEXT = rf"^{_WS}(?i:nan){_WS}$"


def lenient_int(c: Column) -> Column:
    """Text to int: the integer part of a plain decimal, truncated toward zero.

    ``'12.7'`` gives 12, ``'-12.7'`` gives -12 and ``'12.'`` gives 12. Values
    outside the 32-bit range and any other text (``'1e2'``, ``'1,200'``, ``''``)
    give null.
    """
    whole = F.regexp_extract(c, rf"^{_WS}([+-]?[0-9]*)", 1)
    whole = F.regexp_replace(whole, r"^([+-]?)$", "$10")  # '.5' and '-.5' have integer part 0
    return F.when(c.rlike(INT_TEXT), whole.try_cast("int")).cast("int")


def lenient_double(c: Column) -> Column:
    """Text to double from decimal or scientific notation, NaN or infinity words.

    Anything else, including hexadecimal floats and type suffixes, gives null.
    """
    return F.when(c.rlike(DOUBLE_TEXT), c.try_cast("double")).cast("double")


def is_nan_text(c: Column) -> Column:
    """True when the text reads as a floating-point NaN ('NaN' in any case, padded or not)."""
    return c.rlike(NAN_TEXT)
