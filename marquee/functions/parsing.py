"""Lenient text-to-number parsing: anything that is not a plain number becomes NULL.

Spark's own cast accepts more than the dumps' grammar (it trims spaces and, outside ANSI
mode, truncates ``1999.0`` to 1999), so a pattern guards every cast. ``try_cast`` keeps
overflow NULL instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain base-10 integer text, with an optional sign. ``\z`` is the very end; ``$`` would allow a line end.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# Plain decimal text: digits with an optional fraction and exponent. NaN and Infinity are not numbers here.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """32-bit integer from plain integer text, else NULL."""
    c = _as_column(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def parse_long(c: Column | str) -> Column:
    """64-bit integer from plain integer text, else NULL."""
    c = _as_column(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def parse_double(c: Column | str) -> Column:
    """Double from plain decimal text; NaN, infinities, empty and other text become NULL."""
    c = _as_column(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))
