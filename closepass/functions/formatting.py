"""Text and number formatting used by the size range view and the energy ranking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closepass.functions._col import ColumnOrName, as_col

# Megatons of TNT released by the largest bomb ever detonated, the energy yardstick.
BOMB_MEGATONS = 57

_DECIMAL = "decimal(24,2)"


def size_number_text(c: ColumnOrName) -> Column:
    """Format a size as text: round to 2 decimals half away from zero, keep at most six
    significant digits (one decimal from 10,000, none from 100,000), print plain digits
    and drop trailing zeros and a trailing point. 12 -> '12', 5.281 -> '5.28',
    12345.67 -> '12345.7', 1234567.891 -> '1234568'. Null stays null.

    Decimal arithmetic keeps the rounding exact; the text of a DECIMAL never uses an
    exponent.
    """
    x = F.round(as_col(c).cast("double"), 2).try_cast(_DECIMAL)
    magnitude = F.abs(x)
    # Every branch has the same type; mixed scales would be widened past 38 digits.
    kept = (
        F.when(magnitude < 10000, x)
        .when(magnitude < 100000, F.round(x, 1).cast(_DECIMAL))
        .otherwise(F.round(x, 0).cast(_DECIMAL))
    )
    return F.regexp_replace(kept.cast("string"), r"\.?0+$", "")


def range_text(low: ColumnOrName, high: ColumnOrName, unit: str) -> Column:
    """'<low> u - <high> u'; any null part makes the whole text null."""
    return F.concat(
        size_number_text(low), F.lit(f" {unit} - "), size_number_text(high), F.lit(f" {unit}")
    )


def tsar_bombs(energy: ColumnOrName) -> Column:
    """Energy in megatons as a multiple of the 57 Mt bomb, rounded to 2 decimals."""
    return F.round(as_col(energy) / F.lit(float(BOMB_MEGATONS)), 2)
