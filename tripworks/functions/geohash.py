"""Geohash map cells of coordinates.

A cell is found by halving the longitude and latitude ranges in turn, longitude
first; each half chosen is one bit, and five bits make one character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that stand for 0 to 31.
CHARACTERS = "0123456789bcdefghjkmnpqrstuvwxyz"
MAX_LENGTH = 12


def is_position(longitude: Column, latitude: Column) -> Column:
    """Whether both are numbers on the map; (0, 0) marks a missing position."""
    inside = longitude.between(-180, 180) & latitude.between(-90, 90)
    return F.coalesce(inside & ~((longitude == 0) & (latitude == 0)), F.lit(False))


def _step(value: Column, low: int, width: int, bits: int) -> Column:
    """Which of the 2^bits equal steps from ``low`` on holds the value. A value on
    a dividing line belongs to the upper one, the top edge to the last."""
    steps = 1 << bits
    near = F.floor((value - low) / (width / steps))
    # The quotient is rounded, the dividing lines are exact: they decide.
    line = lambda n: n * (width / steps) + low
    exact = near + (value >= line(near + 1)).cast("bigint") - (value < line(near)).cast("bigint")
    return F.least(F.greatest(exact, F.lit(0)), F.lit(steps - 1)).cast("bigint")


def cell_number(longitude: Column, latitude: Column, length: int = 6) -> Column:
    """A cell as a number, smaller to group by than its text: the steps of both
    ranges side by side. NULL unless :func:`is_position`."""
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"a cell has 1 to {MAX_LENGTH} characters")
    bits = 5 * length
    column = _step(longitude, -180, 360, (bits + 1) // 2)
    row = _step(latitude, -90, 180, bits // 2)
    return F.when(is_position(longitude, latitude), F.shiftleft(column, bits // 2).bitwiseOR(row))


def cell_text(number: Column, length: int = 6) -> Column:
    """The geohash of a cell number of the same ``length``."""
    bits = 5 * length

    def bit(n: int) -> Column:  # from the left; longitude and latitude take turns
        side = bits // 2 if n % 2 == 0 else 0
        size = (bits + 1) // 2 if n % 2 == 0 else bits // 2
        return F.shiftright(number, side + size - 1 - n // 2).bitwiseAND(F.lit(1))

    def character(first: int) -> Column:
        value = sum((bit(first + i) * (16 >> i) for i in range(1, 5)), bit(first) * 16)
        return F.substring(F.lit(CHARACTERS), (value + 1).cast("int"), F.lit(1))

    return F.concat(*(character(n) for n in range(0, bits, 5)))
