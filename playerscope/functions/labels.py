"""Code-to-label maps and display order of ordered categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Attribute codes and their labels.
PLAYER_TYPE_LABELS = {0: "Walker", 1: "Misc", 2: "Social", 3: "Catcher"}
GENDER_LABELS = {0: "Male", 1: "Female"}
INCOME_LABELS = {0: "Low", 1: "Medium", 2: "High"}


def recode(col: Column | str, mapping: dict) -> Column:
    """Map each value through ``mapping``; values without an entry give null."""
    c = F.col(col) if isinstance(col, str) else col
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), c)


def known_code(col: Column | str, mapping: dict) -> Column:
    """The code itself when it has a label, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(list(mapping)), c)


def category_rank(col: Column | str, levels: tuple, reverse: bool = False) -> Column:
    """1-based position of a label in its declared (or reversed) order; other
    values give null. Used as a sort key for display."""
    c = F.col(col) if isinstance(col, str) else col
    order = list(reversed(levels)) if reverse else list(levels)
    return F.nullif(F.array_position(F.array(*[F.lit(x) for x in order]), c), F.lit(0)).cast("int")
