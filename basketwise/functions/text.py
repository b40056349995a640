"""String normalisation of the raw feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketwise.sources.schemas import EVAL_SETS

# Characters stripped from both ends of an eval_set value: blank and tab.
EVAL_SET_PADDING = " \t"


def normalised_eval_set(col: str | Column = "eval_set") -> Column:
    """eval_set trimmed of blanks and tabs at both ends and lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c, F.lit(EVAL_SET_PADDING)))


def is_known_eval_set(col: str | Column = "eval_set") -> Column:
    """True when an (already normalised) eval_set is prior, train or test."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(*EVAL_SETS)
