"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs stay)."""
    return F.trim(c)


def title_case_words(c: Column) -> Column:
    """Lower-case, then upper-case the first letter and each letter after a space.

    ``initcap`` splits words on spaces only, so ``jean-luc`` gives ``Jean-luc``.
    """
    return F.initcap(F.lower(c))
