"""Calendar expressions: French names, ISO weekday and the yyyymmdd key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# French month names, January to December, as the retail calendar labels them.
MONTH_NAMES_FR = ["Janvier", "Février", "Mars", "Avril", "Mai", "Juin", "Juillet",
                  "Août", "Septembre", "Octobre", "Novembre", "Décembre"]
# French day names, Monday to Sunday.
DAY_NAMES_FR = ["Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche"]


def iso_weekday(d: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def date_key(d: Column) -> Column:
    """Integer key yyyymmdd of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name_fr(d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES_FR]), F.month(d))


def day_name_fr(d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES_FR]), iso_weekday(d))


def timestamp_ntz(value) -> Column:
    """A literal ``timestamp_ntz`` from a ``datetime`` or ``'yyyy-MM-dd HH:mm:ss'`` text."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
