"""Age bands from a birth year and a reference date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper age of each band, in order; ages above the last bound are 55+.
AGE_BANDS = [(17, "13-17"), (24, "18-24"), (34, "25-34"), (44, "35-44"), (54, "45-54")]
OLDEST_BAND = "55+"


def age_bands(df: DataFrame, birth_year: str, as_of: dt.date,
              name: str = "age_band") -> DataFrame:
    """Band of ``as_of.year - birth_year``; everyone younger than 18 is 13-17."""
    age = F.lit(as_of.year) - F.col(birth_year)
    band = None
    for upper, label in AGE_BANDS:
        band = F.when(age <= upper, label) if band is None else band.when(age <= upper, label)
    return df.withColumn(name, F.when(F.col(birth_year).isNull(), None).otherwise(
        band.otherwise(OLDEST_BAND)))
