"""Column expressions shared by the jobs; all are Spark built-ins."""

from lakeforge.functions.hashing import md5_key, md5_values
from lakeforge.functions.numeric import div_half_up, round_half_up
from lakeforge.functions.text import title_case_words, trim_spaces
from lakeforge.functions.calendar import MONTH_NAMES_FR, DAY_NAMES_FR, date_key, iso_weekday

__all__ = [
    "md5_key", "md5_values", "div_half_up", "round_half_up", "title_case_words",
    "trim_spaces", "MONTH_NAMES_FR", "DAY_NAMES_FR", "date_key", "iso_weekday",
]
