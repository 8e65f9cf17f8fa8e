"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tidewater.functions.text import (
    job_id_text,
    normal_form,
    offset_number,
    utc_date,
    utc_text,
    utc_wallclock,
    utf8_text,
)
from tidewater.functions.maps import cursor_value, hashable, name_value_pairs

__all__ = [
    "cursor_value",
    "hashable",
    "job_id_text",
    "name_value_pairs",
    "normal_form",
    "offset_number",
    "utc_date",
    "utc_text",
    "utc_wallclock",
    "utf8_text",
]
