"""Column expressions shared by batch and streaming jobs.

Every function here returns a ``Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation.
"""

from staycast.functions.dates import booking_time, lenient_date, strict_date
from staycast.functions.stays import (
    checked_int,
    children_flag,
    join_key,
    most_popular_label,
    stay_length,
    stay_type,
)
from staycast.functions.weather import decode_text, json_object

__all__ = [
    "booking_time", "lenient_date", "strict_date", "checked_int", "children_flag",
    "join_key", "most_popular_label", "stay_length", "stay_type", "decode_text",
    "json_object",
]
