"""Column expressions: parsing, time arithmetic, math and name handling.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from voltcast.functions.text import (
    NULL_TOKENS, null_if_token, parse_decimal, parse_integer, model_base_name,
    model_family, url_decode_key,
)
from voltcast.functions.timefn import (
    parse_wallclock, hour_floor, elapsed_hours, add_hours, calendar_columns,
    ntz_to_instant, instant_to_ntz, version_stamp, parse_version_stamp,
)
from voltcast.functions.numeric import ieee_divide, cyclical, duration_band, is_missing

__all__ = [
    "NULL_TOKENS", "null_if_token", "parse_decimal", "parse_integer", "model_base_name",
    "model_family", "url_decode_key", "parse_wallclock", "hour_floor", "elapsed_hours",
    "add_hours", "calendar_columns", "ntz_to_instant", "instant_to_ntz", "version_stamp",
    "parse_version_stamp", "ieee_divide", "cyclical", "duration_band", "is_missing",
]
