"""Text cleaning and parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exported cells that mean "no value" (checked against the whole, untrimmed cell).
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "#N/A", "<NA>"]

# A signed decimal numeral with either a comma or a dot as decimal mark.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def null_if_token(col: Column) -> Column:
    """Null for an empty cell or a missing-value token, else the text unchanged."""
    return F.when(col.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(col)


def parse_decimal(col: Column) -> Column:
    """Trimmed decimal text (``26,6``, `` 0.5 ``, ``-3``) as a double; anything else is null.

    ``NaN``, ``inf`` and junk such as ``1d`` are rejected, which a plain cast would accept.
    """
    text = F.trim(col)
    return F.when(
        text.rlike(DECIMAL_PATTERN), F.translate(text, ",", ".").try_cast("double")
    )


def parse_integer(col: Column, dtype: str = "int") -> Column:
    """Trimmed integer text as ``dtype``; anything else (or an overflow) is null."""
    text = F.trim(col)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))


def model_base_name(path: Column) -> Column:
    """Base name of a model path after the last ``/`` or ``\\``, without its final extension."""
    base = F.regexp_extract(path, r"([^/\\]*)$", 1)
    return F.when(path.isNotNull(), F.regexp_replace(base, r"(?<=.)\.[^.]*$", ""))


def model_family(model_name: Column) -> Column:
    """Family prefix of a ``<family>_model_<stamp>`` name (null when the marker is absent)."""
    return F.when(
        F.instr(model_name, "_model_") > 0,
        F.substring_index(model_name, "_model_", 1),
    )


def url_decode_key(key: Column) -> Column:
    """Object key as notified: ``+`` is a space and ``%XX`` are UTF-8 bytes; bad escapes give null."""
    return F.try_url_decode(key)
