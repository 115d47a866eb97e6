"""Column expressions used across the jobs; all are native Spark expressions."""
from trackscope.functions.numbers import nan_to_null, parse_decimal, parse_integer
from trackscope.functions.text import (
    clean_credit,
    decade_label,
    distinct_list_elements,
    genre_set,
    list_elements,
    replace_delimiter,
    strip_list_marks,
    track_label,
)

__all__ = [
    "clean_credit",
    "decade_label",
    "distinct_list_elements",
    "genre_set",
    "list_elements",
    "nan_to_null",
    "parse_decimal",
    "parse_integer",
    "replace_delimiter",
    "strip_list_marks",
    "track_label",
]
