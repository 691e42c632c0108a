"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation with no Python in the row path.
"""

from reelframe.functions.text import (
    strip_ws, strip_to_null, split_tags, normalize_text, first_part, genre_set,
    list_literal,
)
from reelframe.functions.dates import parse_date, DATE_FORMATS
