"""Text column expressions: list texts, credits, labels and decades.

List texts look like ``['A', 'B']``: each element is wrapped in single quotes, or in double
quotes when it holds an apostrophe (``["Kalo O'Mira"]``), and elements are separated by
``', '``.  Commas inside the quotes belong to the element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One quoted element of a list text: single-quoted, or double-quoted when it holds an apostrophe.
LIST_ELEMENT_PATTERN = r"""'[^']*'|"[^"]*\""""

# Characters the credit cleaning deletes: list brackets and apostrophes.
LIST_MARKS_PATTERN = r"[\[\]']"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def list_elements(text) -> Column:
    """Array of the elements of a list text, in order, without their quotes.

    ``[]`` gives an empty array; a null text gives null (it credits nobody).
    """
    tokens = F.regexp_extract_all(_col(text), F.lit(LIST_ELEMENT_PATTERN), F.lit(0))
    return F.transform(tokens, lambda t: F.substring(t, F.lit(2), F.length(t) - 2))


def distinct_list_elements(text) -> Column:
    """The distinct elements of a list text (an element repeated in one list counts once)."""
    return F.array_distinct(list_elements(text))


def strip_list_marks(text) -> Column:
    """Delete every ``[``, ``]`` and apostrophe."""
    return F.regexp_replace(_col(text), LIST_MARKS_PATTERN, "")


def replace_delimiter(text, old: str = ",", new: str = ";") -> Column:
    """Replace every ``old`` by ``new``; nothing else changes."""
    return F.replace(_col(text), F.lit(old), F.lit(new))


def clean_credit(text) -> Column:
    """The cleaned credit of a list text: ``['A', 'B']`` becomes ``A; B``, ``[]`` the empty string.

    Apostrophes inside names vanish and double quotes stay, so ``["Kalo O'Mira"]``
    becomes ``"Kalo OMira"``; labels and seeds are built from this form.
    """
    return replace_delimiter(strip_list_marks(text))


def track_label(artists, name, sep: str = " - ") -> Column:
    """Display label ``<artists> - <name>``; null when either part is null."""
    return F.concat(_col(artists), F.lit(sep), _col(name))


def decade_label(year) -> Column:
    """Decade of a year as text: 1987 gives ``1980s``; a null year gives null."""
    y = _col(year)
    return F.concat((F.floor(y / 10) * 10).cast("bigint").cast("string"), F.lit("s"))


def genre_set(text) -> Column:
    """Order-free key of a list text: distinct elements sorted by code point, joined by ``|``."""
    return F.array_join(F.array_sort(distinct_list_elements(text)), "|")
