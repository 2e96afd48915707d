"""Column expressions over text that stay inside the JVM."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.

    The built-in ``lower`` also changes letters beyond ASCII, so it serves
    only texts without any; the slower per-character mapping serves the rest.
    """
    only_ascii = F.char_length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def split_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """The words of ``text`` between runs of ``separators``; an empty array for null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), separators), lambda w: w != "")
