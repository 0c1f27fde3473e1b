"""String helpers for file contents and paths."""

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def file_name(path: Column) -> Column:
    """Return the last component of a path."""
    return F.substring_index(path, "/", -1)


def extract_folder_date(path: Column, feed: str) -> Column:
    """Extract the date from ``<feed>/YYYY-MM-DD/``, or return null if it is missing or invalid."""
    pattern = re.escape(feed) + r"/(\d{4}-\d{2}-\d{2})/"
    return F.regexp_extract(path, pattern, 1).try_cast("date")


def or_none(value: Column) -> Column:
    """Cast a value to string for use in a message, rendering null as ``None``."""
    return F.coalesce(value.cast("string"), F.lit("None"))


def fill_template(template: str) -> Column:
    """Replace each ``{name}`` placeholder with that column's value, without escaping."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts += [F.lit(literal), F.col(name)] if name else [F.lit(literal)]
    return F.concat(*parts)


def words(text: Column) -> Column:
    """Split text into lowercased runs of ASCII letters, preserving order and duplicates."""
    letters_only = F.regexp_replace(text, "[^A-Za-z]+", " ")
    return F.array_remove(F.split(F.lower(letters_only), " "), "")
