"""Column expressions for rendering values as HTML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.text import strip

# The ampersand must come first to avoid double-escaping.
ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}
# Renders an image URL as a thumbnail linked to the full-size image.
THUMBNAIL_TEMPLATE = '<a href="%1$s" target="_blank"><img width="100" src="%1$s"></a>'


def escape(text: Column) -> Column:
    """Escape text for use in an HTML element or a double-quoted attribute."""
    for character, entity in ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def is_url(text: Column | str) -> Column:
    """Check whether the stripped text starts with ``http`` (case-sensitive)."""
    return strip(text).startswith("http")


def text_cell(text: Column) -> Column:
    """Render table cell content: a thumbnail for a URL, an empty string for null, and escaped text otherwise."""
    thumbnail = F.format_string(THUMBNAIL_TEMPLATE, escape(strip(text)))
    return (
        F.when(text.isNull(), "").when(is_url(text), thumbnail).otherwise(escape(text))
    )
