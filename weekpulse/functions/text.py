"""Text for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def markdown_text(text: str | Column) -> Column:
    """Text that Markdown shows as it is: special characters escaped, line breaks as blanks."""
    one_line = F.regexp_replace(text, r"[\r\n]+", " ")
    return F.regexp_replace(one_line, r"([\\`*_{}\[\]()#+\-.!|<>~&])", r"\\$1")
