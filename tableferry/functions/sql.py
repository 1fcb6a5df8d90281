"""Quoting for data-derived identifiers and literals used in Spark SQL."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote_name(name: str) -> str:
    """Quote `name` as a single identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Quote `text` as a SQL string literal.

    Braces are escaped along with quotes, because Spark would otherwise substitute `${...}` inside
    the literal.
    """
    return "'" + re.sub(r"['\\{}]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def column(name: str) -> Column:
    """Return the top-level column `name`, without treating dots as nested field access."""
    return col(quote_name(name))
