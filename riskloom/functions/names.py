"""Sanitise and quote column names derived from data values."""

import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# Runs of whitespace, commas, colons, slashes, backslashes, hyphens and underscores.
_SEPARATORS = re.compile(r"[\s,:/\\\-_]+")
_ESCAPE_MARKERS = re.compile(r"__\d+\Z|(?<=\$)__(?=\{)")


def sanitize(name: str) -> str:
    """Collapse each run of separators to one underscore and strip underscores from both ends."""
    return _SEPARATORS.sub("_", name).strip("_")


def make_storage_safe_names(names: Iterable[str]) -> list[str]:
    """Sanitise names and make them unique, even for case-insensitive readers.

    Duplicates get the suffixes ``__2``, ``__3`` and so on. ``${`` is escaped as ``$__{`` to prevent
    Spark SQL variable substitution. Sanitised names never contain a double underscore, so
    :func:`display_name` can always remove these markers.
    """
    name_counts = Counter()
    unique_names = []
    for name in map(sanitize, names):
        key = name.upper().casefold()
        name_counts[key] += 1
        unique_names.append(
            name if name_counts[key] == 1 else f"{name}__{name_counts[key]}"
        )
    return [name.replace("${", "$__{") for name in unique_names]


def display_name(storage_name: str) -> str:
    """Remove the suffix and escape markers added by :func:`make_storage_safe_names`."""
    return _ESCAPE_MARKERS.sub("", storage_name)


def quoted(name: str) -> str:
    """Quote a name as an SQL identifier so that dots and brackets are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def as_double_sql(name: str) -> str:
    """Return SQL that casts the column to double and replaces NaN with null."""
    return f"nanvl(double({quoted(name)}), NULL)"


def sql_array(expressions: Iterable[str], element_type: str = "double") -> Column:
    """Build an array from any number of SQL expressions with a single ``F.expr`` call."""
    return expr(f"CAST(array({', '.join(expressions)}) AS ARRAY<{element_type}>)")


def double_array(names: Iterable[str]) -> Column:
    """Combine the named columns, in order, into an array of doubles."""
    return sql_array(f"double({quoted(name)})" for name in names)
