"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def utf8(text: Column | str) -> Column:
    """Encode text as UTF-8, returning empty bytes for null."""
    return or_empty(text).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def expand_struct(struct_col: Column) -> Column:
    """Expand an expensive struct into columns that later filters read without recomputing it."""
    return F.inline(F.array(struct_col))


def content_hash(*names: str) -> Column:
    """Hash text columns to distinguish rows with duplicate or null ids."""
    return F.xxhash64(*names, *map(F.isnull, names))


def url_host(url: Column | str) -> Column:
    """Extract the host with ASCII letters lowercased, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    host = F.regexp_extract(or_empty(url), _HOST_AND_PATH, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path without the query or fragment, or an empty string if there is none."""
    return F.regexp_extract(or_empty(url), _HOST_AND_PATH, 2)
