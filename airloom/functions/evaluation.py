"""Helpers to avoid re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_inlining(value: Column) -> Column:
    """Wrap a ``withColumn`` expression so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark
    does not push filters through a generator, so this acts as a barrier without changing the value.
    """
    return F.explode(F.array(value))
