"""Column-set operators: name normalisation and appending frames by name."""

from __future__ import annotations

from pyspark.sql import DataFrame


def upper_columns(df: DataFrame) -> DataFrame:
    """Upper-case every column name (for warehouses that store names in upper case)."""
    return df.toDF(*[c.upper() for c in df.columns])


def lower_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name, the form the models read."""
    return df.toDF(*[c.lower() for c in df.columns])


def append(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates; a column missing on one side is NULL."""
    out = first
    for other in others:
        out = out.unionByName(other, allowMissingColumns=True)
    return out
