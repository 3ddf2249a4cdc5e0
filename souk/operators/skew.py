"""Lookups that stay balanced when a few keys carry a large share of the rows.

A hot product, a heavy buyer's session or a login hammered by retries can
hold a third of a request table.  Spark's adaptive execution splits such a
key over several tasks, but only where a join reads two plain shuffles.  A
lookup table that was just aggregated on its key would be joined in place
instead, and its hot keys with it, so the lookup goes by an expression of the
key: Spark then shuffles both sides for the join and can split what is hot.
The plan is the same for files, streams and any size of input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shuffled_key(key: Column) -> Column:
    """A text key with its value unchanged that no earlier partitioning covers."""
    return F.concat(key, F.lit(""))


def left_lookup(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON left_key = right_key, both of them text."""
    return left.join(right, left[left_key] == shuffled_key(right[right_key]), "left")
