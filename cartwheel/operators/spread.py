"""Grouping rows by keys that are nearly unique, such as order ids."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartwheel.session import parts_for_rows

#: Rows that one task groups; it holds a few hundred bytes for each.
ROWS_PER_TASK = 500_000


def spread(rows: DataFrame, source_rows: int, *keys: str) -> DataFrame:
    """``rows`` dealt out by ``keys``, to more tasks the more ``source_rows`` there are.

    Grouping by the same keys then needs no other shuffle. Groups of one or two
    rows hardly shrink before a shuffle, so holding them there costs memory that
    grows with the table; here every task holds its own share once.
    """
    return rows.repartition(parts_for_rows(source_rows, ROWS_PER_TASK), *keys)
