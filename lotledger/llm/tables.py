"""Helpers for the tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.sources.storage import new_folder, passing, settled

__all__ = ["new_folder", "passing", "settled", "with_ids"]

#: Ids are first compared by so many hash values, which are sent to every task: at most 8 MB of longs.
HASHES = 1 << 20


def with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``id`` is in ``ids``, a table with this one column and no repeats.

    Rows with long texts are costly to shuffle. So only those go into the join whose id has a hash value that
    occurs among the ids wanted; few ids take few other rows along.
    """
    ids = settled(ids)
    value = F.pmod(F.xxhash64("id"), F.lit(HASHES))
    values = ids.select(value.alias("value")).distinct()
    return rows.join(F.broadcast(values), value == F.col("value"), "left_semi").join(ids, "id", "left_semi")
