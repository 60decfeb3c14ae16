"""Identity of document rows, and joins that broadcast only what is known to be small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that a broadcast table may have; larger ones are joined by a shuffle.
BROADCAST_ROWS = 500_000

ROW_KEY = ["_id_hash", "_text_hash"]


def row_key(id_col: str = "doc_id", text_col: str = "text") -> list[Column]:
    """Hashes that tell rows apart where ids are null or repeated. Rows with the same id and text are one document."""
    return [F.xxhash64(F.col(id_col)).alias(ROW_KEY[0]), F.xxhash64(F.col(text_col)).alias(ROW_KEY[1])]


def small(table: DataFrame) -> DataFrame:
    """``table``, marked for broadcast if its row count allows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
