"""The fixed split of documents into rows to learn from and rows held out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(id_col: Column | str = "doc_id") -> Column:
    """A quarter of the ids, by the CRC-32 of the id as text; a null id counts as empty text."""
    key = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % 4 == 2
