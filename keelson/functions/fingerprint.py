"""Row fingerprints used to detect changed versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator placed between values before hashing.
FINGERPRINT_SEPARATOR = "||"


def fingerprint(columns: Sequence[str | Column], sep: str = FINGERPRINT_SEPARATOR) -> Column:
    """Lower-case hex SHA-256 of the values joined by ``sep``.

    Every value is cast to text first (integers in decimal, booleans as
    ``true``/``false``).  NULLs are skipped rather than written, so a NULL and
    an empty string differ while ``(a, NULL, b)`` and ``(a, b, NULL)`` collide;
    use a column-wise comparison where that matters.  Text is hashed as UTF-8.
    """
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat_ws(sep, *parts), 256)
