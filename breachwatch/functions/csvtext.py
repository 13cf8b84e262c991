"""Splitting one CSV line into cells with Spark expressions.

Landed exports arrive as one row per line.  A cell is either quoted
(double quotes, with ``""`` standing for one quote inside) or runs to the
next comma.  The split is a single ``regexp_extract_all`` plus a
``transform``, so it stays in the JVM and parallelises over lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from breachwatch.functions.columns import col_

# Each match is a comma followed by one raw cell; the line is prefixed with a
# comma so every cell, including an empty first or last one, has its own match.
# Possessive quantifiers keep long quoted cells from backtracking.
_CELL = r',("(?:[^"]++|"")*+"|[^,]*+)'


def csv_cells(line: Column | str) -> Column:
    """``array<string>`` of the line's cells with CSV quoting removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), col_(line)), F.lit(_CELL), 1)
    return F.transform(
        raw,
        lambda c: F.when(
            (F.length(c) >= 2) & c.startswith('"') & c.endswith('"'),
            F.replace(c.substr(F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(c),
    )
