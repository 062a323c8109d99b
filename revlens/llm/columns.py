"""Names for helper columns beside those of a caller's table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spare_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores as it takes to differ from all columns of ``df``."""
    taken = {column.lower() for column in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found
