"""Column expressions used across the package; all are Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_on_spaces(c: str | Column) -> Column:
    """Split on every single space, keeping empty tokens (also trailing ones)."""
    return F.split(col(c), " ", -1)


def strip_one_slash(c: str | Column) -> Column:
    """Remove one trailing '/', so 'ranks-x/' and 'ranks-x' name the same artefact."""
    c = col(c)
    return F.when(c.endswith("/"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def artefact_name(path: str | Column, outputs_root: str) -> Column:
    """First path component after the outputs folder, or NULL outside it.

    '<root>/ranks-a/part-00000.csv' gives 'ranks-a', '<root>/time-a.csv' gives
    'time-a.csv' and '<root>/time-a.csv/part-0.csv' gives 'time-a.csv' as well.
    """
    root = outputs_root if outputs_root.endswith("/") else outputs_root + "/"
    p = col(path)
    rest = p.substr(F.lit(len(root) + 1), F.length(p))
    name = F.substring_index(rest, "/", 1)
    return F.when(p.startswith(root) & (F.length(name) > 0), name)

