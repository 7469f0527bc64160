"""Stored tables that change under their own name.

Readers know a table by the name of a view. A change writes new files beside the old ones, or
none at all, and then points the view at them, in one step: a reader sees the table before or
after the change, never in between. Old files are left to the storage's own lifecycle rules.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.session import cut_lineage
from pitchside.sources.tables import stored_table


def point(spark: SparkSession, name: str, path: str, keep: str = "true") -> None:
    """Let the table ``name`` show the rows of the Parquet folder ``path`` that ``keep`` admits."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}` WHERE {keep}")


def replace(spark: SparkSession, name: str, rows: DataFrame, folder: str) -> None:
    """Make ``rows`` the content of the table ``name``, as a new version in ``folder``."""
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    point(spark, name, path)


def add_new(spark: SparkSession, path: str, rows: DataFrame, keys: list[str], day: str) -> int:
    """Append those of ``rows`` whose ``keys`` are not stored yet, in one folder per ``day``.

    Only the days that ``rows`` touch are read to find out, and a repeated run adds nothing.
    Returns the number of rows added."""
    new = rows.dropDuplicates(keys)
    if (stored := stored_table(spark, path)) is not None:
        span = new.agg(F.min(day), F.max(day)).first()
        seen = stored.filter(F.col(day).between(*span)).select(*keys) if span[0] is not None else stored.select(*keys)
        new = new.join(seen, keys, "left_anti")
    new = cut_lineage(new)
    new.write.mode("append").partitionBy(day).parquet(path)
    return new.count()


def expire(spark: SparkSession, name: str, path: str, days: int, as_of: dt.datetime, day: str) -> None:
    """Hide rows from the table ``name`` once ``days`` have passed since their ``day``. Expired
    day folders are not even listed for reading, and can be removed at any time."""
    last = as_of.astimezone(dt.timezone.utc).date() - dt.timedelta(days=days)
    point(spark, name, path, f"{day} > DATE'{last.isoformat()}'")
