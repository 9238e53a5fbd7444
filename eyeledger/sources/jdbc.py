"""Relational sources and sinks over JDBC.

Reads split a table into one query per period (``predicates``) so rows
outside every period are never read and each period is one task. Writes
go through Spark's JDBC writer in batches, one transaction per partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession


def year_predicates(column: str, years: Sequence[int]) -> list[str]:
    """One half-open year range per year: ``col >= 'Y-01-01' AND col < 'Y+1-01-01'``."""
    return [f"{column} >= '{date(y, 1, 1)}' AND {column} < '{date(y + 1, 1, 1)}'" for y in years]


def value_predicates(column: str, values: Sequence[str]) -> list[str]:
    """One equality predicate per listed value."""
    return [f"{column} = '{v}'" for v in values]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    predicates: Sequence[str] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A table or ``(query) alias`` over JDBC, one partition per predicate when given."""
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props).load()


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    batch_rows: int = 5000,
    mode: str = "overwrite",
    max_connections: int = 8,
    properties: dict[str, str] | None = None,
) -> bool:
    """Write a mart over JDBC in batched commits; an empty input is skipped and ``False`` returned.

    ``max_connections`` caps the partitions writing at once, so a large
    cluster does not open a connection per task against one database.
    """
    if df.isEmpty():
        return False
    writer = (
        df.repartition(max_connections)
        .write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_rows))
        .option("truncate", "true")
    )
    if properties:
        writer = writer.options(**properties)
    writer.save()
    return True
