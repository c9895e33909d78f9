"""Database tables over JDBC.

URL, user and password are always caller options.  A query runs inside the
database; a range scan splits the read into parallel ranges of a numeric
expression of the partition column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LIGHT_INFO_COLUMNS = ["building", "floor", "section", "area_type", "remark", "light_id", "nwk_id"]


def jdbc_query_options(url: str, query: str, user: str | None = None,
                       password: str | None = None, fetch_size: int | None = None,
                       driver: str | None = None) -> dict[str, str]:
    """Reader options that run ``query`` in the database."""
    opts = {"url": url, "query": query}
    for key, value in (("user", user), ("password", password), ("driver", driver),
                       ("fetchsize", fetch_size)):
        if value is not None:
            opts[key] = str(value)
    return opts


def _integer_in(url: str, column: str) -> str:
    """SQL for the integer in a text column, NULL for other text."""
    number = "^ *[+-]?[0-9]+ *$"
    if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
        return f"CASE WHEN {column} REGEXP '{number}' THEN CAST(TRIM({column}) AS SIGNED) END"
    if url.startswith("jdbc:postgresql:"):
        return f"CASE WHEN {column} ~ '{number}' THEN CAST(TRIM({column}) AS BIGINT) END"
    return f"CASE WHEN REGEXP_LIKE({column}, '{number}') THEN CAST(TRIM({column}) AS BIGINT) END"


def jdbc_range_options(url: str, table: str, column: str, lower: int, upper: int,
                       partitions: int, fetch_size: int = 100, clip: bool = True,
                       columns: list[str] | None = None, user: str | None = None,
                       password: str | None = None, driver: str | None = None) -> dict[str, str]:
    """Reader options for a parallel range scan on a text column holding integers.

    The column is read through a subquery that adds its integer value as
    ``_range_key``, because a JDBC partition column must be numeric.  The
    bounds only split the work; ``clip=True`` also keeps rows inside them.  Text
    that is no integer has no key, so clipping leaves it out.
    """
    cols = ", ".join(columns or ["*"])
    key = _integer_in(url, column)
    where = f" WHERE {key} BETWEEN {lower} AND {upper}" if clip else ""
    subquery = f"(SELECT {cols}, {key} AS _range_key FROM {table}{where}) ranged"
    opts = {"url": url, "dbtable": subquery, "partitionColumn": "_range_key",
            "lowerBound": str(lower), "upperBound": str(upper),
            "numPartitions": str(partitions), "fetchsize": str(fetch_size)}
    for k, v in (("user", user), ("password", password), ("driver", driver)):
        if v is not None:
            opts[k] = v
    return opts


def read_jdbc(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Read a JDBC source with options from :func:`jdbc_query_options` or
    :func:`jdbc_range_options` (the helper key column is dropped)."""
    df = spark.read.format("jdbc").options(**options).load()
    return df.drop("_range_key") if "_range_key" in df.columns else df
