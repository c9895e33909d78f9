"""Text and CSV files as tables.

Files can be read directly, or taken from a table of their lines
(``path``, ``line_no``, ``value``) such as a landing zone that stores each
line of each file as one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iotlake.operators.records import split_fields


def read_text(spark: SparkSession, path: str, streaming: bool = False,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as one ``value`` column; a stream reads new files."""
    if streaming:
        reader = spark.readStream.format("text")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(path)
    return spark.read.text(path)


def read_csv(spark: SparkSession, path: str, schema: str, header: bool = True,
             columns: Sequence[str] | None = None, quote: str = "") -> DataFrame:
    """CSV files with an explicit schema (nothing is inferred).

    ``header`` skips the first line of each file; quoting is off by default, so
    a quote is an ordinary character.  ``columns`` keeps only those columns.
    """
    df = (spark.read.schema(schema).option("header", header).option("quote", quote)
               .option("mode", "PERMISSIVE").csv(path))
    return df.select(*columns) if columns else df


def csv_from_lines(lines: DataFrame, names: Sequence[str], header_lines: int = 1,
                   on_error: str = "quarantine") -> DataFrame:
    """CSV rows from a table of file lines: each path's first ``header_lines``
    lines are skipped, the rest split on commas with no quoting, empty fields
    read as NULL.  Lines with fewer than ``len(names)`` fields get reason
    ``too_few_fields``."""
    body = lines.where(F.col("line_no") > header_lines)
    return split_fields(body, list(names), sep=",", empty_as_null=True, on_error=on_error)
