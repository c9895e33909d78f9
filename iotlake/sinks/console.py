"""Console output of batch and streaming results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview(df: DataFrame, rows: int = 20, truncate: bool = False, checkpoint: str | None = None,
            mode: str = "append"):
    """Print the schema and rows of ``df``.

    A batch DataFrame prints its first ``rows`` rows; a streaming DataFrame
    starts a console query in ``mode`` that prints every micro-batch, and the
    query is returned.
    """
    df.printSchema()
    if df.isStreaming:
        writer = (df.writeStream.format("console").outputMode(mode)
                    .option("numRows", rows).option("truncate", truncate))
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        return writer.start()
    df.show(rows, truncate=truncate)
    return None
