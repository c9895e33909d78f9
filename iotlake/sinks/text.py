"""Plain text output."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text(lines: DataFrame, path: str, single_file: bool = False, mode: str = "append") -> None:
    """Write a one-column DataFrame of lines as UTF-8 text files.

    ``single_file`` funnels the lines through one task to produce one file;
    keep it for small outputs, since it removes all write parallelism.
    """
    out = lines.coalesce(1) if single_file else lines
    out.write.mode(mode).text(path)
