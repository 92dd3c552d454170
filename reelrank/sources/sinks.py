"""Writers for job outputs.

Tables are written as Parquet into a fresh folder per run and read back, so a
job's result is a committed file set rather than a lineage that would be
recomputed (and could diverge) after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back from it."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_json_record(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append small records (run summaries, evaluations) as JSON lines."""
    writer = df.coalesce(1).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)
