"""Ordered CSV files of any size, written by many tasks.

Each file is a folder of parts.  Joined in the order of their names they are
one CSV file with one header and in the given order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Stands for missing values while reading; it can't occur in a text file's field.
_MISSING = "\x00"


def csv_field(value: Column) -> Column:
    """A value as it stands in a CSV line: quoted if it is empty or holds a comma, quote or line break; nothing for null."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when((text == "") | text.rlike('[",\r\n]'), quoted).otherwise(text), F.lit(""))


def write_csv(df: DataFrame, path: str, order: list[str]) -> None:
    """Write a table as one CSV file in parts, sorted by ``order``, whose columns have no nulls."""
    keys = [F.col(c).alias(f"key{k}") for k, c in enumerate(order)]
    lines = df.select(*keys, F.concat_ws(",", *map(csv_field, map(F.col, df.columns))).alias("line"))
    # Nulls sort first, and so does the header.
    nulls = [F.lit(None).cast(df.schema[c].dataType).alias(f"key{k}") for k, c in enumerate(order)]
    header = df.sparkSession.range(1).select(*nulls, F.lit(",".join(df.columns)).alias("line"))
    names = [f"key{k}" for k in range(len(order))]
    lines.unionByName(header).repartitionByRange(*names).sortWithinPartitions(*names).select("line").write.text(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read what :func:`write_csv` wrote; the first column must not be text, which tells the header from the rows."""
    text = ", ".join(f"{f.name} string" for f in schema)
    raw = spark.read.csv(path, schema=text, quote='"', escape='"', multiLine=True, lineSep="\n", nullValue=_MISSING, mode="FAILFAST")
    return raw.where(F.col(schema[0].name) != schema[0].name).select(*(F.col(f.name).cast(f.dataType) for f in schema))
