"""Keyed CSV files: a header line, one record per line, empty fields as NULL.

Fields holding commas or quotes are quoted, and a quote inside a field is doubled, as in RFC 4180.
Blanks around values are part of the text and are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FORMAT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_keyed_csv(spark: SparkSession, path: str, infer_types: bool = True,
                   schema: T.StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Read a CSV file or folder.

    With ``infer_types`` Spark derives each column's type from the whole file, which costs an
    extra pass; pass a ``schema`` to skip it. Without either, every column is text. ``multi_line``
    allows line breaks in quoted fields, at the price that each file is read by one task.
    """
    reader = spark.read.options(**_FORMAT, multiLine=multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_types:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_keyed_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV text with a header, replacing the folder's contents."""
    df.write.mode("overwrite").options(**_FORMAT).csv(path)


LINE = "_damaged_line"
TOO_MANY, TOO_FEW = "too_many_fields", "too_few_fields"


def read_with_damage(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text and, in ``reason``, what is wrong with a line that has more or fewer fields
    than the header; NULL for sound lines. Separators and line breaks in quoted fields don't count.

    A damaged line keeps the fields it has under the names of the first columns.
    """
    names = read_keyed_csv(spark, path, infer_types=False, multi_line=True).columns
    schema = T.StructType([T.StructField(n, T.StringType()) for n in (*names, LINE)])
    rows = (spark.read.options(**_FORMAT, multiLine=True, mode="PERMISSIVE", columnNameOfCorruptRecord=LINE)
            .schema(schema).csv(path))
    fields = F.size(F.split(F.regexp_replace(LINE, '"[^"]*"', ""), ","))
    return rows.select(*names, F.when(fields > len(names), TOO_MANY).when(F.col(LINE).isNotNull(), TOO_FEW).alias("reason"))
