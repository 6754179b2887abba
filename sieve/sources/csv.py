"""CSV exports: read as text exactly as written.

Columns come from the header; nothing is inferred, trimmed or converted.
Fields follow standard quoting (double quotes, inner quotes doubled). A file
whose quoted fields hold line breaks must be parsed as one stream
(``multiLine``), which stops Spark from splitting it across readers. Whether
that is needed is found by a cheap distributed pre-scan: with doubled inner
quotes, every complete record line has an even number of quote characters,
so a line with an odd count means a quoted field spans lines.

A row with fewer fields than the header ends in nulls. One with more fields
has no column for the rest, so reading it is an error rather than a silent loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "columnPruning": "false",  # fields can only be counted when all are read
}
WRONG_LENGTH = "_wrong_length"


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether some quoted field of the file(s) at ``path`` spans a line break."""
    lines = spark.read.text(path)
    quotes = F.length("value") - F.length(F.regexp_replace("value", '"', ""))
    return bool(lines.where(quotes % 2 == 1).limit(1).count())


def read_csv(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """The CSV file(s) at ``path`` as text columns named by the header.

    ``multi_line`` None decides by the pre-scan; empty unquoted fields read as null.
    """
    if multi_line is None:
        multi_line = has_quoted_line_breaks(spark, path)
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", "true" if multi_line else "false")
    schema = reader.csv(path).schema
    if not schema:
        return reader.csv(path)
    rows = reader.option("columnNameOfCorruptRecord", WRONG_LENGTH).schema(
        StructType([*schema.fields, StructField(WRONG_LENGTH, StringType())])
    ).csv(path)
    record = F.col(WRONG_LENGTH)
    separators = F.regexp_count(F.regexp_replace(record, '"[^"]*"', ""), F.lit(","))
    problem = F.concat(
        F.lit(f"CSV row with more than {len(schema)} fields, starting with "),
        F.coalesce(F.col(f"`{schema[0].name}`"), F.lit("an empty field")), F.lit(": "), record,
    )
    fits = F.when(record.isNull() | (separators < len(schema)), True).otherwise(F.raise_error(problem).cast("boolean"))
    return rows.where(fits).drop(WRONG_LENGTH)
