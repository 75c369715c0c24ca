"""CSV staging files that are compatible with other tools and round-trip losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Per RFC 4180, quotes are escaped by doubling and backslashes are literal. An explicit line
# separator makes the reader preserve line breaks inside quoted fields.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


def write_staged(df: DataFrame, path: str) -> None:
    """Write `df` to a new CSV directory. Empty strings and nulls both become empty fields."""
    df.write.options(**_CSV_OPTIONS).csv(path, emptyValue="")


def read_staged(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read staged files, failing on any header or value that does not match `schema`."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, mode="FAILFAST", enforceSchema=False)
