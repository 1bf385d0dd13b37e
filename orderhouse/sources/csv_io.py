"""CSV export and import that round-trip values exactly.

Spark's CSV defaults lose information: the writer trims leading and trailing
white space, timestamps drop microseconds, and an empty string and NULL are
only kept apart when the empty value is quoted.  These options keep every
value: NULL is written as an empty field, an empty string as ``""``, padding
survives, quotes and line breaks are escaped, and records may span lines on
the way back in.

One limit is inherent to CSV: a row whose every field is NULL is written as a
blank line, which readers skip.  Clean orders never have one (their order
time is always set).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Other programs leave out a zero fraction or seconds, or write a T in between.
READ_TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd[ ]['T']HH:mm[:ss][.SSSSSS]"

# On reading, the parser hands an unquoted empty field over as this marker
# and a quoted empty field as ''.  Spark turns a field equal to its null value
# into NULL, so with this marker only unquoted empty fields become NULL; a data
# value would have to equal the marker exactly to be misread.
_READ_NULL_MARKER = "\u0000\u2400null\u2400\u0000"

_COMMON = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV files with a header row."""
    (
        df.write.mode("errorifexists")
        .options(**_COMMON)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("quoteAll", "false")
        .csv(path)
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """The column names in the header row."""
    return spark.read.options(**_COMMON).option("multiLine", "true").csv(path).columns


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether any quoted value spans lines.  The line on which one starts is the
    first with an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with a declared schema;
    a malformed value fails the read.  Large files are split among tasks unless
    quoted values span lines: Spark then reads each file in one task."""
    return (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("emptyValue", "")
        .option("nullValue", _READ_NULL_MARKER)
        .option("timestampNTZFormat", READ_TIMESTAMP_NTZ_FORMAT)
        .option("multiLine", str(has_line_breaks(spark, path)).lower())
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
