"""Reading the raw sales export: headered delimited text, every value kept as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "\ufeff"
#: Most rows of a written file.
FILE_ROWS = 500_000


def sniff_separator(first_line: str | None) -> str:
    """';' only when the header line has a ';' and no ','; otherwise ','."""
    if first_line is None:
        return ","
    return ";" if (";" in first_line and "," not in first_line) else ","


def clean_header(name: str) -> str:
    """Drop byte-order marks and surrounding white space from a column name."""
    return name.replace(BOM, "").strip()


def clean_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*[clean_header(c) for c in df.columns])


def read_sales_csv(spark: SparkSession, path: str, sep: str | None = None) -> DataFrame:
    """Read a file or folder of headered delimited text with every column as text.

    The separator is sniffed from the first line (one row fetched, no full pass). No type
    inference: inference costs a pass and would turn times into timestamps dated today. Empty
    fields are NULL; a malformed line keeps its row with NULLs where it cannot be read. Plain files stay
    splittable (no multi-line records), so the read parallelises by file block; gzipped ones by file.
    """
    if sep is None:
        try:
            first = spark.read.text(path).limit(1).collect()
            sep = sniff_separator(first[0][0] if first else None)
        except Exception:  # an unreadable first line falls back to ','
            sep = ","
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    df = clean_headers(df)
    return df.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])


def write_sales_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write sales rows as headered, fully quoted delimited text (for exchanges and tests).
    Values keep their surrounding spaces ('M ' and 'M' are different sizes). Files are gzipped, which
    takes a small part of the disk, and hold few enough rows to be read side by side."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("sep", sep)
        .option("quoteAll", True)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", FILE_ROWS)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
