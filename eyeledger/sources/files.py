"""File sources: the UTF-16 regional ad cost report and spreadsheet workbooks.

Workbooks (``.xlsx``) have no Spark source. They are read with the
``binaryFile`` source, one task per file, and each task unzips its
workbook and reads the sheet XML with the standard library inside
``mapInPandas``. The task emits cells as long rows; matrices are then
reshaped with Spark joins, so no workbook content passes the driver.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# The workbook parser runs in Python workers; ship it by value so workers need no install of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Columns of the regional ad cost report, as exported.
AD_REPORT_SCHEMA = StructType(
    [
        StructField("Region", StringType(), True),
        StructField("Month", StringType(), True),
        StructField("Conversions", DoubleType(), True),
        StructField("Cost", StringType(), True),
        StructField("Cost / conv.", StringType(), True),
    ]
)


def read_ad_report(spark: SparkSession, path: str) -> DataFrame:
    """Typed ``(region, month, conversions, cost, cost_per_conversion)`` rows of a UTF-16 CSV report.

    ``multiLine`` makes Spark decode the whole file with its charset; an
    empty month marks a 90-day total row.
    """
    raw = (
        spark.read.option("header", True)
        .option("encoding", "UTF-16")
        .option("multiLine", True)
        .schema(AD_REPORT_SCHEMA)
        .csv(path)
    )
    return raw.select(
        F.trim("Region").alias("region"),
        F.when(F.col("Month").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.col("Month").try_cast("date")).alias("month"),
        F.col("Conversions").alias("conversions"),
        F.regexp_replace("Cost", ",", "").try_cast("decimal(18,2)").alias("cost"),
        F.regexp_replace(F.col("`Cost / conv.`"), ",", "").try_cast("decimal(18,2)").alias("cost_per_conversion"),
    )


# Holds the text of a record that doesn't fit the declared schema; NULL in good rows.
BROKEN = "_broken"


def with_broken(schema: StructType) -> StructType:
    """``schema`` with a last column for the text of records that don't fit it."""
    return StructType([*schema.fields, StructField(BROKEN, StringType())])


def read_csv(
    spark: SparkSession, path: str, schema: StructType, sep: str = ",", encoding: str = "UTF-8", multi_line: bool = False
) -> DataFrame:
    """A delimited export with a header row, read with a declared schema (never inferred).

    ``multi_line`` allows line breaks inside quoted values, at the price of one task per file. A
    schema from :func:`with_broken` keeps records with missing, extra or mistyped fields.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
    if multi_line:
        reader = reader.option("multiLine", True).option("escape", '"').option("lineSep", "\n")
    elif encoding.upper() != "UTF-8":
        # Non-UTF-8 charsets are decoded per file, not per line split.
        reader = reader.option("multiLine", True)
    return reader.option("columnNameOfCorruptRecord", BROKEN).schema(schema).csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """JSON files (one document per file, or one per line) with a declared schema.

    A schema from :func:`with_broken` keeps documents that are no JSON or hold mistyped fields.
    """
    return spark.read.option("multiLine", multi_line).option("columnNameOfCorruptRecord", BROKEN).schema(schema).json(path)


CELL_SCHEMA = "path string, sheet string, row int, col int, value string"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _cells(path: str, content: bytes) -> Iterator[tuple]:
    """Cells of every sheet of one workbook: (path, sheet, row, col, text)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]
        sheets = sorted(n for n in z.namelist() if n.startswith("xl/worksheets/sheet") and n.endswith(".xml"))
        for name in sheets:
            sheet = name.rsplit("/", 1)[-1][: -len(".xml")]
            root = ElementTree.fromstring(z.read(name))
            for row in root.iter(f"{{{_NS['m']}}}row"):
                for c in row.findall("m:c", _NS):
                    ref = c.get("r")
                    kind = c.get("t")
                    if kind == "inlineStr":
                        node = c.find("m:is/m:t", _NS)
                        text = node.text if node is not None else None
                    else:
                        node = c.find("m:v", _NS)
                        text = node.text if node is not None else None
                        if kind == "s" and text is not None:
                            text = shared[int(text)]
                    r = int(re.search(r"\d+", ref).group(0))
                    yield (path, sheet, r, _col_index(ref), text)


def _explode_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [cell for path, content in zip(batch["path"], batch["content"]) for cell in _cells(path, content)]
        yield pd.DataFrame(rows, columns=["path", "sheet", "row", "col", "value"])


def read_workbook_cells(spark: SparkSession, pattern: str) -> DataFrame:
    """Every cell of every workbook matching ``pattern``, as ``(path, sheet, row, col, value)``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(pattern).select("path", "content")
    return files.mapInPandas(_explode_workbooks, CELL_SCHEMA)


def workbook_matrix(cells: DataFrame) -> DataFrame:
    """Matrix cells as ``(path, sheet, label, header, value)``: row 1 holds headers, column 1 row labels."""
    headers = cells.filter((F.col("row") == 1) & (F.col("col") > 1)).select(
        "path", "sheet", "col", F.col("value").alias("header")
    )
    labels = cells.filter((F.col("row") > 1) & (F.col("col") == 1)).select(
        "path", "sheet", "row", F.col("value").alias("label")
    )
    body = cells.filter((F.col("row") > 1) & (F.col("col") > 1))
    return body.join(headers, ["path", "sheet", "col"], "inner").join(labels, ["path", "sheet", "row"], "inner").select(
        "path", "sheet", "label", "header", "value"
    )
