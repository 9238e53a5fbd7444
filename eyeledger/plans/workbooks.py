"""Store-by-period matrices from spreadsheets: unpivot to long rows, then trend them.

Spreadsheet exports put stores in rows and periods in columns. Year
matrices have headers ``2023``, ``2024``...; month matrices repeat the year
header, which spreadsheet readers rename ``2023``, ``2023.1``, ...
``2023.11`` (bare year = January, ``.N`` = month N + 1). Label, total and
filter-note rows and columns are skipped, and empty cells dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eyeledger.operators.clean import domestic_stores
from eyeledger.operators.measures import change_pct
from eyeledger.params import DEFAULTS
from eyeledger.plans.reviews import resolve_labels

# Row labels that are not stores: totals, header repeats and filter notes of the exports.
NON_STORE_LABEL = r"(?i)^\s*(suma|total|razem|sklep|salon|store|filtr.*|filter.*|uwaga.*)\s*$"


def year_month_header(header: Column) -> Column:
    """``YYYY`` as January and ``YYYY.N`` as month N + 1 (N from 1 to 11); NULL for anything else."""
    year = F.regexp_extract(header, r"^(\d{4})(\.(\d{1,2}))?$", 1)
    n = F.regexp_extract(header, r"^(\d{4})(\.(\d{1,2}))?$", 3)
    month = F.when(n == "", F.lit(1)).otherwise(n.try_cast("int") + 1)
    return F.when((year != "") & month.between(1, 12), F.make_date(year.cast("int"), month, F.lit(1)))


def _store_rows(long: DataFrame, label: str, exclude_labels: Sequence[str]) -> DataFrame:
    keep = F.col(label).isNotNull() & (F.trim(F.col(label)) != "") & ~F.col(label).rlike(NON_STORE_LABEL)
    if exclude_labels:
        keep = keep & ~F.col(label).isin(*exclude_labels)
    return long.filter(keep)


def melt(wide: DataFrame, label: str) -> DataFrame:
    """``(label, header, value)`` from a wide matrix whose other columns are periods."""
    periods = [c for c in wide.columns if c != label]
    return wide.select(
        F.col(label).alias("label"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("header"), F.col(f"`{c}`").cast("string").alias("value")) for c in periods])
        ).alias("cell"),
    ).select("label", "cell.header", "cell.value")


def unpivot_year_months(long: DataFrame, exclude_labels: Sequence[str] = ()) -> DataFrame:
    """``(store, month, value)`` of a store-by-month matrix in long ``(label, header, value)`` form."""
    rows = _store_rows(long, "label", exclude_labels).withColumn("period", year_month_header(F.col("header")))
    return rows.filter(F.col("period").isNotNull() & F.col("value").isNotNull()).select(
        F.trim("label").alias("store"), F.col("period").alias("month"), F.col("value").try_cast("double").alias("value")
    ).filter(F.col("value").isNotNull())


def lens_volume_unpivot(wide: DataFrame, label: str = "store", exclude_labels: Sequence[str] = ()) -> DataFrame:
    """Long ``(store, month, volume)`` rows of a wide store-by-month lens volume matrix."""
    return unpivot_year_months(melt(wide, label), exclude_labels).withColumnRenamed("value", "volume")


def period_start(kind: Column, header: Column) -> Column:
    """First day of a matrix column's period: a year in basket matrices, a month in lens matrices, else NULL."""
    year = F.regexp_extract(header, r"^(\d{4})(\.([1-9]|1[01]))?$", 1).try_cast("int")
    later = F.regexp_extract(header, r"^(\d{4})(\.([1-9]|1[01]))?$", 3)
    month = F.when(later == "", 1).when(kind == "lens", later.try_cast("int") + 1)
    return F.when(kind.isin("basket", "lens") & year.isNotNull() & month.isNotNull(), F.make_date(year, month, F.lit(1)))


def plain_number(text: Column) -> Column:
    """A decimal number as displayed, such as '1 044,25'; NULL for any other text."""
    bare = F.translate(F.regexp_replace(text, r"[\s\u00A0\u2007\u202F]", ""), ",", ".")
    return F.when(bare.rlike(r"^[+-]?\d+(\.\d+)?$"), bare.try_cast("double"))


def matrix_history(cells: DataFrame, stores: DataFrame, exclude: Sequence[str] = DEFAULTS.excluded_stores) -> DataFrame:
    """One value per kind, store and period from all matrices; the latest export that has one wins.

    Row 0 of a workbook holds its period headers, column 0 its store labels. Only cells with a value at a
    known store and period are merged, so blanks and texts never replace one.
    """
    cells = cells.distinct()
    headers = cells.filter("row_no = 0 AND col_no > 0").select("workbook_id", "col_no", period_start(F.col("kind"), F.col("cell")).alias("period"))
    labels = cells.filter("row_no > 0 AND col_no = 0").select("workbook_id", "row_no", F.col("cell").alias("label"))
    known = domestic_stores(stores, exclude).select("pos_code")
    resolved = resolve_labels(labels.filter("label IS NOT NULL"), stores).join(known, "pos_code")
    rows = labels.join(resolved, "label").select("workbook_id", "row_no", F.col("pos_code").alias("pos"))
    values = cells.filter("row_no > 0 AND col_no > 0").withColumn("value", plain_number(F.col("cell"))).filter("value IS NOT NULL")
    placed = values.join(headers.filter("period IS NOT NULL"), ["workbook_id", "col_no"]).join(rows, ["workbook_id", "row_no"])
    latest = F.max(F.struct("exported_on", "workbook_id", "row_no", "col_no", "value"))
    merged = placed.groupBy("kind", "pos", "period").agg(latest.alias("latest"), F.count_distinct("workbook_id").alias("workbooks"))
    return merged.select("kind", "pos", "period", "latest.value", "latest.exported_on", "workbooks")


def basket_lens_trends(history: DataFrame) -> DataFrame:
    """Basket value per store and year, and lens volume per store and month, with the change in percent
    from the year or month before."""
    step = F.when(F.col("kind") == "basket", 12).otherwise(1)
    before = history.select("kind", "pos", F.add_months("period", step).alias("period"), F.col("value").alias("before"))
    measure = F.when(F.col("kind") == "basket", "basket_value").otherwise("lens_volume")
    return history.join(before, ["kind", "pos", "period"], "left").select(
        measure.alias("measure"), "pos", "period", "value", change_pct("value", "before").alias("change_pct")
    )


def ingest_workbooks(cells: DataFrame, exclude_labels: Sequence[str] = ()) -> DataFrame:
    """Workbook cells to ``(path, sheet, store, month, value)`` rows of their store-by-month matrices."""
    from eyeledger.sources.files import workbook_matrix

    m = workbook_matrix(cells)
    rows = _store_rows(m, "label", exclude_labels).withColumn("month", year_month_header(F.col("header")))
    return rows.filter(F.col("month").isNotNull() & F.col("value").isNotNull()).select(
        "path", "sheet", F.trim("label").alias("store"), "month", F.col("value").try_cast("double").alias("value")
    )
