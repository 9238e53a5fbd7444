"""Reading the landed tables.

Each landed table is one Parquet dataset ``<root>/<name>.parquet``. The
root is any Hadoop path (local folder, HDFS, object store); nothing here
lists or copies files on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eyeledger.sources.schemas import LANDED


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    if name not in LANDED:
        raise KeyError(f"unknown landed table {name!r}")
    return spark.read.schema(LANDED[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Landed:
    """Lazy handles on the landed tables under one root folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def bookings(self) -> DataFrame:
        return self.table("exam_bookings")

    @property
    def lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def customers(self) -> DataFrame:
        return self.table("customer_profiles")

    @property
    def footfall(self) -> DataFrame:
        return self.table("footfall")

    @property
    def phone_orders(self) -> DataFrame:
        return self.table("phone_orders")

    @property
    def ad_days(self) -> DataFrame:
        return self.table("ad_campaign_days")

    @property
    def ad_regions(self) -> DataFrame:
        return self.table("ad_region_spend")

    @property
    def region_cities(self) -> DataFrame:
        return self.table("region_cities")

    @property
    def search_terms(self) -> DataFrame:
        return self.table("search_terms")

    @property
    def reviews(self) -> DataFrame:
        return self.table("store_reviews")

    @property
    def stores(self) -> DataFrame:
        return self.table("store_directory")

    @property
    def sheet_cells(self) -> DataFrame:
        return self.table("sheet_cells")

    @property
    def zip_centroids(self) -> DataFrame:
        return self.table("zip_centroids")


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a file stream with its declared schema.

    A table stored as a folder of files is streamed as that folder; a table
    stored as one file is streamed from its parent folder filtered to its
    name, since a stream source must be a folder.
    """
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(LANDED[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def fingerprint(spark: SparkSession, root: str, names: list[str]) -> str:
    """A digest of the files behind some landed tables: paths, sizes and modification times.

    Only file-system metadata is listed (on the driver, no data is read), so
    a stored intermediate result can be reused exactly while its inputs are
    unchanged.
    """
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for name in sorted(names):
        p = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        fs = p.getFileSystem(conf)
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            entries.append(f"{f.getPath().toString()}|{f.getLen()}|{f.getModificationTime()}")
    return hashlib.md5("\n".join(sorted(entries)).encode("utf-8")).hexdigest()
