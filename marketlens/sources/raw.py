"""Read the nine raw marketplace extracts with declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schemas import RAW_SCHEMAS, RAW_TABLES

# Columns that record where a row sat in its source: file, then position.
ORDINAL_FILE = "_src_file"
ORDINAL_ROW = "_src_row"


def read_raw_table(spark: SparkSession, root: str, table: str,
                   with_ordinal: bool = False) -> DataFrame:
    """Read ``{root}/{table}.parquet`` with the table's declared schema.

    ``with_ordinal`` adds the source file path and the row's position within
    that file (Parquet's ``_metadata.row_index``), so "first row in table
    order" is decided without a sort over the whole table.
    """
    df = spark.read.schema(RAW_SCHEMAS[table]).parquet(f"{root}/{table}.parquet")
    if with_ordinal:
        df = df.select("*", F.col("_metadata.file_path").alias(ORDINAL_FILE),
                       F.col("_metadata.row_index").alias(ORDINAL_ROW))
    return df


def read_raw_csv(spark: SparkSession, path: str, table: str,
                 with_ordinal: bool = False) -> DataFrame:
    """Read one headered CSV extract: all text first, then cast by name.

    Only empty fields are NULL; zip prefixes stay text with their leading
    zeros; quoted fields may hold line breaks and doubled quotes. Integer
    columns are cast through double so '40.0' reads as 40.
    """
    df = (spark.read.option("header", True).option("multiLine", True)
          .option("escape", '"').option("inferSchema", False)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    cols = []
    for field in RAW_SCHEMAS[table].fields:
        c = F.col(f"`{field.name}`")
        if field.dataType.typeName() == "integer":
            c = c.try_cast("double").cast("int")
        elif field.dataType.typeName() != "string":
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    if with_ordinal:
        cols += [F.col("_metadata.file_path").alias(ORDINAL_FILE),
                 F.monotonically_increasing_id().alias(ORDINAL_ROW)]
    return df.select(*cols)


class RawTables:
    """The nine raw extracts as DataFrames, each opened on first use.

    ``source`` maps a table name to its DataFrame, or is a function opening it.
    """

    def __init__(self, source: Mapping[str, DataFrame] | Callable[[str], DataFrame]):
        self._source = source
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise KeyError(name)
        if name not in self._tables:
            src = self._source
            self._tables[name] = src[name] if isinstance(src, Mapping) else src(name)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.table(name)
        raise AttributeError(name)

    def with_tables(self, **tables: DataFrame) -> RawTables:
        """The same extracts with some tables replaced."""
        return RawTables(lambda name: tables[name] if name in tables else self.table(name))


def read_raw(spark: SparkSession, root: str) -> RawTables:
    """All nine raw extracts from Parquet files ``{root}/{table}.parquet``.

    Geolocation carries its source ordinal (see ``read_raw_table``).
    """
    return RawTables(lambda t: read_raw_table(spark, root, t,
                                              with_ordinal=(t == "mkt_geolocation")))


def read_raw_csv_tables(spark: SparkSession, paths: Mapping[str, str]) -> RawTables:
    """All nine raw extracts from headered CSV files; ``paths`` maps each
    table name to its file or folder. Geolocation carries its source ordinal."""
    return RawTables(lambda t: read_raw_csv(spark, paths[t], t,
                                            with_ordinal=(t == "mkt_geolocation")))
