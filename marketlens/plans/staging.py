"""Staging: typed, cleaned copies of the raw extracts.

Staging keeps every row, repeats included, and adds no keys. Timestamps are
parsed strictly (bad text becomes NULL, the row stays); product categories and
measures are filled; rows of order lines, payments and reviews that lack a
required number go to a quarantine table instead of staging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import parse_timestamp
from marketlens.schemas import RAW_TABLES, RAW_TIMESTAMPS, REQUIRED_NUMBERS
from marketlens.sources.raw import ORDINAL_FILE, ORDINAL_ROW, RawTables

PRODUCT_MEASURES = ("product_name_lenght", "product_description_lenght",
                    "product_photos_qty", "product_weight_g", "product_length_cm",
                    "product_height_cm", "product_width_cm")
UNKNOWN = "unknown"
# Staged reviews keep their raw timestamp texts under this prefix: the choice
# between reviews sharing an id compares the texts, not the parsed times.
RAW_TEXT_PREFIX = "_text_"


class StagedTables:
    """Typed staging tables (and the quarantined rows), staged on first use."""

    def __init__(self, raw: RawTables):
        self._raw = raw
        self._tables: dict[str, DataFrame] = {}
        self._rejected: dict[str, DataFrame] = {}

    def _stage(self, table: str) -> None:
        df = self._raw.table(table)
        if table in REQUIRED_NUMBERS:
            bad = _missing_required(table)
            self._rejected[table] = df.where(bad)
            df = df.where(~bad)
        if table == "mkt_reviews":
            df = df.withColumns({RAW_TEXT_PREFIX + c: F.col(c)
                                 for c in RAW_TIMESTAMPS["mkt_reviews"]})
        df = _parse_times(df, table)
        if table == "mkt_products":
            df = stage_products(df)
        elif table == "mkt_geolocation":
            df = stage_geolocation(df)
        self._tables[table] = df

    def raw_table(self, table: str) -> DataFrame:
        """The staged form of raw extract ``table``."""
        if table not in self._tables:
            self._stage(table)
        return self._tables[table]

    def __getattr__(self, name: str) -> DataFrame:
        if name in _RAW_OF:
            return self.raw_table(_RAW_OF[name])
        raise AttributeError(name)

    @property
    def rejected(self) -> dict[str, DataFrame]:
        """Quarantined rows of the tables with required numbers."""
        for table in REQUIRED_NUMBERS:
            self.raw_table(table)
        return {t: self._rejected[t] for t in REQUIRED_NUMBERS}


# Staging table name of each raw extract.
STAGING_NAMES = {
    "mkt_customers": "customers", "mkt_sellers": "sellers", "mkt_products": "products",
    "category_translation": "translation", "mkt_orders": "orders",
    "mkt_order_items": "order_items", "mkt_payments": "payments",
    "mkt_reviews": "reviews", "mkt_geolocation": "geolocation",
}
_RAW_OF = {name: table for table, name in STAGING_NAMES.items()}


def _missing_required(table: str) -> Column:
    cols = REQUIRED_NUMBERS.get(table, ())
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _parse_times(df: DataFrame, table: str) -> DataFrame:
    return df.withColumns({c: parse_timestamp(c) for c in RAW_TIMESTAMPS.get(table, ())})


def stage_products(products: DataFrame) -> DataFrame:
    """Fill a NULL category with 'unknown' and NULL measures with 0; rename the
    two misspelt '_lenght' columns to '_length'."""
    cols = [F.col("product_id"),
            F.coalesce(F.col("product_category_name"), F.lit(UNKNOWN))
            .alias("product_category_name")]
    for m in PRODUCT_MEASURES:
        cols.append(F.coalesce(F.col(m), F.lit(0)).cast("int")
                    .alias(m.replace("_lenght", "_length")))
    return products.select(*cols)


def stage_geolocation(geo: DataFrame) -> DataFrame:
    """Cast coordinates to decimal(10,8) / decimal(11,8), rounding half up."""
    cols = [F.col("geolocation_zip_code_prefix"),
            F.round(F.col("geolocation_lat"), 8).cast("decimal(10,8)").alias("geolocation_lat"),
            F.round(F.col("geolocation_lng"), 8).cast("decimal(11,8)").alias("geolocation_lng"),
            F.col("geolocation_city"), F.col("geolocation_state")]
    cols += [c for c in (ORDINAL_FILE, ORDINAL_ROW) if c in geo.columns]
    return geo.select(*cols)


def stage(raw: RawTables) -> StagedTables:
    """Lazily stage all nine extracts."""
    return StagedTables(raw)


def staging_summary(raw: RawTables) -> DataFrame:
    """Per raw table: rows read, staged and rejected, and timestamp texts made NULL."""
    parts = []
    for table in RAW_TABLES:
        df = raw.table(table)
        bad_ts = F.lit(0)
        for c in RAW_TIMESTAMPS.get(table, ()):
            bad_ts = bad_ts + (F.col(c).isNotNull() & parse_timestamp(c).isNull()).cast("long")
        rejected = _missing_required(table)
        parts.append(df.agg(
            F.lit(table).alias("table_name"),
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(~rejected).alias("rows_staged"),
            F.count_if(rejected).alias("rows_rejected"),
            F.coalesce(F.sum(F.when(~rejected, bad_ts)), F.lit(0)).cast("long")
            .alias("bad_timestamps")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_staging(staged: StagedTables, root: str, mode: str = "overwrite") -> None:
    """Write the typed staging tables and the quarantine tables as Parquet."""
    for table, name in STAGING_NAMES.items():
        df = getattr(staged, name)
        df = df.drop(*[c for c in df.columns if c.startswith("_")])
        df.write.mode(mode).parquet(f"{root}/staging/{name}")
    for table, df in staged.rejected.items():
        df.write.mode(mode).parquet(f"{root}/quarantine/{STAGING_NAMES[table]}")


def stage_raw_files(raw: RawTables, out_root: str) -> DataFrame:
    """Stage the raw extracts into ``out_root`` and report the counts."""
    write_staging(stage(raw), out_root)
    return staging_summary(raw)
