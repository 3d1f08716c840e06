"""Backfill: parcels that only reached us in uploaded workbooks join the landed ones, and the shipper-months they touch are computed anew.

The landed table stays as it is.  What the workbooks add is kept beside it (table `added_parcels`), together with the shipper-month features
over both (table `customer_months`).  The two are published as one set, so a run that stops half-way changes neither."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import month_key
from ..session import ensure_checkpoint_dir
from ..sources.published import publish_tables, published_tables, read_published, shared_folder
from ..sources.tables import read_table
from .parcel_workbooks import PARCEL_ROW_COLUMNS, parcels_from_cells
from .parcels import FEATURE_COLUMNS, KEY, dated, month_features, parcels

MEASURED = ["package_id", "size_band", "size_sum_cm", "weight_kg", "dest_city", "area_type", "temperature", "cod", "time_slot", "outcome", "attempts"]


def parcels_to_add(workbook_rows: DataFrame, landed: DataFrame) -> DataFrame:
    """Workbook rows with a ship date and a shipper whose parcel is not known yet.

    A parcel is known if it has landed or stands in an earlier row (by file, then row).  Rows without a parcel code cannot be
    compared, so all of them count."""
    rows = workbook_rows.dropna(subset=["ship_date", "customer_id", "customer_name"])
    first = (rows.filter("package_id is not null").groupBy("package_id")
             .agg(F.min_by(F.struct(*PARCEL_ROW_COLUMNS), F.struct("file", "row_idx")).alias("row")).select("row.*"))
    known = landed.select("package_id").dropna().distinct()
    return first.join(known, "package_id", "left_anti").select(*PARCEL_ROW_COLUMNS).unionByName(rows.filter("package_id is null"))


def with_month(added: DataFrame) -> DataFrame:
    return added.withColumn("month", month_key("ship_date"))


def backfill_parcels(spark: SparkSession, landed: DataFrame, workbook_rows: DataFrame, root: str) -> DataFrame:
    """Merge typed workbook rows into the backfill kept at `root`.  Returns the shipper-months with added parcels.

    Rows of earlier workbooks stay, those of a workbook that comes again are replaced, and a parcel that has landed since is no
    longer added.  Only shipper-months that gain or lose an added row are computed anew; the rest of `customer_months` is kept as
    published.  Merging the same workbooks again gives the same tables."""
    ensure_checkpoint_dir(spark)
    rows, before = workbook_rows.select(*PARCEL_ROW_COLUMNS), None
    if published_tables(spark, root):
        before = read_published(spark, root, "added_parcels")
        rows = rows.unionByName(before.join(rows.select("file").distinct(), "file", "left_anti"))
    added = parcels_to_add(rows, landed).checkpoint()
    touched = with_month(added if before is None else added.unionByName(before)).select(*KEY).distinct()
    together = dated(landed).select(*KEY, *MEASURED).unionByName(with_month(added).select(*KEY, *MEASURED))

    def customer_months() -> DataFrame:
        if before is None:
            return month_features(together, "percent")
        kept = read_published(spark, root, "customer_months").join(touched, KEY, "left_anti")
        return kept.unionByName(month_features(together.join(touched, KEY, "left_semi"), "percent"))

    publish_tables(spark, root, {"added_parcels": lambda: added, "customer_months": customer_months})
    volume = with_month(read_published(spark, root, "added_parcels")).groupBy(*KEY).agg(F.count("package_id").alias("added_volume"))
    return read_published(spark, root, "customer_months").join(volume, KEY).select(*KEY, "added_volume", *FEATURE_COLUMNS)


def workbook_parcel_backfill(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Add the parcels of uploaded workbooks to the backfill kept at `root`, and return the shipper-months they touch.  Without a root,
    a new backfill begins."""
    return backfill_parcels(spark, parcels(spark, base_dir), parcels_from_cells(read_table(spark, base_dir, "parcel_cells")),
                            root or shared_folder(spark, f"parcel-backfill-{uuid.uuid4().hex}"))
