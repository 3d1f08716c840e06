"""Tables kept current by merging batches."""

import os

from pyspark.sql import functions as F

from depotlens.plans.parcels import customer_month_features_percent
from depotlens.plans.sku_master import upsert_sku_master
from depotlens.plans.sku_sheets import sku_lines
from depotlens.sources.tables import read_table
from table_checks import data_dir


def test_sku_master_is_the_same_in_any_batches(spark, tmp_path):
    lines = sku_lines(spark, data_dir("sf0.001"), keep=("loaded_at",))
    early = F.pmod(F.hash("upload_id"), F.lit(2)) == 0
    root = str(tmp_path / "master")
    for batch in (lines.filter(~early), lines.filter(early), lines.filter(~early)):
        merged = upsert_sku_master(spark, batch, root)
    whole = upsert_sku_master(spark, lines, str(tmp_path / "whole"))
    assert sorted(map(str, merged.collect())) == sorted(map(str, whole.collect()))
    assert whole.count() == lines.select("warehouse_id", "sku_id").distinct().count()
