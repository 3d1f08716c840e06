"""Top-k reports against a brute-force ranking of the full detail they are drawn from."""

import pytest

from table_checks import data_dir
from depotlens.plans import slotting


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reslot_top_moves_match_brute_force(spark, scale):
    base = data_dir(scale)
    detail = slotting.percentile_reslot(spark, base).toPandas()
    moved = detail[detail["saved"] > 0].sort_values(["upload_id", "saved", "sku_id"], ascending=[True, False, True])
    want = []
    for upload, grp in moved.groupby("upload_id", sort=False):
        for rank, sku in enumerate(grp["sku_id"].head(10), start=1):
            want.append((upload, rank, sku, rank <= 3))
    got = [(r["upload_id"], r["move_rank"], r["sku_id"], r["in_short_list"])
           for r in slotting.reslot_top_moves(spark, base).collect()]
    assert sorted(got) == sorted(want)
