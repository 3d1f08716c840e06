"""Exact medians of many columns at once, without sorting the rows or multiplying them by the number of columns.

Approximate percentiles put a narrow bracket around the middle of each column.  Rows below and inside it are then counted, so that
only the values inside the bracket have to be put in order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

ACCURACY = 10_000
MARGIN = 3 / ACCURACY  # approximate ranks are wrong by 1 / ACCURACY of the rows at most
NARROWINGS = 2


def column_medians(df: DataFrame, columns: Sequence[str], in_order: int = 100_000) -> dict[str, float | None]:
    """Median of each numeric column (mean of the two middle values for an even count); nulls don't count, None without any value.

    Brackets are narrowed while they hold more than `in_order` rows, each time to about a 1,600th."""
    values = df.select(*[F.col(c).cast("double").alias(f"v{k}") for k, c in enumerate(columns)])

    def one_row(found: dict) -> Row:
        return values.agg(*[column.alias(name) for name, column in found.items()]).first()

    names = values.columns
    if not names:
        return {}
    size = one_row({f"{part}_{v}": f(v) for v in names for part, f in (("n", F.count), ("low", F.min), ("high", F.max))})
    middle = {v: ((size[f"n_{v}"] - 1) // 2, size[f"n_{v}"] // 2) for v in names if size[f"n_{v}"]}
    bracket = {v: (size[f"low_{v}"], size[f"high_{v}"]) for v in middle}
    below, inside = dict.fromkeys(middle, 0), {v: size[f"n_{v}"] for v in middle}
    for _ in range(NARROWINGS):
        wide = [v for v in middle if inside[v] > in_order and bracket[v][0] < bracket[v][1]]
        if not wide:
            break
        at = {v: (middle[v][0] - below[v]) / inside[v] for v in wide}
        closer = one_row({v: F.percentile_approx(F.when(F.col(v).between(*bracket[v]), F.col(v)), [max(0.0, at[v] - MARGIN), min(1.0, at[v] + MARGIN)], ACCURACY)
                          for v in wide})
        rows = one_row({f"{part}_{v}": F.count_if(test) for v in wide
                        for part, test in (("below", F.col(v) < closer[v][0]), ("inside", F.col(v).between(*closer[v])))})
        for v in wide:
            if rows[f"below_{v}"] <= middle[v][0] and middle[v][1] < rows[f"below_{v}"] + rows[f"inside_{v}"]:
                bracket[v], below[v], inside[v] = tuple(closer[v]), rows[f"below_{v}"], rows[f"inside_{v}"]
    values = values.select(*[F.when(F.col(v).between(*bracket[v]), F.col(v)).alias(v) for v in middle])
    place = lambda v, rank: F.expr(f"percentile_disc({(rank - below[v] + 0.5) / inside[v]!r}D) within group (order by {v})")
    found = one_row({f"{side}_{v}": place(v, rank) for v in middle for side, rank in zip(("first", "second"), middle[v])}) if middle else {}
    return {c: found[f"first_{v}"] + 0.5 * (found[f"second_{v}"] - found[f"first_{v}"]) if v in middle else None for c, v in zip(columns, names)}
