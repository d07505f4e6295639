"""Forward-fill the merged cells of the manually entered action plan.

A problem has one row per action, and cells merged across those rows are read as null in all but
the first. The *filled plan* replaces each null with the last non-null value in its column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelclock.functions.dates import parse_date
from parcelclock.functions.stages import named_stage
from parcelclock.layout import PLAN_FIELDS, STANDARD_LAYOUT, Layout, names
from parcelclock.operators.fill import forward_fill
from parcelclock.runtime import checkpoint


def fill_plan(
    plan: DataFrame, layout: Layout = STANDARD_LAYOUT, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill the plan, parse ``dt`` and add ``stage``, the stage reported as the cause.

    Dates are parsed after filling, so an invalid date string is propagated and then becomes null.
    """
    columns = names(layout.plan_fields)
    filled = forward_fill(
        plan.select(*group_keys, "row_no", *columns),
        columns,
        "row_no",
        within=group_keys,
    )
    stage = named_stage(F.col("core_stage"))
    return filled.withColumns({"dt": parse_date(F.col("dt")), "stage": stage})


def find_fill_leaks(plan: DataFrame) -> DataFrame:
    """Find null cells that would be forward-filled from a different problem.

    A problem starts at each row with a non-null route. Source row numbers are filled instead of
    the values, so long text columns are never shuffled.
    """
    checked_columns = [
        name for name in names(PLAN_FIELDS) if name not in ("province", "route")
    ]
    non_null_flags = plan.select(
        "row_no",
        "province",
        F.when(F.col("route").isNotNull(), F.col("row_no")).alias("problem_start"),
        *(F.col(name).isNotNull().alias(name) for name in checked_columns),
    )
    row_ref = F.struct("row_no", "province")
    source_refs = forward_fill(
        non_null_flags, ["province", "problem_start"], "row_no"
    ).withColumns({name: F.when(F.col(name), row_ref) for name in checked_columns})
    cells = forward_fill(checkpoint(source_refs), checked_columns, "row_no").unpivot(
        ["row_no", "province", "problem_start"],
        checked_columns,
        "column_name",
        "supplier",
    )
    return cells.filter(F.col("supplier.row_no") < F.col("problem_start")).select(
        "row_no",
        "column_name",
        F.col("supplier.row_no").alias("from_row_no"),
        (~F.col("supplier.province").eqNullSafe(F.col("province"))).alias(
            "crosses_province"
        ),
    )
