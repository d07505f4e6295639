"""Distributed forward fill that avoids sorting the whole table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 14


def forward_fill(
    rows: DataFrame,
    columns: Sequence[str],
    order_column: str,
    *,
    within: Sequence[str] = (),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Replace each null in ``columns`` with the last preceding non-null value by ``order_column``.

    ``order_column`` is an integer column, unique in each ``within`` group; values never cross
    groups. Its range is split into blocks of ``block_rows``, each filled in its own window
    partition. The values carried into a block come from recursively forward-filling the last values
    of all blocks, so no window partition exceeds one block, however long a null run or group is.
    """
    block_id = F.call_function("div", F.col(order_column), F.lit(block_rows))

    def build_block_key(block_number: Column) -> Column:
        """Build a single key for the window and the join so that they share one shuffle."""
        return F.struct(*within, block_number.alias("_number")).alias("_block")

    def fill_level(
        level_rows: DataFrame, max_abs_position: int, frame_end: int
    ) -> DataFrame:
        block_window = Window.partitionBy("_block").orderBy(order_column)
        preceding_window = block_window.rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        filled = level_rows.select("*", build_block_key(block_id)).withColumns(
            {
                name: F.last(name, ignorenulls=True).over(preceding_window)
                for name in columns
            }
        )
        if max_abs_position < block_rows:
            return filled.drop("_block")

        last_values = level_rows.groupBy(*within, block_id.alias(order_column)).agg(
            *(_last_non_null(name, order_column) for name in columns)
        )
        carried_values = fill_level(
            last_values, max_abs_position // block_rows, frame_end=-1
        ).select(
            build_block_key(F.col(order_column)),
            *(F.col(name).alias(f"_above_{name}") for name in columns),
        )
        return (
            filled.join(carried_values, "_block", "left")
            .withColumns({name: F.coalesce(name, f"_above_{name}") for name in columns})
            .select(*level_rows.columns)
        )

    min_position, max_position = rows.agg(
        F.min(order_column), F.max(order_column)
    ).first()
    return fill_level(
        rows,
        max_abs_position=max(-(min_position or 0), max_position or 0),
        frame_end=Window.currentRow,
    )


def _last_non_null(column: str, order_column: str) -> Column:
    return F.max_by(
        column, F.when(F.col(column).isNotNull(), F.col(order_column))
    ).alias(column)
