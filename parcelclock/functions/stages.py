"""Column expressions over the delay quantities of the handling stages."""

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelclock.layout import STAGE_PRECEDENCE, STAGE_QUANTITIES, STAGES, Stage

NO_STAGE = "none"


def stage_total(stages: Sequence[Stage] = STAGES) -> Column:
    """Sum a row's stage quantities, treating nulls as 0."""
    return reduce(operator.add, (F.coalesce(stage.qty, F.lit(0)) for stage in stages))


def share_percent(quantity: Column, total: Column) -> Column:
    """Return ``quantity`` as a percentage of ``total``.

    A zero total yields NaN or infinity instead of raising an error.
    """
    return F.when(total != 0, quantity / total * 100).otherwise(quantity * math.inf)


def dominant_quantity() -> Column:
    """Return a row's largest stage quantity, or null if none is positive."""
    max_qty = F.greatest(*STAGE_QUANTITIES)
    return F.when(max_qty > 0, max_qty)


def dominant_stage() -> Column:
    """Return the stage with the largest positive quantity; ties go to the earlier stage."""
    max_qty = dominant_quantity()
    return F.coalesce(
        *(F.when(F.col(stage.qty) == max_qty, stage.name) for stage in STAGES)
    )


def named_stage(text: Column) -> Column:
    """Return the stage whose keyword appears in ``text``, or null if none matches.

    Multiple matches are resolved by ``STAGE_PRECEDENCE``, not by position in the text.
    """
    keywords = {stage.name: stage.keyword for stage in STAGES}
    return F.coalesce(
        *(F.when(text.contains(keywords[name]), name) for name in STAGE_PRECEDENCE)
    )


def fill_missing_stage(stage: Column) -> Column:
    """Replace a null stage name with ``NO_STAGE``, the label used in aggregations."""
    return F.coalesce(stage, F.lit(NO_STAGE))


def value_for_stage(
    name_col: Column,
    value_fn: Callable[[Stage], Column],
    stages: Sequence[Stage] = STAGES,
) -> Column:
    """Return ``value_fn`` for the stage named in ``name_col``, or null if no stage matches."""
    return F.coalesce(
        *(F.when(name_col == stage.name, value_fn(stage)) for stage in stages)
    )


def unpivot_stages(**value_fns: Callable[[Stage], Column]) -> Column:
    """Unpivot to one row per stage, with a ``stage`` column and one column per keyword argument."""
    stage_structs = [
        F.struct(
            F.lit(stage.name).alias("stage"),
            *(value_fn(stage).alias(name) for name, value_fn in value_fns.items()),
        )
        for stage in STAGES
    ]
    return F.inline(F.array(*stage_structs))


def stage_quantity(stage: Stage) -> Column:
    """Return the stage's quantity column."""
    return F.col(stage.qty)


def stage_shares() -> Column:
    """Generate one ``stage, qty, share`` row per stage; the share is null if the total is 0."""
    total = stage_total()
    return unpivot_stages(
        qty=stage_quantity, share=lambda stage: F.try_divide(stage.qty, total)
    )
