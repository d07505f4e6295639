"""Row-level validation rules for the exports. None of them requires a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelclock.functions.dates import is_invalid_date
from parcelclock.functions.stages import stage_quantity
from parcelclock.layout import STAGE_QUANTITIES, STAGES, Stage

_NUM_WORST_STAGES = 3


def perf_validation_rules() -> dict[str, Column]:
    """Return the conditions that make a route performance row invalid, keyed by rule name."""
    out_of_range = ~F.col("attainment_pct").between(0, 100)
    return _common_validation_rules(F.col("impact_qty")) | {
        "rate_out_of_range": out_of_range
    }


def delay_validation_rules() -> dict[str, Column]:
    """Return the conditions that make a stage delay row invalid, keyed by rule name."""
    all_quantities_null = F.coalesce(*STAGE_QUANTITIES).isNull()
    min_count = F.least("missed_qty", *STAGE_QUANTITIES)
    return _common_validation_rules(min_count) | {
        "no_stage_figures": all_quantities_null
    }


def split_valid_invalid(
    df: DataFrame, rules: dict[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows and invalid rows with their failed rules as sorted ``reasons``."""
    violations = [F.when(rules[name], name) for name in sorted(rules)]
    is_invalid = F.coalesce(*violations).isNotNull()
    reasons = F.array_compact(F.array(*violations))
    return df.filter(~is_invalid), df.filter(is_invalid).withColumn("reasons", reasons)


def find_worst_stage_mismatches(delay: DataFrame) -> DataFrame:
    """Find rows whose ``top3_stages`` text does not match their stage quantities."""
    text = F.col("top3_stages")
    stated = _sort_stages_by(lambda stage: F.instr(text, stage.keyword), ascending=True)
    measured = F.slice(
        _sort_stages_by(stage_quantity, ascending=False), 1, _NUM_WORST_STAGES
    )
    rankings = delay.filter(text.isNotNull()).select(
        "row_no", stated.alias("stated"), measured.alias("measured")
    )
    same_stages = F.sort_array("stated") == F.sort_array("measured")
    return rankings.filter(F.col("stated") != F.col("measured")).withColumn(
        "same_stages", same_stages
    )


def _common_validation_rules(min_count: Column) -> dict[str, Column]:
    route = F.col("route")
    return {
        "missing_date": F.col("dt").isNull(),
        "unreadable_date": is_invalid_date(F.col("dt")),
        "missing_route": route.isNull() | (route == ""),
        "padded_route": route.startswith(" ") | route.endswith(" "),
        "negative_count": min_count < 0,
    }


def _sort_stages_by(get_value: Callable[[Stage], Column], ascending: bool) -> Column:
    """Return the names of stages with a positive value, sorted by it; ties keep stage order.

    Each sort key is packed as ``value * base + index``, since integers sort much faster than structs.
    """
    base = len(STAGES)
    stages = STAGES if ascending else STAGES[::-1]
    keys = F.array(
        *(
            get_value(stage).cast("bigint") * base + index
            for index, stage in enumerate(stages)
        )
    )
    sorted_keys = F.sort_array(F.filter(keys, lambda key: key >= base), ascending)
    stage_names = F.lit([stage.name for stage in stages])
    return F.transform(
        sorted_keys, lambda key: F.get(stage_names, (key % base).cast("int"))
    )
