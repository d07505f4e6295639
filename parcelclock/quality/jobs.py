"""Jobs that audit the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelclock.quality import coverage, loose_dates, rules
from parcelclock.sinks.releases import VersionedOutput
from parcelclock.sources.tables import TableReader


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which dates each period export covers, and therefore which the period report drops.

    Returns one row per valid date, with each export's row count and distinct route count.
    """
    tables = TableReader(spark, data_dir)
    return coverage.rows_per_date(tables.read("route_perf"), tables.read("stage_delay"))


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date and route join keys for which reports drop or duplicate rows.

    Returns one row per unmatched or duplicate key, with the number of report rows it produces.
    """
    tables = TableReader(spark, data_dir)
    return coverage.unpaired_keys(tables.read("route_perf"), tables.read("stage_delay"))


def date_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the date formats of every input to show which values a run would reject.

    Returns one row per table and format, including 'missing' and 'unreadable'.
    """
    inputs = TableReader(spark, data_dir).read_all(
        "route_perf",
        "stage_delay",
        "route_perf_daily",
        "stage_delay_daily",
        "action_plan",
    )
    return coverage.date_notations(coverage.stacked(inputs))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving data to decide how long a period report should wait.

    Returns one row per table and lag in days. ``complete_share`` is the fraction of all route-days
    that arrived within that lag.
    """
    inputs = TableReader(spark, data_dir).read_all("route_perf", "stage_delay")
    return coverage.arrival_lags(coverage.stacked(inputs))


def worst_stages_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delay rows whose stated worst stages do not match their stage quantities.

    ``same_stages`` flags the rows in which only the order is wrong.
    """
    return rules.find_worst_stage_mismatches(
        TableReader(spark, data_dir).read("stage_delay")
    )


def free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-form dates and deadlines to recover values that the reports reject.

    Returns one row per cell with its raw text, parsed date and detected format. Text that is not a
    valid date, such as a note or 30 February, parses to null.
    """
    tables = TableReader(spark, data_dir)
    exports = coverage.stacked(tables.read_all("route_perf", "stage_delay"))
    return loose_dates.read_all_dates(exports, tables.read("action_plan"))


def input_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the period exports' invalid rows with their reasons, and publish the valid rows.

    A row is invalid if its date or route is unusable, a count is negative, its rate is outside 0
    to 100 or it has no stage quantities. Returns the quarantined rows.
    """
    rules_by_table = {
        "route_perf": rules.perf_validation_rules(),
        "stage_delay": rules.delay_validation_rules(),
    }
    outputs = {}
    for name, df in TableReader(spark, data_dir).read_all(*rules_by_table).items():
        outputs[name], outputs[f"{name}_quarantine"] = rules.split_valid_invalid(
            df, rules_by_table[name]
        )
    published = VersionedOutput(spark, output_dir, "input_quarantine").publish_tables(
        **outputs
    )
    quarantine = coverage.stacked(
        {name: published[f"{name}_quarantine"] for name in rules_by_table}
    )
    return quarantine.select("source_table", "row_no", "src_file", "reasons")
