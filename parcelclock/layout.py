"""Schemas of the exports and reports: headers, column types and handling stages.

DataFrames use English column names throughout. The Chinese headers are used only when reading or
writing files.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from parcelclock.errors import SettingsError

PERCENT_TEXT = "percent text"


@dataclass(frozen=True)
class Field:
    """A column definition: DataFrame name, file header, and a Spark type or ``PERCENT_TEXT``."""

    name: str
    header: str
    dtype: str = "string"


@dataclass(frozen=True)
class Stage:
    """A handling stage, with its quantity header and the keyword that identifies it in plans."""

    name: str
    header: str
    keyword: str | None = None

    @property
    def qty(self) -> str:
        return f"{self.name}_qty"

    @property
    def share(self) -> str:
        return f"{self.name}_share"

    @property
    def qty_field(self) -> Field:
        return Field(self.qty, self.header, "bigint")

    @property
    def share_field(self) -> Field:
        return Field(
            self.share, self.header.removesuffix("延误量") + "占比", PERCENT_TEXT
        )


@dataclass(frozen=True)
class Role:
    """An export file type, identified by a keyword in the file name.

    Files of the same role are appended unless ``snapshot`` is set, in which case each file is a
    full snapshot and only the last in name order is used. ``title_records`` is the number of
    records before the header.
    """

    name: str
    keyword: str
    fields: tuple[Field, ...]
    snapshot: bool = False
    title_records: int = 0


# Handling stages, in the order a parcel passes through them.
STAGES = (
    Stage("routing", "路由延误量", "路由"),
    Stage("handover", "网点交件延误量", "交件"),
    Stage("hub_out", "中心出港操作延误量", "出港"),
    Stage("linehaul", "干线运输延误量", "运输"),
    Stage("hub_in", "中心进港操作延误量", "进港"),
    Stage("delivery", "网点派签延误量", "派签"),
)
STAGE_QUANTITIES = tuple(stage.qty for stage in STAGES)

# When a plan row mentions several stages, the first match in this order is used.
STAGE_PRECEDENCE = ("hub_out", "hub_in", "delivery", "handover", "linehaul", "routing")

# Schemas of the four export types.
PERF_FIELDS = (
    Field("dt", "日期"),
    Field("origin_city", "揽收城市"),
    Field("dest_city", "签收城市"),
    Field("route", "城市线路名称"),
    Field("standard", "标准"),
    Field("attainment_pct", "达成率(%)", "double"),
    Field("gap_pct", "与第一差值(%)", "double"),
    Field("impact_qty", "影响量", "bigint"),
)
DELAY_FIELDS = (
    Field("dt", "日期"),
    Field("route", "城市线路名称"),
    Field("top3_stages", "延误量最大3环节"),
    Field("missed_qty", "线路未达成量", "bigint"),
)
PLAN_FIELDS = (
    Field("province", "省区"),
    Field("dt", "GPT展示日期"),
    Field("route", "城市线路名称"),
    Field("reported_gap", "与第一差值"),
    Field("reported_missed_qty", "未达成量", "bigint"),
    Field("reported_delay_qty", "延误量", "bigint"),
    Field("reported_delay_share", "延误占比"),
    Field("core_stage", "核心影响环节"),
    Field("main_site", "主要点位"),
    Field("action", "改善举措"),
    Field("owner_dept", "责任部门"),
    Field("owner", "责任人"),
    Field("due_date", "完成日期"),
)
NETWORK_FIELDS = (
    Field("route", "线路名称"),
    Field("gap_bp", "与第一差值(%)", "double"),
)

# Route report headers that override those of the exports.
REPORT_HEADERS = {"route": "城市线路", "standard": "标准时效"}
WORST_STAGES_POSITION = 4

# Province review columns, in output order. 核实 (verified) values come from the reported date,
# 复盘 (review) values from the latest daily report, and 全量 from the full network snapshot.
REVIEW_FIELDS = (
    Field("province", "省区"),
    Field("dt", "GPT展示日期", "date"),
    Field("route", "城市线路名称"),
    Field("reported_gap", "与第一差值", PERCENT_TEXT),
    Field("verified_gap_pct", "与第一差值（核实）", PERCENT_TEXT),
    Field("reported_missed_qty", "未达成量", "bigint"),
    Field("verified_missed_qty", "未达成量（核实）", "bigint"),
    Field("reported_delay_qty", "延误量", "bigint"),
    Field("verified_delay_qty", "延误量（核实）", "bigint"),
    Field("reported_delay_share", "延误占比"),
    Field("verified_delay_share", "延误占比（核实）", PERCENT_TEXT),
    Field("core_stage", "核心影响环节"),
    Field("main_site", "主要点位"),
    Field("action", "改善举措"),
    Field("owner_dept", "责任部门"),
    Field("owner", "责任人"),
    Field("due_date", "完成日期"),
    Field("review_result", "结果（复盘）"),
    Field("network_gap", "与第一差值（全量）", PERCENT_TEXT),
    Field("gap_change", "差值变化", PERCENT_TEXT),
    Field("review_gap_pct", "与第一差值（复盘）", PERCENT_TEXT),
    Field("review_missed_qty", "未达成量（复盘）", "bigint"),
    Field("review_delay_qty", "延误量（复盘）", "bigint"),
    Field("review_delay_share", "延误占比（复盘）", PERCENT_TEXT),
)

# Output report titles, sheet names, and the review's "cleared" label.
DAILY_TITLE = "日-GPT报表"
PERIOD_TITLE = "周或月-GPT报表"
REVIEW_TITLE = "省区汇总表"
DAILY_SHEET = "单日-GPT"
PERIOD_SHEET = "周或月-GPT"
REVIEW_SHEET = "省区汇总"
CLEARED = "消除"

# A route-day is lagging when its gap to first place is below this threshold, in percentage points.
LAGGING_GAP = -10.0


def names(fields: Iterable[Field]) -> list[str]:
    """Return the DataFrame column names of ``fields``."""
    return [field.name for field in fields]


def get_headers(fields: Iterable[Field | Stage]) -> list[str]:
    """Return the file headers of ``fields``."""
    return [field.header for field in fields]


JOB_KINDS = ("day", "week", "report")


@dataclass(frozen=True)
class Layout:
    """Input and output column configuration for the reports. Defaults match the standard exports.

    A file is a daily export if its name has fewer than ``daily_name_limit`` characters, because
    weekly and monthly file names include a date range. Snapshot gaps are ratios multiplied by
    ``gap_divisor``. ``folder_names`` lists the day, week and report folders, in that order.
    """

    perf_fields: tuple[Field, ...] = PERF_FIELDS
    delay_fields: tuple[Field, ...] = DELAY_FIELDS
    stages: tuple[Stage, ...] = STAGES
    plan_fields: tuple[Field, ...] = PLAN_FIELDS
    review_fields: tuple[Field, ...] = REVIEW_FIELDS
    daily_name_limit: int = 15
    gap_divisor: float = 10_000
    folder_names: tuple[str, str, str] = JOB_KINDS

    def __post_init__(self) -> None:
        if not (self.daily_name_limit > 0 and self.gap_divisor > 0):
            raise SettingsError("daily_name_limit and gap_divisor must be positive")
        valid_names = {name for name in self.folder_names if name and "/" not in name}
        if not len(valid_names) == len(self.folder_names) == len(JOB_KINDS):
            raise SettingsError(
                "folder_names must be three different names without a slash"
            )

    @classmethod
    def from_headers(
        cls,
        *,
        route_perf: Sequence[str] | None = None,
        stage_delay: Sequence[str] | None = None,
        stages: Sequence[str] | None = None,
        action_plan: Sequence[str] | None = None,
        review: Sequence[str] | None = None,
    ) -> Layout:
        """Build a layout from lists of file headers, using the default for any omitted list.

        Unknown export headers are passed through as string columns, and each unknown header in
        ``stages`` defines an additional stage. ``review`` selects and orders the review columns.
        """
        plan_fields = _pick("action_plan", action_plan, PLAN_FIELDS)
        plan_extras = tuple(field for field in plan_fields if field not in PLAN_FIELDS)
        dropped = set(names(PLAN_FIELDS)) - set(names(plan_fields))
        available = (
            tuple(f for f in REVIEW_FIELDS if f.name not in dropped) + plan_extras
        )
        unknown = [
            header for header in review or () if header not in get_headers(available)
        ]
        if unknown:
            raise SettingsError(f"the review has no columns {', '.join(unknown)}")
        return cls(
            perf_fields=_pick("route_perf", route_perf, PERF_FIELDS),
            delay_fields=_pick("stage_delay", stage_delay, DELAY_FIELDS),
            stages=_pick("stages", stages, STAGES),
            plan_fields=plan_fields,
            review_fields=_pick("review", review, available),
        )

    @property
    def roles(self) -> dict[str, Role]:
        """The export file types, keyed and sorted by name."""
        delay_fields = self.delay_fields + tuple(
            stage.qty_field for stage in self.stages
        )
        roles = (
            Role(
                "action_plan", "省区", self.plan_fields, snapshot=True, title_records=1
            ),
            Role("all_routes", "全量线路", NETWORK_FIELDS, snapshot=True),
            Role("route_perf", "城市线路", self.perf_fields),
            Role("stage_delay", "延误量", delay_fields),
        )
        return {role.name: role for role in roles}

    @property
    def report_fields(self) -> tuple[Field, ...]:
        """The route report schema: route-level columns, then each stage's quantity and share."""
        route_fields = {
            f.name: _to_report_field(f) for f in self.perf_fields + self.delay_fields
        }
        worst_stages = route_fields.pop("top3_stages", None)
        fields = list(route_fields.values())
        if worst_stages:
            fields.insert(WORST_STAGES_POSITION, worst_stages)
        for stage in self.stages:
            fields += [stage.qty_field, stage.share_field]
        return tuple(fields)


STANDARD_LAYOUT = Layout()

# Columns that reports use as join keys or in calculations, so custom lists must include them.
_REQUIRED_COLUMNS = {
    "route_perf": {"dt", "route", "gap_pct"},
    "stage_delay": {"dt", "route", "missed_qty"},
    "action_plan": {"dt", "route", "reported_gap", "core_stage"},
}


def _pick(list_name: str, headers: Sequence[str] | None, known: tuple) -> tuple:
    """Select the entries of ``known`` matching ``headers``, creating entries for unknown ones."""
    if headers is None:
        return known
    if isinstance(headers, str) or not headers or len(set(headers)) < len(headers):
        raise SettingsError(
            f"the column list {list_name} must be a list of distinct headers"
        )
    required = [
        entry for entry in known if entry.name in _REQUIRED_COLUMNS.get(list_name, ())
    ]
    missing = [header for header in get_headers(required) if header not in headers]
    if missing:
        raise SettingsError(f"the column list {list_name} lacks {', '.join(missing)}")
    by_header = {entry.header: entry for entry in known}
    entry_type = type(known[0])
    return tuple(
        by_header.get(header) or entry_type(f"{list_name}_{position}", header)
        for position, header in enumerate(headers, start=1)
    )


def _to_report_field(field: Field) -> Field:
    """Convert an export field to a report field, typing ``dt`` as a date and rates as percents."""
    dtype = PERCENT_TEXT if field.dtype == "double" else field.dtype
    if field.name == "dt":
        dtype = "date"
    return replace(
        field, header=REPORT_HEADERS.get(field.name, field.header), dtype=dtype
    )
