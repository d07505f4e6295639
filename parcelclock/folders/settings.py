"""Report definitions and configuration for jobs that process report folders."""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass, replace
from pathlib import Path

from parcelclock.errors import SettingsError
from parcelclock.layout import (
    DAILY_SHEET,
    DAILY_TITLE,
    JOB_KINDS,
    PERIOD_SHEET,
    PERIOD_TITLE,
    REVIEW_SHEET,
    REVIEW_TITLE,
    STANDARD_LAYOUT,
    Layout,
    Role,
)
from parcelclock.sources.catalog import CSV, DAILY_SUFFIX, WORKBOOK


@dataclass(frozen=True)
class Report:
    """A report definition, including its source folder kind and required inputs.

    The first entry in ``sheets`` is the report's main sheet.
    """

    name: str
    kind: str
    title: str
    sheets: tuple[str, ...]
    inputs: tuple[str, ...]


DAILY = Report(
    name="daily",
    kind="day",
    title=DAILY_TITLE,
    sheets=(DAILY_SHEET,),
    inputs=("route_perf_daily", "stage_delay_daily"),
)
PERIOD = Report(
    name="period",
    kind="week",
    title=PERIOD_TITLE,
    sheets=(PERIOD_SHEET,),
    inputs=("route_perf", "stage_delay"),
)
REVIEW = Report(
    name="review",
    kind="report",
    title=REVIEW_TITLE,
    sheets=(REVIEW_SHEET, DAILY_SHEET, PERIOD_SHEET),
    inputs=(*DAILY.inputs, *PERIOD.inputs, "action_plan", "all_routes"),
)

REPORT_CHOICES = {
    "daily": (DAILY,),
    "period": (PERIOD,),
    "review": (REVIEW,),
    "routes": (DAILY, PERIOD),
    "all": (DAILY, PERIOD, REVIEW),
}
CONVERT_CHOICES = {"no": (CSV,), "yes": (WORKBOOK,), "both": (CSV, WORKBOOK)}
FORMAT_CHOICES = (CSV, WORKBOOK)


@dataclass(frozen=True)
class Settings:
    """Job configuration options. An invalid value raises ``SettingsError``.

    ``convert`` selects the inputs: a folder's CSV files ('no'), its workbooks ('yes'), or each as
    a separate run ('both'). All reports are written in ``output_format``, regardless of size.
    ``batches`` splits each report's folders into at least that many independently published
    batches, which limits the work lost to an interruption. ``strict`` stops a folder's run at an
    invalid date or gap. ``worded_dates`` accepts every format that ``free_form_dates`` can parse.
    """

    report: str = "all"
    convert: str = "both"
    output_format: str = CSV
    batches: int = 1
    strict: bool = False
    worded_dates: bool = False
    layout: Layout = STANDARD_LAYOUT

    def __post_init__(self) -> None:
        _check_choice("report", self.report, REPORT_CHOICES)
        _check_choice("convert", self.convert, CONVERT_CHOICES)
        _check_choice("output_format", self.output_format, FORMAT_CHOICES)
        if not isinstance(self.batches, int) or self.batches < 1:
            raise SettingsError(
                f"batches must be a positive whole number, not {self.batches!r}"
            )
        if not isinstance(self.strict, bool) or not isinstance(self.worded_dates, bool):
            raise SettingsError("strict and worded_dates must be true or false")

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Load settings from a JSON object containing job options and ``Layout`` options.

        The layout options are ``columns`` (passed to ``Layout.from_headers``),
        ``daily_name_limit``, ``gap_divisor`` and ``folder_names``, an object that overrides any of
        the day, week and report folder names.
        """
        try:
            config = dict(json.loads(Path(path).read_text(encoding="utf-8")))
            folder_names = {kind: kind for kind in JOB_KINDS} | config.pop(
                "folder_names", {}
            )
            layout_overrides = {
                key: config.pop(key)
                for key in ("daily_name_limit", "gap_divisor")
                if key in config
            }
            layout = Layout.from_headers(**config.pop("columns", {}))
            layout = replace(
                layout, folder_names=tuple(folder_names.values()), **layout_overrides
            )
            return cls(layout=layout, **config)
        except (OSError, ValueError, TypeError) as error:
            raise SettingsError(
                f"cannot use the settings in {path}: {error}"
            ) from error

    @property
    def reports(self) -> tuple[Report, ...]:
        """The reports to build."""
        return REPORT_CHOICES[self.report]

    @property
    def roles(self) -> list[Role]:
        """The export roles required by the selected reports."""
        required_roles = {
            name.removesuffix(DAILY_SUFFIX) for r in self.reports for name in r.inputs
        }
        return [
            role for name, role in self.layout.roles.items() if name in required_roles
        ]

    @property
    def sources(self) -> tuple[str, ...]:
        """The input file formats to read."""
        return CONVERT_CHOICES[self.convert]


def _check_choice(name: str, value: str, choices: Collection[str]) -> None:
    if value not in choices:
        raise SettingsError(
            f"{name} must be one of {', '.join(choices)}, not {value!r}"
        )
