"""Column names and code values that identify the parts of a treatment-modification form.

All jobs read names from one ``FormSpec`` so that a study whose tables use other
column names, or whose code books use other codes, only changes this object.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class FormSpec:
    # form header
    header_key: str = "Q001X0"
    participant: str = "PID"
    visit: str = "VisitID"
    gate: str = "Q002X0"
    gate_open: int = 1
    modified: str = "modified"
    reported_at: str = "report_datetime"
    created: str = "created"
    created_by: str = "user_created"
    # repeating group (one row per drug change)
    detail_key: str = "QID1X0"
    order: str = "line_no"
    drug: str = "rx_code"
    status_code: str = "Q001A2"
    reason_code: str = "rx_modification_reason"
    change_date: str = "rx_modification_date"
    dose: str = "rx_dose"
    entered_at: str = "entered_at"
    # entered when the date of a change is not known
    placeholder_date: dt.date = dt.date(1900, 1, 1)
    # decoded columns added by the two code-book lookups
    status: str = "status"
    status_code_as: str = "code_x"
    reason: str = "reason"
    reason_code_as: str = "code_y"
    # codes whose labels define the summary buckets
    started_code: str = "1"
    dose_changed_code: str = "2"
    held_code: str = "3"
    stopped_code: str = "5"
    completed_code: str = "12"
    # case-sensitive text that marks a resumption in a dose-status label
    resumed_text: str = "Resumed"

    @property
    def summary_keys(self) -> tuple[str, str]:
        return (self.participant, self.change_date)
