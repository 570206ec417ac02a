"""Tests for loading directories of CSV files from disk. The malformed files are synthetic."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

import pytest

from stayledger.jobs.close import close_late_months, run_close
from stayledger.jobs.load import backfill, load_close_exports, load_month
from stayledger.sources import folders
from stayledger.sources.dropped_files import (
    FileDrop,
    scan_consolidated_csv,
    scan_feedbacks_csv,
)
from tests.support import (
    amount,
    collect_sorted_rows,
)

NOW = datetime(2026, 4, 1)
CLOSE_HEADER = "property_id,month,gross_revenue,owner_name,city,state,region,status"
FEEDBACK_HEADER = "month,property_id,avg_rating,complaint_categories"
RESULT_COLUMNS = ["property_id", "month", "owner_name", "gross_revenue", "avg_rating"]

FILES = {
    "north/feedbacks_2025-12.csv": [
        FEEDBACK_HEADER,
        "2025-12,A,4.5,\"{'limpeza': 1, 'checkin': 2}\"",
        "2025-12,B,3,",
    ],
    "north/consolidated_2025-11.csv": [
        CLOSE_HEADER,
        "A,2025-11,10,Ana,,,,",
        "A,2025-12,11,Other,,,,",
    ],
    "north/consolidated_2025-12.csv": [
        CLOSE_HEADER,
        'A,2025-12,12,"Bia, ""B""",,,,',
        "",
        "B,2025-12,nan,,,,,",
    ],
    "são luís [2] 100%/consolidated_2026-01.csv": [
        CLOSE_HEADER,
        "C,2026-01,30,Caio,,,,",
    ],
    "são luís [2] 100%/feedbacks_2025-12.csv": [
        FEEDBACK_HEADER,
        "2025-12,A,1,",
        "2025-12,stranger,1,",
    ],
    "west/consolidated_2025-12.csv": [
        CLOSE_HEADER,
        "D,2025-12,1,,,,,",
        'E,2025-12,"1,,,,,',
    ],
    "west/feedbacks_2025-11.csv": [FEEDBACK_HEADER, "2025-11,A,2,"],
    "west/feedbacks_2025-12.csv": [""],
    "upload just begun/consolidated_2025-11.csv": [CLOSE_HEADER],
    "upload just begun/consolidated_2025-12.csv": [],
    "_sul/consolidated_2025-12.csv": [CLOSE_HEADER, "S,2025-12,40,Sara,,,,"],
    "_sul/.annex/feedbacks_2025-12.csv": [FEEDBACK_HEADER, "2025-12,S,5,"],
    "west/notes.txt": ["nothing to load"],
}


def write_export_files(base_dir: Path, file_names) -> None:
    """Write the named files, each with an mtime one day after the previous ``FILES`` entry, regardless of write order."""
    for name in file_names:
        path = base_dir / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "".join(f"{line}\r\n" for line in FILES[name]), encoding="utf-8"
        )
        mtime = datetime(2026, 2, 1 + list(FILES).index(name)).timestamp()
        os.utime(path, (mtime, mtime))


@pytest.fixture
def drop(spark, tmp_path) -> FileDrop:
    write_export_files(tmp_path / "drop", FILES)
    return FileDrop.read(spark, str(tmp_path / "drop"))


def collect_verdicts(report_df) -> dict[str, str]:
    return {
        f"{Path(row.folder).name}/{row.file_name}": row.verdict
        for row in report_df.collect()
    }


def test_scan_maps_columns_by_file_header_and_flags_malformed_lines(drop):
    consolidated_rows = collect_sorted_rows(
        scan_consolidated_csv(drop),
        "property_id",
        "line_no",
        "is_broken",
        "owner_name",
        "gross_revenue",
    )
    assert len(consolidated_rows) == 8
    assert {
        (None, 3, True, None, None),
        ("A", 2, False, 'Bia, "B"', 12),
        ("B", 4, False, None, None),
    } <= set(consolidated_rows)
    feedback_rows = collect_sorted_rows(
        scan_feedbacks_csv(drop), "property_id", "avg_rating", "complaint_categories"
    )
    assert ("A", amount(4.5), {"limpeza": 1, "checkin": 2}) in feedback_rows and (
        "B",
        3,
        {},
    ) in feedback_rows


def test_large_file_preserves_line_numbers_across_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "SPLIT_BYTES", 4099)
    line_numbers = range(2, 40_000)
    lines = [
        "\ufeffproperty_id,month",
        *(f"P{line_no},2025-12" for line_no in line_numbers),
    ]
    (tmp_path / "feedbacks_2025-12.csv").write_text("\n".join(lines), encoding="utf-8")
    records_df = scan_feedbacks_csv(FileDrop.read(spark, str(tmp_path)))
    assert collect_sorted_rows(records_df, "line_no", "property_id") == [
        (line_no, f"P{line_no}") for line_no in line_numbers
    ]
