"""Reference SQL kept beside the plans, used to test them against another engine.

Each ``<name>.sql`` states, in plain SQL over views named after the input
tables (``trip_records``, ``taxi_zones``, ``trip_records_legacy``,
``landing_files``), what the job of that name returns.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = [
    Path(__file__).parent / "plans" / "sql",
    Path(__file__).parent / "sources" / "sql",
    Path(__file__).parent / "streaming" / "sql",
]


def reference_sql() -> dict[str, str]:
    """Every reference query by job name."""
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        if folder.is_dir():
            for f in sorted(folder.glob("*.sql")):
                out[f.stem] = f.read_text()
    return out
