"""Readers: typed trip files, the zone lookup, the landing listing and the older layout."""

from starmart.sources.landing import latest_month, list_landing, monthly_files, scan_latest_month
from starmart.sources.legacy import conform_legacy_trips
from starmart.sources.trips import conform_to_schema, scan_trip_records
from starmart.sources.zones import scan_csv_lookup, scan_zone_lookup

__all__ = [
    "latest_month",
    "list_landing",
    "monthly_files",
    "scan_latest_month",
    "conform_legacy_trips",
    "conform_to_schema",
    "scan_trip_records",
    "scan_csv_lookup",
    "scan_zone_lookup",
]
