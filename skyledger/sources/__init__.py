"""Reading the staging feed and delivered files; writing and opening the warehouse."""

from skyledger.sources.tables import read_region_codes, read_report_lines, read_sightings, table_path

__all__ = ["read_region_codes", "read_report_lines", "read_sightings", "table_path"]
