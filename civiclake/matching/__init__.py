"""Entity resolution and duplicate detection for records, reports and names."""
