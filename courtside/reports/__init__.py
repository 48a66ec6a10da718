"""Standard reports and descriptive statistics. All stored rows are counted, including duplicates."""
