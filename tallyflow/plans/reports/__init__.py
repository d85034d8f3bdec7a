"""Per-country aggregations of person records: the country report, breakdowns, pivots and estimates."""
