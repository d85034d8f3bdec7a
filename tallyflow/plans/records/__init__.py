"""Views, samples, data quality checks and storage for the ingested person records."""
