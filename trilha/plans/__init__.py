"""Travel-domain jobs: warehouse load, data quality, reports, text mining and text clustering."""
