"""Data quality checks and repairs for scraped products and ingested orders."""
