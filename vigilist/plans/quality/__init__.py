"""Data quality checks for feed deliveries and stored watchlists."""
