"""Data quality checks for incoming data and for tables about to be published."""
