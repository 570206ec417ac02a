"""Data quality queries for deliveries and exports."""
