"""Readers and writers: input tables, CSV exports, stored responses, the Parquet store and JDBC."""
