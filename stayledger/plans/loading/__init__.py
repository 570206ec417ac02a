"""Queries for exports, the store and its relational database copy."""
