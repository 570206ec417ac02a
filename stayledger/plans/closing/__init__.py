"""Queries for the monthly close and its reports."""
