"""Queries for the chat's SQL guard, logs and replies."""
