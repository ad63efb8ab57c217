"""Readers for the stored tables, flight text, raw exports, ranking dumps and message streams."""
