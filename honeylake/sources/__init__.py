"""Readers and writers: tables, raw JSON logs, feeds, countries and archives."""
