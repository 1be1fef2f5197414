"""Readers and writers: tables, CSV exports, saved models and SQL databases."""
