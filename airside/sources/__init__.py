"""Readers for tables and raw files, and idempotent writers that are safe to rerun after an interruption."""
