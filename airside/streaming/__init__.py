"""Structured Streaming jobs that ingest files from landing directories.

Each job processes all files that have arrived since its last run, writes its progress to ``<output>/checkpoint``
and its result to ``<output>/table``, and returns that table. Jobs are meant to run on a schedule. Every
write is keyed by batch ID or is an upsert, so replaying a batch after a failure is idempotent.
"""
