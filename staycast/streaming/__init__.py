"""Structured Streaming queries and their sinks.

* ``sinks``    - idempotent per-micro-batch Parquet folders and their read-back.
* ``profiles`` - the stay-profile update stream (accumulating, per batch,
  with expiry of idle keys) and current profiles.
* ``feeds``    - booking and weather feeds: landing, validation, running
  counts, de-duplication and the latest reading per key.
"""
