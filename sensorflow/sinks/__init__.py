"""Sinks: the payload each target receives, built as DataFrame columns, and the writers.

Each sink is split in two. The payload (message text, document, hash field, table row) is a
DataFrame computed with built-in functions and can be checked on its own. The writer moves the
payload out from the executors, one connection per task, never through the Spark driver. Writers
that overwrite by key can be replayed safely after a retry.
"""
