"""Structured Streaming jobs that keep stored tables up to date.

Each `start_*` function takes a stream and a store and returns the running query; restarting it with
the same store resumes from its checkpoint. The corresponding `(spark, data_dir)` job processes all
available input and returns the stored result. Late data is never dropped, so there are no event-time
watermarks, and state is kept in RocksDB.
"""
