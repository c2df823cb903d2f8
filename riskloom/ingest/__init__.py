"""Run adapters on an uploads table or on report files on disk, and load the results into a store."""
