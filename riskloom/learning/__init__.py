"""Spark ML models that predict values missing from scanner output.

Each supervised model is fitted on the 'train' split only, scores all rows, and is evaluated on the
'test' split. Splits are derived from ids, so results are deterministic for a given input.
"""
