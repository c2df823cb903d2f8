"""Summarize how a block of JSON changes the stack of open objects and arrays, without parsing or validating it."""

from __future__ import annotations

import json
import sys
from collections.abc import Collection, Iterator

import numpy as np
from pyspark import cloudpickle

from riskloom.sources.file_access import read_block

# Maximum nesting depth at which a report can be split.
MAX_SPLIT_DEPTH = 16

# `closes` counts the previously open levels that a block closes, and `opens` counts the new levels it leaves open.
# `opened` lists the outermost new levels, each as a bracket followed by its key. `comma` is the offset of the first
# comma in the outermost previously open level that has one; `closes_by_comma` counts the levels closed before it.
# Each block has two outlines: one assuming it starts outside a string, and one assuming it starts inside.
OUTLINE_SCHEMA = """offset bigint, quotes bigint, outlines array<struct<
    closes: bigint, opens: bigint, opened: array<string>, comma: bigint, closes_by_comma: bigint>>"""

_IS_STRUCTURAL_BYTE = np.isin(np.arange(256), list(b'"{}[],'))
_DEPTH_DELTA = np.isin(np.arange(256), list(b"{[")).astype(np.int8) - np.isin(
    np.arange(256), list(b"}]")
)


def outline_block(
    path: str, start: int, stop: int, keys: Collection[str]
) -> Iterator[tuple]:
    """Yield a block's `OUTLINE_SCHEMA` row, recording only the key names in `keys`.

    Blocks start after a comma, so escape sequences never cross a block boundary.
    """
    for offset, block in read_block(path, start, stop, b","):
        byte_values = np.frombuffer(
            block.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
        )
        candidate_positions = np.flatnonzero(_IS_STRUCTURAL_BYTE[byte_values])
        is_quote = byte_values[candidate_positions] == ord('"')
        quote_positions, quote_parity = candidate_positions[
            is_quote
        ], np.logical_xor.accumulate(is_quote)
        outlines = []
        for starts_in_string in (False, True):
            token_positions = candidate_positions[
                ~is_quote & (quote_parity == starts_in_string)
            ]
            deltas = _DEPTH_DELTA[byte_values[token_positions]]
            depths = np.cumsum(deltas, dtype=np.int32)
            unclosed_positions = token_positions[
                (deltas > 0) & (np.minimum.accumulate(depths[::-1])[::-1] == depths)
            ]
            opened = [
                chr(block[pos]) + _key_before(block, quote_positions, pos, keys)
                for pos in unclosed_positions[:MAX_SPLIT_DEPTH]
            ]
            comma_indices = np.flatnonzero(
                (deltas == 0) & (depths == np.minimum.accumulate(np.minimum(depths, 0)))
            )
            split_point = (None, None)
            if len(comma_indices):
                outermost_index = comma_indices[depths[comma_indices].argmin()]
                split_point = (
                    offset + int(token_positions[outermost_index]),
                    -int(depths[outermost_index]),
                )
            outlines.append(
                (
                    -int(depths.min(initial=0)),
                    len(unclosed_positions),
                    opened,
                    *split_point,
                )
            )
        yield offset, len(quote_positions), outlines


def _key_before(
    block: bytes, quote_positions: np.ndarray, pos: int, keys: Collection[str]
) -> str:
    quotes_before = quote_positions.searchsorted(pos)
    if (
        quotes_before < 2
        or block[quote_positions[quotes_before - 1] + 1 : pos].strip() != b":"
    ):
        return ""
    try:
        key = json.loads(
            block[
                quote_positions[quotes_before - 2] : quote_positions[quotes_before - 1]
                + 1
            ].decode()
        )
    except ValueError:
        return ""
    return key if key in keys else ""


cloudpickle.register_pickle_by_value(sys.modules[__name__])
