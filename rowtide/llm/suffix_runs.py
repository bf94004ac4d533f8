"""Front coding and LCP-aware k-way merging for sorted runs of byte strings.

A run yields ``(lcp, string, payload)`` in ascending string order, where ``lcp`` is the length of
the longest common prefix (LCP) of a string and its predecessor.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence

import zstandard

Entry = tuple[int, bytes, bytes]

_HEADER = struct.Struct("<HHH")
MAX_STRING_BYTES = 0xFFFF
_EXHAUSTED = (-1, b"", b"")


def common_prefix(first: bytes, second: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings, assuming their first ``known`` bytes match."""
    end = min(len(first), len(second))
    if known == end or first[known] != second[known]:
        return known
    difference = int.from_bytes(first[known:end], "big") ^ int.from_bytes(
        second[known:end], "big"
    )
    return end - (difference.bit_length() + 7) // 8


def front_code(entries: Iterable[tuple[bytes, bytes]]) -> bytes:
    """Sort and compress (string, payload) pairs, omitting prefixes shared with the prior string."""
    parts, previous = [], b""
    for string, payload in sorted(entries):
        lcp = common_prefix(previous, string)
        parts += (
            _HEADER.pack(lcp, len(string) - lcp, len(payload)),
            payload,
            string[lcp:],
        )
        previous = string
    return zstandard.compress(b"".join(parts), 1)


def read_run(encoded: bytes) -> Iterator[Entry]:
    data = zstandard.decompress(encoded)
    offset = 0
    string = b""
    while offset < len(data):
        lcp, tail_bytes, payload_bytes = _HEADER.unpack_from(data, offset)
        tail_start = offset + _HEADER.size + payload_bytes
        offset = tail_start + tail_bytes
        string = string[:lcp] + data[tail_start:offset]
        yield lcp, string, data[tail_start - payload_bytes : tail_start]


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs using an LCP-aware loser tree.

    Each node stores the losing run, and ``lcps`` holds the LCP of that run's head with the string
    that beat it. Along the path of the last emitted string, all LCPs (including its successor's)
    are relative to that string. The longer LCP therefore wins without a string comparison, and only
    ties compare bytes, starting after the known prefix.
    """
    heads = [next(run, _EXHAUSTED) for run in runs]
    lcps = [head[0] for head in heads]
    losers: list[int | None] = [None] * len(runs)

    def sift_up(run: int) -> int | None:
        """Replay comparisons from a run's leaf up to the root or the first empty node."""
        node = (len(runs) + run) // 2
        while node:
            opponent = losers[node]
            if opponent is None:
                losers[node] = run
                return None
            known_lcp = lcps[run]
            if lcps[opponent] > known_lcp:
                losers[node], run = run, opponent
            elif lcps[opponent] == known_lcp >= 0:
                run_key = heads[run][1]
                opponent_key = heads[opponent][1]
                lcp = common_prefix(run_key, opponent_key, known_lcp)
                if opponent_key[lcp : lcp + 1] < run_key[lcp : lcp + 1]:
                    losers[node], run = run, opponent
                lcps[losers[node]] = lcp
            node //= 2
        return run

    winner = None
    for run in range(len(runs)):
        winner = sift_up(run)
    while winner is not None and lcps[winner] >= 0:
        yield lcps[winner], heads[winner][1], heads[winner][2]
        heads[winner] = next(runs[winner], _EXHAUSTED)
        lcps[winner] = heads[winner][0]
        winner = sift_up(winner)
