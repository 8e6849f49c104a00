"""Vectorized CRC-32C (Castagnoli) checksums for batches of byte strings.

A CRC is linear, so each string is split into fixed-size chunks that NumPy processes together. Each chunk's
remainder is then advanced past the chunks that follow it, and the results are combined with XOR.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tallyhouse.llm.slabs import prefix_sums

# The reflected Castagnoli polynomial, and the constant that record files use to mask their checksums.
POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8

_CHUNK_POWER = 7
_CHUNK_BYTES = 1 << _CHUNK_POWER


def _apply_linear_map(tables: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Apply a linear map to CRC states, using one lookup table for each of the four state bytes."""
    state_bytes = np.ascontiguousarray(states, "<u4").reshape(-1, 1).view(np.uint8)
    term0, term1, term2, term3 = (
        table.take(byte_values) for table, byte_values in zip(tables, state_bytes.T)
    )
    return (term0 ^ term1 ^ term2 ^ term3).reshape(states.shape)


def _build_zero_run_tables() -> list[np.ndarray]:
    """Build lookup tables where entry ``k`` advances a CRC state by ``2 ** k`` zero bytes."""
    states = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(8):
        states = (states >> 1) ^ ((states & 1) * np.uint32(POLYNOMIAL))
    tables = [states]
    for _ in range(31):
        tables.append(_apply_linear_map(tables[-1], tables[-1]))
    return tables


_ZERO_RUN_TABLES = _build_zero_run_tables()


def _feed_zero_bytes(states: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
    for power in range(int(byte_counts.max(initial=0)).bit_length()):
        indices = np.flatnonzero(byte_counts >> power & 1)
        states[indices] = _apply_linear_map(_ZERO_RUN_TABLES[power], states[indices])
    return states


def crc32c(strings: Sequence[bytes]) -> np.ndarray:
    """Return the CRC-32C checksum of each byte string."""
    lengths = np.fromiter(map(len, strings), np.int64)
    # Leading zeros leave a zero state unchanged, so left-padding does not affect the result.
    padded = b"".join(
        bytes(_CHUNK_BYTES - len(string) % _CHUNK_BYTES) + string for string in strings
    )
    chunks = np.frombuffer(padded, "<u4").reshape(-1, _CHUNK_BYTES // 4)
    states = np.zeros(len(chunks), np.uint32)
    for word in chunks.T:
        states = _apply_linear_map(_ZERO_RUN_TABLES[2], states ^ word)
    n_chunks = lengths // _CHUNK_BYTES + 1
    chunk_offsets = prefix_sums(n_chunks)
    n_trailing_chunks = (
        np.repeat(chunk_offsets[1:], n_chunks) - np.arange(len(chunks)) - 1
    )
    remainders = np.bitwise_xor.reduceat(
        _feed_zero_bytes(states, n_trailing_chunks << _CHUNK_POWER), chunk_offsets[:-1]
    )
    return ~(
        remainders
        ^ _feed_zero_bytes(np.full(len(lengths), 0xFFFFFFFF, np.uint32), lengths)
    )


def masked_crc32c(strings: Sequence[bytes]) -> np.ndarray:
    """Return masked (rotated and offset) checksums, which stay reliable for data with embedded checksums."""
    checksums = crc32c(strings)
    return (checksums >> 15 | checksums << 17) + np.uint32(MASK_DELTA)
