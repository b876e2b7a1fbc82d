"""Compress blocks of token ids with static rANS entropy coding (Duda 2013; interleaved as in Giesen 2014).

Blocks can share a frequency table and are decoded independently. Within a block, the id at
index i belongs to lane i mod L, so one vectorized operation advances all L lanes. The block
layout is little-endian:

    header      magic, CRC-32 of the table, number of ids, number of lanes, CRC-32 of the ids
    states      the initial 64-bit decoder state of each lane
    stream      32-bit words, in the order the decoder reads them
    trailer     CRC-32 of all preceding bytes
"""

import struct
import zlib

import numpy as np

SCALE_BITS = 20
IDS_PER_LANE = 256

_MAGIC = b"rAN1"
_HEADER, _TRAILER = "<4sIQII", "<I"
_HEADER_BYTES = struct.calcsize(_HEADER)
_TRAILER_BYTES = struct.calcsize(_TRAILER)
_SCALE = np.uint64(SCALE_BITS)
_WORD = np.uint64(32)
# Renormalization keeps each lane's state in [bound, bound * 2^32).
_STATE_LOWER_BOUND = np.uint64(1 << 31)


class CorruptBlockError(ValueError):
    """A block is damaged, or was written with another frequency table."""


def build_frequency_table(counts: np.ndarray) -> bytes:
    """Build a serialized frequency table: one 32-bit integer per id, compressed with zlib.

    Counts are normalized to sum to 2^SCALE_BITS. Every id that occurs gets a frequency of at least 1.
    """
    is_present = counts > 0
    remaining_slots = (1 << SCALE_BITS) - int(is_present.sum())
    if remaining_slots < 0:
        raise ValueError(f"At most {1 << SCALE_BITS} different ids can be coded")
    frequencies = is_present + np.floor(
        counts / max(counts.sum(), 1) * remaining_slots
    ).astype(np.int64)
    if is_present.any():
        frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
    return zlib.compress(frequencies.astype("<u4"))


class RansCodec:
    """Block encoder and decoder for a table from :func:`build_frequency_table`."""

    def __init__(self, table: bytes):
        try:
            frequencies = np.frombuffer(zlib.decompress(table), "<u4")
        except zlib.error as error:
            raise CorruptBlockError(
                "The frequency table does not match its checksum"
            ) from error
        self.table = table
        self._table_crc = zlib.crc32(frequencies)
        self._frequency = frequencies.astype(np.uint64)
        self._first_slot = np.cumsum(self._frequency) - self._frequency
        id_dtype = np.min_scalar_type(len(frequencies))
        self._id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype=id_dtype), frequencies
        )

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode token ids as one block. Every id must have a nonzero frequency."""
        ids = np.ascontiguousarray(ids, "<u4")
        if len(ids) and (
            ids.max() >= len(self._frequency) or not self._frequency[ids].all()
        ):
            raise ValueError("An id is missing from the frequency table")
        n_lanes = len(ids) // IDS_PER_LANE + 1
        states = np.full(n_lanes, _STATE_LOWER_BOUND, "<u8")
        words = []
        # rANS is last-in, first-out, so encode in reverse to decode in the original order.
        for start in reversed(range(0, len(ids), n_lanes)):
            symbols = ids[start : start + n_lanes]
            state = states[: len(symbols)]
            frequency = self._frequency[symbols]
            overflow_lanes = np.flatnonzero(
                state >= frequency << np.uint64(63 - SCALE_BITS)
            )
            words.append(state[overflow_lanes].astype("<u4"))
            state[overflow_lanes] >>= _WORD
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << _SCALE) + remainder + self._first_slot[symbols]
        header = struct.pack(
            _HEADER, _MAGIC, self._table_crc, len(ids), n_lanes, zlib.crc32(ids)
        )
        body = b"".join([header, states, *reversed(words)])
        return body + struct.pack(_TRAILER, zlib.crc32(body))

    def decode(self, block: bytes) -> np.ndarray:
        """Decode a block into token ids, raising :class:`CorruptBlockError` if validation fails."""
        body = block[:-_TRAILER_BYTES]
        trailer = block[-_TRAILER_BYTES:]
        if len(body) < _HEADER_BYTES or trailer != struct.pack(
            _TRAILER, zlib.crc32(body)
        ):
            raise CorruptBlockError("The block does not match its checksum")
        magic, table_crc, n_ids, n_lanes, ids_crc = struct.unpack_from(_HEADER, body)
        if (magic, table_crc) != (_MAGIC, self._table_crc):
            raise CorruptBlockError(
                "The block was written in another format or with another frequency table"
            )
        states = np.frombuffer(body, "<u8", n_lanes, _HEADER_BYTES).copy()
        words = np.frombuffer(body, "<u4", offset=_HEADER_BYTES + states.nbytes)
        n_read = 0
        ids = np.empty(n_ids, "<u4")
        for start in range(0, n_ids, n_lanes):
            state = states[: n_ids - start]
            slot = state & np.uint64((1 << SCALE_BITS) - 1)
            ids[start : start + n_lanes] = symbols = self._id_of_slot[
                slot.view(np.int64)
            ].astype(np.intp)
            state[:] = (
                self._frequency[symbols] * (state >> _SCALE)
                + slot
                - self._first_slot[symbols]
            )
            underflow_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[underflow_lanes] = (state[underflow_lanes] << _WORD) | words[
                n_read : n_read + len(underflow_lanes)
            ]
            n_read += len(underflow_lanes)
        if (
            n_read != len(words)
            or (states != _STATE_LOWER_BOUND).any()
            or zlib.crc32(ids) != ids_crc
        ):
            raise CorruptBlockError("The decoded ids do not match their checksum")
        return ids
