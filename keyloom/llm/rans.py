"""Static rANS entropy coding (Duda, 2013) with interleaved lanes (Giesen, 2014) for blocks of token ids.

Token ``i`` of a block is assigned to lane ``i % lanes``. Each lane has a 64-bit state, and all lanes share one stream
of 32-bit words. Decoding a block requires only the shared frequency table. Frames are little-endian and contain:

- a header: magic bytes, frequency table checksum, token count, lane count, and steps per segment;
- one checkpoint per segment: its word offset, the checksum of its ids, and the state of each lane;
- the encoded words;
- a checksum of all of the above.

Segments can be decoded in parallel, or individually for random access. All checksums are CRC-32.
"""

from __future__ import annotations

import math
import struct
import zlib
from functools import cached_property

import numpy as np

MAGIC = b"KLR1"
MAX_LANES = 1024
SEGMENT_STEPS = 512

_HEADER = struct.Struct("<4sIQII")
_TRAILER = struct.Struct("<I")
_WORD_BITS = 32
_STATE_LOWER_BOUND = 1 << _WORD_BITS

# Number of tokens needed to amortize a lane's checkpoint overhead.
_TOKENS_PER_LANE = 1024


class CorruptDataError(ValueError):
    """Stored tokens are damaged, incomplete or belong to another frequency table."""


class FrequencyTable:
    """Token frequencies, indexed by token id, that sum to a power of two."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = np.asarray(frequencies, "<u4")
        self.starts = (np.cumsum(self.frequencies) - self.frequencies).astype(np.uint32)
        self.precision = int(self.frequencies.sum()).bit_length() - 1
        self.checksum = zlib.crc32(self.frequencies.tobytes())

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Normalize token counts into a table, giving every observed id a frequency of at least 1."""
        num_observed = int(np.count_nonzero(counts))
        if not num_observed:
            return cls(counts)
        num_slots = 1 << max(20, num_observed.bit_length() + 4)
        frequencies = np.floor(
            counts / counts.sum() * (num_slots - num_observed)
        ).astype(np.int64) + (counts > 0)
        frequencies[counts.argmax()] += num_slots - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        vocab_size = len(self.frequencies)
        return np.repeat(
            np.arange(vocab_size, dtype=np.min_scalar_type(vocab_size)),
            self.frequencies,
        )


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype(
        [("offset", "<u8"), ("checksum", "<u4"), ("states", "<u8", (lanes,))]
    )


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode a non-empty sequence of token ids as an rANS frame."""
    lanes = min(MAX_LANES, math.ceil(len(ids) / _TOKENS_PER_LANE))
    # Pad the last step with a symbol of probability 1, which leaves the state unchanged.
    padding = (0, -len(ids) % lanes)
    frequencies = np.pad(
        table.frequencies[ids], padding, constant_values=1 << table.precision
    ).reshape(-1, lanes)
    starts = np.pad(table.starts[ids], padding).reshape(-1, lanes)
    if not frequencies.all():
        raise ValueError("the frequency table lacks an id of the block")
    words = np.empty(starts.shape, "<u4")
    emitted = np.empty(starts.shape, bool)
    checkpoints = np.zeros(
        math.ceil(len(starts) / SEGMENT_STEPS), _checkpoint_dtype(lanes)
    )
    states = np.full(lanes, _STATE_LOWER_BOUND, np.uint64)
    for step in reversed(range(len(starts))):
        words[step] = states
        emitted[step] = needs_renorm = (
            states >> (64 - table.precision)
        ) >= frequencies[step]
        quotients, remainders = np.divmod(
            states >> (needs_renorm * np.uint8(_WORD_BITS)), frequencies[step]
        )
        states = (quotients << table.precision) + remainders + starts[step]
        if step % SEGMENT_STEPS == 0:
            checkpoints["states"][step // SEGMENT_STEPS] = states
    words_per_step = emitted.sum(axis=1)
    segment_size = SEGMENT_STEPS * lanes
    checkpoints["offset"] = (np.cumsum(words_per_step) - words_per_step)[
        ::SEGMENT_STEPS
    ]
    checkpoints["checksum"] = [
        zlib.crc32(ids[i : i + segment_size].astype("<u4"))
        for i in range(0, len(ids), segment_size)
    ]
    header = _HEADER.pack(MAGIC, table.checksum, len(ids), lanes, SEGMENT_STEPS)
    body = header + checkpoints.tobytes() + words[emitted].tobytes()
    return body + _TRAILER.pack(zlib.crc32(body))


def decode_block(
    frame: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return a frame's token ids in ``[start, stop)`` as uint32, decoding only the segments that overlap the range."""
    body = memoryview(frame)[: -_TRAILER.size]
    if (
        len(body) < _HEADER.size
        or _TRAILER.pack(zlib.crc32(body)) != frame[-_TRAILER.size :]
    ):
        raise CorruptDataError("a block doesn't match its checksum")
    magic, table_checksum, num_tokens, lanes, steps = _HEADER.unpack_from(body)
    if magic != MAGIC or table_checksum != table.checksum:
        raise CorruptDataError(
            "a block was written in another format or with another frequency table"
        )
    segment_size = steps * lanes
    stop = num_tokens if stop is None else min(stop, num_tokens)
    if start >= stop:
        return np.empty(0, "<u4")
    checkpoints = np.frombuffer(
        body,
        _checkpoint_dtype(lanes),
        math.ceil(num_tokens / segment_size),
        _HEADER.size,
    )
    # Lanes that run past the last token read the padding word; their output is truncated.
    words = np.append(
        np.frombuffer(body[_HEADER.size + checkpoints.nbytes :], "<u4"), np.uint32(0)
    )
    skipped = start // segment_size * segment_size
    selected = checkpoints[start // segment_size : math.ceil(stop / segment_size)]
    ids = _decode_segments(
        selected, words, min(steps, math.ceil(num_tokens / lanes)), table
    )[: num_tokens - skipped]
    if [
        zlib.crc32(ids[i : i + segment_size]) for i in range(0, len(ids), segment_size)
    ] != selected["checksum"].tolist():
        raise CorruptDataError("decoded ids don't match their checksum")
    return ids[start - skipped : stop - skipped]


def _decode_segments(
    checkpoints: np.ndarray, words: np.ndarray, steps: int, table: FrequencyTable
) -> np.ndarray:
    states = checkpoints["states"].copy()
    last_offsets = checkpoints["offset"].astype(np.int64)[:, None] - 1
    ids = np.empty((len(states), steps, states.shape[1]), "<u4")
    for step in range(steps):
        slots = states & ((1 << table.precision) - 1)
        ids[:, step] = symbols = table.id_of_slot.take(slots.view(np.int64))
        states = (
            table.frequencies.take(symbols) * (states >> table.precision)
            + slots
            - table.starts.take(symbols)
        )
        needs_renorm = states < _STATE_LOWER_BOUND
        offsets = last_offsets + np.cumsum(needs_renorm, axis=1)
        states = np.where(
            needs_renorm,
            (states << _WORD_BITS) | words.take(offsets, mode="clip"),
            states,
        )
        last_offsets = offsets[:, -1:]
    return ids.ravel()
