"""An adaptive context-mixing range coder for blocks of token ids.

Each block starts with a fresh model, so it can be validated and decoded independently. This also lets NumPy vectorize
coding across thousands of blocks, one position at a time. The block layout is

    crc32 of the rest | id count | alphabet length | payload length | crc32 of the ids | alphabet | payload

Header fields are little-endian 32-bit integers, and lengths are in bytes. The alphabet holds the block's distinct ids,
delta-encoded and compressed.
"""

import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

IDS_PER_BLOCK = 4096

_HEADER, _HEADER_BYTES = "<5I", 20
_TOTAL_BITS, _WORD_BITS = 24, 32
_FULL_RANGE = 1 << 62
_RENORMALIZE_THRESHOLD = _FULL_RANGE >> _WORD_BITS
# At each position a weight decays by 1/32, then gains `_ALLOWANCE` plus `_REWARD` scaled by its share of the symbol's
# probability. This keeps both weights positive and their sum below 99% of the total probability mass.
_INERTIA, _ALLOWANCE, _REWARD = 5, 4_000, 510_000
_ORDER_2_SLOTS, _PAIR_MULTIPLIER = 1024, 633
_RECOUNT_POSITIONS = frozenset({64, 128, 256, 512, 1024, 2048})


class CorruptBlockError(ValueError):
    """Raised when stored bytes, or the ids decoded from them, fail checksum validation."""


class _MixtureModel:
    """Vectorized probability models for a batch of blocks, each with its own alphabet.

    A symbol's probability is a weighted sum of three predictions. The order-2 and order-1 models predict the symbol
    that last followed the current context, and learn their weights by online expectation maximization. The order-0
    model distributes the remaining probability mass by symbol counts, which are updated at `_RECOUNT_POSITIONS`.

    A prediction is stored as its symbol's cumulative count, which avoids a lookup when locating its interval.
    """

    def __init__(self, alphabet_sizes: np.ndarray):
        num_blocks = len(alphabet_sizes)
        self._sizes = alphabet_sizes
        self._first = np.cumsum(alphabet_sizes) - alphabet_sizes
        # One 64-bit word per symbol: count, cumulative count, order-1 prediction and symbol index.
        self._symbols = np.zeros((alphabet_sizes.sum(), 4), np.int16)
        self._counts, self._below, self._after_symbol, self._numbers = self._symbols.T
        self._counts[:] = 1
        self._below[:] = self._numbers[:] = np.arange(len(self._symbols)) - np.repeat(
            self._first, alphabet_sizes
        )
        self._after_pair = np.zeros(num_blocks * _ORDER_2_SLOTS, np.int16)
        self._pair = self._first_pair = np.arange(num_blocks) * _ORDER_2_SLOTS
        self._previous = self._first
        self._carried = np.zeros(num_blocks, np.int16)
        # Row 0 is order 2 and row 1 is order 1.
        self._bets = np.zeros((2, num_blocks), np.int32)
        self._weights = np.full((2, num_blocks), _ALLOWANCE << _INERTIA, np.int32)
        self._recent = []
        self._position = 0
        self._owners = None
        self._totals = alphabet_sizes.astype(float)
        self._share_rest()

    def symbol_at(self, point: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains `point`.

        Subtracts the prediction weights below `point`, then looks up the symbol by cumulative count.
        """
        if self._owners is None:
            self._owners = np.repeat(self._numbers, self._counts)
            self._bases = np.cumsum(self._totals) - self._totals
        offsets = point - self._bets * self._per_count
        order_2_first = self._bets[0] <= self._bets[1]
        offsets[0] -= self._weights[1] * ~order_2_first
        offsets[1] -= self._weights[0] * order_2_first
        clipped = np.minimum(np.maximum(offsets, 0), self._weights)
        return self._owners.take(
            ((point - clipped[0] - clipped[1]) / self._per_count + self._bases).astype(
                np.intp
            )
        )

    def consume(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of the symbol's current interval, and update the model with the symbol."""
        current = self._first + symbol
        count, cum_count, next_prediction = (
            self._symbols.take(current, axis=0).T[:3].astype(np.int32, order="C")
        )
        hit = self._weights * (self._bets == cum_count)
        lower = self._weights * (self._bets < cum_count)
        start = cum_count * self._per_count + lower[0] + lower[1]
        width = count * self._per_count + hit[0] + hit[1]

        self._after_symbol[self._previous] = self._after_pair[self._pair] = (
            cum_count.astype(np.int16)
        )
        np.putmask(next_prediction, current == self._previous, cum_count)
        self._previous, self._pair = current, self._first_pair + (
            self._carried + symbol & _ORDER_2_SLOTS - 1
        )
        self._carried = symbol * _PAIR_MULTIPLIER
        self._recent.append(symbol)
        self._position += 1
        if self._position in _RECOUNT_POSITIONS:
            self._recount()
            next_prediction = self._after_symbol[current]
        self._weights += (hit * (_REWARD / width)).astype(np.int32) + (
            _ALLOWANCE - (self._weights >> _INERTIA)
        )
        self._share_rest()
        self._bets[0], self._bets[1] = (
            self._after_pair.take(self._pair),
            next_prediction,
        )
        return start, width

    def _share_rest(self) -> None:
        self._per_count = (
            ((1 << _TOTAL_BITS) - self._weights[0] - self._weights[1]) / self._totals
        ).astype(np.int32)

    def _recount(self) -> None:
        tables = np.split(self._symbols, self._first[1:]), self._after_pair.reshape(
            -1, _ORDER_2_SLOTS
        )
        for recent, symbols, order_2_table in zip(
            np.array(self._recent).T, *tables, strict=True
        ):
            counts, cum_counts, order_1_table, _ = symbols.T
            updated = counts + np.bincount(recent, minlength=len(counts))
            cum_counts[:] = updated.cumsum() - updated
            remap = cum_counts.repeat(counts)
            counts[:], order_1_table[:], order_2_table[:] = (
                updated,
                remap.take(order_1_table),
                remap.take(order_2_table),
            )
        self._totals += len(self._recent)
        self._recent, self._owners = [], None


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Encode a non-empty array of little-endian 32-bit `ids` into blocks of up to `IDS_PER_BLOCK` ids."""
    blocks = [
        ids[start : start + IDS_PER_BLOCK]
        for start in range(0, len(ids), IDS_PER_BLOCK)
    ]
    symbols = np.zeros((len(blocks), IDS_PER_BLOCK), np.int16)
    alphabets = []
    id_to_symbol = np.zeros(int(ids.max()) + 1, np.int16)
    for row, block in zip(symbols, blocks, strict=True):
        sorted_ids = np.sort(block)
        alphabets.append(sorted_ids[np.append(True, sorted_ids[1:] != sorted_ids[:-1])])
        id_to_symbol[alphabets[-1]] = np.arange(len(alphabets[-1]))
        row[: len(block)] = id_to_symbol[block]
    payloads = _encode(
        _MixtureModel(np.array([len(alphabet) for alphabet in alphabets])),
        np.ascontiguousarray(symbols.T),
    )
    encoded_blocks = []
    compress = zstandard.ZstdCompressor(level=1).compress
    for block, alphabet, payload in zip(blocks, alphabets, payloads, strict=True):
        alphabet[1:] -= alphabet[:-1]
        alphabet_data = compress(alphabet.view(np.uint8).reshape(-1, 4).T.tobytes())
        body = (
            struct.pack(
                "<4I", len(block), len(alphabet_data), len(payload), zlib.crc32(block)
            )
            + alphabet_data
            + payload
        )
        encoded_blocks.append(struct.pack("<I", zlib.crc32(body)) + body)
    return encoded_blocks


def split_blocks(data: memoryview) -> Iterator[memoryview]:
    """Yield the consecutive encoded blocks in `data`, validating the length and checksum of each."""
    while len(data):
        header = bytes(data[:_HEADER_BYTES]).ljust(_HEADER_BYTES)
        checksum, _, alphabet_len, payload_len, _ = struct.unpack(_HEADER, header)
        end = _HEADER_BYTES + alphabet_len + payload_len
        if end > len(data) or checksum != zlib.crc32(data[4:end]):
            raise CorruptBlockError("A block of token ids is damaged or cut off.")
        yield data[:end]
        data = data[end:]


def decode_blocks(encoded_blocks: Sequence[bytes | memoryview]) -> Iterator[np.ndarray]:
    """Yield the decoded token ids of each block. Requires at least one block."""
    headers = [struct.unpack_from(_HEADER, block)[1:] for block in encoded_blocks]
    alphabets = []
    payloads = []
    decompress = zstandard.ZstdDecompressor().decompress
    for block, (_, alphabet_len, payload_len, _) in zip(
        encoded_blocks, headers, strict=True
    ):
        deltas = np.frombuffer(
            decompress(block[-alphabet_len - payload_len : -payload_len]), np.uint8
        ).reshape(4, -1)
        alphabets.append(
            np.cumsum(np.frombuffer(deltas.T.tobytes(), "<u4"), dtype="<u4")
        )
        payloads.append(block[-payload_len:])
    model = _MixtureModel(np.array([len(alphabet) for alphabet in alphabets]))
    symbols = np.ascontiguousarray(
        _decode(model, payloads, max(length for length, *_ in headers)).T
    )
    for row, alphabet, (length, _, _, checksum) in zip(
        symbols, alphabets, headers, strict=True
    ):
        ids = alphabet.take(row[:length])
        if zlib.crc32(ids) != checksum:
            raise CorruptBlockError(
                "A block does not decode to the ids that were written."
            )
        yield ids


def _encode(model: _MixtureModel, symbols: np.ndarray) -> Iterator[bytes]:
    """Range-encode all blocks one position at a time, and yield each block's payload.

    Lower-bound increments between two renormalizations are accumulated into one addend. Consecutive addends overlap.
    """
    num_blocks = symbols.shape[1]
    ranges = np.full(num_blocks, _FULL_RANGE)
    pending = np.zeros(num_blocks, np.int64)
    addends = np.zeros((len(symbols) + 1) * num_blocks, np.int64)
    cursors = np.arange(num_blocks)
    for current_symbols in symbols:
        start, width = model.consume(current_symbols)
        scale = ranges >> _TOTAL_BITS
        pending += scale * start
        ranges = scale * width
        (to_renormalize,) = (ranges < _RENORMALIZE_THRESHOLD).nonzero()
        slots = cursors[to_renormalize]
        addends[slots], pending[to_renormalize], cursors[to_renormalize] = (
            pending[to_renormalize],
            0,
            slots + num_blocks,
        )
        ranges[to_renormalize] <<= _WORD_BITS
    addends[cursors] = pending
    for block_index, last_slot in enumerate(cursors):
        # Addends are two words wide and one word apart. Python's arbitrary-precision integers propagate the carries.
        block_addends = addends[block_index : last_slot + 1 : num_blocks][::-1].astype(
            "<i8"
        )
        even, odd = (
            int.from_bytes(block_addends[parity::2].tobytes(), "little")
            for parity in (0, 1)
        )
        yield (even + (odd << _WORD_BITS)).to_bytes(4 * len(block_addends) + 4, "big")


def _decode(
    model: _MixtureModel, payloads: Sequence[bytes | memoryview], length: int
) -> np.ndarray:
    """Decode the first `length` symbols of each block.

    Short blocks are padded during encoding, so decoding never reads past the end of a payload.
    """
    words = np.frombuffer(b"".join(payloads), ">u4").astype(np.uint32)
    cursors = np.cumsum([0, *(len(payload) // 4 for payload in payloads[:-1])]) + 2
    values = words[cursors - 2].astype(np.int64) << _WORD_BITS | words[cursors - 1]
    ranges = np.full(len(payloads), _FULL_RANGE)
    symbols = np.empty((length, len(payloads)), np.int16)
    for current_symbols in symbols:
        scale = ranges >> _TOTAL_BITS
        current_symbols[:] = model.symbol_at(
            (values.view(np.uint64) // scale.view(np.uint64)).astype(np.int32)
        )
        start, width = model.consume(current_symbols)
        ranges = scale * width
        values -= scale * start
        (to_renormalize,) = (ranges < _RENORMALIZE_THRESHOLD).nonzero()
        slots = cursors[to_renormalize]
        values[to_renormalize], cursors[to_renormalize] = (
            values[to_renormalize] << _WORD_BITS | words[slots],
            slots + 1,
        )
        ranges[to_renormalize] <<= _WORD_BITS
    return symbols
