"""An adaptive context-mixing range coder for one block of token ids.

The model mixes three predictions of the next id: the running frequencies (order 0), a prediction from
the previous id (order 1), and a prediction from the previous two ids (order 2). The mixing weights are
also learned, separately for each confidence level of the order-1 and order-2 predictions. The model is
reset for every block, so blocks decode independently.

A block is split into lanes that are processed in lockstep, so that numpy can vectorize across them.
Each lane has its own coder state, and all lanes update one shared model.
"""

import struct
import zlib

import numpy as np

MAX_DISTINCT_IDS = 1 << 20

_HEADER = (
    "<QIII"  # id count, lane count, distinct id count, compressed table size in bytes
)
_HEADER_BYTES = struct.calcsize(_HEADER)
_MAX_LANES, _MIN_STEPS = 8192, 256
_WEIGHT_BITS = 8
_ORDER2_SLOTS = 1 << 17
_REFRESH_STEPS = 32
# Expectation-maximization update: every _CREDIT_STEPS steps, split _CREDIT per symbol across the model orders.
_CREDIT_STEPS, _CREDIT = 8, 256
# Renormalization keeps each coder's range between 2**30 and 2**62 by emitting 32-bit digits.
_LOW_BITS, _DIGIT_BITS = 30, 32
# Deltas for the saturating confidence counter (0 to 3): four entries for a miss, then four for a hit.
_CONFIDENCE_STEP = np.array([0, -1, -1, -1, 1, 1, 1, 0], np.int32)
_NUM_CONTEXTS = (
    4 * 4 * 2
)  # the confidence of each prediction, and whether the two agree


class _MixingModel:
    """Adaptive model run identically by encoder and decoder: ``predict``, ``interval``, then ``learn`` at each step.

    Probabilities are integers scaled by ``2 ** bits``. A symbol's interval width is its weighted order-0
    frequency plus the full weight of each prediction that matches it.
    """

    def __init__(self, symbols: int, num_lanes: int) -> None:
        self.order0_bits = min(
            max(symbols.bit_length() + 4, 12), _LOW_BITS - _WEIGHT_BITS
        )
        self.bits = self.order0_bits + _WEIGHT_BITS
        self.counts = np.zeros(symbols, np.int64)
        # Order-1 slots, then order-2 slots. Each entry is packed as predicted symbol * 4 + confidence.
        self.table = np.zeros(symbols + _ORDER2_SLOTS, np.int32)
        self.slots = np.repeat([[0], [symbols]], num_lanes, axis=1)
        # Each order's recent contribution to the probabilities of the observed symbols, per mixing context.
        self.credits = np.zeros((3, _NUM_CONTEXTS), np.int64)
        self.steps, self.recent = 0, []
        self._refresh()

    def predict(self) -> None:
        self.entries = _lookup(self.table, self.slots)
        self.guesses, self.confidence = self.entries >> 2, self.entries & 3
        self.situation = (
            self.confidence[0] << 3
            | self.confidence[1] << 1
            | (self.guesses[0] == self.guesses[1])
        )
        self.guess_widths = _lookup(self.weights, self.situation)
        self.order0_weight = (1 << _WEIGHT_BITS) - (
            (self.guess_widths[0] + self.guess_widths[1]) >> self.order0_bits
        )

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.hits = self.guesses == symbols
        offsets = self.guess_widths * (self.guesses < symbols)
        indices = symbols.astype(np.intp)
        self.parts = [
            self.order0_weight * _lookup(self.widths, indices),
            *(self.guess_widths * self.hits),
        ]
        start = (
            self.order0_weight * _lookup(self.starts, indices) + offsets[0] + offsets[1]
        )
        return start, self.parts[0] + self.parts[1] + self.parts[2]

    def symbols_at(self, code_values: np.ndarray) -> np.ndarray:
        """Invert ``interval``: subtract the prediction widths, then look up the symbol in the order-0 table."""
        prediction_starts = self.order0_weight * _lookup(self.starts, self.guesses)
        swapped = self.guesses[1] < self.guesses[0]
        prediction_starts[0] += self.guess_widths[1] * swapped
        prediction_starts[1] += self.guess_widths[0] * ~swapped
        offsets = np.minimum(
            np.maximum(code_values - prediction_starts, 0), self.guess_widths
        )
        return _lookup(
            self.owners, (code_values - offsets[0] - offsets[1]) // self.order0_weight
        )

    def learn(self, symbols: np.ndarray) -> None:
        """Update the model. A hit raises confidence; a miss lowers it, or replaces the prediction if already zero."""
        transition = self.hits * np.int32(4) | self.confidence
        replacement = (transition == 0) * ((symbols << 2) - self.entries)
        self.table[self.slots.ravel()] = (
            self.entries + _lookup(_CONFIDENCE_STEP, transition) + replacement
        ).ravel()
        self.slots[1] = ((self.slots[0] * 40503 + symbols) & (_ORDER2_SLOTS - 1)) + len(
            self.counts
        )
        self.slots[0] = symbols
        self.recent.append(symbols)
        self.steps += 1
        is_power_of_two = self.steps.bit_count() == 1
        if is_power_of_two or self.steps % _CREDIT_STEPS == 0:
            components = np.array(self.parts, np.int64)
            for credits, posteriors in zip(
                self.credits,
                components * _CREDIT // components.sum(axis=0),
                strict=True,
            ):
                credits += np.bincount(
                    self.situation, posteriors, _NUM_CONTEXTS
                ).astype(np.int64)
        if is_power_of_two or self.steps % _REFRESH_STEPS == 0:
            self._refresh()

    def _refresh(self) -> None:
        """Recompute the order-0 frequency tables and mixing weights from the accumulated statistics."""
        self.counts += np.bincount(
            np.array(self.recent, np.intp).ravel(), minlength=len(self.counts)
        )
        self.recent.clear()
        remaining_mass = (1 << self.order0_bits) - len(self.counts)
        self.widths = (
            1 + (self.counts + 1) * remaining_mass // (self.counts + 1).sum()
        ).astype(np.int32)
        self.starts = np.cumsum(self.widths, dtype=np.int32) - self.widths
        self.owners = np.repeat(
            np.arange(len(self.widths), dtype=np.int32), self.widths
        )
        credits = self.credits + _CREDIT * np.array([[4], [1], [1]])
        self.weights = (
            (credits[1:] << _WEIGHT_BITS) // credits.sum(axis=0) << self.order0_bits
        ).astype(np.int32)
        self.credits //= 2


def _lookup(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index ``table`` along its last axis. Clipping is faster than bounds checking."""
    return table.take(indices, axis=-1, mode="clip")


def encode(ids: np.ndarray) -> bytes:
    """Compress one or more unsigned 32-bit ids."""
    alphabet, symbols = _dense_encode(ids)
    if len(alphabet) > MAX_DISTINCT_IDS:
        raise ValueError(f"a block may hold at most {MAX_DISTINCT_IDS} distinct ids")
    num_lanes = min(max(len(ids) // _MIN_STEPS, 1), _MAX_LANES)
    symbol_matrix = (
        np.pad(symbols, (0, -len(ids) % num_lanes), "edge")
        .reshape(num_lanes, -1)
        .T.copy()
    )
    model = _MixingModel(len(alphabet), num_lanes)
    low = np.zeros(num_lanes, np.int64)
    range_size = np.full(num_lanes, 1 << (_LOW_BITS + _DIGIT_BITS))
    digits = np.zeros((len(symbol_matrix) + 1) * num_lanes, np.int64)
    cursor = np.arange(num_lanes)
    for step_symbols in symbol_matrix:
        model.predict()
        start, width = model.interval(step_symbols)
        model.learn(step_symbols)
        scale = range_size >> model.bits
        low += scale * start
        range_size = scale * width
        renorm_lanes = np.flatnonzero(range_size < 1 << _LOW_BITS)
        renorm_low = low[renorm_lanes]
        pos = cursor[renorm_lanes]
        digits[pos], cursor[renorm_lanes] = renorm_low >> _LOW_BITS, pos + num_lanes
        low[renorm_lanes] = (renorm_low & ((1 << _LOW_BITS) - 1)) << _DIGIT_BITS
        range_size[renorm_lanes] <<= _DIGIT_BITS
    # Flush one last digit, rounded up so that the zero-padded code value falls within the final range.
    digits[cursor] = -(-low >> _LOW_BITS)
    lengths = cursor // num_lanes + 1
    digits = digits.reshape(-1, num_lanes)[: lengths.max()]
    while (carries := digits >> _DIGIT_BITS).any():
        digits &= (1 << _DIGIT_BITS) - 1
        digits[:-1] += carries[1:]
    tables = zlib.compress(
        np.concatenate([np.diff(alphabet, prepend=0), lengths]).astype("<u4").tobytes()
    )
    body = digits[np.arange(len(digits))[:, None] < lengths].astype("<u4").tobytes()
    return (
        struct.pack(_HEADER, len(ids), num_lanes, len(alphabet), len(tables))
        + tables
        + body
    )


def decode(encoded: bytes) -> np.ndarray:
    num_ids, num_lanes, num_symbols, table_bytes = struct.unpack_from(_HEADER, encoded)
    body_start = _HEADER_BYTES + table_bytes
    deltas, lengths = np.split(
        np.frombuffer(zlib.decompress(encoded[_HEADER_BYTES:body_start]), "<u4"),
        [num_symbols],
    )
    digits = np.zeros((lengths.max() + 2, num_lanes), np.int64)
    digits[np.arange(len(digits))[:, None] < lengths] = np.frombuffer(
        encoded, "<u4", offset=body_start
    )
    # The decoder has a 30-bit lookahead, so each read spans two digits.
    shift = _DIGIT_BITS - _LOW_BITS
    windows = digits[:-1] << _LOW_BITS | digits[1:] >> shift
    code = windows[0]
    refills = (windows[1:] & ((1 << _DIGIT_BITS) - 1)).ravel()
    cursor = np.arange(num_lanes)
    range_size = np.full(num_lanes, 1 << (_LOW_BITS + _DIGIT_BITS))
    model = _MixingModel(num_symbols, num_lanes)
    symbol_matrix = np.empty((-(-num_ids // num_lanes), num_lanes), np.int32)
    for step_symbols in symbol_matrix:
        scale = range_size >> model.bits
        model.predict()
        step_symbols[:] = model.symbols_at((code // scale).astype(np.int32))
        start, width = model.interval(step_symbols)
        model.learn(step_symbols)
        code -= scale * start
        range_size = scale * width
        renorm_lanes = np.flatnonzero(range_size < 1 << _LOW_BITS)
        pos = cursor[renorm_lanes]
        code[renorm_lanes], cursor[renorm_lanes] = (
            code[renorm_lanes] << _DIGIT_BITS | refills[pos],
            pos + num_lanes,
        )
        range_size[renorm_lanes] <<= _DIGIT_BITS
    return np.cumsum(deltas, dtype=np.uint32).take(symbol_matrix.T.ravel()[:num_ids])


def _dense_encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and each id's index into them. Small ids use a lookup table to avoid a sort."""
    if ids.max() >= MAX_DISTINCT_IDS:
        alphabet, symbols = np.unique(ids, return_inverse=True)
        return alphabet, symbols.astype(np.int32)
    present = np.bincount(ids) > 0
    return np.flatnonzero(present), (np.cumsum(present, dtype=np.int32) - 1).take(ids)
