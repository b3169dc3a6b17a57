"""Compress token ids with an adaptive, context-mixing range coder.

The probability of an id is a weighted sum of three predictions: the id frequencies seen so far (order 0), and the id
predicted from the previous id (order 1) and the previous two ids (order 2). The weights are learned while coding,
separately for each pair of confidence levels of the two predictors.

A block is split into lanes of 512 ids. Each lane has its own range coder, and all lanes advance in lockstep under a
shared model, so each step is a few vectorized NumPy operations. The model is reset for every block.

Block layout (little-endian):

==========  ===========================================================
header      ``APT1``, vocabulary size, number of ids, CRC-32 of the ids
lane sizes  16-bit digit count for each lane
digits      each lane's code as 32-bit digits, most significant first
trailer     CRC-32 of all preceding bytes
==========  ===========================================================
"""

import struct
import zlib

import numpy as np

_HEADER = struct.Struct("<4sIQI")
_MAGIC = b"APT1"
_IDS_PER_LANE = 512
_COUNT_BITS = 20
_WEIGHT_BITS = 8
_CONTEXT_BITS = 18
_TOTAL_BITS = np.uint64(_COUNT_BITS + _WEIGHT_BITS)
_DIGIT_BITS = np.uint64(32)
_DIGIT = np.uint64(1 << 32)

MAX_VOCABULARY_SIZE = 1 << (_COUNT_BITS - 1)


class CorruptBlockError(ValueError):
    """Raised when a block's bytes or decoded ids fail checksum validation."""


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode token ids in the range ``[0, vocab_size)`` as a self-contained block."""
    if (
        not 0 < vocab_size <= MAX_VOCABULARY_SIZE
        or ids.min(initial=0) < 0
        or ids.max(initial=0) >= vocab_size
    ):
        raise ValueError(
            f"ids must lie within the vocabulary, and that may have {MAX_VOCABULARY_SIZE} ids at most"
        )
    num_lanes, num_steps = _lane_shape(len(ids))
    grid = (
        np.pad(ids.astype(np.int32), (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T.copy()
    )
    model = _MixtureModel(vocab_size, num_lanes, num_steps)
    encoder = _Encoder(num_lanes, num_steps)
    for row in grid:
        model.predict()
        encoder.narrow(*model.interval(row))
        model.learn(row)
    lane_sizes, digits = encoder.finish()
    header = _HEADER.pack(_MAGIC, vocab_size, len(ids), zlib.crc32(ids.astype("<u4")))
    body = header + lane_sizes.astype("<u2").tobytes() + digits.astype("<u4").tobytes()
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into little-endian 32-bit token ids. Raises ``CorruptBlockError`` if the block is corrupt."""
    body = memoryview(block)[:-4]
    if block[:4] != _MAGIC or zlib.crc32(body) != int.from_bytes(block[-4:], "little"):
        raise CorruptBlockError(
            "a token block is damaged: its bytes do not match their checksum"
        )
    _, vocab_size, num_ids, checksum = _HEADER.unpack_from(body)
    num_lanes, num_steps = _lane_shape(num_ids)
    lane_sizes = np.frombuffer(body, "<u2", num_lanes, _HEADER.size)
    decoder = _Decoder(
        lane_sizes, np.frombuffer(body, "<u4", offset=_HEADER.size + lane_sizes.nbytes)
    )
    model = _MixtureModel(vocab_size, num_lanes, num_steps)
    grid = np.empty((num_steps, num_lanes), np.int32)
    for row in grid:
        model.predict()
        row[:] = model.locate(decoder.target())
        decoder.narrow(*model.interval(row))
        model.learn(row)
    ids = grid.T.astype("<u4", order="C").ravel()[:num_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError(
            "a token block is damaged: its ids do not match their checksum"
        )
    return ids


def _lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = max(-(-num_ids // _IDS_PER_LANE), 1)
    return num_lanes, -(-num_ids // num_lanes)


class _NextTokenPredictor:
    """Lookup table from context to the predicted next id and a confidence from 0 to 3, packed into one integer."""

    def __init__(self, num_contexts: int, num_lanes: int):
        self._table = np.zeros(num_contexts, np.int32)
        self.context = np.zeros(num_lanes, np.intp)

    def predict(self) -> None:
        entries = self._table.take(self.context)
        self.guess, self.confidence = entries >> 2, entries & 3

    def learn(self, ids: np.ndarray) -> np.ndarray:
        """Increment confidence on a hit, decrement on a miss, and return the hits. A miss at 0 replaces the prediction."""
        hits = (self.guess == ids).astype(np.int32)
        confidence = np.minimum(self.confidence + 2 * hits - 1, 3)
        replace_mask = confidence >> 31
        prediction = self.guess ^ ((self.guess ^ ids) & replace_mask)
        self._table[self.context] = (prediction << 2) + confidence - replace_mask
        return hits


class _MixtureModel:
    """Mixture distribution over each lane's next id, as integer frequencies that sum to at most 2 ** _TOTAL_BITS.

    The order-0 distribution is scaled by its weight, and each predicted id's interval is widened by its predictor's
    weight. Frequencies and weights are recomputed each time the step count doubles.
    """

    def __init__(self, vocab_size: int, num_lanes: int, num_steps: int):
        self._first = _NextTokenPredictor(vocab_size, num_lanes)
        self._second = _NextTokenPredictor(1 << _CONTEXT_BITS, num_lanes)
        self._counts = np.zeros(vocab_size, np.int64)
        self._outcomes = np.ones(16 * 4, np.int64)
        self._step, self._steps = 0, num_steps
        self._reweigh()

    def predict(self) -> None:
        self._first.predict()
        self._second.predict()
        self._state = 4 * self._second.confidence + self._first.confidence
        weights = self._weights.take(self._state)
        self._scale = weights & 0x1FF
        self._first_mass = (weights >> 9 & 0xFF) << _COUNT_BITS
        self._second_mass = (weights >> 17) << _COUNT_BITS

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's interval."""
        indices = ids.astype(np.intp)
        start = self._scale * self._starts.take(indices)
        width = self._scale * self._widths.take(indices)
        for prediction, mass in (
            (self._first.guess, self._first_mass),
            (self._second.guess, self._second_mass),
        ):
            start += mass * (prediction < ids)
            width += mass * (prediction == ids)
        return start.astype(np.uint64), width.astype(np.uint64)

    def locate(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain the targets, by order-0 lookup after subtracting the predictor masses."""
        if self._id_at is None:
            ids = np.arange(
                len(self._widths), dtype=np.min_scalar_type(len(self._widths))
            )
            self._id_at = np.repeat(ids, self._widths)
        order1_ids = self._first.guess
        order2_ids = self._second.guess
        order1_offset = (
            targets
            - self._scale * self._starts.take(order1_ids)
            - self._second_mass * (order2_ids < order1_ids)
        )
        order2_offset = (
            targets
            - self._scale * self._starts.take(order2_ids)
            - self._first_mass * (order1_ids <= order2_ids)
        )
        preceding_mass = np.minimum(np.maximum(order1_offset, 0), self._first_mass)
        preceding_mass += np.minimum(np.maximum(order2_offset, 0), self._second_mass)
        return self._id_at.take(
            ((targets - preceding_mass) / self._scale).astype(np.intp)
        )

    def learn(self, ids: np.ndarray) -> None:
        outcomes = (
            4 * self._state + 2 * self._second.learn(ids) + self._first.learn(ids)
        )
        last_ids = ids.astype(np.intp)
        self._second.context = (self._first.context * 0x2F0B5 + last_ids * 0x9E377) & (
            (1 << _CONTEXT_BITS) - 1
        )
        self._first.context = last_ids
        self._step += 1
        next_update = 1 << (self._step - 1).bit_length()
        if next_update < self._steps:
            self._outcomes += np.bincount(outcomes, minlength=len(self._outcomes))
            np.add.at(self._counts, last_ids, 1)
            if self._step == next_update:
                self._reweigh()

    def _reweigh(self) -> None:
        vocab_size = len(self._counts)
        scaled_counts = (
            self._counts
            * ((1 << _COUNT_BITS) - vocab_size)
            // (self._counts.sum() + 64)
        )
        self._widths = (
            scaled_counts + ((1 << _COUNT_BITS) - scaled_counts.sum()) // vocab_size
        ).astype(np.int32)
        self._starts = np.cumsum(self._widths, dtype=np.int32) - self._widths
        self._id_at = None

        neither, order1, order2, both = self._outcomes.reshape(-1, 4).T
        total = 2 * (neither + order1 + order2 + both)
        total_weight = 1 << _WEIGHT_BITS
        order1, order2 = (
            (2 * exclusive_hits + both) * (total_weight - 1) // total
            for exclusive_hits in (order1, order2)
        )
        self._weights = (
            (total_weight - order1 - order2) | order1 << 9 | order2 << 17
        ).astype(np.int32)


class _Encoder:
    """One 64-bit range encoder per lane. A lane emits a digit when its range falls below 2 ** 32."""

    def __init__(self, num_lanes: int, num_steps: int):
        self._low = np.zeros(num_lanes, np.uint64)
        self._low_at_last_digit = self._low.copy()
        self._range = np.full(num_lanes, np.iinfo(np.uint64).max)
        self._digits = np.zeros((num_steps + 1, num_lanes), np.uint64)
        self._slots = np.arange(num_lanes)

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        unit = self._range >> _TOTAL_BITS
        self._low += unit * start
        self._range = unit * width
        self._emit(np.flatnonzero(self._range < _DIGIT))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush the encoder, propagate carries, and return the per-lane digit counts and the digits in lane order."""
        num_lanes = len(self._low)
        self._low += _DIGIT - np.uint64(1)
        self._emit(np.arange(num_lanes))
        lane_sizes = self._slots // num_lanes
        digits = self._digits[: lane_sizes.max()]
        carry = np.zeros(num_lanes, np.uint64)
        for row in digits[::-1]:
            row += carry
            carry = row >> _DIGIT_BITS
        return lane_sizes, digits.T[np.arange(len(digits)) < lane_sizes[:, None]] & (
            _DIGIT - np.uint64(1)
        )

    def _emit(self, lanes: np.ndarray) -> None:
        # Between two digits, low wraps around at most once. The carry is stored in the bit above the digit.
        low, slots = self._low[lanes], self._slots[lanes]
        self._digits.ravel()[slots] = (low >> _DIGIT_BITS) + (
            low < self._low_at_last_digit[lanes]
        ) * _DIGIT
        self._slots[lanes] = slots + len(self._slots)
        self._low[lanes] = self._low_at_last_digit[lanes] = low << _DIGIT_BITS
        self._range[lanes] <<= _DIGIT_BITS


class _Decoder:
    """Range decoder that mirrors the encoder's ranges and tracks the code's offset from each lower bound."""

    def __init__(self, lane_sizes: np.ndarray, digits: np.ndarray):
        lane_digits = np.zeros((len(lane_sizes), int(lane_sizes.max()) + 2), np.uint32)
        lane_digits[np.arange(lane_digits.shape[1]) < lane_sizes[:, None]] = digits
        self._code = (
            lane_digits[:, 0].astype(np.uint64) << _DIGIT_BITS | lane_digits[:, 1]
        )
        self._range = np.full(len(lane_sizes), np.iinfo(np.uint64).max)
        self._digits = lane_digits.ravel()
        self._slots = lane_digits.shape[1] * np.arange(len(lane_sizes)) + 2

    def target(self) -> np.ndarray:
        self._unit = self._range >> _TOTAL_BITS
        return (self._code // self._unit).astype(np.int32)

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        self._code -= self._unit * start
        self._range = self._unit * width
        lanes = np.flatnonzero(self._range < _DIGIT)
        slots = self._slots[lanes]
        self._code[lanes] = self._code[lanes] << _DIGIT_BITS | self._digits[slots]
        self._slots[lanes] = slots + 1
        self._range[lanes] <<= _DIGIT_BITS
