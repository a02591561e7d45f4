"""Adaptive range coder for token ids: one independent, checksummed block at a time.

The ids of a block are dealt to parallel lanes, each a contiguous stretch. All lanes code
one id per step and share one model, which learns after each step from what they coded:

* order 2: the id last seen after the two ids before,
* order 1: the id last seen after the id before,
* order 0: how often each id has occurred.

The model mixes the three. A prediction's share depends on how often its context proved
right lately, and those shares are learnt too. Each lane codes its ids with a carry-less
range coder of 64 bits that emits 16 bits at a time. Decoding repeats the same steps.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TIDB"
_HEADER = struct.Struct("<4sIIIIII")  # magic, ids, lanes, largest id, words, crc of ids, crc of rest
_LANES, _LANE_IDS = 4096, 128
_MIX_BITS, _COUNT_BITS, _TABLE = 12, 18, 1 << 17
_U = np.uint64
_TOP, _BOTTOM = _U(1 << 48), _U(1 << 32)
_WORD, _LOW_BITS = _U(16), _U((1 << 32) - 1)


class _Model:
    """Predictions of all three orders, updated alike by coder and decoder.

    A table entry holds four times the predicted id, plus how sure it is (0 to 3).
    All ids and entries are unsigned 32-bit integers, half the memory to move of the usual 64.
    """

    def __init__(self, vocabulary: int, lanes: int) -> None:
        self.size = vocabulary
        self.table1, self.table2 = np.zeros(vocabulary, np.uint32), np.zeros(_TABLE, np.uint32)
        self.before = self.last = np.zeros(lanes, np.uint32)
        self.counts = np.zeros(vocabulary, np.int64)
        self.hits = np.tile(np.array([2.0, 1.0, 4.0]), (32, 1))
        self.literals: list[np.ndarray] = []
        self.cells: list[np.ndarray] = []
        self.step, self.due = 0, 1
        self._refresh()

    def _refresh(self) -> None:
        """New frequencies: order 0 out of 2**18, shares of the mix out of 2**12."""
        if self.cells:
            self.counts += np.bincount(np.concatenate(self.literals), minlength=self.size)
            self.hits += np.bincount(np.concatenate(self.cells), minlength=96).reshape(32, 3)
            self.literals, self.cells = [], []
        total, free = int(self.counts.sum()), (1 << _COUNT_BITS) - self.size
        freq = 1 + (self.counts * free // total if total else np.zeros(self.size, np.int64))
        freq[int(self.counts.argmax())] += (1 << _COUNT_BITS) - int(freq.sum())
        self.int_freq = freq
        self.freq, self.start = freq.astype(_U), (np.cumsum(freq) - freq).astype(_U)
        mix = 1 + (self.hits * ((1 << _MIX_BITS) - 3) / self.hits.sum(axis=1, keepdims=True)).astype(np.int64)
        mix[:, 2] += (1 << _MIX_BITS) - mix.sum(axis=1)
        self.mix, self.mix_start = mix.astype(_U).ravel(), (np.cumsum(mix, axis=1) - mix).astype(_U).ravel()

    def predict(self) -> None:
        self.slot = ((self.before * 40503 ^ self.last * 2654435761 >> 5) & (_TABLE - 1)).astype(np.intp)
        self.place = self.last.astype(np.intp)
        self.entry1, self.entry2 = self.table1.take(self.place), self.table2.take(self.slot)
        self.p1, self.p2 = self.entry1 >> 2, self.entry2 >> 2
        context = (self.entry2 & 3) * 8 + (self.entry1 & 3) * 2 + (self.p1 == self.p2)
        self.cell = context * 3

    def learn(self, ids: np.ndarray, kind: np.ndarray, literals: np.ndarray) -> None:
        """Take in what all lanes coded: ``kind`` is 0 for order 2, 1 for order 1, 2 for order 0."""
        fresh = ids << 2
        for table, at, entry, guess in ((self.table1, self.place, self.entry1, self.p1),
                                        (self.table2, self.slot, self.entry2, self.p2)):
            sure = entry & 3
            table[at] = np.where(guess == ids, entry + (sure < 3), np.where(sure > 0, entry - 1, fresh))
        self.before, self.last = self.last, ids
        self.literals.append(literals)
        self.cells.append(self.cell + kind)
        self.step += 1
        if self.step == self.due:
            self._refresh()
            self.due = self.step + min(self.step, 32)


def encode_block(ids: np.ndarray) -> bytes:
    """Code ids (below 2**17) as one block. An empty block is valid."""
    n = len(ids)
    lanes = min(_LANES, max(1, n // _LANE_IDS))
    steps = -(-n // lanes)
    top = int(ids.max()) if n else 0
    grid = np.zeros(lanes * steps, np.uint32)
    grid[:n] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model, low, span = _Model(top + 1, lanes), np.zeros(lanes, _U), np.full(lanes, (1 << 64) - 1, _U)
    words, owners = [], []

    def emit(at: np.ndarray, lows: np.ndarray) -> None:
        words.append((lows >> _U(48)).astype(np.uint16))
        owners.append(at)
        lows <<= _WORD

    for now in grid:
        model.predict()
        other = now != model.p2
        literal = other & (now != model.p1)
        kind = other.view(np.uint8) + literal.view(np.uint8)
        cell = model.cell + kind
        span >>= _U(_MIX_BITS)
        low += model.mix_start.take(cell) * span
        span *= model.mix.take(cell)
        at = np.flatnonzero(literal)
        literals, part = now.take(at), span.take(at) >> _U(_COUNT_BITS)
        low[at] += model.start.take(literals) * part
        span[at] = part * model.freq.take(literals)
        at = _unsettled(low, span)
        lows, spans = low[at], span[at]
        while len(at):  # only lanes that have emitted may have to go on
            emit(at, lows)
            spans <<= _WORD
            more = _unsettled(lows, spans)
            low[at], span[at] = lows, spans
            at, lows, spans = at[more], lows[more], spans[more]
        model.learn(now, kind, literals)
    for _ in range(4 if n else 0):
        emit(np.arange(lanes), low)
    owner = np.concatenate(owners).astype(np.uint16) if owners else np.zeros(0, np.uint16)  # short integers sort fastest
    body = np.bincount(owner, minlength=lanes).astype("<u4").tobytes()
    if words:
        body += np.concatenate(words)[np.argsort(owner, kind="stable")].astype("<u2").tobytes()
    check = zlib.crc32(ids.astype("<u4").tobytes())
    return _HEADER.pack(MAGIC, n, lanes, top, len(owner), check, zlib.crc32(body)) + body


def _unsettled(low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Lanes that must emit a word. A span that got too small is cut so that no carry can follow."""
    settled = (low ^ (low + span)) < _TOP
    small = (span < _BOTTOM) & ~settled
    if small.any():
        span[small] = (~low[small] + _U(1)) & _LOW_BITS
    return np.flatnonzero(settled | small)


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block, as unsigned 32-bit integers. Damage raises ``ValueError``."""
    if len(block) < _HEADER.size or block[:4] != MAGIC:
        raise ValueError("not a block of token ids")
    _, n, lanes, top, count, check, body_check = _HEADER.unpack_from(block)
    body = block[_HEADER.size:]
    if len(body) != 4 * lanes + 2 * count or zlib.crc32(body) != body_check:
        raise ValueError("damaged block of token ids")
    if not n:
        return np.zeros(0, np.uint32)
    sizes = np.frombuffer(body, "<u4", lanes).astype(np.int64)
    words = np.append(np.frombuffer(body, "<u2", count, 4 * lanes), 0).astype(_U)
    at = np.cumsum(sizes) - sizes
    model, low, span = _Model(top + 1, lanes), np.zeros(lanes, _U), np.full(lanes, (1 << 64) - 1, _U)
    code = np.zeros(lanes, _U)
    for _ in range(4):
        code = code << _WORD | words[at]
        at += 1
    steps = -(-n // lanes)
    out = np.zeros((steps, lanes), np.uint32)
    counted = symbols = None
    for now in out:
        model.predict()
        span >>= _U(_MIX_BITS)
        value, cell = code - low, model.cell
        other, literal = (value >= model.mix_start.take(cell + k) * span for k in (1, 2))
        kind = other.view(np.uint8) + literal.view(np.uint8)
        low += model.mix_start.take(cell + kind) * span
        span *= model.mix.take(cell + kind)
        ids = np.where(other, model.p1, model.p2)
        rest = np.flatnonzero(literal)
        part = span.take(rest) >> _U(_COUNT_BITS)
        if model.int_freq is not counted:
            counted = model.int_freq
            symbols = np.repeat(np.arange(top + 1, dtype=np.uint32), counted)
        found = symbols.take(((code.take(rest) - low.take(rest)) // part).astype(np.intp))
        low[rest] += model.start.take(found) * part
        span[rest] = part * model.freq.take(found)
        ids[rest] = found
        behind = _unsettled(low, span)
        lows, spans = low[behind], span[behind]
        while len(behind):
            lows <<= _WORD
            spans <<= _WORD
            place = at[behind]
            code[behind] = code[behind] << _WORD | words.take(place, mode="clip")
            at[behind] = place + 1
            more = _unsettled(lows, spans)
            low[behind], span[behind] = lows, spans
            behind, lows, spans = behind[more], lows[more], spans[more]
        now[:] = ids
        model.learn(ids, kind, found)
    ids = out.T.ravel()[:n]
    if zlib.crc32(ids.astype("<u4").tobytes()) != check:
        raise ValueError("damaged block of token ids")
    return ids
