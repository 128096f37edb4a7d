"""A bit-level model of byte sequences that mixes the predictions of several contexts.

Each byte is coded by a few binary decisions, frequent bytes by fewer. For every
decision, several predictors look up how it went before in the same context, in
hashed tables. Their log odds are added with weights chosen by how much of the
context was seen before, and a last table turns the sum into a probability by
what such sums proved to mean. So the probabilities of all bytes add up to one,
and the bits of a sequence add up.

The model serves twice, with contexts of either kind: for the letters of a word,
which end with a space, and for a text's words, each given as the byte of its
class (see :mod:`snapmart.llm.scoring`).
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np

PREDICTORS = 5
ORDERS = (1, 2, 3, 5, 9)  # letters of context of each predictor
SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS
CONFIDENT = np.array([1, 4, 32, 512])  # outcomes seen before, as steps of confidence
GATES = (len(CONFIDENT) + 1) ** 2  # by the confidence of the two longest contexts
LEVELS = 512  # of the mixed log odds, from -LIMIT to LIMIT
LIMIT = 12.0
END, SPACE = 10, 32
#: The classes from FREQUENT on are single words, as many as FREQUENT_WORDS.
FREQUENT, FREQUENT_WORDS = 11, 60
BATCH = 1 << 12  # decisions between two updates of the weights


def symbols(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words given back to back as the model codes them, and where each begins; an empty one is a text's end."""
    ends = np.cumsum(lengths + 1)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    last = np.zeros(len(out), bool)
    last[ends - 1] = True
    out[~last] = data
    out[last] = np.where(lengths > 0, SPACE, END)
    return out, np.concatenate(([0], ends))


def _with(context: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """Hash of a context and one more byte."""
    context = (context + byte + np.uint32(1)) * np.uint32(0x2C1B3C6D)
    return context ^ (context >> np.uint32(15))


def _before(data: np.ndarray, begins: np.ndarray, back: int) -> np.ndarray:
    """The byte so many places back; END where the sequence had not begun."""
    before = np.full(len(data), END, np.uint32)
    before[back:] = data[:-back]
    for step in range(back):
        before[np.minimum(begins[:-1] + step, len(data) - 1)] = END
    return before


def letter_contexts(data: np.ndarray, begins: np.ndarray) -> list[np.ndarray]:
    """The last few letters, as many as ORDERS says."""
    context, found = np.zeros(len(data), np.uint32), []
    for back in range(1, max(ORDERS) + 1):
        context = _with(context, _before(data, begins, back))
        if back in ORDERS:
            found.append(context)
    return found


def class_contexts(data: np.ndarray, begins: np.ndarray) -> list[np.ndarray]:
    """The last one and two frequent words, which tell the language and style, and the last one to three classes."""
    own = np.repeat(begins[:-1], np.diff(begins))
    frequent = (data >= FREQUENT) & (data < FREQUENT + FREQUENT_WORDS)
    at = np.full(len(data), -1)
    at[1:] = np.maximum.accumulate(np.where(frequent, np.arange(len(data)), -1))[:-1]
    known = at >= own
    last = np.where(known, data[at], END).astype(np.uint32)
    last_but_one = np.where(known, last[at], END).astype(np.uint32)
    style = _with(np.full(len(data), FREQUENT, np.uint32), last)
    found, context = [style, _with(style, last_but_one)], np.zeros(len(data), np.uint32)
    for back in range(1, 4):
        context = _with(context, _before(data, begins, back))
        found.append(context)
    return found


class Code:
    """A prefix code of the 256 bytes, shorter for those with larger ``counts``, and the contexts that predict it."""

    def __init__(self, counts: np.ndarray, contexts: Callable[[np.ndarray, np.ndarray], list[np.ndarray]]):
        self.contexts = contexts
        heap = [(int(c) + 1, b, b) for b, c in enumerate(counts)]
        heapq.heapify(heap)
        parent, node = {}, 256
        while len(heap) > 1:
            (a, _, x), (b, _, y) = heapq.heappop(heap), heapq.heappop(heap)
            parent[x], parent[y] = (node, 0), (node, 1)
            heapq.heappush(heap, (a + b, node, node))
            node += 1
        nodes, bits, self.lengths = [], [], np.zeros(256, np.int64)
        for byte in range(256):
            at = byte
            while at in parent:
                at, bit = parent[at]
                nodes.append(at)
                bits.append(bit)
                self.lengths[byte] += 1
        self.begin = np.cumsum(self.lengths) - self.lengths
        self.nodes = (np.array(nodes, np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1)
        self.bits = np.array(bits, np.uint8)


def continuation(data: np.ndarray) -> np.ndarray:
    """What :func:`class_contexts` needs of the classes before a place: the last two frequent words, then the last three classes."""
    recent, earlier = data[-3:], data[:-3]
    frequent = earlier[(earlier >= FREQUENT) & (earlier < FREQUENT + FREQUENT_WORDS)]
    return np.concatenate([frequent[-2:], recent])


def decisions(
    code: Code, data: np.ndarray, begins: np.ndarray, given: np.ndarray | None = None
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The outcome of each binary decision, its slot in each predictor's table, and each byte's first decision.

    The first ``given`` bytes of a sequence are only context: nothing is decided there.
    """
    count = code.lengths[data]
    for i in np.flatnonzero(given) if given is not None else ():
        count[begins[i] : begins[i] + given[i]] = 0
    first = np.cumsum(count) - count
    at = np.repeat(code.begin[data] - first, count) + np.arange(int(count.sum()))
    node, slots = code.nodes[at], []
    for context in code.contexts(data, begins):
        slots.append((np.repeat(context, count) + node) * np.uint32(0x297A2D39) >> np.uint32(32 - SLOT_BITS))
    return code.bits[at], slots, first


def count_outcomes(code: Code, into: np.ndarray, *sequences: np.ndarray) -> None:
    """Add the outcomes of all decisions to ``into``, of shape (predictors, slots, 2)."""
    bits, slots, _ = decisions(code, *sequences)
    for k, slot in enumerate(slots):
        into[k] += np.bincount(slot.astype(np.int64) * 2 + bits, minlength=2 * SLOTS).reshape(-1, 2)


class Mixer:
    def __init__(self, code: Code, counts: np.ndarray):
        self.code = code
        self.odds = np.log((counts[:, :, 1] + 0.4) / (counts[:, :, 0] + 0.4)).astype(np.float32)
        self.confidence = np.searchsorted(CONFIDENT, counts[-2:].sum(2), "right").astype(np.uint8)
        self.weights = np.full((PREDICTORS, GATES), 1 / PREDICTORS, np.float32)
        self.pace = np.full((PREDICTORS, GATES), 1e-3)
        self.outcomes = np.zeros((GATES, LEVELS, 2))
        self.finish()

    def finish(self) -> None:
        """Set the last table: log10 of each outcome's probability for a gate and level."""
        middle = ((np.arange(LEVELS) + 0.5) / LEVELS * 2 - 1) * LIMIT
        share = 1 / (1 + np.exp(-middle))
        prior = np.stack([1 - share, share], axis=1)
        counts = self.outcomes + 50 * prior
        self.log10 = np.log10(counts / counts.sum(2, keepdims=True)).astype(np.float32).ravel()

    def _inputs(self, slots: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
        odds = [table[slot] for table, slot in zip(self.odds, slots, strict=True)]
        long, longest = (seen[slot] for seen, slot in zip(self.confidence, slots[-2:], strict=True))
        return odds, longest * np.uint8(len(CONFIDENT) + 1) + long

    def _mixed(self, odds: list[np.ndarray], gate: np.ndarray) -> np.ndarray:
        return sum(w[gate] * o for w, o in zip(self.weights, odds, strict=True))

    @staticmethod
    def _cell(mixed: np.ndarray, gate: np.ndarray, bits: np.ndarray) -> np.ndarray:
        level = np.clip((mixed + LIMIT) * (LEVELS / (2 * LIMIT)), 0, LEVELS - 1).astype(np.int32)
        return (gate.astype(np.int32) * LEVELS + level) * 2 + bits

    def learn(self, *sequences: np.ndarray, rate: float = 0.1) -> None:
        """Predict sequences batch by batch, and correct the mixing after each."""
        bits, slots, _ = decisions(self.code, *sequences)
        odds, gate = self._inputs(slots)
        for i in range(0, len(bits), BATCH):
            own, g, y = [o[i : i + BATCH] for o in odds], gate[i : i + BATCH], bits[i : i + BATCH]
            mixed = self._mixed(own, g)
            self.outcomes += np.bincount(self._cell(mixed, g, y), minlength=2 * GATES * LEVELS).reshape(GATES, LEVELS, 2)
            error, total = y - 1 / (1 + np.exp(-mixed)), np.maximum(1, np.bincount(g, minlength=GATES))
            for k, o in enumerate(own):
                step = np.bincount(g, error * o, GATES) / total
                self.pace[k] += step**2
                self.weights[k] += rate * step / np.sqrt(self.pace[k])

    def score(self, data: np.ndarray, begins: np.ndarray, given: np.ndarray | None = None) -> np.ndarray:
        """log10 of each sequence's probability, after what is given of it."""
        bits, slots, first = decisions(self.code, data, begins, given)
        odds, gate = self._inputs(slots)
        found = self.log10[self._cell(self._mixed(odds, gate), gate, bits)]
        return np.add.reduceat(found, first[begins[:-1]], dtype=np.float64) if len(begins) > 1 else np.empty(0)
