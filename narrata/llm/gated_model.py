"""A small gated recurrent network over word symbols, in numpy.

The network reads a document word by word and predicts each word's symbol in
two steps: first its class, then the member of the class. It is trained by
backpropagation through short windows; the state is carried from window to
window until a document ends.

Arrays have one row for each unit and one column for each document, so that
numpy's loops run along the documents.
"""

from __future__ import annotations

import heapq

import numpy as np

HIDDEN = 16
CLASSES = 32
MEMBERS = 32
SYMBOLS = CLASSES * MEMBERS
# Steps of a window, documents side by side at most, and windows for which lanes should last.
WINDOW, LANES, WINDOWS = 16, 512, 150
RATE = 0.01

SHAPES = {
    "enter": (3 * HIDDEN, SYMBOLS + 1),  # by the symbol before; the last column opens a document
    "again": (3 * HIDDEN, HIDDEN),
    "class_w": (CLASSES, HIDDEN),
    "class_b": (CLASSES, 1),
    "member_w": (CLASSES, MEMBERS, HIDDEN),
    "member_b": (CLASSES, MEMBERS, 1),
}


def pack(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([weights[name].ravel() for name in SHAPES])


def unpack(flat: np.ndarray) -> dict[str, np.ndarray]:
    weights, start = {}, 0
    for name, shape in SHAPES.items():
        stop = start + int(np.prod(shape))
        weights[name] = np.array(flat[start:stop], np.float32).reshape(shape)
        start = stop
    return weights


def initial(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Random weights whose predictions start as the symbols' own frequencies."""
    random = np.random.default_rng(17)
    weights = {name: random.normal(0, 0.1, shape).astype(np.float32) for name, shape in SHAPES.items()}
    table = (counts + 1.0).reshape(CLASSES, MEMBERS)
    weights["class_b"] = np.log(table.sum(axis=1) / table.sum()).astype(np.float32)[:, None]
    weights["member_b"] = np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)[:, :, None]
    return weights


def lanes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay documents end to end on parallel lanes: lane and first step of each, and all lanes' lengths.

    Long documents are laid first, each on the shortest lane. Lanes are
    numbered by falling length, so that those still in use come first.
    """
    order = np.argsort(-lengths, kind="stable")
    width = max(1, min(LANES, int((lengths > 0).sum()), int(lengths.sum()) // (WINDOW * WINDOWS)))
    heap = [(0, lane) for lane in range(width)]
    lane, first = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for document in order.tolist():
        end, own = heap[0]
        lane[document], first[document] = own, end
        heapq.heapreplace(heap, (end + int(lengths[document]), own))
    totals = np.zeros(width, np.int64)
    for end, own in heap:
        totals[own] = end
    rank = np.argsort(-totals, kind="stable")
    place = np.empty(width, np.int64)
    place[rank] = np.arange(width)
    return place[lane], first, totals[rank]


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=0)
    x -= np.log(np.exp(x).sum(axis=0))
    return x


class Network:
    """Weights, with the moments that their training keeps."""

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self.weights = weights
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}
        self.turns = 0
        self.width = 1

    def read(self, symbols: np.ndarray, lengths: np.ndarray, learn: bool) -> np.ndarray:
        """Natural log probability of every symbol of all documents, given those before it.

        ``symbols`` holds the documents one after another. With ``learn`` the
        weights follow the gradient after each window.
        """
        out = np.zeros(len(symbols), np.float32)
        if not len(symbols):
            return out
        lane, first, totals = lanes(lengths)
        steps, self.width = int(totals[0]), len(totals)
        starts = np.cumsum(lengths) - lengths
        # Where each lane and step takes its symbol from; -1 behind a lane's end.
        source = np.full((steps, len(totals)), -1, np.int32)
        place = np.arange(len(symbols)) - np.repeat(starts, lengths)
        source[np.repeat(first, lengths) + place, np.repeat(lane, lengths)] = np.arange(len(symbols))
        before = np.append(SYMBOLS, symbols[:-1])
        opening = np.zeros(len(symbols), bool)
        opening[starts[lengths > 0]] = True
        before[opening] = SYMBOLS
        state = np.zeros((HIDDEN, len(totals)), np.float32)
        for step in range(0, steps, WINDOW):
            width = int(np.searchsorted(-totals, -step))  # lanes that go on here
            part = source[step : step + WINDOW, :width]
            state, scores = self._window(state[:, :width], symbols[part], before[part], part >= 0, ~opening[part], learn)
            out[part[part >= 0]] = scores
        return out

    def _window(self, state, target, before, used, carried, learn):
        """One window: the state after it and the log probabilities of the symbols in use."""
        w = self.weights
        steps, width = target.shape
        old = np.empty((steps, HIDDEN, width), np.float32)
        gates = np.empty((steps, 2 * HIDDEN, width), np.float32)
        inner, fresh, after = np.empty_like(old), np.empty_like(old), np.empty_like(old)
        for t in range(steps):
            np.multiply(state, carried[t], out=old[t])  # a new document starts from nothing
            entered = w["enter"].take(before[t], axis=1)
            recalled = w["again"] @ old[t]
            inner[t] = recalled[2 * HIDDEN :]
            # Half a tanh and a half are a logistic curve.
            np.tanh((entered[: 2 * HIDDEN] + recalled[: 2 * HIDDEN]) * np.float32(0.5), out=gates[t])
            gates[t] *= np.float32(0.5)
            gates[t] += np.float32(0.5)
            keep, reset = gates[t, :HIDDEN], gates[t, HIDDEN:]
            np.tanh(entered[2 * HIDDEN :] + reset * inner[t], out=fresh[t])
            np.add(fresh[t], keep * (old[t] - fresh[t]), out=after[t])
            state = after[t]

        # The symbols are sorted by class, so that each class is one product.
        places = np.flatnonzero(used)
        order = np.argsort((target.ravel()[places] // MEMBERS).astype(np.int16), kind="stable")
        places = places[order]
        symbol = target.ravel()[places]
        group, member = symbol // MEMBERS, symbol % MEMBERS
        hidden = after.transpose(1, 0, 2).reshape(HIDDEN, -1).take(places, axis=1)
        classes = _log_softmax(w["class_w"] @ hidden + w["class_b"])
        every = np.arange(len(places))
        scores = classes[group, every]
        bounds = np.searchsorted(group, np.arange(CLASSES + 1))
        grads = {k: np.zeros_like(v) for k, v in w.items()} if learn else {}
        back = np.empty_like(hidden) if learn else hidden
        for c in np.flatnonzero(np.diff(bounds)).tolist():
            own = slice(bounds[c], bounds[c + 1])
            members = _log_softmax(w["member_w"][c] @ hidden[:, own] + w["member_b"][c])
            index = every[: members.shape[1]]
            scores[own] += members[member[own], index]
            if learn:
                error = np.exp(members, out=members)
                error[member[own], index] -= 1
                grads["member_w"][c], grads["member_b"][c] = error @ hidden[:, own].T, error.sum(axis=1, keepdims=True)
                back[:, own] = w["member_w"][c].T @ error
        if learn:
            error = np.exp(classes, out=classes)
            error[group, every] -= 1
            grads["class_w"], grads["class_b"] = error @ hidden.T, error.sum(axis=1, keepdims=True)
            back += w["class_w"].T @ error
            outer = np.zeros((HIDDEN, steps * width), np.float32)
            outer[:, places] = back
            outer = outer.reshape(HIDDEN, steps, width).transpose(1, 0, 2)
            self._backward(outer, old, gates, inner, fresh, before, carried, grads)
            self._update(grads, len(places), len(places) / (WINDOW * self.width))
        in_place = np.empty(steps * width, np.float32)
        in_place[places] = scores
        return state, in_place[used.ravel()]

    def _backward(self, outer, old, gates, inner, fresh, before, carried, grads):
        steps, _, width = outer.shape
        entering = np.empty((steps, 3 * HIDDEN, width), np.float32)
        again = np.ascontiguousarray(self.weights["again"].T)
        recalled = np.empty((3 * HIDDEN, width), np.float32)
        carry = np.zeros((HIDDEN, width), np.float32)
        for t in reversed(range(steps)):
            keep, reset = gates[t, :HIDDEN], gates[t, HIDDEN:]
            carry += outer[t]
            change = carry * (1 - keep) * (1 - fresh[t] * fresh[t])
            entering[t, :HIDDEN] = carry * (old[t] - fresh[t]) * keep * (1 - keep)
            entering[t, HIDDEN : 2 * HIDDEN] = change * inner[t] * reset * (1 - reset)
            entering[t, 2 * HIDDEN :] = change
            recalled[: 2 * HIDDEN] = entering[t, : 2 * HIDDEN]
            np.multiply(change, reset, out=recalled[2 * HIDDEN :])
            grads["again"] += recalled @ old[t].T
            carry = (carry * keep + again @ recalled) * carried[t]
        for row, values in zip(grads["enter"], entering.transpose(1, 0, 2), strict=True):
            row[:] = np.bincount(before.ravel(), values.ravel(), SYMBOLS + 1)

    def _update(self, grads: dict[str, np.ndarray], count: int, share: float) -> None:
        """A step by the gradients' running mean over their running size.

        It is smaller by the share of lanes in use, or the few long documents
        that are left at the end would pull the weights towards themselves.
        """
        self.turns += 1
        rate = RATE * share * np.sqrt(1 - 0.99**self.turns) / (1 - 0.9**self.turns)
        for name, grad in grads.items():
            grad /= max(count, 1)
            self.mean[name] += 0.1 * (grad - self.mean[name])
            self.square[name] += 0.01 * (grad**2 - self.square[name])
            self.weights[name] -= rate * self.mean[name] / (np.sqrt(self.square[name]) + 1e-7)
