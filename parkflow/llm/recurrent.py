"""A small gated recurrent network that gives the probability of each next token, in numpy.

The softmax over tokens has two factors: the class of the token, and the token within its class. Classes
hold neighbours in frequency, so that the frequent ones are small.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

HIDDEN = 24
CLASSES = 48
WINDOW = 32
LANES = 512
_TRAIN_WINDOW = 16
_TRAIN_LANES = 32
_RATE = 0.05
#: So many classes are trained in one go.
_BAND = 12


def token_classes(counts: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """First token of each class, and the number of tokens, for tokens sorted by falling count."""
    weight = np.cumsum(np.sqrt(counts + 1.0))
    number = np.minimum((classes * (weight - weight[0] / 2) / weight[-1]).astype(int), classes - 1)
    return np.append(np.flatnonzero(np.append(True, number[1:] != number[:-1])), len(counts))


def new_model(counts: np.ndarray, hidden: int = HIDDEN, seed: int = 1) -> dict[str, np.ndarray]:
    """A model that predicts every token with its share of `counts`, whatever stands before it."""
    draw, n, cuts = np.random.default_rng(seed), len(counts), token_classes(counts)
    smooth = counts + 0.1
    total = np.add.reduceat(smooth, cuts[:-1])
    small = lambda *shape: (draw.standard_normal(shape) * 0.1).astype(np.float32)
    return {"input": small(n, 3 * hidden), "state": small(hidden, 3 * hidden), "classes": small(hidden, len(total)) * 0, "tokens": small(hidden, n) * 0,
            "class_bias": np.log(total / total.sum()).astype(np.float32), "token_bias": np.log(smooth / np.repeat(total, np.diff(cuts))).astype(np.float32)}


def _step(x: np.ndarray, h: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The state after a token, and the part of the old state that its new part could use.

    `x` is the token's input, which becomes the two gates and the new part. Columns are lanes, so that each
    part lies in one piece.
    """
    size, y = len(h), state.T @ h
    gates, new = x[:2 * size], x[2 * size:]
    gates += y[:2 * size]
    np.negative(gates, out=gates)
    np.exp(gates, out=gates)
    gates += 1
    np.reciprocal(gates, out=gates)
    new += gates[:size] * y[2 * size:]
    np.tanh(new, out=new)
    after = h - new
    after *= gates[size:]
    after += new
    return after, y[2 * size:]


def _inputs(model: dict[str, np.ndarray], before: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of the tokens `before` (steps, lanes), and 0 where a document ends, else 1."""
    return np.ascontiguousarray(model["input"][before].transpose(0, 2, 1)), (before != end).astype(np.float32)


def _softmax(z: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`z` turned into e ** (z - top) in place, with the row's sum of that and its top."""
    top = z.max(axis=1, keepdims=True)
    z -= top
    np.exp(z, out=z)
    return z, z.sum(axis=1, keepdims=True), top


def _by_class(cuts: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, int, int]]]:
    """Positions of `targets` in order of their classes, those classes, and (first token, last, first row, last) of each class that has choices."""
    number = np.repeat(np.arange(len(cuts) - 1, dtype=np.uint8 if len(cuts) < 256 else np.int64), np.diff(cuts))[targets]
    order = np.argsort(number, kind="stable")
    ends = np.cumsum(np.bincount(number, minlength=len(cuts) - 1)).tolist()
    bounds = zip(cuts[:-1].tolist(), cuts[1:].tolist(), [0, *ends], ends, strict=False)
    return order, number[order], [(a, b, first, last) for a, b, first, last in bounds if last > first and b - a > 1]


def log_probabilities(model: dict[str, np.ndarray], cuts: np.ndarray, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural log of the probability of each target token, given the state before it."""
    order, number, groups = _by_class(cuts, targets)
    states, wanted, rows = states[order], targets[order], np.arange(len(order))

    def likely(z: np.ndarray, at: np.ndarray) -> np.ndarray:
        value = z[rows[:len(z)], at]
        _, total, top = _softmax(z)
        return value - top[:, 0] - np.log(total[:, 0])

    found = likely(states @ model["classes"] + model["class_bias"], number)
    for a, b, first, last in groups:
        found[first:last] += likely(states[first:last] @ model["tokens"][:, a:b] + model["token_bias"][a:b], wanted[first:last] - a)
    out = np.empty_like(found)
    out[order] = found
    return out


def score(model: dict[str, np.ndarray], cuts: np.ndarray, documents: Sequence[np.ndarray], end: int) -> np.ndarray:
    """Natural log of the probability of each whole document, given as token numbers that close with `end`.

    Documents run side by side in lanes, one after another in each; the state passes from window to window
    and starts anew with each document.
    """
    totals = np.zeros(len(documents))
    lanes: list[list[int]] = [[] for _ in range(min(LANES, len(documents)))]
    load = np.zeros(len(lanes), np.int64)
    size = np.array([len(d) for d in documents])
    for i, at in enumerate(np.argsort(-size, kind="stable").tolist()):
        lane = i if i < len(lanes) else int(load.argmin())
        lanes[lane].append(at)
        load[lane] += size[at]
    by_load = np.argsort(-load, kind="stable")
    load = load[by_load]
    targets = np.full((len(lanes), load[0] if len(load) else 0), end, np.int32)
    owner = np.zeros_like(targets)
    for row, lane in enumerate(by_load.tolist()):
        targets[row, :load[row]] = np.concatenate([documents[i] for i in lanes[lane]])
        owner[row, :load[row]] = np.repeat(lanes[lane], size[lanes[lane]])
    h = np.zeros((model["state"].shape[0], len(lanes)), np.float32)
    last = np.full(len(lanes), end, np.int32)
    for start in range(0, targets.shape[1], WINDOW):
        active = int(np.count_nonzero(load > start))
        steps = min(WINDOW, targets.shape[1] - start)
        now, h, last = targets[:active, start:start + steps], h[:, :active], last[:active]
        states = np.empty((steps, active, len(h)), np.float32)
        before = np.concatenate([last[:, None], now[:, :-1]], axis=1).T
        x, goes_on = _inputs(model, before, end)
        for t in range(steps):
            h, _ = _step(x[t], h * goes_on[t], model["state"])
            states[t] = h.T
        last = now[:, -1]
        inside = (start + np.arange(steps))[:, None] < load[None, :active]
        some = log_probabilities(model, cuts, states[inside], now.T[inside])
        totals += np.bincount(owner[:active, start:start + steps].T[inside], some, len(totals))
    return totals


def train(model: dict[str, np.ndarray], cuts: np.ndarray, tokens: np.ndarray, end: int) -> dict[str, np.ndarray]:
    """The model after one pass over `tokens`, documents in a row, by backpropagation through windows of time."""
    model = {k: v.copy() for k, v in model.items()}
    squares = {k: np.full_like(v, 1e-4) for k, v in model.items()}
    lanes, size = min(_TRAIN_LANES, max(1, len(tokens) // _TRAIN_WINDOW)), model["state"].shape[0]
    edges = sorted({*range(0, len(cuts) - 1, _BAND), len(cuts) - 1})
    bands = [(a, b, _Band(cuts[a:b + 1])) for a, b in zip(edges, edges[1:], strict=False)]
    width = -(-len(tokens) // lanes)
    text = np.append(tokens, np.full(lanes * width - len(tokens), end, tokens.dtype)).reshape(lanes, width).T
    inside = (np.arange(lanes * width) < len(tokens)).reshape(lanes, width).T
    h, last = np.zeros((size, lanes), np.float32), np.full((1, lanes), end, tokens.dtype)
    by_row = lambda values: values.transpose(0, 2, 1).reshape(-1, values.shape[1])
    for start in range(0, width, _TRAIN_WINDOW):
        now = text[start:start + _TRAIN_WINDOW]
        before = np.concatenate([last, now[:-1]])
        (x, goes_on), last = _inputs(model, before, end), now[-1:]
        old, y, states = (np.empty((len(now), size, lanes), np.float32) for _ in range(3))
        for t in range(len(now)):
            np.multiply(h, goes_on[t], out=old[t])
            h, y[t] = _step(x[t], old[t], model["state"])
            states[t] = h
        grads, back = _output_gradients(model, cuts, bands, by_row(states), now.ravel(), inside[start:start + len(now)].ravel())
        # How a change of the state after each step comes from its gates and its new part, and from the state before.
        reset, keep, new = x[:, :size], x[:, size:2 * size], x[:, 2 * size:]
        by_new = (1 - keep) * (1 - new * new)
        by_gates = np.stack([by_new * y * reset * (1 - reset), (old - new) * keep * (1 - keep), by_new * reset], axis=1)
        back, carry = np.ascontiguousarray(back.reshape(len(now), lanes, size).transpose(0, 2, 1)), np.zeros_like(h)
        through = np.empty((len(now), 3 * size, lanes), np.float32)
        for t in range(len(now) - 1, -1, -1):
            back[t] += carry
            np.multiply(by_gates[t], back[t], out=through[t].reshape(3, size, lanes))
            carry = model["state"] @ through[t]
            carry += back[t] * keep[t]
            carry *= goes_on[t]
        grads["state"] = by_row(old).T @ by_row(through)
        through[:, 2 * size:] = back * by_new
        through = by_row(through)
        order = np.argsort(before.ravel().astype(np.uint16) if len(model["input"]) < 65536 else before.ravel(), kind="stable")
        used = before.ravel()[order]
        firsts = np.flatnonzero(np.append(True, used[1:] != used[:-1]))
        some, grad = used[firsts], np.add.reduceat(through[order], firsts, axis=0) / now.size
        squares["input"][some] += grad * grad
        model["input"][some] -= _RATE * grad / np.sqrt(squares["input"][some])
        for k, g in grads.items():
            g /= now.size
            squares[k] += g * g
            model[k] -= _RATE * g / np.sqrt(squares[k])
    return model


class _Band:
    """Neighbouring classes whose tokens are worked on together, as one block per class with room for the largest."""

    def __init__(self, cuts: np.ndarray):
        self.first, self.last, sizes = int(cuts[0]), int(cuts[-1]), np.diff(cuts)
        self.taken = np.arange(sizes.max()) < sizes[:, None]

    def gradients(self, weights: np.ndarray, states: np.ndarray, number: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of `weights` (the last row is the bias) and of `states` (the last column is 1) for the tokens at `place` in the classes `number`, which are sorted."""
        classes, room = self.taken.shape
        block = np.zeros((len(weights), classes, room), np.float32)
        block[-1] = -1e30
        block[:, self.taken] = weights[:, self.first:self.last]
        block = block.transpose(1, 0, 2)
        count = np.bincount(number, minlength=classes)
        most = int(count.max())
        at = np.arange(len(number)) + (np.arange(classes) * most - np.cumsum(count) + count)[number]
        rows = np.zeros((classes * most, states.shape[1]), np.float32)
        rows[at] = states
        rows = rows.reshape(classes, most, -1)
        wrong = rows @ block
        wrong -= wrong.max(axis=2, keepdims=True)
        np.exp(wrong, out=wrong)
        wrong /= wrong.sum(axis=2, keepdims=True)
        wrong.reshape(-1, room)[at, place] -= 1
        return (rows.transpose(0, 2, 1) @ wrong).transpose(1, 0, 2)[:, self.taken], (wrong @ block.transpose(0, 2, 1)).reshape(classes * most, -1)[at]


def _output_gradients(model: dict[str, np.ndarray], cuts: np.ndarray, bands: list[tuple[int, int, _Band]], states: np.ndarray, targets: np.ndarray,
                      inside: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of the two softmax layers for the targets that are `inside` the text, and of the states before the targets."""
    at = np.flatnonzero(inside)
    order, number, _ = _by_class(cuts, targets[at])
    order, size = at[order], states.shape[1]
    flat, place, back = np.ones((len(order), size + 1), np.float32), targets[order] - cuts[number], np.zeros_like(states)
    flat[:, :size] = states[order]
    wrong, total, _ = _softmax(flat[:, :size] @ model["classes"] + model["class_bias"])
    wrong /= total
    wrong[np.arange(len(order)), number] -= 1
    some, grad = wrong @ model["classes"].T, flat.T @ wrong
    grads = {"classes": grad[:size], "class_bias": grad[size]}
    weights = np.concatenate([model["tokens"], model["token_bias"][None]])
    grad = np.zeros_like(weights)
    ends = np.searchsorted(number, [b for _, b, _ in bands]).tolist()
    for (low, _, band), first, last in zip(bands, [0, *ends], ends, strict=False):
        if last > first:
            grad[:, band.first:band.last], more = band.gradients(weights, flat[first:last], number[first:last] - low, place[first:last])
            some[first:last] += more[:, :size]
    back[order] = some
    return grads | {"tokens": grad[:size], "token_bias": grad[size]}, back
