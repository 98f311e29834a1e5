"""A small causal self-attention model over subword ids, trained and run in numpy.

The model sees the most frequent subwords as ids of their own and all others as
one. Its output is a tree of two levels: groups of subwords that stand in
similar places, and the members of a group. Both are softmaxes, so the
probabilities of all subwords sum to one at a fraction of the cost.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GROUPS, MEMBERS = 32, 32
KNOWN = GROUPS * MEMBERS
WIDTH, HIDDEN = 32, 64
#: Subwords in a window, and how many of them are only context for the others.
WINDOW, OVERLAP = 16, 4
#: Windows that are computed together.
BATCH = 512


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For texts that lie one after the other between ``bounds``: the places that
    each window reads, which of them lie in its text, and which it scores. Every place is scored once."""
    sizes = np.diff(bounds)
    step = WINDOW - OVERLAP
    number = np.where(sizes > 0, 1 + -(-np.maximum(sizes - WINDOW, 0) // step), 0)
    text = np.repeat(np.arange(len(sizes)), number)
    place = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    at = (bounds[:-1][text] + place * step)[:, None] + np.arange(WINDOW)
    inside = at < bounds[1:][text][:, None]
    scored = inside & ((np.arange(WINDOW) >= OVERLAP) | (place == 0)[:, None])
    return np.where(inside, at, 0), inside, scored


def grouped(previous: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Order of the ids in which those with similar neighbours are close: the
    ids are halved at the median of their first principal component, again and again."""
    counts = np.zeros((KNOWN, KNOWN), np.float32)
    np.add.at(counts, (following, previous), 1)
    profile = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    def halve(ids: np.ndarray) -> np.ndarray:
        if len(ids) <= MEMBERS:
            return ids
        rows = profile[ids] - profile[ids].mean(axis=0)
        axis = np.ones(KNOWN, np.float32)
        for _ in range(20):
            axis = rows.T @ (rows @ axis) + 1e-12 * np.arange(KNOWN, dtype=np.float32)
            axis /= np.linalg.norm(axis)
        order = ids[np.argsort(rows @ axis, kind="stable")]
        return np.concatenate([halve(order[:len(ids) // 2]), halve(order[len(ids) // 2:])])

    return halve(np.arange(KNOWN))


def _exp(x: np.ndarray) -> np.ndarray:
    """Clipped, so that no sum leaves the range of float32 and no maximum is needed."""
    return np.exp(np.clip(x, -60, 60, out=x), out=x)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = _exp(x)
    return x / (x @ np.ones((x.shape[-1], 1), np.float32))


def _log_softmax(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The logarithm of one column's share in each row; finite also where the share itself is too small for float32."""
    x = _exp(x)
    return np.log(x[np.arange(len(x)), chosen]) - np.log(x @ np.ones(x.shape[-1], np.float32))


@dataclass
class AttentionModel:
    """Weights by name; ids are places in the output tree, id KNOWN begins a text."""

    weights: dict[str, np.ndarray]
    #: The usual size of each weight's slopes, by which steps are scaled.
    scale: dict[str, np.ndarray] | None = None

    @classmethod
    def new(cls) -> AttentionModel:
        draw = np.random.default_rng(7)
        shapes = {"word": (KNOWN + 1, WIDTH), "place": (WINDOW, WIDTH), "qkv": (WIDTH, 3 * WIDTH), "out": (WIDTH, WIDTH),
                  "up": (WIDTH, HIDDEN), "down": (HIDDEN, WIDTH), "group": (WIDTH, GROUPS), "member": (GROUPS, WIDTH, MEMBERS)}
        weights = {name: (draw.standard_normal(shape) / np.sqrt(WIDTH)).astype(np.float32) for name, shape in shapes.items()}
        zeros = {"up_bias": HIDDEN, "group_bias": GROUPS, "member_bias": (GROUPS, 1, MEMBERS)}
        return cls(weights | {name: np.zeros(shape, np.float32) for name, shape in zeros.items()})

    def _hidden(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state of each place of each window, from itself and the places before it."""
        w = self.weights
        x = w["word"][inputs] + w["place"]
        q, k, v = np.split(x @ w["qkv"], 3, axis=-1)
        scores = _exp(q @ k.transpose(0, 2, 1) * np.float32(WIDTH**-0.5)) * CAUSAL
        scores /= scores @ np.ones((WINDOW, 1), np.float32)
        read = scores @ v
        y = x + read @ w["out"]
        z = np.maximum(y @ w["up"] + w["up_bias"], 0)
        return x, q, k, v, scores, read, y, z, y + z @ w["down"]

    def _by_group(self, targets: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
        """An order of the targets by group, and where each group lies in it."""
        group = targets // MEMBERS
        order = np.argsort(group, kind="stable")
        ends = np.searchsorted(group[order], np.arange(GROUPS + 1))
        return order, [(g, slice(a, b)) for g, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if b > a]

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> np.ndarray:
        """The natural logarithm of each scored target's probability."""
        w = self.weights
        targets = targets[scored]
        order, groups = self._by_group(targets)
        state, targets = self._hidden(inputs)[-1][scored][order], targets[order]
        each = _log_softmax(state @ w["group"] + w["group_bias"], targets // MEMBERS)
        for g, rows in groups:
            each[rows] += _log_softmax(state[rows] @ w["member"][g] + w["member_bias"][g], targets[rows] % MEMBERS)
        found = np.empty_like(each)
        found[order] = each
        return found

    def slopes(self, inputs: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean loss over the scored targets."""
        w = self.weights
        x, q, k, v, attention, read, y, z, state = self._hidden(inputs)
        order, groups = self._by_group(targets[scored])
        rows, goal = state[scored][order], targets[scored][order]
        found = {name: np.zeros_like(value) for name, value in w.items()}
        error = _softmax(rows @ w["group"] + w["group_bias"])
        error[np.arange(len(goal)), goal // MEMBERS] -= 1
        found["group"], found["group_bias"] = rows.T @ error, error.sum(axis=0)
        back = error @ w["group"].T
        for g, at in groups:
            error = _softmax(rows[at] @ w["member"][g] + w["member_bias"][g])
            error[np.arange(len(error)), goal[at] % MEMBERS] -= 1
            found["member"][g], found["member_bias"][g] = rows[at].T @ error, error.sum(axis=0)
            back[at] += error @ w["member"][g].T
        d_state = np.zeros_like(state)
        d_state.reshape(-1, WIDTH)[np.flatnonzero(scored)[order]] = back / len(goal)

        def flat(a: np.ndarray) -> np.ndarray:
            return a.reshape(-1, a.shape[-1])

        for name in ("group", "group_bias", "member", "member_bias"):
            found[name] /= len(goal)
        d_z = (d_state @ w["down"].T) * (z > 0)
        found["down"], found["up"], found["up_bias"] = flat(z).T @ flat(d_state), flat(y).T @ flat(d_z), flat(d_z).sum(axis=0)
        d_y = d_state + d_z @ w["up"].T
        found["out"] = flat(read).T @ flat(d_y)
        d_read = d_y @ w["out"].T
        d_attention = d_read @ v.transpose(0, 2, 1)
        d_scores = attention * (d_attention - (d_attention * attention).sum(axis=-1, keepdims=True)) * np.float32(WIDTH**-0.5)
        d_qkv = np.concatenate([d_scores @ k, d_scores.transpose(0, 2, 1) @ q, attention.transpose(0, 2, 1) @ d_read], axis=-1)
        found["qkv"] = flat(x).T @ flat(d_qkv)
        d_x = d_y + d_qkv @ w["qkv"].T
        found["place"] = d_x.sum(axis=0)
        found["word"] = np.stack([np.bincount(inputs.ravel(), column, KNOWN + 1) for column in flat(d_x).T], axis=1).astype(d_x.dtype)
        return found


#: Which places each place may read.
CAUSAL = np.tri(WINDOW, dtype=np.float32)


def windowed(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, targets, which of them count, and their places, for the windows of all texts."""
    at, inside, scored = windows(bounds)
    before = np.append(KNOWN, ids[:-1])
    before[bounds[:-1][np.diff(bounds) > 0]] = KNOWN
    return np.where(inside, before[at], KNOWN), ids[at], scored, at


def spread(scored: np.ndarray, every: int) -> np.ndarray:
    """An order of all windows in which those of one text lie apart: first one in ``every`` windows
    of each text, beginning at another one in the next text, then those after them, and so on."""
    first = np.flatnonzero(scored[:, 0])  # only a text's first window scores its first place
    number = np.diff(np.append(first, len(scored)))
    begin = np.repeat(first + np.minimum(np.arange(len(first)) % every, number - 1), number)
    return np.argsort((np.arange(len(scored)) - begin) % every, kind="stable")


def flattened(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([value.ravel() for value in weights.values()])


def moved(model: AttentionModel, change: np.ndarray) -> AttentionModel:
    """A copy of the model with a flattened change added to its weights."""
    ends = np.cumsum([value.size for value in model.weights.values()])
    parts = np.split(change.astype(np.float32), ends[:-1])
    return AttentionModel({name: value + part.reshape(value.shape) for (name, value), part in zip(model.weights.items(), parts, strict=True)},
                          model.scale)


def learn(model: AttentionModel, inputs: np.ndarray, targets: np.ndarray, scored: np.ndarray, rate: float, batch: int = 256) -> None:
    """Go through the windows once, in batches, and change the model's weights."""
    for start in range(0, len(inputs), batch):
        rows = np.s_[start:start + batch]
        share = len(inputs[rows]) / batch
        for name, slope in model.slopes(inputs[rows], targets[rows], scored[rows]).items():
            # bounded, so that no single batch can throw the weights off
            model.weights[name] -= (rate * share * np.clip(slope / model.scale[name], -10, 10)).astype(np.float32)


def train(ids: np.ndarray, bounds: np.ndarray, steps: int = 900, batch: int = 256, rate: float = 0.01) -> AttentionModel:
    """A model of the texts' ids, trained with Adam and a falling rate."""
    model = AttentionModel.new()
    model.scale = {name: np.ones_like(value) for name, value in model.weights.items()}
    if not len(ids):
        return model
    inputs, targets, scored, _ = windowed(ids, bounds)
    draw = np.random.default_rng(11)
    first = {name: np.zeros_like(value) for name, value in model.weights.items()}
    second = {name: np.zeros_like(value) for name, value in model.weights.items()}
    for step in range(1, steps + 1):
        rows = draw.integers(0, len(inputs), batch)
        now = rate * min(1, step / 50) * (1 - step / (steps + 1)) ** 0.7
        for name, slope in model.slopes(inputs[rows], targets[rows], scored[rows]).items():
            first[name] += 0.1 * (slope - first[name])
            second[name] += 0.01 * (slope**2 - second[name])
            model.weights[name] -= (now * first[name] / (1 - 0.9**step)
                                    / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    # weights that hardly had slopes would otherwise move too far
    model.scale = {name: (np.sqrt(value) + np.sqrt(value.mean())).astype(np.float32) + np.float32(1e-8) for name, value in second.items()}
    return model
