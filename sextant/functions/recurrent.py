"""Small recurrent forecasters for many series at once, in NumPy.

One simple recurrent layer reads a history, a linear output predicts the point ahead.
The weights of all series of a task are stacked in arrays with the series as first
axis, so every time step is one product for all of them. Each series keeps its own
seed, batches, number of steps and stop, and gets the weights it would get alone.
Training runs in single precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]

# Gradients fade on their way back through a history. Below this they are lost in the rounding of
# the sums, but as subnormal numbers they would take most of the time: every few steps they are cleared.
FADED = 1e-20
STRIDE = 8


@dataclass
class RnnSpec:
    units: int = 4
    activation: str = "tanh"
    epochs: int = 10
    batch: int = 64
    learning_rate: float = 0.001
    seed: int = 13
    # Batches per epoch: None is one batch per point of the series (an epoch
    # spans the series once per point, as the original training did); "pass"
    # is one pass over the training windows; an int fixes the count. Batches
    # are drawn from a reshuffled, repeating stream of training windows.
    steps_per_epoch: int | str | None = None


@dataclass
class Lesson:
    """Windows of one series: histories as rows, labels, and the number of its points."""

    x_train: np.ndarray
    y_train: np.ndarray
    x_val: np.ndarray
    y_val: np.ndarray
    seed: int
    n_points: int

    def steps(self, spec: RnnSpec) -> int:
        if spec.steps_per_epoch is None:
            return self.n_points
        if spec.steps_per_epoch == "pass":
            return -(-len(self.y_train) // spec.batch)
        return int(spec.steps_per_epoch)


@dataclass
class Fitted:
    weights: Weights
    train_loss: list[float]
    val_loss: list[float]


def init_weights(units: int, rng: np.random.RandomState) -> Weights:
    """Glorot-uniform input and output weights, orthogonal recurrent weights, zero biases."""
    lim_in = np.sqrt(6.0 / (1 + units))
    q, r = np.linalg.qr(rng.normal(size=(units, units)))
    q = q * np.sign(np.diag(r))
    return {"wx": rng.uniform(-lim_in, lim_in, size=units), "wh": q, "b": np.zeros(units),
            "wy": rng.uniform(-lim_in, lim_in, size=units), "by": np.zeros(1)}


class Room:
    """Reused arrays for the states and gradients of up to (steps, series, batch) histories.

    States and gradients are (steps, series, units, batch). Fresh arrays of this
    size would cost more time than the arithmetic.
    """

    def __init__(self, steps: int, series: int, units: int, batch: int, dtype=np.float32):
        self.states = np.zeros((steps + 1, series, units, batch), dtype)
        self.delta = np.empty((steps, series, units, batch), dtype)


def rnn_forward(w: Weights, x: np.ndarray, kind: str, room: Room) -> np.ndarray:
    """Predictions (series, batch) for histories ``x`` (steps, series, batch); the states stay in ``room``."""
    states, inputs = room.states[:, :x.shape[1]], room.delta[:, :x.shape[1]]
    np.multiply(x[:, :, None], w["wx"][..., None], out=inputs)
    inputs += w["b"][..., None]
    turned = np.ascontiguousarray(w["wh"].swapaxes(1, 2))
    for step, given in enumerate(inputs):
        after = states[step + 1]
        np.matmul(turned, states[step], out=after)
        after += given
        if kind == "tanh":
            np.tanh(after, out=after)
        else:
            np.maximum(after, 0.0, out=after)
    return np.matmul(w["wy"][:, None], states[-1])[:, 0] + w["by"]


def rnn_mae_grads(w: Weights, x: np.ndarray, y: np.ndarray, share: np.ndarray, kind: str,
                  room: Room) -> tuple[np.ndarray, Weights]:
    """Mean absolute error of each series' batch and its gradients (backpropagation through time).

    ``share`` is 1 / batch size for the windows of a batch and 0 where a shorter batch is filled up.
    """
    err = rnn_forward(w, x, kind, room) - y
    states, delta = room.states[:, :x.shape[1]], room.delta[:, :x.shape[1]]
    dy = np.sign(err) * share
    dh = w["wy"][..., None] * dy[:, None]
    first = len(delta)
    while first and dh.any():
        last, first = first, max(first - STRIDE, 0)
        after, some = states[first + 1:last + 1], delta[first:last]
        if kind == "tanh":
            np.multiply(after, after, out=some)
            np.subtract(1.0, some, out=some)
        else:
            np.greater(after, 0.0, out=some, casting="unsafe")
        for step in some[::-1]:
            step *= dh
            np.matmul(w["wh"], step, out=dh)
        dh[np.abs(dh) < FADED] = 0.0
    delta = delta[first:]
    g = {"wy": np.matmul(states[-1], dy[..., None])[..., 0], "by": dy.sum(axis=1, keepdims=True),
         "wh": np.matmul(states[first:-1], delta.swapaxes(2, 3)).sum(axis=0),
         "wx": np.matmul(delta, x[first:, ..., None]).sum(axis=0)[..., 0], "b": delta.sum(axis=3).sum(axis=0)}
    return (np.abs(err) * share).sum(axis=1), g


def _drawn(lesson: Lesson, rng: np.random.RandomState, batch: int, left: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """The windows of an epoch's batches, and what is left of the last shuffle."""
    size = min(batch, len(lesson.y_train))
    stream = [left]
    held = len(left)
    while held < size * steps:
        stream.append(rng.permutation(len(lesson.y_train)))
        held += len(lesson.y_train)
    order = np.concatenate(stream)
    return order[:size * steps].reshape(steps, size), order[size * steps:]


def fit_many(lessons: list[Lesson], spec: RnnSpec) -> list[Fitted]:
    """Adam on mean absolute error; each series stops at its first epoch whose validation loss does not fall."""
    if not lessons:
        return []
    rngs = [np.random.RandomState(lesson.seed) for lesson in lessons]
    first = [init_weights(spec.units, rng) for rng in rngs]
    w = {name: np.stack([own[name] for own in first]).astype(np.float32) for name in first[0]}
    moments = [{name: np.zeros_like(value) for name, value in w.items()} for _ in range(2)]
    done = np.zeros(len(lessons), int)
    left = [np.zeros(0, int) for _ in lessons]
    windows = [np.ascontiguousarray(lesson.x_train, np.float32) for lesson in lessons]
    fitted = [Fitted({}, [], []) for _ in lessons]
    room = Room(windows[0].shape[1], len(lessons), spec.units, spec.batch)
    # Longest epochs first: the series still in step are always the first ones of the arrays.
    live = sorted(range(len(lessons)), key=lambda i: -lessons[i].steps(spec))
    for _ in range(spec.epochs):
        steps = np.array([lessons[i].steps(spec) for i in live])
        batches = []
        for i, n in zip(live, steps):
            drawn, left[i] = _drawn(lessons[i], rngs[i], spec.batch, left[i], n)
            batches.append(drawn)
        now = {name: value[live] for name, value in w.items()}
        memory = [{name: value[live] for name, value in moment.items()} for moment in moments]
        losses = _epoch(now, memory, done[live], [windows[i] for i in live], [lessons[i].y_train for i in live],
                        batches, steps, spec, room)
        done[live] += steps
        for name in w:
            w[name][live] = now[name]
            for moment, own in zip(moments, memory):
                moment[name][live] = own[name]
        going = []
        for i, loss in zip(live, losses):
            lesson, own = lessons[i], {name: value[i:i + 1] for name, value in w.items()}
            fitted[i].train_loss.append(float(loss))
            fitted[i].val_loss.append(validation_loss(own, lesson, spec, room))
            if len(fitted[i].val_loss) < 2 or fitted[i].val_loss[-1] < fitted[i].val_loss[-2]:
                going.append(i)
        live = going
        if not live:
            break
    for i, own in enumerate(fitted):
        own.weights = {name: value[i] for name, value in w.items()}
    return fitted


def validation_loss(w: Weights, lesson: Lesson, spec: RnnSpec, room: Room) -> float:
    """Mean absolute error of one series over all validation windows, a batch at a time."""
    error = 0.0
    for start in range(0, len(lesson.y_val), spec.batch):
        some = lesson.x_val[start:start + spec.batch]
        x = np.zeros((some.shape[1], 1, spec.batch), np.float32)
        x[:, 0, :len(some)] = some.T
        pred = rnn_forward(w, x, spec.activation, room)[0, :len(some)]
        error += np.abs(pred - lesson.y_val[start:start + spec.batch]).sum()
    return float(error / len(lesson.y_val))


def _epoch(w: Weights, moments: list[Weights], done: np.ndarray, windows: list[np.ndarray], labels: list[np.ndarray],
           batches: list[np.ndarray], steps: np.ndarray, spec: RnnSpec, room: Room) -> np.ndarray:
    """One epoch of all series, changing ``w`` and ``moments`` in place; their mean training losses."""
    b1, b2, eps = 0.9, 0.999, 1e-7
    x = np.zeros((windows[0].shape[1], len(windows), spec.batch), np.float32)
    y, share = (np.zeros((len(windows), spec.batch), np.float32) for _ in range(2))
    for i, own in enumerate(batches):
        share[i, :own.shape[1]] = 1.0 / own.shape[1]
    total = np.zeros(len(windows))
    for step in range(int(steps.max())):
        n = int(np.count_nonzero(steps > step))
        for i in range(n):
            chosen = batches[i][step]
            x[:, i, :len(chosen)] = windows[i].take(chosen, axis=0).T
            y[i, :len(chosen)] = labels[i][chosen]
        part = {name: value[:n] for name, value in w.items()}
        loss, grads = rnn_mae_grads(part, x[:, :n], y[:n], share[:n], spec.activation, room)
        total[:n] += loss
        count = done[:n] + step + 1
        for name, g in grads.items():
            by_series = (n,) + (1,) * (g.ndim - 1)
            m, v = moments[0][name][:n], moments[1][name][:n]
            m += (1 - b1) * (g - m)
            v += (1 - b2) * (g * g - v)
            rate = (spec.learning_rate / (1 - b1 ** count)).reshape(by_series)
            part[name] -= (rate * m / (np.sqrt(v / (1 - b2 ** count).reshape(by_series)) + eps)).astype(np.float32)
    return total / steps
