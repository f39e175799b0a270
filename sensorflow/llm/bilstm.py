"""A character-level bidirectional LSTM with a CRF on top, in NumPy.

Works on windows of bytes, many at a time: arrays have the window last, so every step is a few operations
on whole rows. Gates are computed as ``tanh`` of half their input, which makes one call of all four.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Units of the state in each direction, and of a character's embedding.
HIDDEN, EMBED = 6, 7


@dataclass
class Tagger:
    """Weights: ``embed`` (a column per byte), ``gates`` (from state, embedding and 1, for both directions),
    ``out`` and ``bias`` (states to tags), ``moves`` (from tag to tag). Tag 0 is outside."""

    embed: np.ndarray
    gates: np.ndarray
    out: np.ndarray
    bias: np.ndarray
    moves: np.ndarray

    @classmethod
    def fresh(cls, tags: int, seed: int = 5) -> Tagger:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        own = cls(draw(EMBED, 256) * 3, draw(2, 4 * HIDDEN, HIDDEN + EMBED + 1), draw(tags, 2 * HIDDEN), np.zeros((tags, 1), np.float32), np.zeros((tags, tags), np.float32))
        own.gates[:, HIDDEN : 2 * HIDDEN, -1] += 0.5
        return own

    def weights(self) -> list[np.ndarray]:
        return [self.embed, self.gates, self.out, self.bias, self.moves]

    def _run(self, seen: np.ndarray, way: int, keep: list | None = None) -> np.ndarray:
        """States ``(time, hidden, window)`` of one direction for embedded windows ``seen``."""
        n, many = HIDDEN, seen.shape[2]
        states = np.empty((len(seen), n, many), np.float32)
        # The state, the embedding and 1: what the gates see.
        z, c, s = np.zeros((n + EMBED + 1, many), np.float32), np.zeros((n, many), np.float32), np.empty((n, many), np.float32)
        z[-1] = 1
        gates, more = np.empty((4 * n, many), np.float32), np.empty((n, many), np.float32)
        i, f, o, g = gates.reshape(4, n, many)
        for t in range(len(seen)) if way == 0 else range(len(seen) - 1, -1, -1):
            z[n:-1] = seen[t]
            np.matmul(self.gates[way], z, out=gates)
            np.tanh(gates, out=gates)
            # Input, forget and output gate are (1 + tanh) / 2; then comes the new content.
            gates[: 3 * n] += 1
            if keep is not None:
                keep.append((t, gates.copy(), c.copy(), z.copy()))
            c *= f
            np.multiply(i, g, out=more)
            c += more
            c *= 0.5
            np.tanh(c, out=s)
            np.multiply(o, s, out=z[:n])
            z[:n] *= 0.5
            states[t] = z[:n]
            if keep is not None:
                keep[-1] += (s.copy(),)
        return states

    def emissions(self, x: np.ndarray, keep: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        """Scores ``(time, tag, window)`` and the states they come from."""
        seen = np.take(self.embed, x, axis=1).swapaxes(0, 1)
        ahead, back = self._run(seen, 0, keep[0]), self._run(seen, 1, keep[1])
        scores = np.matmul(self.out[:, :HIDDEN], ahead)
        scores += np.matmul(self.out[:, HIDDEN:], back)
        scores += self.bias
        return scores, (ahead, back)

    def tags(self, x: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence of every window of ``x (time, window)``."""
        scores, _ = self.emissions(x)
        out = np.zeros(x.shape, np.int8)
        # Where no tag can make up for leaving tag 0, the path that never leaves it is the best one.
        gain = max(0.0, float((self.moves - self.moves[0, 0]).max()))
        look = np.flatnonzero(((scores[:, 1:].max(1) - scores[:, 0]) + 2 * gain > 0).any(0))
        if len(look):
            scores = scores[:, :, look]
            best, back = scores[0], np.zeros(scores.shape, np.int8)
            for t in range(1, len(x)):
                paths = best[:, None] + self.moves[:, :, None]
                back[t] = paths.argmax(0)
                best = paths.max(0) + scores[t]
            tag, every = best.argmax(0), np.arange(len(look))
            for t in range(len(x) - 1, -1, -1):
                out[t, look] = tag
                tag = back[t, tag, every]
        return out

    def slopes(self, x: np.ndarray, y: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """The mean negative log likelihood of tags ``y`` and its gradients."""
        steps, every = len(x), np.arange(x.shape[1])
        keep = [], []
        scores, states = self.emissions(x, keep)
        moves = self.moves[:, :, None]

        def total(a, axis):
            top = a.max(axis, keepdims=True)
            return (top + np.log(np.exp(a - top).sum(axis, keepdims=True))).squeeze(axis)

        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = total(ahead[t - 1][:, None] + moves, 0) + scores[t]
        for t in range(steps - 2, -1, -1):
            behind[t] = total(moves + (scores[t + 1] + behind[t + 1])[None], 1)
        norm = total(ahead[-1], 0)
        d = np.exp(ahead + behind - norm)
        pairs = np.exp(ahead[:-1, :, None] + moves[None] + (scores[1:] + behind[1:])[:, None] - norm)
        d_moves = pairs.sum((0, 3))
        np.subtract.at(d_moves, (y[:-1], y[1:]), 1)
        gold = np.take_along_axis(scores, y[:, None], 1).sum((0, 1)) + self.moves[y[:-1], y[1:]].sum(0)
        d[np.arange(steps)[:, None], y, every] -= 1
        d_states = np.matmul(self.out.T, d)
        d_out, d_bias = np.einsum("tkb,thb->kh", d, np.concatenate(states, 1)), d.sum((0, 2))[:, None]
        d_embed, d_gates, n = np.zeros_like(self.embed), np.zeros_like(self.gates), HIDDEN
        for way in (0, 1):
            dh_next, dc_next = np.zeros((2, n, x.shape[1]), np.float32)
            for t, gates, old, z, s in reversed(keep[way]):
                dh = d_states[t, way * n : way * n + n] + dh_next
                i, f, o, g = gates.reshape(4, n, -1)
                dc = dc_next + 0.5 * dh * o * (1 - s * s)
                raw = np.concatenate([0.5 * dc * g * i * (2 - i), 0.5 * dc * old * f * (2 - f), 0.5 * dh * s * o * (2 - o), 0.5 * dc * i * (1 - g * g)])
                dc_next = 0.5 * dc * f
                back = self.gates[way].T @ raw
                dh_next = back[:n]
                d_gates[way] += raw @ z.T
                hot = np.zeros((x.shape[1], 256), np.float32)
                hot[every, x[t]] = 1
                d_embed += back[n:-1] @ hot
        return float((norm - gold).mean()), [v / x.shape[1] for v in (d_embed, d_gates, d_out, d_bias, d_moves)]


def train(x: np.ndarray, y: np.ndarray, tags: int, steps: int = 220, batch: int = 96, rate: float = 0.03, seed: int = 5) -> Tagger:
    """Fit a tagger to windows ``x (window, time)`` with tags ``y`` by Adam."""
    model, rng = Tagger.fresh(tags, seed), np.random.default_rng(seed)
    first, second = ([np.zeros_like(w) for w in model.weights()] for _ in range(2))
    for step in range(1, steps + 1 if len(x) else 0):
        own = rng.integers(0, len(x), batch)
        _, slopes = model.slopes(x[own].T, y[own].T.astype(np.int64))
        size = np.sqrt(sum(float((g * g).sum()) for g in slopes))
        now = rate * min(1.0, 2.0 - 2.0 * step / (steps + 1))
        for w, g, m, v in zip(model.weights(), slopes, first, second):
            g = g * min(1.0, 5.0 / max(size, 1e-9))
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model
