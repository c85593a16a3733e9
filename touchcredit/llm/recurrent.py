"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of words. What a word brings in is the sum of a vector of its own, if it
is a known one, and the mean of vectors of its letter groups, so that new forms of
known stems count as well. One unit reads each window forwards and one backwards; attention weighs
what they say at each word, and the weighted mean gives the window's value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

WORDS, LETTERS = 1 << 14, 1 << 15  # places for hashed words and letter groups
GROUPS = (3, 4, 5)
IN, UNITS, ATTENTION = 12, 12, 8
KEEP = np.float32(30.0)  # opens the update gate wide enough that a missing word changes nothing

Parts = tuple[np.ndarray, np.ndarray, np.ndarray]


def word_parts(words: list[str]) -> Parts:
    """The place of each word and those of its letter groups, with the start of each word's groups."""
    raw = [f"<{w}>".encode() for w in words]
    places = pd.util.hash_array(np.array(raw, dtype=object), categorize=False) % WORDS
    letters = np.frombuffer(b"".join(raw), np.uint8).astype(np.uint64)
    lengths = np.array([len(r) for r in raw])
    ends = np.repeat(np.cumsum(lengths), lengths)
    owner = np.repeat(np.arange(len(raw)), lengths)
    groups, owners = [], []
    for size in GROUPS:
        at = np.flatnonzero(np.arange(len(letters)) + size <= ends)
        h = np.full(len(at), size, np.uint64)
        for k in range(size):
            h = (h ^ letters[at + k]) * np.uint64(0x100000001B3)
        groups.append((h ^ h >> np.uint64(29)) % LETTERS)
        owners.append(owner[at])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return (places.astype(np.int64), np.concatenate(groups)[order].astype(np.int64),
            np.searchsorted(owner[order], np.arange(len(raw))))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _sum_by(places: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The sums of the values that go to each of ``n`` places."""
    out = np.zeros((n, values.shape[1]), values.dtype)
    if len(places):
        order = np.argsort(places, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(places[order]) != 0])
        out[places[order][first]] = np.add.reduceat(values[order], first)
    return out


class Network:
    """Weights, and what they make of windows.

    ``words`` and ``letters`` give a first guess for each place of a word and a letter group: how much it
    speaks for a high value. Places with 0 are unknown and stay without effect.
    """

    def __init__(self, words: np.ndarray, letters: np.ndarray, bias: float = -2.0, seed: int = 7):
        r = np.random.default_rng(seed)

        def start(*shape: int, scale: float) -> np.ndarray:
            return (r.normal(size=shape) * scale).astype(np.float32)

        def table(guess: np.ndarray, at: int) -> np.ndarray:
            vectors = start(len(guess), IN, scale=0.05)
            vectors[:, at] = guess
            return vectors * (guess != 0)[:, None]

        self.masks = {"words": (words != 0)[:, None], "letters": (letters != 0)[:, None]}
        self.w = {
            "words": table(words, 0), "letters": table(letters, 1),
            "input": start(IN, 6 * UNITS, scale=IN ** -0.5), "input_bias": np.zeros(6 * UNITS, np.float32),
            "units": start(2, 3 * UNITS, UNITS, scale=UNITS ** -0.5),
            "look": start(ATTENTION, 2 * UNITS, scale=0.2), "look_bias": np.zeros(ATTENTION, np.float32),
            "weigh": start(ATTENTION, scale=0.3),
            "value": np.zeros(2 * UNITS, np.float32), "bias": np.full(1, bias, np.float32),
        }

    def vectors(self, parts: Parts) -> np.ndarray:
        """What each word brings in."""
        places, groups, starts = parts
        counts = np.diff(np.r_[starts, len(groups)])[:, None].astype(np.float32)
        return self.w["words"][places] + np.add.reduceat(self.w["letters"][groups], starts) / np.sqrt(counts)

    def gates(self, vectors: np.ndarray) -> np.ndarray:
        """The input to the gates of both units for each word, and in a last row for a missing word."""
        g = (vectors @ self.w["input"] + self.w["input_bias"]).reshape(-1, 2, 3 * UNITS)
        missing = np.zeros((1, 2, 3 * UNITS), np.float32)
        missing[..., :UNITS] = KEEP
        return np.concatenate([g, missing])

    def run(self, gates: np.ndarray, windows: np.ndarray, trace: bool = False):
        """The value of each window, given as rows of places in ``gates`` (the last one: no word), as log odds."""
        w, u = self.w, UNITS
        n, steps = windows.shape
        at = np.ascontiguousarray(windows.T)
        state, x = np.zeros((2, u, n), np.float32), np.empty((2, 3 * u, n), np.float32)
        read, kept = np.empty((steps, 2 * u, n), np.float32), []
        for t in range(steps):
            x[0], x[1] = gates[at[t], 0].T, gates[at[-1 - t], 1].T
            g = w["units"] @ state
            before, back = (state.copy(), g[:, 2 * u:].copy()) if trace else (None, None)
            # The update and reset gates are logistic functions, here by way of the faster tanh.
            zr, new = g[:, :2 * u], g[:, 2 * u:]
            zr += x[:, :2 * u]
            zr *= 0.5
            np.tanh(zr, out=zr)
            zr *= 0.5
            zr += 0.5
            new *= zr[:, u:]
            new += x[:, 2 * u:]
            np.tanh(new, out=new)
            state -= new
            state *= zr[:, :u]
            state += new
            read[t, :u], read[-1 - t, u:] = state
            if trace:
                kept.append((before, zr[:, :u], zr[:, u:], new, back))
        look = np.tanh(w["look"] @ read + w["look_bias"][:, None])
        weight = np.einsum("a,tan->tn", w["weigh"], look) - np.float32(1e9) * (at == len(gates) - 1)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tun->un", weight, read)
        value = w["value"] @ pooled + w["bias"]
        return (value, (kept, read, look, weight, pooled)) if trace else value

    def slopes(self, d_value: np.ndarray, traced: tuple) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """How the loss changes with the weights and with each word's gate input, given how it changes with the values."""
        w, u = self.w, UNITS
        kept, read, look, weight, pooled = traced
        out = {"value": pooled @ d_value, "bias": d_value.sum(keepdims=True)}
        d_pooled = w["value"][:, None] * d_value
        d_weight = np.einsum("tun,un->tn", read, d_pooled)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        out["weigh"] = np.einsum("tn,tan->a", d_score, look)
        d_look = d_score[:, None] * w["weigh"][:, None] * (1 - look ** 2)
        out["look"] = np.einsum("tan,tun->au", d_look, read)
        out["look_bias"] = d_look.sum(axis=(0, 2))
        d_read = weight[:, None] * d_pooled + w["look"].T @ d_look
        out["units"] = np.zeros_like(w["units"])
        d_gates = np.empty((len(kept), pooled.shape[1], 2, 3 * u), np.float32)  # word, window, direction, gate
        after = np.zeros((2, u, pooled.shape[1]), np.float32)
        for t in reversed(range(len(kept))):
            before, z, r, new, back = kept[t]
            d = after + np.stack([d_read[t, :u], d_read[-1 - t, u:]])
            d_new = d * (1 - z) * (1 - new ** 2)
            d_zr = np.concatenate([d * (before - new) * z * (1 - z), d_new * back * r * (1 - r)], axis=1)
            d_x = np.concatenate([d_zr, d_new], axis=1)
            d_gates[t, :, 0], d_gates[-1 - t, :, 1] = d_x.transpose(0, 2, 1)
            d_g = np.concatenate([d_zr, d_new * r], axis=1)
            out["units"] += d_g @ before.transpose(0, 2, 1)
            after = d * z + w["units"].transpose(0, 2, 1) @ d_g
        return out, d_gates

    def learn(self, parts: Parts, windows: np.ndarray, labels: np.ndarray, steps: "Steps") -> None:
        """One step towards the labels of these windows."""
        places, groups, starts = parts
        vectors = self.vectors(parts)
        gates = self.gates(vectors)
        value, traced = self.run(gates, windows, trace=True)
        out, d_x = self.slopes(((_sigmoid(value) - labels) / len(labels)).astype(np.float32), traced)
        d_gates = _sum_by(windows.T.ravel(), d_x.reshape(-1, 6 * UNITS), len(gates))[:-1]
        out["input"], out["input_bias"] = vectors.T @ d_gates, d_gates.sum(axis=0)
        d_vectors = d_gates @ self.w["input"].T
        out["words"] = _sum_by(places, d_vectors, WORDS) * self.masks["words"]
        counts = np.diff(np.r_[starts, len(groups)])
        out["letters"] = _sum_by(groups, np.repeat(d_vectors / np.sqrt(counts)[:, None], counts, axis=0).astype(np.float32),
                                 LETTERS) * self.masks["letters"]
        steps.take(self.w, out)


class Steps:
    """Adam: steps scaled by the running size of each weight's slopes."""

    TABLES = 0.1  # vectors of words are many and seldom seen, so they take smaller steps

    def __init__(self, rate: float = 0.01):
        self.rate, self.n, self.mean, self.square = rate, 0, {}, {}

    def take(self, weights: dict[str, np.ndarray], slopes: dict[str, np.ndarray]) -> None:
        self.n += 1
        rate = self.rate * (1 - 0.999 ** self.n) ** 0.5 / (1 - 0.9 ** self.n)
        for k, d in slopes.items():
            m = self.mean[k] = 0.9 * self.mean.get(k, 0) + 0.1 * d
            s = self.square[k] = 0.999 * self.square.get(k, 0) + 0.001 * d * d
            weights[k] -= ((self.TABLES if k in ("words", "letters") else 1) * rate * m / (np.sqrt(s) + 1e-8)).astype(np.float32)
