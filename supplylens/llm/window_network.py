"""A small bidirectional recurrent network over windows of words, written in numpy.

Each step reads a word vector: an embedding of the word plus embeddings of its
character trigrams. Two gated recurrent units run over the window, one from either
end; attention pools their states into one logit. A text's logit is that of its most
toxic window, which also is how the network learns from labels of whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from supplylens.llm.word_arrays import Words, row_slices

#: Windows overlap by half, so that each phrase of up to 13 words is whole in one of them.
WINDOW, STRIDE = 24, 12
WORD_SLOTS, TRIGRAM_SLOTS = 1 << 13, 1 << 13
WIDTH, HIDDEN = 12, 8


@dataclass
class Features:
    """Words of some texts: their embedding slots, the trigram slots of each, and the windows over them."""

    words: np.ndarray
    trigrams: np.ndarray
    first: np.ndarray
    length: np.ndarray
    windows: np.ndarray
    text: np.ndarray
    texts: int


def features(texts: pa.Array) -> Features:
    """Word and character inputs, and all windows: each starts ``STRIDE`` words after the last; short texts have one."""
    found = Words(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    data = np.concatenate([[0], found.data, [0]]).astype(np.uint32)
    length = found.end - found.start
    first = np.concatenate([[0], np.cumsum(length)])
    at = np.arange(first[-1]) + np.repeat(found.start - first[:-1], length)
    before, after = data[at], data[at + 2]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    trigrams = (((before * 257 + data[at + 1]) * 257 + after) * np.uint32(2654435761)) >> np.uint32(19)
    sizes = np.diff(found.bounds)
    per_text = np.maximum(1, -(-(sizes - (WINDOW - STRIDE)) // STRIDE))
    text = np.repeat(np.arange(found.texts), per_text)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    start = found.bounds[text] + nth * STRIDE
    windows = start[:, None] + np.arange(WINDOW)
    windows = np.where(windows < found.bounds[text + 1][:, None], windows, len(length))
    return Features((found.hash % np.uint64(WORD_SLOTS)).astype(np.int64), trigrams.astype(np.int64), first[:-1],
                    length, windows, text, found.texts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class WindowNetwork:
    """Weights by name, and what training keeps for each."""

    weights: dict[str, np.ndarray]
    moments: dict[str, list[np.ndarray]] = field(default_factory=dict)
    steps: int = 0

    @classmethod
    def fresh(cls, seed: int) -> WindowNetwork:
        draw = np.random.default_rng(seed)
        
        def make(*shape: int, scale: float) -> np.ndarray:
            return (draw.standard_normal(shape) * scale).astype(np.float32)

        weights = {"word": make(WORD_SLOTS, WIDTH, scale=0.1), "trigram": make(TRIGRAM_SLOTS, WIDTH, scale=0.1)}
        for side in ("left", "right"):
            weights |= {f"{side}_in": make(WIDTH, 3 * HIDDEN, scale=0.4), f"{side}_bias": np.zeros(3 * HIDDEN, np.float32),
                        f"{side}_state": make(HIDDEN, 3 * HIDDEN, scale=0.3)}
        weights |= {"attend": make(2 * HIDDEN, scale=0.3), "out": make(2 * HIDDEN, scale=0.5),
                    "out_bias": np.full(1, -1.0, np.float32)}
        return cls(weights)

    def word_vectors(self, f: Features) -> np.ndarray:
        """One vector for each word, and zeros at the end for places beyond a text."""
        out = np.zeros((len(f.words) + 1, WIDTH), np.float32)
        if len(f.words):
            sums = np.add.reduceat(self.weights["trigram"][f.trigrams], f.first, axis=0)
            out[:-1] = np.tanh(self.weights["word"][f.words] + sums)
        return out

    def run(self, vectors: np.ndarray, windows: np.ndarray, keep: bool = False):
        """The logit of each window; with ``keep`` also what the gradient needs."""
        w, n = self.weights, len(windows)
        there = (windows < len(vectors) - 1).T[:, :, None]
        states = np.zeros((WINDOW, n, 2 * HIDDEN), np.float32)
        kept = {}
        for side, order in (("left", range(WINDOW)), ("right", range(WINDOW - 1, -1, -1))):
            part = slice(0, HIDDEN) if side == "left" else slice(HIDDEN, None)
            inputs = vectors @ w[f"{side}_in"] + w[f"{side}_bias"]
            h = np.zeros((n, HIDDEN), np.float32)
            for t in order:
                x, s = inputs[windows[:, t]], h @ w[f"{side}_state"]
                gates = _sigmoid(x[:, : 2 * HIDDEN] + s[:, : 2 * HIDDEN])
                hold, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
                new = np.tanh(x[:, 2 * HIDDEN:] + reset * s[:, 2 * HIDDEN:])
                if keep:
                    kept[side, t] = (h, hold, reset, new, s[:, 2 * HIDDEN:])
                h = np.where(there[t], new + hold * (h - new), h)
                states[t, :, part] = h
        raw = np.where(there[:, :, 0], states @ w["attend"], -30.0)
        share = np.exp(raw - raw.max(axis=0))
        share *= there[:, :, 0]
        share /= np.maximum(share.sum(axis=0), 1e-9)
        pooled = np.einsum("tn,tnh->nh", share, states)
        logits = pooled @ w["out"] + w["out_bias"]
        return (logits, (states, share, pooled, kept, there)) if keep else logits

    def text_logits(self, texts: pa.Array) -> np.ndarray:
        """The highest window logit of each text."""
        out = np.empty(len(texts), np.float32)
        for a, b in row_slices(texts, 1 << 18):
            f = features(texts.slice(a, b - a))
            best = np.full(f.texts, -np.inf, np.float32)
            np.maximum.at(best, f.text, self.run(self.word_vectors(f), f.windows))
            out[a:b] = best
        return out

    def learn(self, f: Features, chosen: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step of Adam on the cross entropy of the chosen windows."""
        w, windows = self.weights, f.windows[chosen]
        vectors = self.word_vectors(f)
        logits, (states, share, pooled, kept, there) = self.run(vectors, windows, keep=True)
        d_logit = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        grad = {"out": pooled.T @ d_logit, "out_bias": d_logit.sum(keepdims=True)}
        d_pooled = d_logit[:, None] * w["out"]
        d_share = np.einsum("nh,tnh->tn", d_pooled, states)
        d_raw = share * (d_share - (share * d_share).sum(axis=0))
        grad["attend"] = np.einsum("tn,tnh->h", d_raw, states)
        d_states = share[:, :, None] * d_pooled + d_raw[:, :, None] * w["attend"]
        d_vectors = np.zeros_like(vectors)
        for side, order in (("left", range(WINDOW - 1, -1, -1)), ("right", range(WINDOW))):
            part = slice(0, HIDDEN) if side == "left" else slice(HIDDEN, None)
            d_state = np.zeros_like(w[f"{side}_state"])
            d_inputs = np.zeros((len(vectors), 3 * HIDDEN), np.float32)
            d_h = np.zeros((len(windows), HIDDEN), np.float32)
            for t in order:
                h, hold, reset, new, s = kept[side, t]
                d_h = d_h + d_states[t, :, part]
                live = np.where(there[t], d_h, 0)
                d_new = live * (1 - hold) * (1 - new * new)
                d_x = np.concatenate([live * (h - new) * hold * (1 - hold), d_new * s * reset * (1 - reset), d_new], axis=1)
                d_s = np.concatenate([d_x[:, : 2 * HIDDEN], d_new * reset], axis=1)
                d_state += h.T @ d_s
                np.add.at(d_inputs, windows[:, t], d_x)
                d_h = np.where(there[t], live * hold + d_s @ w[f"{side}_state"].T, d_h)
            grad |= {f"{side}_state": d_state, f"{side}_in": vectors.T @ d_inputs, f"{side}_bias": d_inputs.sum(axis=0)}
            d_vectors += d_inputs @ w[f"{side}_in"].T
        d_words = (d_vectors * (1 - vectors * vectors))[:-1]
        used = np.flatnonzero(d_words.any(axis=1))
        grad["word"], grad["trigram"] = np.zeros_like(w["word"]), np.zeros_like(w["trigram"])
        np.add.at(grad["word"], f.words[used], d_words[used])
        spread = np.repeat(used, f.length[used])
        inside = np.arange(len(spread)) - np.repeat(np.cumsum(f.length[used]) - f.length[used], f.length[used])
        np.add.at(grad["trigram"], f.trigrams[f.first[spread] + inside], d_words[spread])
        self._adam(grad, rate)

    def _adam(self, grad: dict[str, np.ndarray], rate: float) -> None:
        self.steps += 1
        for name, g in grad.items():
            m, v = self.moments.setdefault(name, [np.zeros_like(g), np.zeros_like(g)])
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            scale = rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
            self.weights[name] -= (scale * m / (np.sqrt(v) + 1e-8)).astype(np.float32)


def train(texts: pa.Array, labels: np.ndarray, steps: int = 300, rate: float = 0.01, seed: int = 0) -> WindowNetwork:
    """Fit a network to labelled texts in about so many steps, of 128 texts or fewer each.

    In each step a toxic text teaches by the window that looks most toxic so far, a
    clean one by its two worst windows, as all of its windows are clean.
    """
    network, draw = WindowNetwork.fresh(seed), np.random.default_rng(seed)
    batch = min(128, max(16, len(texts) // 8))
    epochs = min(60, -(-steps * batch // len(texts)))
    order = draw.permutation(len(texts))
    parts = [order[i: i + batch] for i in range(0, len(order), batch)]
    ready = [(features(texts.take(pa.array(part))), labels[part]) for part in parts]
    for epoch in range(epochs):
        for n in draw.permutation(len(ready)):
            f, known = ready[n]
            logits = network.run(network.word_vectors(f), f.windows)
            ranked = np.lexsort((-logits, f.text))
            firsts = np.searchsorted(f.text[ranked], np.arange(f.texts))
            second = firsts + 1
            second = second[(second < len(ranked)) & (known == 0)]
            second = second[f.text[ranked[second]] == f.text[ranked[second - 1]]]
            chosen = ranked[np.concatenate([firsts, second])]
            network.learn(f, chosen, known[f.text[chosen]], rate * (1 - 0.8 * epoch / epochs))
    network.moments.clear()
    return network
