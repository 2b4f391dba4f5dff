"""Toxicity scores from a small recurrent network.

A word enters the network as the sum of what is known about it and about its
letters: an embedding of the word itself, if the training texts have it often,
next to the mean embedding of its letter triples, so that new forms of a known
insult still look like it.  A gated recurrent layer reads a window of words in
both directions, attention pools the window, and a logistic unit scores it.
Windows overlap by half and cover the whole text; a text is as toxic as its
worst window.

Labels are given for texts, not windows.  Training therefore goes in rounds:
each takes, from every toxic text, the window that looks worst so far, and
from every clean text the worst and some others.  The first round picks them
by the odds of the words and triples in them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW, STRIDE = 16, 4
EMBEDDING, HIDDEN = 8, 8
TRIPLES = 1 << 13              # buckets for letter triples
MOST_TRIPLES = 12              # triples of a word that training looks at; scoring takes all
WORD_SEEN_IN = 5               # training texts a word must occur in to be known by itself
# Bounds of the sample that the network learns from: texts of each class, and characters of one text.
TEXTS_PER_CLASS, TEXT_CHARS = 1500, 20_000
ROUNDS, EPOCHS, BATCH, RATE = 2, 6, 256, 0.01
REMEMBERED_WORDS = 200_000
WINDOWS_AT_ONCE = 4096
TEXTS_AT_ONCE = 200

# ASCII signs and blanks part words; letters, digits and everything beyond ASCII make them.
PARTS = bytes(c if chr(c).isalnum() and c < 0x80 or c >= 0x80 else 0x20 for c in range(256))


def words_of(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "surrogatepass").translate(PARTS).split()


def letter_triples(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the letter triples of all words, with word borders, and where each word's begin."""
    codes = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8).astype(np.uint32)
    middle = np.flatnonzero(codes[1:-1]) + 1
    packed = codes[middle - 1] << 16 | codes[middle] << 8 | codes[middle + 1]
    starts = np.cumsum([0, *map(len, words)])[:-1]
    return (packed * np.uint32(2654435761) >> np.uint32(32 - 13)).astype(np.int64) % TRIPLES, starts


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def windows_of(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping windows over the word numbers of each text, filled up
    with 0, and the text that each belongs to."""
    parts, owner = [], []
    for k, words in enumerate(texts):
        n = max(1, -(-(len(words) - (WINDOW - STRIDE)) // STRIDE))
        padded = np.zeros((n - 1) * STRIDE + WINDOW, np.int64)
        padded[:len(words)] = words
        parts.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE])
        owner.append(np.full(n, k))
    return np.concatenate(parts), np.concatenate(owner)


def read(inputs: np.ndarray, mask: np.ndarray, u: np.ndarray, backwards: bool, trace: list | None = None) -> np.ndarray:
    """States of one gated recurrent layer, (steps, windows, HIDDEN).

    ``inputs`` are the input parts of the update, reset and candidate gates.
    ``trace``, if given, collects what the gradient needs.
    """
    steps = inputs.shape[0]
    states = np.zeros((steps, inputs.shape[1], HIDDEN), np.float32)
    h = np.zeros((inputs.shape[1], HIDDEN), np.float32)
    for t in reversed(range(steps)) if backwards else range(steps):
        own = h @ u
        gates = sigmoid(inputs[t, :, :2 * HIDDEN] + own[:, :2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(inputs[t, :, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
        if trace is not None:
            trace.append((t, h, update, reset, new, own[:, 2 * HIDDEN:]))
        h = (new + update * (h - new)) * mask[t]
        states[t] = h
    return states


def unread(d_states: np.ndarray, mask: np.ndarray, u: np.ndarray, trace: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``read`` for its inputs and its weights."""
    d_inputs = np.zeros((*d_states.shape[:2], 3 * HIDDEN), np.float32)
    d_u, d_h = np.zeros_like(u), np.zeros(d_states.shape[1:], np.float32)
    for t, h, update, reset, new, own in reversed(trace):
        d = (d_states[t] + d_h) * mask[t]
        d_new = d * (1 - update) * (1 - new * new)
        d_update = d * (h - new) * update * (1 - update)
        d_reset = d_new * own * reset * (1 - reset)
        d_inputs[t] = np.concatenate([d_update, d_reset, d_new], 1)
        d_own = np.concatenate([d_update, d_reset, d_new * reset], 1)
        d_u += h.T @ d_own
        d_h = d * update + d_own @ u.T
    return d_inputs, d_u


@dataclass
class Network:
    """Weights by name, and the words that have an embedding of their own."""

    known: dict[bytes, int]
    w: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, known: dict[bytes, int], seed: int = 1) -> Network:
        draw = np.random.default_rng(seed).normal
        shapes = {"words": (len(known) + 1, EMBEDDING), "triples": (TRIPLES, EMBEDDING), "in_f": (2 * EMBEDDING, 3 * HIDDEN),
                  "in_b": (2 * EMBEDDING, 3 * HIDDEN), "u_f": (HIDDEN, 3 * HIDDEN), "u_b": (HIDDEN, 3 * HIDDEN),
                  "attend": (2 * HIDDEN, HIDDEN), "focus": (HIDDEN, 1), "out": (2 * HIDDEN, 1)}
        w = {k: draw(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}
        w |= {"bias_f": np.zeros(3 * HIDDEN, np.float32), "bias_b": np.zeros(3 * HIDDEN, np.float32), "bias": np.zeros(1, np.float32)}
        w["scale"] = np.array([1.0, 0.0], np.float32)   # from a text's worst window to its score
        return cls(known, w)

    def embed(self, words: list[bytes]) -> np.ndarray:
        """Input of each word: its own embedding beside the mean of its triples'."""
        triples, starts = letter_triples(words)
        sums = np.add.reduceat(self.w["triples"][triples], starts, axis=0)
        lengths = np.diff([*starts, len(triples)])[:, None]
        return np.concatenate([self.w["words"][[self.known.get(x, 0) for x in words]], sums / lengths], 1).astype(np.float32)

    def forward(self, to_f: np.ndarray, to_b: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Logit of each window, from the gates' inputs (steps, windows, gates)."""
        w, f_trace, b_trace = self.w, [] if keep is not None else None, [] if keep is not None else None
        states = np.concatenate([read(to_f, mask, w["u_f"], False, f_trace), read(to_b, mask, w["u_b"], True, b_trace)], 2)
        view = np.tanh(states @ w["attend"])
        focus = (view @ w["focus"])[:, :, 0] + np.where(mask[:, :, 0] > 0, 0, -30).astype(np.float32)
        focus = np.exp(focus - focus.max(0))
        focus /= focus.sum(0)
        pooled = (focus[:, :, None] * states).sum(0)
        if keep is not None:
            keep |= {"states": states, "view": view, "focus": focus, "pooled": pooled, "f": f_trace, "b": b_trace}
        return (pooled @ w["out"])[:, 0] + w["bias"][0]

    def gradients(self, d_logit: np.ndarray, mask: np.ndarray, keep: dict) -> dict[str, np.ndarray]:
        """Gradients of all weights above the embeddings; ``to_f`` and ``to_b`` are those of the gates' inputs."""
        w, states, view, focus = self.w, keep["states"], keep["view"], keep["focus"]
        d_pooled = d_logit[:, None] * w["out"][:, 0]
        d_focus = (d_pooled * states).sum(2)
        d_focus = (focus * (d_focus - (focus * d_focus).sum(0)))[:, :, None]
        d_view = d_focus * w["focus"][:, 0] * (1 - view * view)
        d_states = focus[:, :, None] * d_pooled + d_view @ w["attend"].T
        out = {"out": keep["pooled"].T @ d_logit[:, None], "bias": d_logit.sum(keepdims=True), "focus": np.einsum("tbh,tbo->ho", view, d_focus),
               "attend": np.einsum("tbs,tbh->sh", states, d_view)}
        out["to_f"], out["u_f"] = unread(d_states[:, :, :HIDDEN], mask, w["u_f"], keep["f"])
        out["to_b"], out["u_b"] = unread(d_states[:, :, HIDDEN:], mask, w["u_b"], keep["b"])
        return out


class Scorer:
    """Scores texts and remembers the gate inputs of the words it has met."""

    def __init__(self, network: Network):
        self.net = network
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.gates = np.zeros((1, 6 * HIDDEN), np.float32)   # row 0 fills up windows

    def learn(self, words: set[bytes]) -> None:
        new = [x for x in words if x not in self.numbers]
        if new:
            w, x = self.net.w, self.net.embed(new)
            self.numbers.update(zip(new, range(len(self.gates), len(self.gates) + len(new))))
            self.gates = np.concatenate([self.gates, np.concatenate([x @ w["in_f"] + w["bias_f"], x @ w["in_b"] + w["bias_b"]], 1)])

    def window_logits(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Logit of every window and the text it belongs to."""
        if len(self.numbers) > REMEMBERED_WORDS:
            self.forget()
        self.learn(set().union(*texts))
        number = self.numbers.__getitem__
        windows, owner = windows_of([np.fromiter(map(number, t), np.int64, len(t)) for t in texts])
        logits = np.empty(len(windows), np.float32)
        for at in range(0, len(windows), WINDOWS_AT_ONCE):
            part = windows[at:at + WINDOWS_AT_ONCE].T
            gates = self.gates[part]
            logits[at:at + WINDOWS_AT_ONCE] = self.net.forward(gates[:, :, :3 * HIDDEN], gates[:, :, 3 * HIDDEN:],
                                                               (part > 0)[:, :, None].astype(np.float32))
        return logits, owner

    def score(self, texts: list[str]) -> np.ndarray:
        """Toxicity of each text, 0 to 1; a text without words has the score of an empty window."""
        out = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            split = [words_of(t) for t in texts[at:at + TEXTS_AT_ONCE]]
            logits, owner = self.window_logits(split)
            worst = np.maximum.reduceat(logits, np.searchsorted(owner, np.arange(len(split))))
            out.append(sigmoid(self.net.w["scale"][0] * worst + self.net.w["scale"][1]))
        return np.concatenate(out).astype(float) if out else np.zeros(0)


def first_odds(texts: list[list[bytes]], labels: np.ndarray, known: dict[bytes, int]) -> dict[bytes, float]:
    """How much a word speaks for a toxic text: the better log-odds of the word itself and of its triples."""
    words = sorted(set().union(*texts))
    number = dict(zip(words, range(len(words))))
    triples, starts = letter_triples(words)
    ends = np.append(starts[1:], len(triples))
    seen_t, seen_w = np.zeros((2, TRIPLES)), np.zeros((2, len(words)))
    for text, label in zip(texts, labels):
        own = np.array([number[x] for x in set(text)], np.int64)
        if len(own):
            seen_w[label, own] += 1
            seen_t[label, np.unique(np.concatenate([triples[starts[i]:ends[i]] for i in own]))] += 1
    size = np.bincount(labels, minlength=2) + 1.0
    odds = lambda seen: np.log((seen[1] + 0.5) / size[1]) - np.log((seen[0] + 0.5) / size[0])
    by_word = np.where([x in known for x in words], odds(seen_w), 0)
    return dict(zip(words, np.maximum(by_word, np.add.reduceat(odds(seen_t)[triples], starts) / (ends - starts))))


def train(texts: list[str], labels: np.ndarray) -> Network:
    """Fit the network to texts and their labels (1: toxic)."""
    split = [words_of(t) for t in texts]
    counted = pd.Series([x for t in split for x in set(t)], dtype=object).value_counts()
    known = {x: i + 1 for i, x in enumerate(sorted(counted.index[counted >= WORD_SEEN_IN]))}
    net = Network.fresh(known)
    if len(set(labels.tolist())) < 2:
        net.w["scale"] = np.array([0.0, 4.0 if labels.any() else -4.0], np.float32)
        return net
    words = [b"-", *sorted(set().union(*split))]
    number = dict(zip(words, range(len(words))))
    windows, owner = windows_of([np.array([number[x] for x in t], np.int64) for t in split])
    triples, starts = letter_triples(words)
    sizes = np.minimum(np.diff([*starts, len(triples)]), MOST_TRIPLES)
    grid = np.minimum(starts[:, None] + np.arange(MOST_TRIPLES), len(triples) - 1)
    share = ((np.arange(MOST_TRIPLES) < sizes[:, None]) / sizes[:, None]).astype(np.float32)
    grid, own = triples[grid], np.array([known.get(x, 0) for x in words])
    odds = first_odds(split, labels, known)
    looks = np.array([0.0, *[odds[x] for x in words[1:]]])[windows].max(1)
    rng, moments, step = np.random.default_rng(2), {}, 0
    for turn in range(ROUNDS):
        if turn:
            looks = Scorer(net).window_logits(split)[0]
        order = np.lexsort((-looks, owner))
        worst = order[np.searchsorted(owner[order], np.arange(len(split)))]
        clean = np.flatnonzero(labels[owner] == 0)
        chosen = np.concatenate([worst, rng.choice(clean, min(len(clean), len(split)), replace=False)])
        for _ in range(EPOCHS):
            rng.shuffle(chosen)
            for at in range(0, len(chosen), BATCH):
                step += 1
                batch = chosen[at:at + BATCH]
                part = windows[batch].T
                mask, w, keep = (part > 0)[:, :, None].astype(np.float32), net.w, {}
                distinct, where = np.unique(part, return_inverse=True)
                where = where.reshape(part.shape)
                x = np.concatenate([w["words"][own[distinct]], (w["triples"][grid[distinct]] * share[distinct][:, :, None]).sum(1)], 1)
                logit = net.forward((x @ w["in_f"] + w["bias_f"])[where], (x @ w["in_b"] + w["bias_b"])[where], mask, keep)
                d = net.gradients(((sigmoid(logit) - labels[owner[batch]]) / len(batch)).astype(np.float32), mask, keep)
                d_x = np.zeros_like(x)
                for side in "fb":
                    flat = np.zeros((len(distinct), 3 * HIDDEN), np.float32)
                    np.add.at(flat, where.ravel(), d.pop(f"to_{side}").reshape(-1, 3 * HIDDEN))
                    d[f"in_{side}"], d[f"bias_{side}"] = x.T @ flat, flat.sum(0)
                    d_x += flat @ w[f"in_{side}"].T
                d["words"], d["triples"] = np.zeros_like(w["words"]), np.zeros_like(w["triples"])
                np.add.at(d["words"], own[distinct], d_x[:, :EMBEDDING])
                np.add.at(d["triples"], grid[distinct].ravel(), (share[distinct][:, :, None] * d_x[:, None, EMBEDDING:]).reshape(-1, EMBEDDING))
                for name, g in d.items():   # Adam
                    m, v = moments.setdefault(name, (np.zeros_like(g), np.zeros_like(g)))
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w[name] = w[name] - RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-7)
    logits, owner = Scorer(net).window_logits(split)
    net.w["scale"] = calibrate(np.maximum.reduceat(logits, np.searchsorted(owner, np.arange(len(split)))), labels)
    return net


def calibrate(worst: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Slope and offset of a logistic curve from the worst windows to the labels, by Newton's method."""
    x, w = np.stack([worst, np.ones_like(worst)], 1).astype(float), np.array([1.0, 0.0])
    for _ in range(20):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - labels) + 0.1 * (w - [1.0, 0.0])
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), gradient)
    return w.astype(np.float32) if np.isfinite(w).all() and w[0] > 0 else np.array([1.0, 0.0], np.float32)


def fit(documents: DataFrame, labels: DataFrame) -> Network:
    """Learn from a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``; rows without a label don't count.
    """
    ids = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = None
    for value in (0, 1):
        part = ids.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TEXTS_PER_CLASS)
        sample = part if sample is None else sample.unionByName(part)
    # At most 2 * TEXTS_PER_CLASS rows.
    rows = (documents.select("doc_id", "text").where(F.length("text") <= TEXT_CHARS)
            .join(F.broadcast(sample), "doc_id").orderBy("doc_id", "text").limit(2 * TEXTS_PER_CLASS).toPandas())
    return train(rows["text"].tolist(), rows["toxic"].to_numpy(np.int64))


def toxicity_column(spark: SparkSession, network: Network, text: Column) -> Column:
    """Score between 0 and 1 of each text; null counts as empty."""
    shared = spark.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield pd.Series(scorer.score(texts.fillna("").tolist()), dtype=float)

    return toxicity(text)


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of every document, learnt from the documents that ``labels`` names.

    Repeated rows are scored each; an empty table gives an empty result.
    """
    network = fit(documents, labels)
    return documents.select("doc_id", toxicity_column(documents.sparkSession, network, F.col("text")).alias("score"))
