"""Document quality learned from labels of whole documents.

A document is a bag of passages, and only some of them may give it away.
Every passage is encoded; gated attention says how much each counts; the
score is read from the weighted mean of their encodings.  All three parts are learned
together from document labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from touchline.llm.shared import slices, some_rows
from touchline.llm.words import SPACES, words_of

#: Words of a passage.
PASSAGE = 64
#: Labelled documents that a model is fitted to, at most.
MOST_LABELLED = 10_000
ENCODED, GATES = 16, 8
ROUNDS, BATCH, RATE, DECAY = 30, 128, 0.01, 1e-4
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",", b"!?", b"'\"()-:;", b"#$%&*+/<=>@[\\]^_`{|}~", bytes(range(128, 256))]
KIND_OF = np.array([next((i for i, k in enumerate(KINDS) if b in k), len(KINDS)) for b in range(256)], "uint8")


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of numbers for every passage, and where each text's passages start; a text without words has one passage of zeros."""
    words = words_of(texts, SPACES, lower=False)
    n_words = np.diff(words.first)
    counts = np.maximum(1, -(-n_words // PASSAGE))
    starts = np.concatenate([[0], np.cumsum(counts)])
    nth = np.arange(starts[-1]) - np.repeat(starts[:-1], counts)
    low = np.repeat(words.first[:-1], counts) + nth * PASSAGE
    high = np.minimum(low + PASSAGE, np.repeat(words.first[1:], counts))
    sums = lambda values: (total := np.concatenate([[0], np.cumsum(values, dtype="float64")]))[high] - total[low]
    n = np.maximum(high - low, 1)
    length = words.end - words.start
    size = np.maximum(sums(length), 1)
    made = []
    kinds = KIND_OF[words.data]
    for kind in range(len(KINDS)):
        total = np.concatenate([[0], np.cumsum(kinds == kind, dtype="int32")])
        made.append(sums(total[words.end] - total[words.start]) / size)
    hashes = words.hashes
    passage = np.repeat(np.arange(len(n)), high - low)
    again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])]) if len(hashes) else np.empty(0)
    order = np.lexsort((hashes, passage))
    known = np.zeros(len(hashes))
    known[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (passage[order[1:]] == passage[order[:-1]])
    last = kinds[words.end - 1] > 2
    made += [sums(length) / n / 10, np.sqrt(sums(length**2) / n) / 10, sums(again) / n, sums(known) / n, sums(length <= 3) / n, sums(last) / n, n / PASSAGE]
    return np.where(high > low, np.array(made), 0).T.astype("float32"), starts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Gated attention over encoded passages."""

    def __init__(self, width: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.mean, self.scale = np.zeros(width), np.ones(width)
        self.p = {"encode": draw(width, ENCODED), "shift": np.zeros(ENCODED), "tanh": draw(ENCODED, GATES), "gate": draw(ENCODED, GATES),
                  "weigh": draw(GATES), "read": draw(ENCODED), "bias": np.zeros(())}

    def _forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        p, bag = self.p, np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        h = np.tanh((x - self.mean) / self.scale @ p["encode"] + p["shift"])
        t, g = np.tanh(h @ p["tanh"]), _sigmoid(h @ p["gate"])
        e = (t * g) @ p["weigh"]
        e = np.exp(e - np.maximum.reduceat(e, starts[:-1])[bag])
        a = e / np.add.reduceat(e, starts[:-1])[bag]
        z = np.add.reduceat(a[:, None] * h, starts[:-1])
        return {"bag": bag, "h": h, "t": t, "g": g, "a": a, "z": z, "score": _sigmoid(z @ p["read"] + p["bias"])}

    def scores(self, x: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._forward(x, starts)["score"]

    def _gradients(self, x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.p, self._forward(x, starts)
        h, t, g, a, bag = (f[k] for k in ("h", "t", "g", "a", "bag"))
        off = (f["score"] - y) / len(y)
        d_z = off[:, None] * p["read"]
        d_a = (d_z[bag] * h).sum(1)
        d_e = a * (d_a - np.add.reduceat(a * d_a, starts[:-1])[bag])
        d_t = d_e[:, None] * p["weigh"] * g * (1 - t**2)
        d_g = d_e[:, None] * p["weigh"] * t * g * (1 - g)
        d_h = (a[:, None] * d_z[bag] + d_t @ p["tanh"].T + d_g @ p["gate"].T) * (1 - h**2)
        return {"encode": ((x - self.mean) / self.scale).T @ d_h, "shift": d_h.sum(0), "tanh": h.T @ d_t, "gate": h.T @ d_g,
                "weigh": (t * g).T @ d_e, "read": f["z"].T @ off, "bias": off.sum()}

    def fit(self, bags: list[np.ndarray], y: np.ndarray, seed: int = 7) -> AttentionModel:
        """Least log loss by Adam; ``bags`` holds each document's encoded passages."""
        every = np.concatenate(bags)
        self.mean, self.scale = every.mean(0), every.std(0) + 1e-3
        rng = np.random.default_rng(seed)
        m, v = ({k: np.zeros_like(w) for k, w in self.p.items()} for _ in range(2))
        step = 0
        for _ in range(ROUNDS):
            order = rng.permutation(len(bags))
            for at in range(0, len(order), BATCH):
                some, step = order[at : at + BATCH], step + 1
                starts = np.concatenate([[0], np.cumsum([len(bags[i]) for i in some])])
                for k, d in self._gradients(np.concatenate([bags[i] for i in some]), starts, y[some]).items():
                    m[k] = 0.9 * m[k] + 0.1 * d
                    v[k] = 0.999 * v[k] + 0.001 * d**2
                    self.p[k] = self.p[k] * (1 - DECAY) - RATE * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
        return self


def fit_quality(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """A model fitted to at most ``MOST_LABELLED`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with a null are
    ignored.  Without any labelled document the model is left untrained.
    """
    some = some_rows(labels.select("doc_id", "quality").dropna(), MOST_LABELLED)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                x, starts = encode_passages(part.column("text"))
                flat = pa.array((starts * x.shape[1]).astype("int32"))
                yield pa.RecordBatch.from_arrays([part.column("quality").cast(pa.int32()), pa.ListArray.from_arrays(flat, pa.array(x.ravel()))], ["quality", "passages"])

    rows = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("text", "quality").mapInArrow(encode, "quality int, passages array<float>").toArrow()
    model = AttentionModel(encode_passages(pa.array([""]))[0].shape[1])
    if not rows.num_rows:
        return model
    width = len(model.mean)
    bags = [p.reshape(-1, width) for chunk in rows.column("passages").chunks for p in chunk.to_numpy(zero_copy_only=False)]
    y = rows.column("quality").to_numpy()
    order = np.lexsort((y, [b.sum() for b in bags], [len(b) for b in bags]))  # whatever order the rows came in
    return model.fit([bags[i] for i in order], y[order].astype("float64"))


def quality_score(text: str | Column, model: AttentionModel) -> Column:
    """From 0 to 1, the higher the likelier label 1; null and empty texts have a score too."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
            yield pa.array(np.concatenate([model.scores(*encode_passages(p.column("text"))) for p in parts] or [np.empty(0)]), pa.float64())

    return score(text)
