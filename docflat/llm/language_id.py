"""Language identification with a small convolutional network over bytes.

Filters two, three and four bytes wide slide over fixed-length windows of a
text; each filter keeps its highest response in the window, and a softmax layer
turns these into languages.  The network is trained with numpy on a bounded
sample of labelled windows (``per_language`` for each language), then applied to
every window of every text.  A text's languages are scored by the mean of its
windows' log probabilities, weighted by window length.

Null texts and texts without a letter are ``und`` with score 0.  Rows are
independent of each other; an empty table gives an empty result.  Without any
labelled row every text is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
LETTER = regex.compile(r"\p{L}")


@dataclass
class Network:
    """``tables[k][o]`` holds what a byte at offset ``o`` adds to the filters of width ``WIDTHS[k]``."""

    languages: list[str]
    tables: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Filter responses at each place, one array ``(windows, places, filters)`` per width."""
        out = []
        for table in self.tables:
            places = windows.shape[1] - len(table) + 1
            total = np.take(table[0], windows[:, :places], axis=0)
            for offset in range(1, len(table)):
                total += np.take(table[offset], windows[:, offset:offset + places], axis=0)
            out.append(total)
        return out

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        # Responses are many times larger than their windows, so only those of a few are held at once.
        pooled = np.concatenate([np.concatenate([r.max(axis=1) for r in self.responses(windows[start:start + 64])], axis=1)
                                 for start in range(0, len(windows), 64)])
        return log_softmax(np.maximum(pooled, 0) @ self.weights + self.bias)


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def windows_of(text: bytes) -> np.ndarray:
    """All of a text in rows of ``WINDOW`` bytes, the last padded with zeros."""
    rows = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.lower().ljust(rows * WINDOW, b"\0"), dtype=np.uint8).reshape(rows, WINDOW)


def train(windows: np.ndarray, answers: np.ndarray, languages: list[str], filters: int = 16, steps: int = 600,
          batch: int = 64, rate: float = 0.01, seed: int = 7) -> Network:
    """Adam on the cross entropy; only the place of each filter's maximum passes a gradient on."""
    rng = np.random.default_rng(seed)
    tables = [rng.normal(0, 0.3, (width, 256, filters)).astype(np.float32) for width in WIDTHS]
    net = Network(languages, tables, rng.normal(0, 0.1, (filters * len(WIDTHS), len(languages))).astype(np.float32),
                  np.zeros(len(languages), np.float32))
    parameters = [*net.tables, net.weights, net.bias]
    means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(windows), batch)
        x, y = windows[chosen], answers[chosen]
        responses = net.responses(x)
        places = [r.argmax(axis=1) for r in responses]
        pooled = np.concatenate([r.max(axis=1) for r in responses], axis=1)
        hidden = np.maximum(pooled, 0)
        error = np.exp(log_softmax(hidden @ net.weights + net.bias))
        error[np.arange(batch), y] -= 1
        error /= batch
        back = (error @ net.weights.T) * (pooled > 0)
        gradients = []
        for k, width in enumerate(WIDTHS):
            part, gradient = back[:, k * filters:(k + 1) * filters], np.zeros_like(net.tables[k])
            for offset in range(width):
                seen = np.take_along_axis(x, places[k] + offset, axis=1)
                np.add.at(gradient[offset], (seen, np.arange(filters)), part)
            gradients.append(gradient)
        gradients += [hidden.T @ error, error.sum(axis=0)]
        for p, g, m, s in zip(parameters, gradients, means, squares):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return net


def fit(labelled: DataFrame, per_language: int = 500, max_languages: int = 200) -> Network:
    """Train on about ``per_language`` documents of each language, one window from each.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``.  Documents are chosen by a hash of ``doc_id``
    and windows by a hash of the text, so a rerun learns the same.  Only the ``max_languages`` most
    frequent languages are learned.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    if not counts:
        return Network([], [], np.zeros((0, 0)), np.zeros(0))
    languages = sorted(row["lang"] for row in counts)
    share = F.create_map(*(F.lit(x) for row in counts for x in (row["lang"], per_language / row["count"])))
    place = F.expr(f"cast(1 + pmod(xxhash64(text), greatest(1, length(text) - {WINDOW})) as int)")
    sample = (labelled.where((F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)) < share[F.col("lang")])
              .select("lang", F.substring("text", place, F.lit(WINDOW)).alias("part"))
              .limit(2 * per_language * len(languages)).collect())
    sample = sorted((row["lang"], row["part"]) for row in sample if LETTER.search(row["part"]))
    if not sample:
        return Network([], [], np.zeros((0, 0)), np.zeros(0))
    windows = np.concatenate([windows_of(part.encode())[:1] for _, part in sample])
    return train(windows, np.array([languages.index(lang) for lang, _ in sample]), languages)


def classify(texts: list[str | None], net: Network, slab: int = 512) -> list[tuple[str, float]]:
    """Language and score of each text; windows of all texts go through the network in slabs."""
    known = [i for i, text in enumerate(texts) if net.languages and text and LETTER.search(text)]
    out = [(UNKNOWN, 0.0)] * len(texts)
    if not known:
        return out
    contents = [texts[i].encode("utf-8", "replace") for i in known]
    windows = [windows_of(content) for content in contents]
    owner = np.repeat(np.arange(len(known)), [len(w) for w in windows])
    stacked = np.concatenate(windows)
    total = np.zeros((len(known), len(net.languages)))
    weight = (stacked != 0).sum(axis=1)
    for start in range(0, len(stacked), slab):
        part = slice(start, start + slab)
        np.add.at(total, owner[part], net.log_probabilities(stacked[part]) * weight[part, None])
    scores = np.exp(log_softmax(total / np.maximum(1, np.bincount(owner, weight))[:, None]))
    for i, row in zip(known, scores):
        out[i] = (net.languages[int(row.argmax())], float(min(1.0, row.max())))
    return out


def identify(docs: DataFrame, net: Network) -> DataFrame:
    """All columns of ``docs`` as the struct ``row``, with ``lang_pred`` and ``score``.

    Python gets nothing but the texts, about a hundred at a time whatever the session's Arrow settings, so its memory does not
    grow with the table.
    """
    # Spark would evaluate a deterministic function once more for each filter on its result.
    found = F.udf(lambda text: classify([text], net)[0], "lang_pred string, score double", useArrow=False).asNondeterministic()
    return (docs.select(F.struct("*").alias("row"), found(F.col("text").cast("string")).alias("found"))
            .select("row", "found.lang_pred", "found.score"))
