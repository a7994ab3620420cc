"""Language identification by a small convolutional network over bytes.

Texts are cut into windows of fixed length. Filters of several widths slide
over each window's bytes, the strongest response of each filter is kept, and
a softmax layer turns those into probabilities of the languages. The network
is trained here, in numpy, on a bounded sample of labelled texts. It is then
applied to whole texts, all windows of them, in batches inside Spark tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.text_arrays import slices
from flightdeck.operators.topk import top_k_per_group

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")


class LanguageModel(NamedTuple):
    """``tables[w][k]`` has each byte's share in the responses of the filters
    of width ``w`` at their ``k``-th place."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray


def _pooled(model: LanguageModel, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The strongest response of each filter in each window, and where it is."""
    best, places = [], []
    for table in model.tables:
        n = WINDOW - len(table) + 1
        responses = table[0][windows[:, :n]]
        for k in range(1, len(table)):
            responses += table[k][windows[:, k : k + n]]
        best.append(responses.max(1))
        places.append(responses.argmax(1))
    return np.maximum(np.concatenate(best, 1) + model.bias, 0), places


class Predictor:
    """A trained model with the filters' shares of two neighbouring bytes
    added up in advance, which halves the look-ups."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._filters = [
            [(t[k][:, None] + t[k + 1]).reshape(1 << 16, -1) if k + 1 < len(t) else t[k] for k in range(0, len(t), 2)]
            for t in model.tables
        ]

    def __call__(self, windows: np.ndarray) -> np.ndarray:
        """The probability of each language in each window."""
        pairs = windows[:, :-1].astype(np.intp) * 256 + windows[:, 1:]
        best = []
        for table, shares in zip(self._model.tables, self._filters, strict=True):
            n = WINDOW - len(table) + 1
            responses = shares[0].take(pairs[:, :n], 0)
            for i, share in enumerate(shares[1:], 1):
                responses += share.take((pairs if len(share) > 256 else windows)[:, 2 * i : 2 * i + n], 0)
            best.append(responses.max(1))
        pooled = np.maximum(np.concatenate(best, 1) + self._model.bias, 0)
        return _softmax(pooled @ self._model.weights + self._model.offset)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def _windows(data: np.ndarray) -> np.ndarray:
    """All of a text's bytes in rows of a window, the last one filled with zeros."""
    rows = np.zeros(-(-max(len(data), 1) // WINDOW) * WINDOW, np.uint8)
    rows[: len(data)] = data
    return rows.reshape(-1, WINDOW)


def fit(texts: list[str], labels: list[str], epochs: int = 6, rate: float = 0.01, seed: int = 7) -> LanguageModel:
    """Train the network on some labelled texts, each of them one window: bytes beyond it are left out."""
    languages = sorted(set(labels))
    windows = np.concatenate([_windows(np.frombuffer(t.encode(), np.uint8))[:1] for t in texts])
    truth = np.array([languages.index(x) for x in labels])
    rng = np.random.default_rng(seed)
    width = FILTERS * len(WIDTHS)
    state = [
        *(rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS),
        np.zeros(width, np.float32),
        rng.normal(0, 0.1, (width, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    ]
    mean, square, step = [np.zeros_like(p) for p in state], [np.zeros_like(p) for p in state], 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(windows)), max(len(windows) // 64, 1)):
            model = LanguageModel(languages, state[: len(WIDTHS)], *state[len(WIDTHS) :])
            x = windows[batch]
            pooled, places = _pooled(model, x)
            error = _softmax(pooled @ model.weights + model.offset)
            error[np.arange(len(batch)), truth[batch]] -= 1
            error /= len(batch)
            back = (error @ model.weights.T) * (pooled > 0)
            slopes = []
            for i, table in enumerate(model.tables):
                slope, own = np.zeros_like(table), back[:, i * FILTERS : (i + 1) * FILTERS]
                for k in range(len(table)):
                    # Only the bytes under each filter's strongest response have a part in it.
                    np.add.at(slope[k], (np.take_along_axis(x, places[i] + k, 1), np.arange(FILTERS)), own)
                slopes.append(slope)
            slopes += [back.sum(0), pooled.T @ error, error.sum(0)]
            step += 1
            for p, g, m, v in zip(state, slopes, mean, square, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
    return LanguageModel(languages, state[: len(WIDTHS)], *state[len(WIDTHS) :])


def train_language_model(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
    sample: int = 750,
    windows: int = 4,
) -> LanguageModel | None:
    """Fit the network on at most ``sample`` documents of each label, chosen by
    a hash of their ids, and on at most ``windows`` windows of each, evenly
    spread from the start to the end of its text. Rows without text or label
    are left out. Returns None if there are no others."""
    spare = F.greatest(F.length("text") - WINDOW, F.lit(0))
    starts = [F.floor(spare * i / max(windows - 1, 1)).cast("int") + 1 for i in range(windows)]
    rows = (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).alias("label"))
        .where("text is not null and label is not null")
        .select("id", "label", F.array_distinct(F.array(*[F.substring("text", s, F.lit(WINDOW)) for s in starts])).alias("texts"))
    )
    order = [F.xxhash64("id"), F.col("id"), F.col("texts")]
    chosen = top_k_per_group(rows, ["label"], order, sample).orderBy("rank", "label").collect()
    pairs = [(t, r.label) for r in chosen for t in r.texts]
    return fit([t for t, _ in pairs], [x for _, x in pairs]) if pairs else None


def predict_languages(
    docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's language by its whole text: ``lang_pred``, one of the
    model's languages, and ``score``, its mean probability over the text's
    windows. A text that is null or has no letter is ``und`` with score 0, as
    is every text without a model. Returns the id and these two; rows that
    share an id are all returned."""
    kind = docs.schema[id_column].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chances = Predictor(model) if model else None
        for batch in batches:
            found, scores = [], []
            for texts in slices(batch.column("text"), 1 << 17):
                data = texts.data.tobytes()
                bounds = list(zip(texts.starts.tolist(), texts.ends.tolist(), strict=True))
                known = [model is not None and LETTER.search(data[a:b].decode()) is not None for a, b in bounds]
                rows = [_windows(texts.data[a:b]) for (a, b), k in zip(bounds, known, strict=True) if k]
                shares = iter(())
                if rows:
                    windows = np.concatenate(rows)
                    chance = np.concatenate([chances(windows[i : i + 64]) for i in range(0, len(windows), 64)])
                    counts = [len(r) for r in rows]
                    shares = iter(np.add.reduceat(chance, np.cumsum([0, *counts[:-1]])) / np.array(counts)[:, None])
                for k in known:
                    share = next(shares) if k else None
                    found.append(model.languages[int(share.argmax())] if k else UNKNOWN)
                    scores.append(min(float(share.max()), 1.0) if k else 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                names=["id", "lang_pred", "score"],
            )

    return (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .mapInArrow(predict, f"id {kind}, lang_pred string, score double")
        .withColumnRenamed("id", id_column)
    )
