"""Language of a text, by a small convolutional network over its bytes.

Filters of several widths slide over fixed-length windows of bytes; each filter's strongest answer
in a window feeds a softmax over languages. The network is trained here in numpy on labelled text.
A text's windows cover all of it, and their probabilities are averaged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkwise.llm.samples import fold, low_hash
from linkwise.llm.words import LOWER, chunks, text_bytes

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 10
EMBEDDING = 4
#: Labelled documents that training reads for each language, and bytes taken of each.
SAMPLE = 400
EXCERPT = 1024
EPOCHS = 6
UNKNOWN = "und"

#: Letters, and signs such as fractions that only look like them to a pattern.
LETTERLIKE = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in LETTERLIKE.finditer(text))


class ByteNet:
    """Embedding, convolutions, max pooling and softmax, with its training step."""

    def __init__(self, languages: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        self.languages = languages
        self.weights = {"embedding": draw(256, EMBEDDING) * 16, "out": draw(FILTERS * len(WIDTHS), len(languages)),
                        "bias": np.zeros(len(languages), np.float32)}
        self.weights |= {width: draw(width * EMBEDDING, FILTERS) for width in WIDTHS}

    def answers(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest answer of every filter in every window, and for each width all answers."""
        n, length = windows.shape
        x = self.weights["embedding"][windows].reshape(n, length * EMBEDDING)
        views = [np.lib.stride_tricks.sliding_window_view(x, w * EMBEDDING, axis=1)[:, ::EMBEDDING] for w in WIDTHS]
        every = [np.ascontiguousarray(v).reshape(-1, w * EMBEDDING) @ self.weights[w] for v, w in zip(views, WIDTHS, strict=True)]
        every = [e.reshape(n, -1, FILTERS) for e in every]
        return np.concatenate([e.max(axis=1) for e in every], axis=1), every

    def probabilities(self, strongest: np.ndarray) -> np.ndarray:
        z = np.maximum(strongest, 0) @ self.weights["out"] + self.weights["bias"]
        p = np.exp(z - z.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict:
        strongest, every = self.answers(windows)
        error = self.probabilities(strongest)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        out = {"out": np.maximum(strongest, 0).T @ error, "bias": error.sum(axis=0), "embedding": np.zeros((256, EMBEDDING), np.float32)}
        back = (error @ self.weights["out"].T) * (strongest > 0)
        for i, width in enumerate(WIDTHS):
            at = every[i].argmax(axis=1)  # only a filter's strongest place learns
            piece = windows[np.arange(len(windows))[:, None, None], at[:, :, None] + np.arange(width)]
            seen = self.weights["embedding"][piece].reshape(len(windows), FILTERS, -1)
            part = back[:, i * FILTERS:(i + 1) * FILTERS]
            out[width] = np.einsum("nf,nfk->kf", part, seen)
            np.add.at(out["embedding"], piece, (part[:, :, None] * self.weights[width].T).reshape(*piece.shape, EMBEDDING))
        return out

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, batch: int = 128, rate: float = 0.01) -> None:
        """Adam over shuffled batches."""
        random = np.random.default_rng(len(windows))
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(windows))
            for at in range(0, len(order), batch):
                step += 1
                rows = order[at:at + batch]
                for k, g in self.gradients(windows[rows], labels[rows]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities of every text over its windows."""
        windows, of = cut_windows(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(windows), 512):
            part = slice(at, at + 512)
            np.add.at(total, of[part], self.probabilities(self.answers(windows[part])[0]))
        return total / np.bincount(of, minlength=len(texts))[:, None]


def cut_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``WINDOW`` bytes over whole texts, the last one filled with spaces, and the text of each."""
    count = np.array([max(1, -(-len(t) // WINDOW)) for t in texts])
    data = b"".join([t.ljust(n * WINDOW) for t, n in zip(texts, count.tolist(), strict=True)])
    return LOWER[np.frombuffer(data, np.uint8)].reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), count)


def train_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    sample: int = SAMPLE) -> ByteNet | None:
    """A network trained on at most ``sample`` documents of each language, chosen by a hash of their ids.

    Training reads ``EXCERPT`` characters of each, from a place that the hash picks; whole texts are read when they are
    identified. Rows without a language or text don't count. Without any, the result is None.
    """
    order = F.xxhash64(id_col)
    rows = labelled.where(low_hash(labelled, lang_col, order, sample) & (F.length(text_col) > 0)).withColumn("__order", order)
    at = F.pmod(F.col("__order"), F.greatest(F.length(text_col) - EXCERPT, F.lit(1))).cast("int") + 1
    rows = rows.select(F.col(lang_col).alias("lang"), "__order", F.substring(F.col(text_col), at, F.lit(EXCERPT)).alias("text"))
    chosen = rows.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("__order", "text"))).where(F.col("n") <= sample)
    found = sorted((r.lang, r.n, r.text.encode()) for r in chosen.collect())
    if not found:
        return None
    languages = sorted({lang for lang, _, _ in found})
    windows, of = cut_windows([text for _, _, text in found])
    labels = np.array([languages.index(lang) for lang, _, _ in found])[of]
    net = ByteNet(languages)
    net.train(windows, labels)
    return net


def identify_language(docs: DataFrame, net: ByteNet | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, its mean probability over the whole text.

    A null text, or one without a letter, gets ``und`` and 0, as does every text if there is no network. Other columns
    pass unchanged, except that columns named like the two added ones are replaced.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch[text_col])
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            for a, b in chunks(texts, 1 << 20):
                known = [i for i in range(a, b) if net and has_letter(texts[i].decode())]
                if known:
                    p = net.predict([texts[i] for i in known])
                    for i, best, score in zip(known, p.argmax(axis=1).tolist(), p.max(axis=1).tolist(), strict=True):
                        names[i], scores[i] = net.languages[best], min(score, 1.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "lang_pred", "lang_score"])

    docs = docs.drop("lang_pred", "lang_score")
    return docs.mapInArrow(predict, T.StructType([*docs.schema]).add("lang_pred", "string").add("lang_score", "double"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document. Fold 1 of 3 is held out of training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    net = train_languages(docs.where(fold("doc_id", 3) != 1))
    found = identify_language(docs.select("doc_id", "text").withColumn("held_out", fold("doc_id", 3) == 1), net)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
