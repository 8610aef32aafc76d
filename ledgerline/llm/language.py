"""Language identification: sparse multinomial logistic regression on TF-IDF
character n-grams.

The weights are fitted with follow-the-regularised-leader updates under an
elastic-net penalty, on a bounded sample of labelled documents; document
frequencies come from all of them.  A temperature fitted on documents kept out
of the updates makes the scores usable as probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_texts

UNDETERMINED = "und"
_FEATURES = 1 << 16
_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
_CHARS_AT_ONCE = 1 << 20


def ngram_features(text: str):
    """Hashed 1-, 2- and 3-grams of the lower-cased text, one array per stretch."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    for start in range(0, len(codes), _CHARS_AT_ONCE):
        part = codes[start : start + _CHARS_AT_ONCE + 2]  # the last n-grams reach over the cut
        hashed, grams = np.zeros(len(part), np.uint32), []
        for n, multiplier in enumerate(_MULTIPLIERS):
            hashed = (hashed[: len(part) - n] + part[n:] + np.uint32(n + 1)) * np.uint32(multiplier)
            hashed ^= hashed >> np.uint32(15)
            grams.append(hashed[:_CHARS_AT_ONCE] & np.uint32(_FEATURES - 1))
        yield np.concatenate(grams)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray  # one row per feature, inverse document frequency included
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without a letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        total, grams = np.zeros(len(self.languages)), 0
        for features in ngram_features(text):
            total += self.weights.take(features, axis=0).sum(0, np.float64)
            grams += len(features)
        share = _softmax((total / grams + self.bias) / self.temperature)
        best = int(share.argmax())
        return self.languages[best], float(share[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


def _document_frequencies(labelled: DataFrame) -> tuple[np.ndarray, int]:
    """How many documents hold each feature, over all rows; one table per task,
    summed by feature."""

    def count(batches):
        seen, documents = np.zeros(_FEATURES, np.int64), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held = np.zeros(_FEATURES, bool)
                for features in ngram_features(text):
                    held[features] = True
                seen += held
                documents += 1
        feature = np.append(np.flatnonzero(seen), -1)
        yield pa.RecordBatch.from_arrays([pa.array(feature), pa.array(np.append(seen[feature[:-1]], documents))], ["feature", "n"])

    frequency = np.zeros(_FEATURES + 1)
    rows = map_texts(labelled.select("text"), count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    for row in rows.toLocalIterator():  # one row per feature at most
        frequency[row["feature"]] = row["n"]
    return frequency[:-1], int(frequency[-1])


def _sparse(batches):
    """Term frequencies of whole texts, as sparse rows."""
    for batch in batches:
        index, value = [], []
        for text in batch.column(1).to_pylist():
            counts = sum(np.bincount(f, minlength=_FEATURES) for f in ngram_features(text))
            held = np.flatnonzero(counts)
            index.append(held.astype(np.int32))
            value.append((counts[held] / counts.sum()).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(index, pa.list_(pa.int32())), pa.array(value, pa.list_(pa.float32()))], ["lang", "index", "value"]
        )


def fit_ftrl(rows, classes: int, features: int, l1: float, l2: float, rate: float, epochs: int) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial weights and bias from ``rows`` of (class, indexes, values).

    Each coordinate has its own learning rate and is zero while its summed
    gradient stays within ``l1``.
    """
    lean, squares = np.zeros((features + 1, classes)), np.zeros((features + 1, classes))

    def weights(at):
        z = lean[at]
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((1e-3 + np.sqrt(squares[at])) / rate + l2))

    order = np.random.default_rng(5)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            label, index, value = rows[k]
            at, x = np.append(index, features), np.append(value, 1.0)  # the last one is the bias
            w = weights(at)
            error = _softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            more = squares[at] + gradient**2
            lean[at] += gradient - (np.sqrt(more) - np.sqrt(squares[at])) / rate * w
            squares[at] = more
    final = weights(np.arange(features + 1))
    return final[:-1], final[-1]


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the right labels are likeliest, on a fixed grid."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 20, 200)
    loss = [-np.log(np.maximum(_softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def train_language_model(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_documents: int = 4000,
    l1: float = 1e-4,
    l2: float = 1e-4,
    rate: float = 0.5,
    epochs: int = 4,
) -> LanguageModel:
    """Fit a model on the rows of ``labelled`` that have a language and a letter.

    About ``sample_documents`` rows, spread evenly over the languages and picked
    by a hash of the id, are used for the weights (four fifths) and the
    temperature (one fifth); document frequencies count every row.
    """
    rows = labelled.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().toLocalIterator()}  # one row per language
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.zeros((_FEATURES, 0), np.float32), np.zeros(0), 1.0)
    frequency, documents = _document_frequencies(rows)
    idf = np.log((1 + documents) / (1 + frequency)) + 1

    draw = F.pmod(F.xxhash64("id", F.lit("language sample")), F.lit(1_000_000))
    each = sample_documents / len(languages)
    share: Column = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, each / n))]), F.col("lang"))
    sample = rows.where(draw < share * 1_000_000).select("lang", "text")
    sample = map_texts(sample, _sparse, "lang string, index array<int>, value array<float>")
    picked = []
    for row in sample.toLocalIterator():
        index = np.asarray(row["index"], np.int32)
        value = np.asarray(row["value"]) * idf[index]
        picked.append((languages.index(row["lang"]), index, value))
    # Lengths near one let one learning rate serve short and long texts.
    scale = 1 / np.median([np.linalg.norm(v) for _, _, v in picked]) if picked else 1.0
    picked = [(label, index, value * scale) for label, index, value in picked]
    fitted = [r for k, r in enumerate(picked) if k % 5]
    held = [r for k, r in enumerate(picked) if not k % 5]
    weights, bias = fit_ftrl(fitted, len(languages), _FEATURES, l1, l2, rate, epochs)
    scores = np.array([value @ weights[index] + bias for _, index, value in held])
    temperature = fit_temperature(scores, np.array([label for label, _, _ in held]))
    return LanguageModel(languages, (weights * (idf * scale)[:, None]).astype(np.float32), bias, temperature)


def identify_language(df: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Every row of ``df`` with ``lang_pred`` and ``score``, from its whole text alone.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when the model knows no language.  Columns of ``df`` named like these
    two are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)  # a fixed number of features per language
    rows = df.drop("lang_pred", "score")
    names = [*rows.columns, "lang_pred", "score"]

    def run(batches):
        for batch in batches:
            found = [shared.value.predict(t) for t in batch.column(text_col).to_pylist()]
            languages, scores = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, languages, scores], names)

    return map_texts(rows, run, rows.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)
