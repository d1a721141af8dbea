"""Language identification by averaged subword embeddings.

Every three-byte subword of a text, word boundaries included, is hashed to a
row of an embedding table; the mean of the rows goes through a linear softmax
over the learned languages.  Table and softmax are trained together by
stochastic gradient descent in numpy on a bounded sample of labelled texts.
A temperature fitted on texts held back from training turns the softmax into
calibrated probabilities, and a text whose best probability is below
``min_confidence`` is rejected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.llm.text_arrays import text_slices

BUCKETS = 4096
DIMENSIONS = 16
SAMPLE_ROWS = 4000
UNDETERMINED = "und"

_BOUNDARY = 32
_SYMBOLS = np.arange(256, dtype=np.uint32)
_SYMBOLS[:128] = _BOUNDARY
_SYMBOLS[97:123] = np.arange(97, 123)
_SYMBOLS[65:91] = np.arange(97, 123)


@dataclass
class LanguageModel:
    """A trained model; ``languages`` is empty when there was nothing to learn from."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    min_confidence: float = 0.4

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        logits = (features @ self.embeddings @ self.weights + self.bias) / self.temperature
        return _softmax(logits)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def subword_features(texts: pa.Array):
    """Yield, for runs of texts, the first row and each text's subword shares."""
    for first, data, offsets in text_slices(texts):
        symbols = _SYMBOLS[data]
        out = np.zeros((len(offsets) - 1, BUCKETS), np.float32)
        for row in range(len(out)):
            s = np.concatenate(([_BOUNDARY], symbols[offsets[row] : offsets[row + 1]], [_BOUNDARY])).astype(np.uint32)
            middle = s[1:-1]
            hashed = (s[:-2] * np.uint32(0x9E3779B1) + middle * np.uint32(0x85EBCA77) + s[2:] * np.uint32(0xC2B2AE3D))
            counts = np.bincount((hashed >> np.uint32(20))[middle != _BOUNDARY], minlength=BUCKETS)
            out[row] = counts / max(1, counts.sum())
        yield first, out


@F.arrow_udf(T.BinaryType())
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([row.tobytes() for _, block in subword_features(texts) for row in block], pa.binary())


def train_language_model(
    labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
    sample_rows: int = SAMPLE_ROWS, epochs: int = 60, seed: int = 7,
) -> LanguageModel:
    """Train on about ``sample_rows`` labelled texts, chosen by a hash of ``key``.

    Rows whose text or language is NULL teach nothing.  The features of a
    text have one size however long the text is, so the sample that reaches
    the driver is bounded.  Without usable rows the model knows no language.
    """
    usable = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    total = usable.count()
    share = min(1.0, sample_rows / max(1, total))
    pick = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000)) < F.lit(int(1_000_000 * share) + 1)
    rows = usable.where(pick).select(F.col(lang).alias("lang"), _features(F.col(text)).alias("features")).collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["features"])))
    languages = sorted({r["lang"] for r in rows})
    if not rows:
        return LanguageModel([], np.zeros((BUCKETS, 1)), np.zeros((1, 1)), np.zeros(1))
    x = np.stack([np.frombuffer(r["features"], np.float32) for r in rows])
    y = np.array([languages.index(r["lang"]) for r in rows])
    return fit(x, y, languages, epochs, seed)


def fit(x: np.ndarray, y: np.ndarray, languages: list[str], epochs: int, seed: int) -> LanguageModel:
    """Stochastic gradient descent on four fifths of the rows, calibration on the rest."""
    random = np.random.default_rng(seed)
    order = random.permutation(len(x))
    held = order[: len(x) // 5]
    train = order[len(x) // 5 :]
    e = random.normal(0, 1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    w = np.zeros((DIMENSIONS, len(languages)), np.float32)
    b = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        rate = 4.0 * (1 - epoch / epochs)
        random.shuffle(train)
        for at in range(0, len(train), 32):
            rows = train[at : at + 32]
            hidden = x[rows] @ e
            error = _softmax(hidden @ w + b)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = error @ w.T
            w -= rate * hidden.T @ error
            b -= 0.1 * rate * error.sum(axis=0)
            e -= 10 * rate * x[rows].T @ back
    model = LanguageModel(languages, e, w, b)
    if len(held):
        logits = x[held] @ e @ w + b
        losses = {
            t: -np.log(_softmax(logits / t)[np.arange(len(held)), y[held]] + 1e-12).mean()
            for t in np.geomspace(0.5, 8, 25)
        }
        model.temperature = float(min(losses, key=losses.get))
    return model


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def language_column(model: LanguageModel, text: Column) -> Column:
    """``struct<lang, score, rejected>`` of a text column.

    A text that is NULL or has no letter is ``und`` with score 0 and rejected.
    """
    names = np.array(model.languages or [UNDETERMINED], dtype=object)

    @F.arrow_udf("lang string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        lang = np.full(len(texts), UNDETERMINED, dtype=object)
        score = np.zeros(len(texts))
        for first, features in subword_features(texts):
            known = np.array([
                bool(f.any()) and _has_letter(texts[first + i].as_py()) for i, f in enumerate(features)
            ], dtype=bool)
            if known.any() and model.languages:
                p = model.probabilities(features[known])
                at = first + np.flatnonzero(known)
                lang[at] = names[p.argmax(axis=1)]
                score[at] = np.clip(p.max(axis=1), 0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score), pa.array(score < model.min_confidence)],
            names=["lang", "score", "rejected"],
        )

    return predict.asNondeterministic()(text)


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """All columns of ``documents`` plus ``lang_pred``, ``score`` and ``rejected``.

    Columns of these names that the input already has are replaced.  Whole
    texts are read, rows stay where they are and nothing is shuffled.
    """
    added = {"lang_pred": "lang", "score": "score", "rejected": "rejected"}
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in added]
    found = documents.select(*kept, language_column(model, F.col(text)).alias("_language"))
    return found.select(
        *[f"`{c}`" for c in documents.columns if c not in added],
        *[F.col(f"_language.{field}").alias(name) for name, field in added.items()],
    )
