"""Toxicity scores from how well two dictionaries compress a text.

One zstandard dictionary is trained on toxic and one on ordinary text. A text is cut into
windows of a word each; where a window gets shorter with the toxic dictionary than with the
ordinary one, it shares wording with toxic text. Both dictionaries end with the words that all
texts use, at equal distances, so that these compress alike; each begins with the word
beginnings that its class uses much more often than the other. The savings of a text's windows become a probability
through a logistic curve, fitted on labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W_]+")
#: Characters of a word that a window holds; a longer run is no word of any dictionary.
WINDOW = 64
CACHED_WINDOWS = 250_000
#: Fewer bytes are saved by chance, where a word begins like a toxic one.
LEAST_SAVED = 4
DICTIONARY_BYTES = 1 << 15
#: Lengths of the word beginnings that a dictionary may hold, in characters.
STEMS = (4, 5, 6, 7, 8, 10)
SAMPLE = 8_000
THRESHOLD = 0.3
COMMON_WORDS = 1000


@dataclass(frozen=True)
class ToxicityModel:
    """Two raw dictionaries and the weights of the calibration curve."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def _encode(text: str) -> bytes:
    """Two bytes for most characters: a matched word then saves far more than a match costs."""
    return text.encode("utf-16-le", "replace")


def _stems(text: str) -> set[str]:
    words = set(WORDS.findall(text.lower()))
    return {w[:n] for w in words for n in STEMS if len(w) >= n} | {w for w in words if len(w) > 2}


def typical_stems(own: Counter, other: Counter, n_own: int, n_other: int) -> bytes:
    """Word beginnings typical of one class, the most telling last.

    A beginning counts if the class's rate of documents with it exceeds four times the
    other's by three standard errors. Beginnings within a chosen one are left out.
    """
    scores = {}
    for stem, k in own.items():
        expected = 4 * n_own * (other[stem] + 0.5) / n_other
        margin = (k - expected) / np.sqrt(k + 4 * expected)
        if k >= 4 and margin > 3:
            scores[stem] = margin * min(len(stem), 8)
    chosen, size = [], 0
    for stem in sorted(scores, key=lambda s: (-scores[s], s)):
        if size < DICTIONARY_BYTES and not any(stem in c for c in chosen[:500]):
            chosen.append(stem)
            size += len(_encode(stem)) + 2
    return _encode(" ".join(["", *reversed(chosen), ""]))


def common_words(counts: Counter) -> bytes:
    """The words and beginnings found in most documents."""
    found = sorted(counts, key=lambda s: (-counts[s], s))[:COMMON_WORDS]
    return _encode(" ".join(["", *reversed(found)]))


@functools.lru_cache(maxsize=4)
def _compressors(model: ToxicityModel) -> tuple[zstandard.ZstdCompressor, ...]:
    # The fast strategy with a target length leaves literals as they are, so that a matched
    # word saves its whole length and not only what entropy coding would leave of it.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=7, window_log=17, hash_log=15, write_content_size=False, write_dict_id=False
    )
    kind = zstandard.DICT_TYPE_RAWCONTENT
    return tuple(
        zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d, dict_type=kind), compression_params=params)
        for d in (model.toxic, model.ordinary)
    )


class WordSavings(dict):
    """Bytes that the toxic dictionary saves over the ordinary one, by window.

    A window is one word: wording around it can't blur the comparison, and a window's
    savings are computed once and kept. Wording typical of ordinary text saves nothing; it
    doesn't make up for toxic wording elsewhere.
    """

    def __init__(self, model: ToxicityModel):
        self.toxic, self.ordinary = _compressors(model)

    def __missing__(self, word: str) -> int:
        if len(self) > CACHED_WINDOWS:
            self.clear()
        window = _encode(f" {word[:WINDOW]} ")
        saved = len(self.ordinary.compress(window)) - len(self.toxic.compress(window))
        self[word] = saved = saved if saved >= LEAST_SAVED else 0
        return saved


@functools.lru_cache(maxsize=4)
def _word_savings(model: ToxicityModel) -> WordSavings:
    return WordSavings(model)


def savings(model: ToxicityModel, text: str) -> tuple[float, float]:
    """Savings per hundred words, and the logarithm of all savings, of a whole text."""
    words = WORDS.findall(text.lower())
    saved = sum(map(_word_savings(model).__getitem__, words))
    return 100 * saved / max(20, len(words)), float(np.log1p(saved))


def _curve(weights: Sequence[float], x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ np.asarray(weights), -30, 30)))


def _features(model: ToxicityModel, texts: Sequence[str]) -> np.ndarray:
    found = np.array([savings(model, t) for t in texts], dtype=float).reshape(-1, 2)
    return np.column_stack([np.ones(len(found)), found])


def train(texts: Sequence[str], toxic: Sequence[int]) -> ToxicityModel:
    """Train on labelled texts: two thirds for the dictionaries, the rest for the curve.

    With one class only, or none, the scores are constant at that class's rate.
    """
    labels = np.asarray(toxic, dtype=float)
    if len(labels) == 0 or labels.min() == labels.max():
        rate = np.clip(labels.mean() if len(labels) else 0.0, 0.01, 0.99)
        return ToxicityModel(b" ", b" ", (float(np.log(rate / (1 - rate))), 0.0, 0.0))
    counts, sizes, seen = (Counter(), Counter()), [1, 1], set()
    for k, (text, label) in enumerate(zip(texts, toxic, strict=True)):
        stems = _stems(text)
        longest = max(stems, key=lambda s: (len(s), s), default="")  # edited copies of a text mostly share it
        if k % 3 and longest not in seen:
            seen.add(longest)
            counts[label].update(stems)
            sizes[label] += 1
    shared = common_words(counts[0] + counts[1])
    typical = [typical_stems(counts[k], counts[1 - k], sizes[k], sizes[1 - k]) for k in (1, 0)]
    length = max(map(len, typical))
    dictionaries = [own.rjust(length, b"\xff") + shared for own in typical]
    model = ToxicityModel(*dictionaries, (0.0, 0.0, 0.0))
    x, y = _features(model, texts[::3]), labels[::3]
    weights = np.zeros(3)
    for _ in range(25):  # Newton steps of a logistic regression with a small ridge
        p = _curve(weights, x)
        ridge = np.diag([1e-6, 0.1, 0.1])
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
    return ToxicityModel(*dictionaries, tuple(float(w) for w in weights))


def train_on(docs: DataFrame, labels: DataFrame, text: str = "text", toxic: str = "toxic", key: str = "doc_id", sample: int = SAMPLE) -> ToxicityModel:
    """Train on about ``sample`` labelled documents, picked by a hash of their key.

    Only keys are read to pick them, so that no other texts move. Rows without a key, a text
    or a 0/1 label are left out. A repeated key counts once, with its smallest text and its
    largest label. A task trains on them, so that the driver holds neither texts nor word counts,
    only the model.
    """
    known = labels.where(labels[toxic].isin(0, 1)).groupBy(labels[key].alias("k")).agg(F.max(toxic).cast("int").alias("y"))
    known = known.join(docs.select(docs[key].alias("k")), "k", "left_semi")
    hashed = F.pmod(F.xxhash64("k"), F.lit(1 << 40))
    picked = hashed < int(sample * 2**40 / max(1, known.count()))
    texts = docs.select(docs[key].alias("k"), docs[text].alias("x")).where(picked & F.col("x").isNotNull())
    found = texts.join(known.where(picked), "k").groupBy("k").agg(F.min("x").alias("x"), F.max("y").alias("y"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches) or [pd.DataFrame(columns=["h", "x", "y"])]).sort_values(["h", "x"])
        model = train(rows["x"].tolist(), rows["y"].tolist())
        _word_savings.cache_clear()  # the worker goes on to other stages
        yield pd.DataFrame({"toxic": [model.toxic], "ordinary": [model.ordinary], "weights": [model.weights]})

    rows = found.select(F.xxhash64("k").alias("h"), "x", "y").repartition(1)
    model = rows.mapInPandas(fit, "toxic binary, ordinary binary, weights array<double>").first()
    return ToxicityModel(bytes(model["toxic"]), bytes(model["ordinary"]), tuple(model["weights"])) if model else train([], [])


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The probability, 0 to 1, that a whole text is toxic; null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(_curve(model.weights, _features(model, texts.fillna("").tolist())))
        _word_savings.cache_clear()  # the worker goes on to other stages

    return score(text)
