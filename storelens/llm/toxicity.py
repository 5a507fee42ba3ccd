"""Toxicity scores from a support vector machine over a gap-tolerant string kernel.

Two words are alike when they share many letter subsequences; gaps inside a subsequence only
lower its weight, so ``idxiot`` stays close to ``idiot``. Nyström landmarks (words that set
toxic documents apart) turn the kernel into a short vector per word. A sentence is the sum of
its words' vectors, a linear SVM scores it, and a document is as toxic as its worst sentence.
Because the SVM is linear, each distinct word needs scoring only once per task.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

DECAY = 0.8
#: Subsequences of three letters: offsets of the second and third letter from the first.
OFFSETS = [(i, j) for j in range(2, 6) for i in range(1, j)]
#: Letters that one kernel value covers; longer runs are looked at in overlapping windows. Short
#: windows find a word among others written without spaces, which a long one would drown.
LONGEST = 24
WINDOWS = ((LONGEST, 12), (12, 4), (6, 2))
FEATURES = 1 << 18
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_SPACED_OUT = re.compile(r"(?<![^\W\d_])(?:[^\W\d_][ .\-*_]){3,}[^\W\d_](?![^\W\d_])")
#: Stands between sentences in a list of words.
BREAK = "\0"
#: Words whose letter subsequences are mostly unknown to all landmarks count as unlike them.
LEAST_KNOWN = 0.4
CACHED_WORDS = 500_000


def words_of(text: str) -> list[str]:
    """The text's lower-case words, with ``BREAK`` after each sentence but the last.

    Letters spelled out one by one (``i d i o t``) are joined to a word.
    """
    joined = _SPACED_OUT.sub(lambda m: _NOT_LETTERS.sub("", m[0]), text.lower().replace(BREAK, " "))
    for end in (". ", "! ", "? ", "\n"):
        joined = joined.replace(end, f" {BREAK} ")
    return joined.split()


def sentences(text: str) -> list[list[str]]:
    """The text's sentences as lists of words; sentences without words are left out."""
    found: list[list[str]] = [[]]
    for word in words_of(text):
        if word == BREAK:
            found.append([])
        else:
            found[-1].append(word)
    return [sentence for sentence in found if sentence]


def stretches(run: str) -> list[str]:
    """What to look at in a run without white space: all of it, or if it has more than
    ``LONGEST`` letters, the parts between its marks and windows over all its letters."""
    letters = _NOT_LETTERS.sub("", run)
    if len(letters) <= LONGEST:
        return [run]
    found = [part for part in _NOT_LETTERS.split(run) if 0 < len(part) <= LONGEST]
    for size, step in WINDOWS:
        found += [letters[at : at + size] for at in (*range(0, len(letters) - size, step), len(letters) - size)]
    return list(dict.fromkeys(found))


def letters_of(word: str) -> str:
    """The word without marks and digits."""
    return word if word.isalpha() else _NOT_LETTERS.sub("", word)


def subsequence_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, feature, weight) of every weighted three-letter subsequence of every word."""
    codes = np.array([letters_of(word)[:LONGEST] for word in words])
    codes = codes.view(np.uint32).reshape(len(words), codes.itemsize // 4)
    letters = np.zeros((len(words), codes.shape[1] + 6), np.uint32)
    letters[:, 0] = 1  # marks the word's start, so beginnings weigh more
    letters[:, 1 : codes.shape[1] + 1] = codes
    rows, features, weights = [], [], []
    for i, j in OFFSETS:
        first, second, third = letters[:, : -j or None], letters[:, i : i - j or None], letters[:, j:]
        row, column = np.nonzero(third)
        code = (first[row, column] * np.uint32(961) + second[row, column]) * np.uint32(31) + third[row, column]
        rows.append(row)
        features.append((code * np.uint32(2654435761)) >> np.uint32(14))
        weights.append(np.full(len(row), DECAY ** (j - 2), np.float32))
    return np.concatenate(rows), np.concatenate(features), np.concatenate(weights)


@dataclass
class ToxicityModel:
    """Landmark features, SVM weights per landmark and the logistic calibration.

    ``place`` gives the row of ``landmarks`` that holds a subsequence feature, 0 for features
    no landmark has; the columns of ``landmarks`` have length one.
    """

    place: np.ndarray
    landmarks: np.ndarray
    whiten: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    slope: np.ndarray = field(default_factory=lambda: np.array([1.0, 0.0]))
    offset: float = 0.0
    cache: dict[str, float] = field(default_factory=dict)

    def vectors(self, words: list[str]) -> np.ndarray:
        """Nyström vectors of words: kernel values with the landmarks, whitened."""
        out = np.zeros((len(words), self.landmarks.shape[1]), np.float32)
        for start in range(0, len(words), 2048):
            part = words[start : start + 2048]
            rows, features, weights = subsequence_features(part)
            squares, held = weights * weights, self.place[features] > 0
            near, every = np.bincount(rows[held], squares[held], len(part)), np.bincount(rows, squares, len(part))
            similar = (near >= LEAST_KNOWN**2 * every)[rows]
            rows, features, weights = rows[similar], features[similar], weights[similar]
            # Equal subsequences at several places add up before squaring.
            keys, where = np.unique(rows.astype(np.int64) * FEATURES + features, return_inverse=True)
            sums = np.bincount(where, weights).astype(np.float32)
            row, feature = keys // FEATURES, keys % FEATURES
            norms = np.sqrt(np.bincount(row, sums**2, len(part)))
            place = self.place[feature]
            found, row = np.unique(row, return_inverse=True)
            held = np.zeros((len(found), len(self.landmarks)), np.float32)
            held[row[place > 0], place[place > 0]] = sums[place > 0]
            # The fifth power sharpens the kernel: a missing letter costs little, an unrelated word counts as none.
            kernel = held @ self.landmarks / np.maximum(norms[found], 1e-9)[:, None]
            out[start + found] = np.square(np.square(kernel)) * kernel
        return out @ self.whiten

    def word_vectors(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """Vectors of words; a long run without spaces has that of its stretch with the highest score."""
        out = self.vectors(words)
        for i, word in enumerate(words):
            if len(word) > LONGEST and len(parts := stretches(word)) > 1:
                found = self.vectors(parts)
                out[i] = found[(found @ weights).argmax()]
        return out

    def remember(self, words: set[str]) -> None:
        """Score those of ``words`` that are not yet known; a bounded number of words is kept."""
        new = words.difference(self.cache)
        if len(self.cache) + len(new) > CACHED_WORDS:
            self.cache.clear()
            new = words
        # A word has the same score with other marks around it, unless it is looked at in parts.
        letters = {word: word if len(word) > LONGEST else letters_of(word) for word in new}
        names = list(set(letters.values()))
        scores = dict(zip(names, (self.word_vectors(names, self.weights) @ self.weights).tolist()))
        self.cache.update((word, scores[name]) for word, name in letters.items())
        self.cache[BREAK] = float("nan")

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """Two numbers per text: its worst sentence's SVM margin, and how densely words that
        count as toxic lie in the whole text. Texts without words have only the bias."""
        found = []
        for start in range(0, len(texts), 200):
            split = [[*words_of(text or ""), BREAK] for text in texts[start : start + 200]]
            self.remember(set().union(*split))
            for words in split:
                scores = np.fromiter(map(self.cache.__getitem__, words), np.float64, len(words))
                ends = np.flatnonzero(np.isnan(scores))
                scores[ends] = 0
                dense = np.maximum(scores, 0).sum() / np.sqrt(max(len(scores) - len(ends), 1))
                found.append((np.diff(np.cumsum(scores)[ends], prepend=0).max() + self.bias, dense))
        return np.array(found, np.float64).reshape(-1, 2)

    def probability(self, texts: list[str | None]) -> np.ndarray:
        """Calibrated probability of the toxic label."""
        return _logistic(self.evidence(texts) @ self.slope + self.offset)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _telling_words(toxic: list[str], clean: list[str], n: int) -> list[str]:
    """The ``n`` words whose document frequency in toxic texts exceeds that in clean ones most."""
    seen = [Counter(w for t in texts for w in {_NOT_LETTERS.sub("", w) for s in sentences(t) for w in s} if len(w) > 2) for texts in (toxic, clean)]
    excess = {w: (k / len(toxic) - seen[1][w] / len(clean)) / np.sqrt(k / len(toxic) + seen[1][w] / len(clean) + 1e-3) for w, k in seen[0].items()}
    return sorted(excess, key=lambda w: (-excess[w], w))[:n]


def _fit_svm(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4, steps: int = 150) -> tuple[np.ndarray, float]:
    """Squared-hinge linear SVM by accelerated gradient steps, both classes weighing alike."""
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    x1 = np.hstack([x, np.ones((len(x), 1), np.float32)]).astype(np.float64)
    rate = 1 / (2 * np.linalg.eigvalsh((x1 * weight[:, None]).T @ x1)[-1] + ridge)
    theta = ahead = np.zeros(x1.shape[1])
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x1 @ ahead))
        gradient = -2 * x1.T @ (weight * slack * y) + ridge * ahead
        theta, before = ahead - rate * gradient, theta
        ahead = theta + step / (step + 3) * (theta - before)
    return theta[:-1].astype(np.float32), float(theta[-1])


def train(docs: DataFrame, labels: DataFrame, per_label: int = 1000, landmarks: int = 128) -> ToxicityModel:
    """Fit a model on the texts of ``docs`` whose ``doc_id`` has a ``toxic`` (0 or 1) in ``labels``.

    About ``per_label`` documents of each label, chosen by a hash of their id, are learned from.
    They are drawn from the labels alone, so no other text leaves its executor. Null ids, texts
    and labels are ignored; of rows that repeat an id, one is learned from. A toxic document's
    sentences are not labelled one by one: after a first fit, each toxic document is represented
    by the sentence that scores highest. Without documents of both labels the model gives every
    text the same low score.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    sizes = {row["toxic"]: row["count"] for row in usable.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    rate = F.when(F.col("toxic") == 1, min(1.0, per_label / sizes.get(1, 1))).otherwise(min(1.0, per_label / sizes.get(0, 1)))
    # About two documents per unit of ``per_label``, however many labels there are.
    drawn = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(usable.where(draw < rate)), "doc_id")
    rows = drawn.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).collect()
    sample = sorted((row["toxic"], row["text"]) for row in rows)
    if len({label for label, _ in sample}) < 2:
        return ToxicityModel(np.zeros(FEATURES, np.int32), np.zeros((1, 1), np.float32), np.eye(1, dtype=np.float32), np.zeros(1, np.float32), offset=-3.0)
    return fit(sample, sizes, landmarks)


def fit(sample: list[tuple[int, str]], sizes: dict[int, int], landmarks: int) -> ToxicityModel:
    """Fit a model on (label, text) pairs drawn from a population with ``sizes`` of each label."""
    texts = {label: [text for found, text in sample if found == label] for label in (0, 1)}

    words = _telling_words(texts[1] or [""], texts[0] or [""], landmarks) or ["-"]
    rows, features, weights = subsequence_features(words)
    used, where = np.unique(features, return_inverse=True)
    place = np.zeros(FEATURES, np.int32)
    place[used] = np.arange(1, len(used) + 1)
    matrix = np.zeros((len(used) + 1, len(words)), np.float32)
    np.add.at(matrix, (where + 1, rows), weights)
    matrix /= np.maximum(np.linalg.norm(matrix, axis=0), 1e-9)
    model = ToxicityModel(place, matrix, np.eye(len(words), dtype=np.float32), np.ones(len(words), np.float32))
    values, basis = np.linalg.eigh(model.vectors(words).astype(np.float64))
    model.whiten = (basis / np.sqrt(np.maximum(values, 1e-2))).astype(np.float32) @ basis.T.astype(np.float32)

    x, owner = [], []
    for start in range(0, len(sample), 200):
        part = [(label, number, s) for number, (label, text) in enumerate(sample[start : start + 200], start) for s in sentences(text)]
        place_of = {w: i for i, w in enumerate(dict.fromkeys(w for _, _, s in part for w in s))}
        vectors = model.word_vectors(list(place_of), model.weights)
        x += [vectors[[place_of[w] for w in s]].sum(axis=0) for _, _, s in part]
        owner += [(label, number) for label, number, _ in part]
    x, owner = np.array(x, np.float32).reshape(-1, len(words)), np.array(owner, int).reshape(-1, 2)
    score = x.sum(axis=1)
    for _ in range(4):
        best: dict[int, int] = {}
        for i in np.flatnonzero(owner[:, 0] == 1):
            if owner[i, 1] not in best or score[i] > score[best[owner[i, 1]]]:
                best[owner[i, 1]] = i
        chosen = np.concatenate([np.flatnonzero(owner[:, 0] == 0), np.fromiter(best.values(), int, len(best))])
        model.weights, model.bias = _fit_svm(x[chosen], np.where(owner[chosen, 0] == 1, 1.0, -1.0))
        score = x @ model.weights + model.bias
    model.cache.clear()

    evidence = model.evidence([text for _, text in sample])
    target = np.array([float(label) for label, _ in sample])
    weight = np.array([sizes[label] / max(len(texts[label]), 1) for label, _ in sample]) / sum(sizes.values())
    z, theta = np.hstack([evidence, np.ones((len(evidence), 1))]), np.zeros(3)
    for _ in range(50):  # Newton steps of a logistic regression, weighted back to the population
        p = _logistic(z @ theta)
        hessian = (z.T * (weight * p * (1 - p))) @ z + 1e-4 * np.eye(3)
        theta = theta - np.linalg.solve(hessian, z.T @ (weight * (p - target)) + 1e-4 * theta)
    model.slope, model.offset = theta[:2], float(theta[2])
    model.cache.clear()
    return model


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from 0.5 on).

    Null and empty texts are scored like a sentence without words. Columns named like the added
    ones are replaced; all others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.probability(texts.to_pylist()), pa.float64())

    scored: Column = probability(text)
    return docs.withColumn("score", scored).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
