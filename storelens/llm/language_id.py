"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed byte n-grams (one to three bytes) weighted by TF-IDF and
scaled to length one. Each language's training vectors are clustered, so that prose, tables and
shouted text in one language get centroids of their own. A text takes the language of the
centroid with the largest cosine. It is rejected if it lies farther from that centroid than
nearly all of the centroid's own texts do at that length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

UNDETERMINED = "und"
DIMENSIONS = 4096
#: Clusters with a smaller share of a language's texts are dropped: many hold texts with a wrong label.
ODD = 0.02
#: Fewer texts than this give a centroid no limit of its own.
FEW = 10
#: Numbers of n-grams for which each centroid has its least cosine: short texts lie farther off.
LENGTHS = np.array([12, 48, 192, 768, 3072, 12288])
#: ASCII bytes other than letters act as one kind of gap between words.
_GAPS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the text's hashed 1-, 2- and 3-byte grams, ``DIMENSIONS`` long."""
    data = b" " + b" ".join(text.lower().encode().translate(_GAPS).split()) + b" "
    one = np.frombuffer(data, np.uint8).astype(np.uint32)
    two = (one[:-1] << 8) | one[1:]
    three = (two[:-1] << 8) | one[2:]
    grams = np.concatenate([one, two + (1 << 24), three + (2 << 24)])
    mixed = (grams * np.uint32(2654435761)) >> np.uint32(20)
    return np.bincount(mixed, minlength=DIMENSIONS).astype(np.float32)


@dataclass
class LanguageModel:
    """What prediction needs: IDF weights, centroids with their languages and, per centroid and
    text length, the least cosine."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_cosine: np.ndarray

    def vector(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.idf
        return weighted / np.maximum(np.linalg.norm(weighted, axis=-1, keepdims=True), 1e-9)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, cosine, rejected); a text without a letter is undetermined and rejected."""
        if not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        counts = ngram_counts(text)
        cosines = self.centroids @ self.vector(counts)
        best = int(cosines.argmax())
        least = np.interp(np.log(counts.sum()), np.log(LENGTHS), self.least_cosine[best])
        return self.languages[best], float(min(max(cosines[best], 0.0), 1.0)), bool(cosines[best] < least)


def _clusters(vectors: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """Spherical k-means: up to ``k`` unit centroids, started from vectors far from each other."""
    centroids = vectors[:1]
    while len(centroids) < min(k, len(vectors)):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(steps):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == c].sum(axis=0) for c in range(len(centroids))])
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1e-9), centroids).astype(np.float32)
    sizes = np.bincount((vectors @ centroids.T).argmax(axis=1), minlength=len(centroids))
    return centroids[sizes >= min(ODD * len(vectors), sizes.max())]


def _least_cosines(model: LanguageModel, counts: np.ndarray, centroids: np.ndarray, quantile: float, slack: float) -> np.ndarray:
    """Per centroid of one language and per length, ``slack`` times a low quantile of its own texts' cosines.

    Longer texts are thinned to each length. A centroid of very few texts says nothing about how
    far others lie from it, so it gets the limits of the whole language.
    """
    draw, nearest = np.random.default_rng(0), (model.vector(counts) @ centroids.T).argmax(axis=1)
    size, whole = counts.sum(axis=1), counts.astype(np.int64)
    least = np.zeros((len(centroids), len(LENGTHS)))
    for column, length in enumerate(LENGTHS):
        long = size >= length if (size >= length).any() else size == size.max()
        thinned = draw.binomial(whole[long], np.minimum(1, length / size[long])[:, None])
        cosine = (model.vector(thinned.astype(np.float32)) @ centroids.T).max(axis=1)
        for c in range(len(centroids)):
            own = cosine[nearest[long] == c]
            least[c, column] = slack * np.quantile(own if len(own) >= FEW else cosine, quantile)
    return least


def train(labelled: DataFrame, per_language: int = 600, clusters: int = 4, quantile: float = 0.02, slack: float = 0.8) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``; rows without a language or a letter are ignored.

    The fit uses about ``per_language`` distinct texts of each language, one at least, chosen by
    their hash; copies count once. ``slack`` times the ``quantile`` of the cosines of a
    centroid's own texts is the least that prediction accepts near it.
    Without any labelled row the model rejects every text.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    usable = usable.withColumn("draw", F.xxhash64("text"))
    sizes = usable.groupBy("lang").agg(F.countDistinct("draw").alias("texts"), F.min("draw").alias("least")).collect()
    if not sizes:
        return LanguageModel(np.ones(DIMENSIONS, np.float32), np.zeros((1, DIMENSIONS), np.float32), [UNDETERMINED], np.ones((1, len(LENGTHS))))

    @arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([np.minimum(ngram_counts(t), 65535).astype(np.uint16).tobytes() for t in texts.to_pylist()], pa.binary())

    # Up to the smallest hash at least, so that no language goes without a text.
    share = {row["lang"]: 2**64 * per_language // max(row["texts"], per_language) - 2**63 - 1 for row in sizes}
    bounds = [(row["lang"], max(row["least"], share[row["lang"]])) for row in sizes]
    bound = F.create_map(*[F.lit(x).cast(kind) for pair in bounds for x, kind in zip(pair, ("string", "bigint"))])
    drawn = usable.where(F.col("draw") <= bound[F.col("lang")]).groupBy("lang", "draw").agg(F.min("text").alias("text"))
    sample = drawn.select("lang", features("text").alias("counts")).collect()
    sample.sort(key=lambda row: (row["lang"], bytes(row["counts"])))
    counts = np.stack([np.frombuffer(row["counts"], np.uint16) for row in sample]).astype(np.float32)
    langs = np.array([row["lang"] for row in sample])

    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
    model = LanguageModel(idf, np.zeros((0, DIMENSIONS), np.float32), [], np.zeros((0, len(LENGTHS))))
    vectors = model.vector(counts)
    for lang in sorted(set(langs)):
        found = _clusters(vectors[langs == lang], clusters)
        model.centroids = np.vstack([model.centroids, found]).astype(np.float32)
        model.languages += [str(lang)] * len(found)
        model.least_cosine = np.vstack([model.least_cosine, _least_cosines(model, counts[langs == lang], found, quantile, slack)])
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    Null texts and texts without a letter get ``und``, 0 and true. Columns of the same names
    are replaced; everything but ``text`` only passes through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores, rejected = zip(*(shared.value.predict(t.as_py()) for t in texts)) if len(texts) else ([], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
            ["lang", "score", "rejected"],
        )

    found = docs.withColumn("__found", predict("text"))
    return found.withColumns(
        {"lang_pred": F.col("__found.lang"), "score": F.col("__found.score"), "rejected": F.col("__found.rejected")}
    ).drop("__found")
