"""Score the quality of texts with a regularised quadratic discriminant.

A text is described by a few statistics: how long it is, what its characters
and words are, and how often it repeats words, word pairs and lines. Sizes and
shares are taken to logarithms, which makes them nearly normal within a class.
Each class (good and bad texts) is one normal distribution with its own
covariance, shrunk towards the covariance that both share and towards its
diagonal, so that few labelled texts or a statistic that never varies do no
harm. A text's score is the probability of the good class: the logistic
function of the difference of the two log densities, which are Mahalanobis
distances by the Cholesky factors computed once per model, plus the difference
of the classes' shares.

Texts are read once, for their statistics. These small rows are stored, and
both the fit, over every labelled text, and the scores start from them. A fit
sums products in each task and brings one number per pair of statistics to the
driver, whatever the size of the corpus.

A null text counts as empty and gets a score like any other. Labels that are
neither 0 nor 1, and labels without a document, are ignored. Where only one
class is labelled every score is 1 or 0, and 0.5 where nothing is. Repeated rows
count and are scored one by one; extra columns are ignored, and an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake.llm.common import in_slices, stored

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
PUNCTUATION = b".,;:?'\"()-"
SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"
#: Shares are taken as if a text had this many more characters or words, none of them counted: a few words show little.
MORE_CHARACTERS, MORE_WORDS = 100, 20
#: Added to every share before its logarithm: smaller shares hardly differ.
LEAST_SHARE = 0.01
#: Weights of the shared covariance and of the diagonal in a class's covariance.
SHARED, DIAGONAL = 0.1, 0.05
#: Least variance of a statistic; a statistic that never varies in the labelled texts gets it.
LEAST_VARIANCE = 1e-2


def statistics(text: bytes) -> list[float]:
    """The transformed statistics of one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_chars = sum(map(len, words))

    def share(characters: bytes) -> float:
        return (len(text) - len(text.translate(None, characters))) / (n_chars + MORE_CHARACTERS)

    pairs = set(zip(words, words[1:], strict=False))
    repeated = len(words) - len(set(words)), max(len(words) - 1, 0) - len(pairs), len(lines) - len(set(lines))
    shares = [share(UPPER), share(DIGITS), share(PUNCTUATION), share(SYMBOLS), *[n / (len(words) + MORE_WORDS) for n in repeated]]
    word_length = (n_chars + MORE_CHARACTERS) / (len(words) + MORE_WORDS)
    return [np.log1p(len(words)), np.log(word_length), *np.log(np.array(shares) + LEAST_SHARE)]


N_STATISTICS = len(statistics(b""))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``statistics``, an array of doubles, of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [statistics(text.as_py() or b"") for text in batch["text"].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.float64()))], ["doc_id", "statistics"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, statistics array<double>")


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


@dataclass
class Discriminant:
    """Two normal distributions, the bad class first; ``whiten`` holds the inverse Cholesky factors."""

    means: np.ndarray
    whiten: np.ndarray
    offset: float  # log odds of the good class where both distances are 0

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class for every row of ``x``."""
        bad, good = (np.square((x - mean) @ factor.T).sum(axis=1) for mean, factor in zip(self.means, self.whiten, strict=True))
        return 1 / (1 + np.exp(-np.clip((bad - good) / 2 + self.offset, -500, 500)))


def class_sums(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For both classes, the sums of products of all statistics and a constant 1 (so also counts and sums)."""
    size = N_STATISTICS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size, size))
        for batch in batches:
            x = np.column_stack([matrix(batch["statistics"]), np.ones(batch.num_rows)])
            quality = batch["quality"].to_numpy()
            for label in (0, 1):
                own = x[quality == label]
                total[label] += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "part"])

    sums = np.zeros(2 * size * size)
    for row in labelled.mapInArrow(run, "place long, part double").groupBy("place").agg(F.sum("part").alias("total")).collect():
        sums[row["place"]] = row["total"]
    bad, good = sums.reshape(2, size, size)
    return bad, good


def fit(statistics: DataFrame, labels: DataFrame) -> Discriminant | float:
    """The model of all labelled documents, or a fixed score where one class has none."""
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality IN (0, 1)")
    products = class_sums(statistics.join(known, "doc_id").select("statistics", "quality"))
    counts = np.array([p[-1, -1] for p in products])
    if not counts.all():
        return float(counts[1] / counts.sum()) if counts.any() else 0.5
    means = np.array([p[-1, :-1] / n for p, n in zip(products, counts, strict=True)])
    spread = [p[:-1, :-1] / n - np.outer(m, m) for p, n, m in zip(products, counts, means, strict=True)]
    shared = np.average(spread, axis=0, weights=counts)
    factors = []
    for own in spread:
        mixed = (1 - SHARED) * own + SHARED * shared
        mixed = (1 - DIAGONAL) * mixed + DIAGONAL * np.diag(np.diag(mixed)) + LEAST_VARIANCE * np.eye(N_STATISTICS)
        factors.append(np.linalg.cholesky(mixed))
    bad, good = (np.log(np.diag(factor)).sum() for factor in factors)
    return Discriminant(means, np.linalg.inv(factors), float(bad - good + np.log(counts[1] / counts[0])))


def score(statistics: DataFrame, model: Discriminant | float) -> DataFrame:
    """doc_id and the probability that the document is good."""
    if isinstance(model, float):
        return statistics.select("doc_id", F.lit(model).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.scores(matrix(batch["statistics"])))], ["doc_id", "score"])

    kind = dict(statistics.dtypes)["doc_id"]
    return statistics.mapInArrow(run, f"doc_id {kind}, score double")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score of every document, by a model of the documents that ``labels`` (doc_id, quality) marks."""
    found = stored(text_statistics(docs), "text-statistics")
    return score(found, fit(found, labels))
