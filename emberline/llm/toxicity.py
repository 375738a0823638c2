"""Toxicity scores: boosted trees over dense text features, with isotonic calibration.

The lexicon is learned from labelled texts: words and word beginnings that occur
in toxic texts far more often than in others, in any language.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import materialise

# The classifier is fitted on at most this many labelled texts, chosen by a hash of their id.
MAX_LABELLED = 10_000
STEM_LENGTHS = (4, 5, 6)
MIN_TOXIC_TEXTS = 3
MIN_LOG_ODDS = 0.8
TREES, DEPTH, STEP, SEED = 30, 3, 0.2, 7
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos "
    "tú ti tuyo tus usted ustedes vosotros".split())
NEAR_WORDS = 5
# Characters written in place of letters.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
_TOKEN = re.compile(r"[\w@$*!]*[^\W_][\w@$*]*")
FEATURES = ("lexicon_density", "strongest_hit", "hit_share", "hits", "distinct_hits", "second_person_near_hits",
            "capitals", "exclamations", "punctuation", "disguised_words", "stretched_words")


def terms(word: str) -> list[str]:
    """The word and its beginnings, which are marked by a star."""
    return [word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) >= n)]


def text_tokens(text: str | None) -> list[str]:
    return _TOKEN.findall((text or "").lower())


def plain_word(token: str) -> str:
    """The word behind a disguised token; plain words and numbers stay."""
    return token if token.isalpha() or token.isdigit() else token.translate(DISGUISES).replace("*", "").strip("!_")


@dataclass
class Lexicon:
    """Toxic and other texts that hold each term, of ``toxic`` and ``other`` labelled texts."""

    counts: dict[str, tuple[int, int]]
    toxic: int
    other: int

    def weight(self, toxic: int, other: int) -> float:
        """Lower bound of the log odds ratio, 0 if it shows nothing."""
        if toxic < MIN_TOXIC_TEXTS:
            return 0.0
        ratio = math.log((toxic + 0.5) / (self.toxic + 1)) - math.log((other + 0.5) / (self.other + 1))
        bound = ratio - 1.96 * math.sqrt(1 / (toxic + 0.5) + 1 / (other + 0.5))
        return bound if bound > MIN_LOG_ODDS else 0.0

    def word_weight(self, token: str, label: int | None = None) -> float:
        """Weight of a word's strongest term. With a label, the text itself is not counted,
        so fitted texts look as new ones do."""
        skip = (label == 1, label == 0)
        found = [self.counts[t] for t in terms(plain_word(token)) if t in self.counts]
        return max((self.weight(a - skip[0], b - skip[1]) for a, b in found), default=0.0)


class _Weights(dict):
    """Weight of each word, looked up once."""

    def __init__(self, lexicon: Lexicon, label: int | None = None):
        super().__init__()
        self.lexicon, self.label = lexicon, label

    def __missing__(self, token: str) -> float:
        self[token] = weight = self.lexicon.word_weight(token, self.label)
        return weight


def text_features(text: str | None, weights: dict[str, float]) -> list[float]:
    """Values of ``FEATURES``; all 0 for a text without words."""
    text = text or ""
    tokens = text_tokens(text)
    if not tokens:
        return [0.0] * len(FEATURES)
    found = [weights[t] for t in tokens]
    hits = [i for i, w in enumerate(found) if w]
    near = sum(not SECOND_PERSON.isdisjoint(tokens[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]) for i in hits)
    n, size = len(tokens), len(text)
    capitals = len(re.findall("[A-Z]", text))
    return [sum(found) / n, max(found), len(hits) / n, float(len(hits)), float(len({tokens[i] for i in hits})),
            near / n, capitals / size, (text.count("!") + text.count("?")) / size,
            len(re.findall(r"[^\w\s]", text)) / size,
            sum(not t.isalpha() and not t.isdigit() for t in tokens) / n,
            len(re.findall(r"([^\W\d_])\1\1", text)) / n]


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Terms of ``labelled`` (text, toxic 0 or 1) whose log odds surely exceed ``MIN_LOG_ODDS``.

    The labelled texts are few by construction, and so are their terms.
    """
    @F.arrow_udf("array<string>")
    def distinct_terms(texts: pa.Array) -> pa.Array:
        return pa.array([list({term for token in set(text_tokens(t.as_py())) for term in terms(plain_word(token))})
                         for t in texts], pa.list_(pa.string()))

    totals = labelled.agg(F.sum("toxic"), F.count("*")).first()
    toxic, other = int(totals[0] or 0), int(totals[1] - (totals[0] or 0))
    counts = (labelled.select("toxic", F.explode(distinct_terms("text")).alias("term"))
              .groupBy("term").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
              .where(F.col("a") >= MIN_TOXIC_TEXTS))
    odds = F.log((F.col("a") + 0.5) / (toxic + 1)) - F.log((F.col("b") + 0.5) / (other + 1))
    bound = odds - 1.96 * F.sqrt(1 / (F.col("a") + 0.5) + 1 / (F.col("b") + 0.5))
    best = counts.where(bound > MIN_LOG_ODDS).collect()
    return Lexicon({r.term: (int(r.a), int(r.b)) for r in best}, toxic, other)


@dataclass
class ToxicityModel:
    """A fitted scorer. Without texts of both labels it returns ``constant``."""

    lexicon: Lexicon
    trees: object | None = None
    calibration: object | None = None
    constant: float = 0.0

    def score(self, docs: DataFrame, text: str = "text", output: str = "score") -> DataFrame:
        """Add a score from 0 to 1 to every row; the whole text counts, null as empty."""
        if self.trees is None:
            return docs.withColumn(output, F.lit(float(self.constant)))
        lexicon = self.lexicon

        @F.arrow_udf("array<double>")
        def features(texts: pa.Array) -> pa.Array:
            weights = _Weights(lexicon)
            return pa.array([text_features(t.as_py(), weights) for t in texts], pa.list_(pa.float64()))

        rows = docs.select(F.struct("*").alias("doc"), array_to_vector(features(F.col(text))).alias("features"))
        scored = self.calibration.transform(_toxic_share(self.trees.transform(rows)))
        return scored.select("doc", F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)).alias("result")).select(
            *[F.col("doc")[c].alias(c) for c in docs.columns if c != output], F.col("result").alias(output))


def _toxic_share(predicted: DataFrame) -> DataFrame:
    return predicted.withColumn("share", F.get(vector_to_array("probability"), F.lit(1)))


def sample_labelled(docs: DataFrame, labels: DataFrame, usable: Column | None = None, text: str = "text",
                    key: str = "doc_id", label: str = "toxic", max_rows: int = MAX_LABELLED) -> DataFrame:
    """Texts with a 0/1 label, at most ``max_rows``: (key, text, toxic).

    The sampled ids are few by construction, so they are broadcast and the
    texts stay where they are.
    """
    known = labels.where(usable if usable is not None else F.lit(True)).where(F.col(label).isin(0, 1)).groupBy(
        F.col(key).alias("key")).agg(F.max(F.col(label).cast("int")).alias("toxic"))
    chosen = known.orderBy(F.xxhash64("key"), "key").limit(max_rows)
    return materialise(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
                       .join(F.broadcast(chosen), "key"))


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit the lexicon and trees, and calibrate on a quarter that the trees don't see."""
    lexicon = learn_lexicon(labelled)
    if not lexicon.toxic or not lexicon.other:
        return ToxicityModel(lexicon, constant=1.0 if lexicon.toxic else 0.0)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array, labels: pa.Array) -> pa.Array:
        weights = [_Weights(lexicon, 0), _Weights(lexicon, 1)]
        return pa.array([text_features(t.as_py(), weights[y.as_py()]) for t, y in zip(texts, labels)],
                        pa.list_(pa.float64()))

    rows = materialise(labelled.select(
        F.col("toxic").cast("double").alias("label"), (F.pmod(F.xxhash64("key", F.lit(SEED)), F.lit(4)) == 0).alias("held"),
        features("text", "toxic").alias("values"))).withColumn("features", array_to_vector("values")).coalesce(4)
    classes = {(r.held, r.label) for r in rows.select("held", "label").distinct().collect()}
    split = len(classes) == 4  # too few texts: both steps use them all
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=STEP, seed=SEED).fit(
        rows.where(~F.col("held")) if split else rows)
    held = _toxic_share(trees.transform(rows.where("held") if split else rows))
    calibration = IsotonicRegression(featuresCol="share", labelCol="label", predictionCol="calibrated").fit(
        held.select("share", "label"))
    return ToxicityModel(lexicon, trees, calibration)
