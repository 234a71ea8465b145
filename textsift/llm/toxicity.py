"""Toxicity scores from two Kneser-Ney word models, one per class.

Every word of a text is compared under a model of toxic and a model of
ordinary text. Each model follows Kneser and Ney: a word's own probability
comes from the number of different words it follows in its class, less a
discount, so that copies of one text add nothing. What the discount frees goes
to counts over the whole corpus that both classes share. The discount takes
off what those shared counts already explain, so that rare expressions and the
words of a chance topic say nothing about the class.

The score rests on the difference of the two log-likelihoods of the whole
text, divided by its length. A logistic curve, fitted on labelled texts left
out of the counts, turns it into a number from 0 to 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.llm.common import documents_of, in_steps, stored, text_of

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~…“”„‘’«»¡¿—–"
WHITE_SPACE = r"[ \t\n\x0B\f\r]+"
CLASSES = ("ordinary", "toxic")  # by label
BYTES_PER_STEP = 4 << 20  # text looked at together within a task


@dataclass
class ToxicityModel:
    """The words on which the two classes differ, small enough to travel with every task.

    ``ratio`` is each word's log-likelihood under the toxic model less that
    under the ordinary one; entry 0 stands for all words outside ``words``,
    which both models know from the shared counts only.
    """

    words: list[str]
    ratio: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0

    def evidence(self, texts) -> np.ndarray:
        """Each text's log-likelihood ratio per hundred words; 0 for a text without words."""
        steps = in_steps(pa.RecordBatch.from_arrays([texts], ["text"]), BYTES_PER_STEP)
        return np.concatenate([np.zeros(0), *(self._evidence(step.column("text")) for step in steps)])

    def _evidence(self, texts) -> np.ndarray:
        import pyarrow.compute as pc

        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = split.flatten().dictionary_encode()
        distinct = pc.utf8_trim(pc.utf8_lower(coded.dictionary), PUNCTUATION)
        number = pc.fill_null(pc.index_in(distinct, pa.array(self.words, distinct.type)), 0)
        is_word = pc.not_equal(distinct, "").to_numpy(zero_copy_only=False)
        codes = coded.indices.to_numpy(zero_copy_only=False)
        doc = np.repeat(np.arange(len(split)), np.diff(split.offsets.to_numpy()))
        ratio = np.where(is_word, self.ratio[number.to_numpy(zero_copy_only=False)], 0.0)
        n = np.bincount(doc, is_word[codes], len(split))
        return 100 * np.bincount(doc, ratio[codes], len(split)) / np.maximum(n, 1)

    def score(self, texts) -> np.ndarray:
        """Probability-like toxicity of each text."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(texts) + self.intercept, -40, 40)))


def corpus_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: every word of the texts, without letter case and outer punctuation, and how often it occurs."""
    chunks = docs.select(F.explode(F.split(text_of(), WHITE_SPACE)).alias("chunk")).groupBy("chunk").count()
    word = F.trim(F.lower("chunk"), F.lit(PUNCTUATION))
    return chunks.groupBy(word.alias("word")).agg(F.sum("count").alias("n")).where("word <> ''")


def context_counts(labelled: DataFrame) -> DataFrame:
    """Per word, how often it occurs in each class and how many different words it follows there.

    Columns ``word, seen_ordinary, seen_toxic, after_ordinary, after_toxic``; the start of a text counts as a word.
    """
    words = F.transform(F.split(F.lower(text_of()), WHITE_SPACE), lambda w: F.trim(w, F.lit(PUNCTUATION)))
    texts = labelled.select("toxic", F.filter(words, lambda w: w != "").alias("words"))
    pair = lambda word, i: F.struct(word.alias("word"), F.hash(F.get("words", i - 1)).alias("before"))
    pairs = texts.select("toxic", F.inline(F.transform("words", pair))).groupBy("toxic", "word", "before").count()
    of_class = {name: F.col("toxic") == toxic for toxic, name in enumerate(CLASSES)}
    return pairs.groupBy("word").agg(
        *(F.coalesce(F.sum(F.when(own, F.col("count"))), F.lit(0)).alias(f"seen_{c}") for c, own in of_class.items()),
        *(F.count_if(own).alias(f"after_{c}") for c, own in of_class.items()),
    )


def class_models(counts: DataFrame, contexts: DataFrame, discount: float, explained: float) -> ToxicityModel:
    """Both word models as one table of ratios, from ``corpus_counts`` and ``context_counts``.

    Of a word's contexts in a class, those count that are left after
    ``explained`` times the occurrences its shared probability would let
    expect, less ``discount``. That probability is the larger of the word's
    shares of the corpus and of the labelled texts, so it also holds in a
    corpus that is mostly unlike the labelled texts.
    """
    total = counts.agg(F.sum("n")).first()[0] or 1
    contexts = stored(contexts.join(counts, "word"), "contexts")
    sizes = contexts.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in contexts.columns if "_" in c)).first()
    labelled = max(sizes.seen_ordinary + sizes.seen_toxic, 1)
    shared = F.greatest(F.col("n") / total, (F.col("seen_ordinary") + F.col("seen_toxic")) / labelled)

    def own(c: str) -> Column:
        expected = explained * F.lit(sizes[f"seen_{c}"]) * shared
        unexplained = 1 - expected / F.greatest(F.col(f"seen_{c}"), F.lit(1))
        kept = F.greatest(F.col(f"after_{c}") * unexplained - discount, F.lit(0.0))
        return (kept / max(sizes[f"after_{c}"], 1)).alias(c)

    rows = contexts.select("word", shared.alias("shared"), *map(own, CLASSES)).where("ordinary + toxic > 0").toPandas()
    rows = rows.sort_values("word")
    left = {c: 1 - rows[c].sum() for c in CLASSES}
    ordinary, toxic = (np.log(rows[c] + left[c] * rows["shared"]).to_numpy(float) for c in CLASSES)
    return ToxicityModel(["", *rows["word"]], np.array([np.log(left["toxic"] / left["ordinary"]), *(toxic - ordinary)]))


def _fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, by Newton's method with a weak pull towards (1, -1)."""
    a = np.column_stack([x, np.ones(len(x))])
    centre = w = np.array([1.0, -1.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -40, 40)))
        slope = a.T @ (p - y) + 0.01 * (w - centre)
        curve = (a * (p * (1 - p))[:, None]).T @ a + 0.01 * np.eye(2)
        change = np.linalg.solve(curve, slope)
        w = w - change / max(1.0, np.abs(change).max() / 5)
    return float(w[0]), float(w[1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 40_000,
    discount: float = 2.0,
    explained: float = 2.0,
) -> ToxicityModel:
    """Fit the two models on ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic`` 0 or 1).

    Shared counts cover every row of ``docs`` and stay in a table. The class
    models are fitted on at most ``max_labelled`` labelled documents, picked
    by a hash of the id, which bounds the labels sent to the tasks and the
    words of the model; every fifth of these only sets the score curve. Rows
    with a null id or label are left out. Without labelled texts of both
    classes every score is 0 or, if all are toxic, 1.
    """
    spark = docs.sparkSession
    usable = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select(F.col("doc_id"), F.col("toxic").cast("int"))
    picked = usable.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    rows = [(r["doc_id"], r["toxic"]) for r in picked.collect()]
    toxic = sum(t for _, t in rows)
    if toxic in (0, len(rows)):
        return ToxicityModel([""], np.zeros(1), 0.0, -40.0 if toxic == 0 else 40.0)
    picked = spark.createDataFrame(rows, "doc_id BIGINT, toxic INT")
    labelled = docs.select("doc_id", text_of().alias("text")).join(F.broadcast(picked), "doc_id")
    for_curve = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0

    counts = stored(corpus_counts(docs), "words")
    model = class_models(counts, context_counts(labelled.where(~for_curve)), discount, explained)
    curve = labelled.where(for_curve).select("toxic", evidence_column(model).alias("x")).toPandas()
    model.slope, model.intercept = _fit_curve(curve["x"].to_numpy(), curve["toxic"].to_numpy())
    return model


def evidence_column(model: ToxicityModel, column: str = "text"):
    """The evidence of a text column as a column expression."""
    return F.arrow_udf(lambda texts: pa.array(model.evidence(texts)), "double")(F.col(column))


def toxicity_score(model: ToxicityModel, column: str = "text"):
    """The score of a text column as a column expression; null and empty texts get the score of no evidence."""
    return F.arrow_udf(lambda texts: pa.array(model.score(texts)), "double")(F.col(column))


def held_out(column: str = "doc_id"):
    """Whether a document's labels are kept for measuring: CRC-32 of the id as text leaves 1 modulo 3."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 3 == 1


def run_score_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Every document's toxicity score, from labels of the documents that are not held out."""
    docs = documents_of(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(fit_toxicity(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
