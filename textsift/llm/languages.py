"""Languages of web pages from text, markup, address and host together.

The text's likelihood under a letter model of each language is combined by
Bayes' rule with what the page declares, with its address suffix and with the
languages of other pages on its host. How much the declared language and the
suffix are worth is measured on the pages themselves, by how often they go
with each language of the text. A host with few pages leans on its domain,
and a domain on all pages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.llm.common import documents_of, in_steps, stored

CODES = 1 << 16  # hashed groups of three bytes
EVIDENCE = 60  # letter groups a text's evidence counts for at most, since they depend on each other
PRIOR = 5.0  # pages' worth of weight that the level above has
BYTES_PER_STEP = 4 << 20


@dataclass
class LetterModel:
    """Log-probabilities of groups of three bytes in each language."""

    languages: list[str]
    log_share: np.ndarray  # languages x codes


def _codes(text: str) -> np.ndarray:
    b = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
    return (b[:-2] * 7919 + b[1:-1] * 263 + b[2:]) % CODES if len(b) > 2 else np.zeros(0, np.uint32)


def fit_letters(texts: DataFrame, max_texts: int = 20_000) -> LetterModel:
    """Fit on ``text, lang`` rows, at most ``max_texts`` of them picked by a hash of the text.

    Rows with a null text or language are left out. The counts that reach the
    driver are bounded by the number of codes per language.
    """
    usable = texts.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sample = usable.withColumn("order", F.xxhash64("text")).orderBy("order").select("order").limit(max_texts)
    last = sample.agg(F.max("order")).first()[0]

    def run(batches):
        import pyarrow as pa

        for step in (s for batch in batches for s in in_steps(batch, BYTES_PER_STEP)):
            langs, texts = step.column("lang").to_pylist(), step.column("text").to_pylist()
            for lang in set(langs):
                codes, n = np.unique(np.concatenate([_codes(t) for t, x in zip(texts, langs) if x == lang]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(n)], ["lang", "code", "n"]
                )

    picked = usable.where(F.xxhash64("text") <= F.lit(last))
    counts = picked.mapInArrow(run, "lang STRING, code BIGINT, n BIGINT").groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), CODES), 0.5)
    for i, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        table[i, own["code"].to_numpy()] += own["n"]
    return LetterModel(languages, np.log(table / table.sum(axis=1, keepdims=True)))


def text_evidence(model: LetterModel, column: str) -> Column:
    """Log-likelihood of a text column under each language, as an array in the model's order."""

    def run(texts):
        import pyarrow as pa

        def of(text):
            codes = _codes(text or "")
            if len(codes) == 0:
                return [0.0] * len(model.languages)
            return (model.log_share[:, codes].mean(axis=1) * min(len(codes), EVIDENCE)).tolist()

        return pa.array([of(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return F.arrow_udf(run, "array<double>")(F.col(column))


def _visible_text(html: str) -> Column:
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")


def identify_languages(pages: DataFrame, model: LetterModel) -> DataFrame:
    """``page_id, language, probability, text_language, declared`` of every row of ``page_id, url, html``.

    A page without text, declaration or address is judged by what it has; with
    nothing at all it gets the most common language. A model without languages
    leaves all columns but the id null. Repeated rows and null
    ids stay; other columns are ignored. Hosts are summed up before they
    move, so one with a third of all pages costs one row per task.
    """
    k = range(len(model.languages))
    if not model.languages:
        unknown = [F.lit(None).cast("string").alias(c) for c in ("language", "text_language", "declared")]
        return pages.select("page_id", unknown[0], F.lit(None).cast("double").alias("probability"), *unknown[1:])
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:\w+:)?//([^/:?#]*)", 1))
    base = pages.select(
        "page_id",
        host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"),
        F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?(\w+)", 1)).alias("declared"),
        _visible_text("html").alias("visible"),
    )
    scored = stored(base.withColumn("evidence", text_evidence(model, "visible")).drop("visible"), "languages")
    best = F.array_position("evidence", F.array_max("evidence")).cast("int") - 1
    guessed = scored.withColumn("guess", F.when(F.array_max("evidence") < 0, best))

    def shares(by: str, level: str) -> DataFrame:
        return guessed.groupBy(by).agg(F.array(*(F.count(F.when(F.col("guess") == i, 1)) for i in k)).alias(level))

    total = guessed.agg(*(F.count(F.when(F.col("guess") == i, 1)) for i in k)).first()
    everywhere = [(n + 1) / (sum(total) + len(total)) for n in total]
    joined = guessed
    for by in ("host", "domain", "suffix", "declared"):
        joined = joined.join(shares(by, f"{by}_counts"), by)

    def posterior(i: int) -> Column:
        own = F.when(F.col("guess") == i, 1).otherwise(0)  # a page is no evidence about itself
        others = F.when(F.col("guess").isNotNull(), 1).otherwise(0)
        count = lambda level: F.col(f"{level}_counts")[i] - own
        size = lambda level: F.aggregate(f"{level}_counts", F.lit(0).cast("long"), lambda a, x: a + x) - others
        domain = (count("domain") + PRIOR * everywhere[i]) / (size("domain") + PRIOR)
        by_host = (count("host") + PRIOR * domain) / (size("host") + PRIOR)
        # how much likelier the sign is with this language than in general
        sign = lambda level: (count(level) + PRIOR * everywhere[i]) / (size(level) + PRIOR) / everywhere[i]
        return F.col("evidence")[i] + F.log(by_host) + F.log(sign("suffix")) + F.log(sign("declared"))

    logs = joined.withColumn("logs", F.array(*(posterior(i) for i in k)))
    top = F.array_max("logs")
    names = F.array(*(F.lit(x) for x in model.languages))
    return logs.select(
        "page_id",
        F.get(names, F.array_position("logs", top).cast("int") - 1).alias("language"),
        (1 / F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - top))).alias("probability"),
        F.get(names, F.col("guess")).alias("text_language"),
        "declared",
    )


def run_identify_page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, from letter models of the documents' languages."""
    model = fit_letters(documents_of(spark, data_dir))
    return identify_languages(spark.read.parquet(f"{data_dir}/pages.parquet"), model)
