"""Quality rules: fixed limits on repetition and length, then a likelihood ratio against trusted text.

The ratio compares two multinomials over hashed n-grams: one of documents
labelled as good, one of the whole corpus. It is taken twice: over
pairs of word shapes (``Xx,`` for ``Then,``), which speak of how a text is
written, and over single words and pairs of words, which speak of what it says.
A text is as good as the worse of the two. Dividing by the number of n-grams
makes short and long texts comparable, and every document is judged by the same
threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.columns import SPACE, bind

WINDOW_WORDS = 8
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
BUCKETS = 8192
WORD_PRIOR = 10
MOST_TRUSTED = 100_000
THRESHOLD = -0.3


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")


def _run_hashes(words: Column, size: int) -> Column:
    """One hash for each run of ``size`` words, a power of two, by joining neighbours' hashes again and again."""
    hashes, step = words, 1
    while step < size:
        hashes = bind(
            hashes,
            lambda h: F.when(
                F.size(h) > step,
                F.zip_with(F.slice(h, 1, F.size(h) - step), F.slice(h, step + 1, F.size(h) - step), lambda a, b: F.xxhash64(a, b)),
            ).otherwise(F.array().cast("array<long>")),
        )
        step *= 2
    return hashes


def repeated_words(words: Column, size: int = WINDOW_WORDS) -> Column:
    """Number of words inside a run of ``size`` words that a text holds more than once, the first included."""
    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(pairs: Column) -> Column:
            twice = F.filter(pairs, lambda p, i: (F.get(pairs, i - 1)["h"] == p["h"]) | (F.get(pairs, i + 1)["h"] == p["h"]))
            return F.sort_array(F.transform(twice, lambda p: p["i"]))

        def total(at: Column) -> Column:
            own = F.transform(at, lambda a, i: F.least(F.coalesce(F.get(at, i + 1) - a, F.lit(size)), F.lit(size)))
            return F.aggregate(own, F.lit(0), lambda x, y: x + y)

        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), bind(bind(ordered, starts), total)).otherwise(0)

    return bind(_run_hashes(words, size), covered)


def _repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _buckets(hashes: Column, part: int) -> Column:
    """Hashes as buckets of one half of the table: 0 for shapes, 1 for words."""
    half = BUCKETS // 2
    return F.transform(hashes, lambda h: (F.pmod(h, F.lit(half)) + part * half).cast("int"))


def _shape_ngrams(text: Column) -> Column:
    """Buckets of a text's pairs of neighbouring word shapes."""
    shapes = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, r"\p{Ll}+", "x"), r"\p{Lu}+", "X"), r"\p{N}+", "0")
    return _buckets(_run_hashes(_words(shapes), 2), 0)


def _word_ngrams(text: Column) -> Column:
    """Buckets of a text's words and pairs of neighbouring words."""
    return bind(_words(text), lambda w: _buckets(F.concat(F.transform(w, lambda x: F.xxhash64(x)), _run_hashes(w, 2)), 1))


def likelihood_weights(docs: DataFrame, trusted: DataFrame, most_trusted: int = MOST_TRUSTED) -> list[float]:
    """Log ratio of each bucket's share in ``trusted`` (doc_id) to its share in all of ``docs``, shapes and words apart.

    Both counts of shapes start at 1, so one without trusted examples counts
    against a text, and no ratio is infinite. Words are far more varied, and a rare
    one may be missing from good text by chance: each starts with WORD_PRIOR
    sightings in the usual proportion. The result has one number for each bucket,
    whatever the corpus.

    The corpus side counts every document. The trusted side is fitted on at most
    ``most_trusted`` documents, picked by a hash of their id: so few ids travel to
    the texts, and no text has to move.
    """
    known = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_trusted)
    marked = docs.select("doc_id", "text").join(F.broadcast(known.withColumn("good", F.lit(1))), "doc_id", "left")
    counts = (
        marked.select("good", F.explode(F.concat(_shape_ngrams(F.col("text")), _word_ngrams(F.col("text")))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("n"), F.count("good").alias("good"))
        .collect()
    )
    half = BUCKETS // 2
    everything, good = [0] * BUCKETS, [0] * BUCKETS
    for row in counts:
        everything[row["bucket"]] += row["n"]
        good[row["bucket"]] += row["good"]
    base = math.log(sum(everything[:half]) + half) - math.log(sum(good[:half]) + half)
    shapes = [math.log(g + 1) - math.log(n + 1) + base for g, n in zip(good[:half], everything[:half])]
    usual = (sum(good[half:]) + 1) / (sum(everything[half:]) + 1)
    words = [math.log(g / usual + WORD_PRIOR) - math.log(n + WORD_PRIOR) for g, n in zip(good[half:], everything[half:])]
    return shapes + words


def quality_verdicts(docs: DataFrame, weights: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """Figures and verdict for each row of ``docs`` (doc_id, text); other columns are ignored.

    ``base_failed`` marks texts of under 20 words, and those with over 30% of
    their words in a repeated run of 8. ``score`` is the lower of the mean log ratios
    of a text's shapes and of its words (0 without any); a document is kept if it passed and scores
    ``threshold`` or more. A null text counts as empty and fails. Rows are judged
    one by one, so repeated rows get equal results.
    """
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))

    def mean(ngrams: Column) -> Column:
        return bind(
            ngrams,
            lambda grams: F.coalesce(
                F.try_divide(F.aggregate(grams, F.lit(0.0), lambda total, g: total + F.get(table, g)), F.size(grams)), F.lit(0.0)
            ),
        )

    score = F.least(mean(_shape_ngrams(text)), mean(_word_ngrams(text)))
    by_words = bind(
        _words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    failed = (F.col("w.n_words") < FEWEST_WORDS) | (100 * F.col("w.n_repeat_words") > MOST_REPEATED_PERCENT * F.col("w.n_words"))
    return docs.select(
        "doc_id",
        by_words.alias("w"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _repeated_lines(text).cast("long").alias("n_dup_lines"),
        score.alias("score"),
    ).select(
        "doc_id",
        "w.n_words",
        "w.word_chars",
        "n_symbols",
        "n_dup_lines",
        "w.n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("score") >= threshold)).alias("kept"),
        "score",
    )


def trusted_documents(labels: DataFrame) -> DataFrame:
    """All documents labelled as good."""
    return labels.where("quality = 1").select("doc_id").distinct()


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep, with the figures behind it, judged against the documents labelled as good."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality_verdicts(docs, likelihood_weights(docs, trusted_documents(labels)))
