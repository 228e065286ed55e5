"""Toxicity scores by a small convolutional network over hashed words, trained in numpy.

Words are hashed to buckets; those that tell toxic from clean text have a learnt
embedding, all others share one of zeros. Filters of several
widths slide over them, and the highest response of each filter in the whole
text feeds a logistic output. One slur in a long text thus weighs as much as in
a short one. Applied to an embedding, each filter is a fixed number for each
embedding, so scoring is a matter of table lookups.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.llm.words import LETTERS, mix, split_column
from playlens.session import saved

BUCKET_BITS = 22
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
EPOCHS = 6
ROUNDS = 2
SHARE_EXAMPLES = 4000
FEWEST_FOR_LANGUAGE = 60
FEWEST_TEXTS = 5
LEAST_PRECISION = 0.8
LEAST_LOG_ODDS = 1.0
LEAST_EVIDENCE = 10.83  # chance of one in a thousand
NEAR_COPY = 0.8
NO_TRIPLE = np.uint64(2**64 - 1)
LEAST_ERROR = 0.01
WEIGHT_UNITS = 1 << 32
LOGIT_UNITS = 256


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


@dataclass
class ToxicityModel:
    """Weights, and the score from which a text counts as toxic, by language (None: any other)."""

    buckets: np.ndarray
    embedding: np.ndarray
    filters: dict[int, np.ndarray]
    bias: dict[int, np.ndarray]
    output: np.ndarray
    offset: float
    thresholds: dict[str | None, float] = field(default_factory=lambda: {None: 0.5})

    def rows(self) -> np.ndarray:
        """Each bucket's row in ``embedding``; 0 for words that tell nothing."""
        rows = np.zeros(1 << BUCKET_BITS, np.int32)
        rows[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return rows

    def tables(self) -> dict[int, np.ndarray]:
        """For each width, what a word in each place adds to each filter: (place, row, filter)."""
        return {w: np.stack([self.embedding @ f for f in self.filters[w]]).astype(np.float32) for w in WIDTHS}

    def logits(self, words: np.ndarray, first: np.ndarray, tables: dict[int, np.ndarray]) -> np.ndarray:
        """Of documents whose words have the rows ``words[first[d]:first[d + 1]]``; a filter wider than a text stays silent."""
        pooled = np.zeros((len(first) - 1, FILTERS * len(WIDTHS)))
        counts = np.diff(first)
        for k, w in enumerate(WIDTHS):
            n = len(words) - w + 1
            long = np.flatnonzero(counts >= w)
            if not len(long):
                continue
            response = sum(tables[w][j][words[j : j + n]] for j in range(w))
            edges = np.stack([first[long], first[long + 1] - w + 1], axis=1).ravel()
            best = np.maximum.reduceat(np.concatenate([response, response[-1:]]), edges)[::2]
            pooled[long, k * FILTERS : (k + 1) * FILTERS] = np.maximum(best + self.bias[w], 0)
        return pooled @ self.output + self.offset


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _best_threshold(scores: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> float:
    """The middle of the gap between scores at which precision and recall balance best.

    Each example stands for ``weight`` documents.
    """
    order = np.argsort(-scores)
    hits = np.cumsum((weight * toxic)[order])
    quality = 2 * hits / (np.cumsum(weight[order]) + (weight * toxic).sum())
    quality[:-1][scores[order][:-1] == scores[order][1:]] = 0
    i = int(np.argmax(quality))
    return float((scores[order[i]] + (scores[order[i + 1]] if i + 1 < len(order) else 0.0)) / 2)


def _smallest_triples(texts: list[np.ndarray]) -> np.ndarray:
    """For each text, the smallest hash of its word triples in each of 64 parts, told by the first bits; the highest number for none."""
    smallest = np.full((len(texts), 64), NO_TRIPLE)
    for own, text in zip(smallest, texts):
        words = np.concatenate([text, text[:1], text[:1], [0, 0, 0]]).astype(np.uint64)
        triples = mix((words[:-2] << np.uint64(40)) | (words[1:-1] << np.uint64(20)) | words[2:])[: max(1, len(text) - 2)]
        np.minimum.at(own, (triples >> np.uint64(58)).astype(np.int64), triples)
    return smallest


def _are_near(some: np.ndarray, others: np.ndarray, none) -> np.ndarray:
    """Whether the smallest hash is the same in 80% of the parts that either text has: an estimate of how many triples they share."""
    same, empty = some == others, others == none
    return (same & ~empty).sum(1) >= NEAR_COPY * (64 - (same & empty).sum(1))


def _one_of_each(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Flags the texts that have no near copy of the same label before them."""
    smallest = _smallest_triples(texts)
    flags = np.zeros(len(texts), bool)
    for label in (False, True):
        at = np.flatnonzero(toxic == label)
        kept, n = np.empty((len(at), 64), np.uint64), 0
        for i in at:
            if not _are_near(kept[:n], smallest[i], NO_TRIPLE).any():
                kept[n], flags[i], n = smallest[i], True, n + 1
    return flags


def telling_words(found: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words tell toxic from clean texts, and the log odds of these.

    ``found`` holds how many clean and how many toxic texts have each word, ``numbers``
    how many there are. Words in fewer than 5 texts, about as frequent in either
    kind, or with a difference that may be chance (by a likelihood ratio test)
    could only tell single training texts apart.
    """
    shares = (found + 0.5) / (numbers[:, None] + 1)
    odds = np.log(shares[1]) - np.log(shares[0])
    expected = found.sum(0) * numbers[:, None] / max(1, numbers.sum())
    evidence = 2 * (found * np.log(np.maximum(found, 1) / np.maximum(expected, 1e-9))).sum(0)
    telling = (found >= FEWEST_TEXTS).any(axis=0) & (np.abs(odds) > LEAST_LOG_ODDS) & (evidence > LEAST_EVIDENCE)
    return np.flatnonzero(telling), odds[telling]


def new_network(buckets: np.ndarray, odds: np.ndarray, seed: int = 7) -> ToxicityModel:
    """A network to be trained. The first dimension starts as each word's log odds, which spares most of the search."""
    rng = np.random.default_rng(seed)
    embedding = np.vstack([np.zeros(DIMENSIONS), rng.normal(0, 0.05, (len(buckets), DIMENSIONS))])
    embedding[1:, 0] = odds
    model = ToxicityModel(
        buckets,
        embedding,
        {w: rng.normal(0, 0.2, (w, DIMENSIONS, FILTERS)) for w in WIDTHS},
        {w: np.zeros(FILTERS) for w in WIDTHS},
        rng.normal(0, 0.2, FILTERS * len(WIDTHS)),
        0.0,
    )
    for w in WIDTHS:
        model.filters[w][:, 0] = np.abs(model.filters[w][:, 0]) + 0.3 / w
        model.bias[w] -= 0.5
    model.output[:] = np.abs(model.output)
    return model


def improve_network(model: ToxicityModel, texts: list[np.ndarray], toxic: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> None:
    """Train ``model`` in place on texts given as rows of its embedding; the row of words that tell nothing stays zero."""
    rng = np.random.default_rng(seed)
    squares = {"embedding": np.full(len(model.embedding), 1e-2), "rest": {w: np.full((w, DIMENSIONS, FILTERS), 1e-2) for w in WIDTHS}}
    out_squares, bias_squares = np.full(len(model.output) + 1, 1e-2), {w: np.full(FILTERS, 1e-2) for w in WIDTHS}
    rate, every = 0.05, np.arange(FILTERS)
    for _ in range(epochs):
        for d in rng.permutation(len(texts)):
            text, pooled, where = texts[d], np.zeros(len(model.output)), {}
            for k, w in enumerate(WIDTHS):
                if len(text) < w:
                    continue
                n = len(text) - w + 1
                vectors = model.embedding[text]
                response = sum(vectors[j : j + n] @ model.filters[w][j] for j in range(w))
                where[w] = response.argmax(0)
                pooled[k * FILTERS : (k + 1) * FILTERS] = np.maximum(response[where[w], every] + model.bias[w], 0)
            error = float(_sigmoid(pooled @ model.output + model.offset) - toxic[d])
            if abs(error) < LEAST_ERROR:
                continue
            back = error * model.output * (pooled > 0)
            step = error * np.append(pooled, 1.0)
            out_squares += step**2
            step = rate * step / np.sqrt(out_squares)
            model.output -= step[:-1]
            model.offset -= step[-1]
            for k, w in enumerate(WIDTHS):
                g = back[k * FILTERS : (k + 1) * FILTERS]
                if w not in where or not g.any():
                    continue
                bias_squares[w] += g**2
                model.bias[w] -= rate * g / np.sqrt(bias_squares[w])
                for j in range(w):
                    at = text[where[w] + j]
                    change = model.embedding[at].T * g
                    pull = model.filters[w][j].T * g[:, None]
                    squares["rest"][w][j] += change**2
                    model.filters[w][j] -= rate * change / np.sqrt(squares["rest"][w][j])
                    np.add.at(squares["embedding"], at, (pull**2).mean(1))
                    np.add.at(model.embedding, at, -rate * pull / np.sqrt(squares["embedding"][at])[:, None] * (at > 0)[:, None])


def fit_network(texts: list[np.ndarray], toxic: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Train on the bucket sequences of a few texts, near copies of one label once."""
    single = _one_of_each(texts, toxic)
    texts, toxic = [t for t, keep in zip(texts, single) if keep], toxic[single]
    found = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for text, label in zip(texts, toxic):
        found[int(label), np.unique(text)] += 1
    model = new_network(*telling_words(found, np.array([(~toxic).sum(), toxic.sum()])), seed)
    rows = model.rows()
    improve_network(model, [rows[text] for text in texts], toxic, seed=seed)
    return model


def _weights(model: ToxicityModel) -> np.ndarray:
    """All weights in rows of eight: the embedding's first, then the others."""
    rest = [x.ravel() for w in WIDTHS for x in (model.filters[w], model.bias[w])]
    return np.concatenate([model.embedding.ravel(), *rest, model.output, [model.offset], np.zeros(DIMENSIONS - 1)]).reshape(-1, DIMENSIONS)


def _with_weights(model: ToxicityModel, weights: np.ndarray) -> ToxicityModel:
    """A copy of ``model`` with weights laid out as by ``_weights``."""
    sizes = [model.embedding.size, *[n for w in WIDTHS for n in (w * DIMENSIONS * FILTERS, FILTERS)], len(model.output)]
    embedding, *rest, output, last = np.split(weights.ravel().copy(), np.cumsum(sizes))
    filters = {w: x.reshape(w, DIMENSIONS, FILTERS) for w, x in zip(WIDTHS, rest[::2])}
    return replace(model, embedding=embedding.reshape(-1, DIMENSIONS), filters=filters, bias=dict(zip(WIDTHS, rest[1::2])), output=output, offset=float(last[0]))


def _shorten(text: np.ndarray) -> np.ndarray:
    """Cut runs of words that tell nothing to the widest filter's width, which leaves every filter's highest response as it is."""
    widest = max(WIDTHS)
    if len(text) <= widest:
        return text
    silent = np.convolve(text == 0, np.ones(widest + 1, int))[: len(text)] == widest + 1
    return text[~silent]


def _as_texts(column) -> list[np.ndarray]:
    return [np.frombuffer(x, np.int32) for x in column.to_pylist()]


def _hash_texts(batches):
    """Each text's buckets in their order."""
    for rows in batches:
        yield rows, [
            _buckets(words.hashes[a:b])
            for _, words in split_column(rows.column(rows.schema.get_field_index("text")), lower=True, inside=LETTERS)
            for a, b in zip(words.first[:-1], words.first[1:])
        ]


def _pack(buckets: np.ndarray) -> bytes:
    """Distinct sorted buckets in two bytes each, after how many there are for each value of the bits above."""
    return np.bincount(buckets >> 16, minlength=1 << (BUCKET_BITS - 16)).astype(np.uint32).tobytes() + buckets.astype(np.uint16).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    above = np.frombuffer(packed, np.uint32, 1 << (BUCKET_BITS - 16))
    return (np.repeat(np.arange(len(above)), above) << 16) | np.frombuffer(packed, np.uint16, offset=above.nbytes)


def _describe(batches):
    """A byte for each part of each text's triples: 0 for none."""
    for rows, texts in _hash_texts(batches):
        smallest = _smallest_triples(texts)
        triples = np.where(smallest == NO_TRIPLE, 0, 1 + smallest % np.uint64(255)).astype(np.uint8)
        yield rows.select(["doc_id", "part"]).append_column("triples", pa.array([t.tobytes() for t in triples], pa.binary()))


def _list_words(batches):
    """Each text's distinct buckets."""
    for rows, texts in _hash_texts(batches):
        yield rows.select(["part"]).append_column("words", pa.array([_pack(np.unique(t)) for t in texts], pa.binary()))


def _near_copies(batches):
    for rows in batches:
        some, others = (np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint8).reshape(-1, 64) for c in ("triples", "others"))
        yield pa.record_batch({"part": rows.column("part").filter(pa.array(_are_near(some, others, 0)))})


def one_of_each(texts: DataFrame) -> DataFrame:
    """``texts`` (part, their key, toxic, triples and more) without near copies of a text with the same label.

    Every text is compared with the first one that agrees with it in four
    neighbouring parts, for each of 16 such groups of parts. Only pairs to be
    compared fetch their triples; the groups hold two numbers for each text.
    """
    ones = texts.groupBy("toxic", "triples").agg(F.min("part").alias("part"))
    grouped = ones.select("*", F.explode(F.sequence(F.lit(0), F.lit(15))).alias("at"))
    grouped = grouped.withColumn("four", F.expr("bigint(conv(hex(substring(triples, 4 * at + 1, 4)), 16, 10))")).where("four > 0")
    grouped = grouped.select("part", F.expr("32 * four + 2 * at + toxic").alias("group"))
    pairs = grouped.withColumn("first", F.min("part").over(Window.partitionBy("group"))).where("first < part").select("part", "first").distinct()
    others = texts.select(F.col("part").alias("first"), F.col("triples").alias("others"))
    near = pairs.join(texts.select("part", "triples"), "part").join(others, "first").select("part", "triples", "others").mapInArrow(_near_copies, "part long")
    return texts.join(ones.select("part").join(near, "part", "left_anti"), "part", "left_semi")


def words_with_labels(docs: DataFrame, once: DataFrame) -> DataFrame:
    """The packed words of each text in ``docs`` (part, text) whose part is in ``once`` (part, toxic), repeated rows once.

    Words are the bulk of what training moves. They are dealt by part once, which
    serves the join and the search for repeats; labels grow with the corpus, so
    they are dealt likewise and not sent to every machine.
    """
    words = docs.select("part", "text").mapInArrow(_list_words, "part long, words binary")
    return words.join(once.hint("shuffle_hash"), "part").dropDuplicates(["part"]).select("words", "toxic")


def _count_words(batches):
    """How many clean and toxic texts have each bucket."""
    found = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for rows in batches:
        for words, label in zip(rows.column("words").to_pylist(), rows.column("toxic").to_pylist()):
            found[label, _unpack(words)] += 1
    at = np.flatnonzero(found.any(axis=0))
    yield pa.record_batch({"bucket": pa.array(at.astype(np.int32)), "clean": pa.array(found[0, at]), "toxic": pa.array(found[1, at])})


def _train_everywhere(model: ToxicityModel, examples: DataFrame, epochs: int) -> ToxicityModel:
    """Train a copy of ``model`` on each partition of the examples, and average what the copies have changed.

    A word's weights are averaged over the partitions that changed them. Changes are
    added as whole numbers, so that their order doesn't matter.
    """
    before = _weights(model)

    def train(batches):
        batches = list(batches)
        if not batches:
            return
        rows = pa.Table.from_batches(batches).sort_by([("part", "ascending"), ("words", "ascending")])
        own = _with_weights(model, before)
        improve_network(own, _as_texts(rows["words"]), rows["toxic"].to_numpy() == 1, epochs)
        change = np.rint((_weights(own) - before) * WEIGHT_UNITS).astype(np.int64)
        at = np.flatnonzero(change.any(axis=1))
        yield pa.record_batch({"at": pa.array(at), **{f"w{i}": pa.array(change[at, i]) for i in range(DIMENSIONS)}})

    weights = [f"w{i}" for i in range(DIMENSIONS)]
    changes = examples.mapInArrow(train, "at long, " + ", ".join(f"{w} long" for w in weights))
    changes = changes.groupBy("at").agg(*[(F.sum(w) / F.count("*")).alias(w) for w in weights]).toArrow()
    after = before.copy()
    after[changes["at"].to_numpy()] += np.stack([changes[w].to_numpy() for w in weights], axis=1) / WEIGHT_UNITS
    return _with_weights(model, after)


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from all labelled documents.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id and toxic. Near copies of
    one label count once. A fifth of the documents is set aside for the
    thresholds: one for all texts, which the output is shifted to put at 0.5, and
    one for each language with 60 examples. The others train the network, in
    shares of about 4,000, each in a task of its own. Texts are read three times and never moved: first
    a few bytes that tell near copies go to their labels, then their distinct words, then the few words that tell
    the labels apart. The driver sees only the words' counts and the weights, whose number is bounded by the hash
    buckets, and counts of rounded scores.
    Without an example of both kinds, every text scores below 0.5.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    docs = docs.where("doc_id is not null").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"), F.xxhash64(F.lit("part"), "doc_id", "text").alias("part"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    described = docs.select("doc_id", "part", "text").mapInArrow(_describe, f"doc_id {id_type}, part long, triples binary")
    described = saved(described.join(known, "doc_id").dropDuplicates(["doc_id", "part"]).drop("doc_id"), "labelled")
    once = saved(one_of_each(described).select("part", "toxic"), "labelled-once")
    aside = F.pmod("part", F.lit(5)) == 0

    numbers = {r["toxic"]: r["count"] for r in once.where(~aside).groupBy("toxic").count().collect()}
    if len(numbers) < 2:
        empty = fit_network([], np.zeros(0, bool))
        empty.output[:], empty.offset = 0.0, -1.0
        return empty
    found = words_with_labels(docs, once.where(~aside)).mapInArrow(_count_words, "bucket int, clean long, toxic long")
    found = found.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    found = found.where(F.greatest("clean", "toxic") >= FEWEST_TEXTS).toArrow().sort_by("bucket")
    telling, odds = telling_words(np.stack([found["clean"].to_numpy(), found["toxic"].to_numpy()]), np.array([numbers[0], numbers[1]]))
    model = new_network(found["bucket"].to_numpy()[telling], odds)

    def shorten(batches, model=model):
        known = model.rows()
        for rows, texts in _hash_texts(batches):
            yield rows.select(["part", "lang"]).append_column("words", pa.array([_shorten(known[t]).tobytes() for t in texts], pa.binary()))

    short = docs.select("part", "lang", "text").mapInArrow(shorten, "part long, lang string, words binary")
    texts = saved(short.join(once, "part").groupBy("part", "toxic").agg(F.min("lang").alias("lang"), F.min("words").alias("words")), "labelled-short")
    shares = -(-sum(numbers.values()) // SHARE_EXAMPLES)
    examples = texts.where(~aside).select("part", "toxic", "words").repartition(shares, "part")
    for _ in range(ROUNDS):
        model = _train_everywhere(model, examples, EPOCHS // ROUNDS)
    return _with_thresholds(model, texts.where(aside))


def _with_thresholds(model: ToxicityModel, checked: DataFrame) -> ToxicityModel:
    """``model``, shifted to put the best threshold for ``checked`` at 0.5, and with thresholds for languages."""
    tables = model.tables()

    def score(batches):
        for rows in batches:
            texts = _as_texts(rows.column("words"))
            first = np.append(0, np.cumsum([len(t) for t in texts])).astype(np.int64)
            logits = np.clip(model.logits(np.concatenate([np.zeros(0, np.int32), *texts]), first, tables), -30, 30)
            yield pa.record_batch({"lang": rows.column("lang"), "toxic": rows.column("toxic"), "logit": pa.array(np.rint(logits * LOGIT_UNITS).astype(np.int32))})

    scored = checked.select("lang", "toxic", "words").mapInArrow(score, "lang string, toxic int, logit int")
    scored = scored.groupBy("lang", "toxic", "logit").count().toArrow().sort_by([("lang", "ascending"), ("logit", "ascending"), ("toxic", "ascending")])
    toxic, number, logits = scored["toxic"].to_numpy() == 1, scored["count"].to_numpy(), scored["logit"].to_numpy() / LOGIT_UNITS
    if not toxic.any() or toxic.all():
        return model
    shift = _best_threshold(logits, toxic, number)
    model = replace(model, offset=model.offset - shift, thresholds=dict(model.thresholds))
    scores, langs = _sigmoid(logits - shift), np.array(scored["lang"].to_pylist())
    for lang in set(langs):
        own = langs == lang
        if number[own].sum() < FEWEST_FOR_LANGUAGE or not toxic[own].any():
            continue
        threshold = _best_threshold(scores[own], toxic[own], number[own])
        caught = scores[own] >= threshold
        if number[own][caught & toxic[own]].sum() >= LEAST_PRECISION * number[own][caught].sum():
            model.thresholds[str(lang)] = threshold  # else the model can't tell in this language, and clean texts would go
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``toxicity``, from 0 to 1, in place of any of that name.

    Only ``text`` is looked at, from beginning to end. A null text counts as
    empty; a text without letters gets the score of an empty one. Repeated rows
    score alike.
    """
    docs = docs.drop("toxicity")
    tables = model.tables()

    def score(batches):
        known = model.rows()
        for rows in batches:
            scores = [
                _sigmoid(model.logits(known[_buckets(words.hashes)], words.first, tables))
                for _, words in split_column(rows.column(rows.schema.get_field_index("text")), lower=True, inside=LETTERS)
            ]
            yield rows.append_column("toxicity", pa.array(np.concatenate([np.zeros(0), *scores])))

    schema = docs.limit(0).withColumn("toxicity", F.lit(0.0)).schema
    return docs.mapInArrow(score, schema)


def is_toxic(model: ToxicityModel):
    """Condition on ``toxicity`` and ``lang``: the score reaches the language's threshold."""
    threshold = F.lit(model.thresholds[None])
    for lang, value in model.thresholds.items():
        if lang is not None:
            threshold = F.when(F.col("lang") == lang, value).otherwise(threshold)
    return F.col("toxicity") >= threshold


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones; the rest is marked as held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = score_toxicity(docs.select("doc_id", "text", "lang"), train_toxicity(docs, labels))
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts that a model learnt from ``labels`` takes for toxic; all columns are kept."""
    model = train_toxicity(docs, labels)
    scored = score_toxicity(docs.select(F.struct("*").alias("doc"), "text", "lang"), model)
    return scored.where(~is_toxic(model)).select("doc.*")
