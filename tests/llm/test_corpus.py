"""Training-data operators against brute force, on small rows made up for the tests.

Words, slurs, credentials and chat turns below are invented.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlens.llm import chat, mixing, neighbours, packing, quality, secrets, similarity, substrings, tokens, toxicity

WORD = "[^\x20\x09-\x0d]+"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _words(n: int, seed: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abdeglmnorstuv"), rng.integers(2, 8))) for _ in range(n)]


def _texts() -> list[str | None]:
    shared, base, rng = _words(60, 1), _words(120, 2), np.random.default_rng(3)
    texts: list[str | None] = [None, "", " \t\n ", "one", "One", "a b c d", "é 日本 😀 a'b  c", " ".join(base), " ".join(base), " ".join(base).title()]
    for k in range(40):
        near = list(base)
        for at in rng.integers(0, len(near), k % 7):
            near[at] = f"edit{k}"
        texts.append(" ".join(near))
        texts.append(" ".join(_words(30 + k, 100 + k) + shared[: 20 + k] + _words(5, 200 + k)))
    texts.append(" ".join(shared[:40] + ["x"] + shared[:40]))
    texts.append(" ".join(_words(6000, 9)) + "\n" + " ".join(shared))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Odd and ordinary texts, one row repeated, one without id, with extra columns whose names the operators use."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "clash", i) for i, t in enumerate(_texts())]
    rows += [rows[12], (None, "no id here at all", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, class string, block int").repartition(5)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def _rows(docs):
    return [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]


def test_repeated_passages_match_brute_force(docs, nothing):
    split = [(d, re.findall(WORD, t or "")) for d, t in _rows(docs)]
    seen = Counter(tuple(w[i : i + 35]) for _, w in split for i in range(len(w) - 34))
    expected = Counter()
    for d, w in split:
        gone = {i + j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(35)}
        expected[d, " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)] += 1
    got = substrings.remove_repeated_passages(docs)
    assert Counter((r["doc_id"], r["kept_text"], r["n_words"], r["n_removed"]) for r in got.collect()) == expected
    assert sum(removed for (_, _, _, removed), n in expected.items() for _ in range(n)) > 1000
    assert substrings.remove_repeated_passages(nothing).count() == 0


def test_near_duplicates_match_brute_force(docs, nothing):
    rows = _rows(docs)
    sets = []
    for _, t in rows:
        w = re.findall(WORD, (t or "").translate(LOWER))
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    links = {i: {j for j in range(len(rows)) if j != i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])} for i in range(len(rows))}
    expected = Counter()
    for i, (d, _) in enumerate(rows):
        group, front = {i}, [i]
        while front:
            front = [k for j in front for k in links[j] if k not in group]
            group.update(front)
        ids = [rows[j][0] for j in group if rows[j][0] is not None]
        expected[d, len(sets[i]), min(ids, default=None), len(links[i])] += 1
    assert Counter(tuple(r) for r in similarity.near_duplicates(docs).collect()) == expected
    assert similarity.near_duplicates(nothing).count() == 0
    left = similarity.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    wordless = sum(1 for s, (d, t) in zip(sets, rows) if not s)
    groups = {c for (_, n, c, _), _ in expected.items() if n and c is not None}
    assert left.count() == wordless + len(groups) + 1  # and the text without id


def test_overlaps_add_up_over_column_blocks(monkeypatch):
    monkeypatch.setattr(similarity, "COLUMNS_PER_BLOCK", 3)
    sets = [np.array(x, np.uint64) for x in ([1, 2, 3, 9], [2, 3, 4, 5, 6], [7], [1, 2, 3, 4, 5, 6, 9])]
    assert similarity.overlap_counts(sets).tolist() == [[len(set(a.tolist()) & set(b.tolist())) for b in sets] for a in sets]


def test_large_groups_are_linked_across_row_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "ROWS_PER_BLOCK", 4)
    base = _words(120, 5)
    rows = [(i, " ".join([*base[:i], f"edit{i}", *base[i + 1 :]])) for i in range(40)]
    got = similarity.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["component_id"], r["n_links"]) for r in got} == {(0, 39)}


def test_secrets_by_position(spark):
    key = "AKIA" + "Q7" * 8
    cases = {
        "": "",
        None: "",
        "é password = 'hunter2hunter2' x": "assign:2:28",
        "token=short1": "",
        f"{key} and {'ab12' * 5}": f"access:0:{len(key)},hex:{len(key) + 5}:{len(key) + 25}",
        "token=secret:abcdefghijklmnop": "",
        "login: maria, password: sesame9 at https://db.example/x": "account:0:12,short:14:31,endpoint:35:55",
        "login: maria" + " far" * 80 + " password: sesame9": "",
    }
    df = spark.createDataFrame([(t, "old") for t in cases], "text string, secrets string")
    found = secrets.find_secrets(df).select("text", secrets._joined(F.col("secrets")).alias("spans"))
    assert {r["text"]: r["spans"] for r in found.collect()} == cases
    assert {r["secrets"] for r in secrets.redact_secrets(df).collect()} == {"old"}
    assert secrets.redact_secrets(df.union(df)).count() == 2 * len(cases) and secrets.redact_secrets(df.limit(0)).count() == 0
    clean = {r["text"] for r in secrets.redact_secrets(df.drop("secrets")).collect()}
    assert "é [secret]' x" in clean and "[secret] and [secret]" in clean and None in clean


def test_quality_figures_match_brute_force(docs, nothing):
    extra = docs.limit(1).withColumn("doc_id", F.lit(900).cast("long")).withColumn("text", F.lit("a b\na b\n\nc # | a b c d e f g h a b c d e f g h " * 3))
    docs = docs.union(extra)
    expected = Counter()
    for d, t in _rows(docs):
        t = t or ""
        w = re.findall(WORD, t)
        seen = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        twice = {i + j for i in range(len(w) - 7) if seen[tuple(w[i : i + 8])] > 1 for j in range(8)}
        lines = [x for x in t.split("\n") if re.search(WORD, x)]
        failed = len(w) < 20 or 100 * len(twice) > 30 * len(w)
        expected[d, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(twice), failed] += 1
    weights = quality.likelihood_weights(docs, docs.where("doc_id between 7 and 60"))
    got = quality.quality_verdicts(docs, weights).collect()
    assert Counter(tuple(r)[:7] for r in got) == expected
    assert all(r["kept"] == (not r["base_failed"] and r["score"] >= quality.THRESHOLD) for r in got)
    assert quality.likelihood_weights(nothing, nothing) == [0.0] * quality.BUCKETS
    assert quality.quality_verdicts(nothing, weights).count() == 0


def test_quality_prefers_trusted_style(spark):
    good = [(i, " ".join(_words(50, i)) + ".") for i in range(30)]
    junk = [(100 + i, " ".join(f"{w}%%{w}$$" for w in _words(50, 500 + i))) for i in range(10)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    kept = quality.quality_verdicts(docs, quality.likelihood_weights(docs, docs.where("doc_id < 20"))).where("kept").collect()
    assert {r["doc_id"] for r in kept} == set(range(30))


def test_quality_tells_vocabularies_apart(spark):
    def texts(first, words, seed):
        rng = np.random.default_rng(seed)
        return [(first + i, " ".join(rng.choice(words, 1000)).capitalize() + ".") for i in range(40)]

    docs = spark.createDataFrame(texts(0, _words(80, 1), 2) + texts(100, [w + "q" for w in _words(80, 3)], 4), "doc_id long, text string")
    kept = quality.quality_verdicts(docs, quality.likelihood_weights(docs, docs.where("doc_id < 30"))).where("kept").collect()
    assert {r["doc_id"] for r in kept} == set(range(40))


def test_every_good_label_counts(spark):
    labels = spark.range(30_000).selectExpr("id AS doc_id", "int(id < 25000) AS quality")
    assert quality.trusted_documents(labels).count() == 25_000


def test_trusted_sample_is_bounded_and_repeatable(spark):
    docs = spark.createDataFrame([(i, f"some words {i}") for i in range(50)], "doc_id long, text string")
    few = quality.likelihood_weights(docs, docs.where("doc_id < 30"), most_trusted=10)
    assert few != quality.likelihood_weights(docs, docs.where("doc_id < 30"))
    assert few == quality.likelihood_weights(docs, docs.where("doc_id < 30"), most_trusted=10)


def test_targets_fill_up_and_reshare(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 20.0, "b": 295 / 3, "c": 590 / 3, None: 0.0})


def test_mix_comes_near_targets(docs, nothing):
    plan = mixing.planned_copies(docs).collect()
    taken, target = Counter(), {}
    for r in plan:
        taken[r["doc"]["source"]] += r["size"] * r["copies"]
        target[r["doc"]["source"]] = r["target"]
        assert 0 <= r["copies"] <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in plan))
    largest = max(r["size"] for r in plan)
    assert all(abs(taken[s] - target[s]) <= largest for s in target)
    mixed = mixing.mix_sources(docs)
    assert "SortMergeJoin" not in mixed._jdf.queryExecution().executedPlan().toString()  # few sources: no text moves
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in plan)
    assert mixing.mix_sources(nothing).count() == 0


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def spellings(spark):
    rng = np.random.default_rng(4)
    marks = list("ab '\n\t.é $1sldrevtm") + ["<|endoftext|>", "　", " ", "😀"]
    texts = ["".join(rng.choice(marks, 80)) for _ in range(200)] + ["x" * 2500, "it's we'll 'd've ''s", "  a  \n b \n", None, ""]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_token_counts_match_the_library(docs, spellings, library):
    for table in (docs.select("doc_id", "text"), spellings):
        expected = Counter((d, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for d, t in _rows(table))
        assert Counter(tuple(r) for r in tokens.count_tokens(table).collect()) == expected
    assert tokens.count_tokens(docs.limit(0)).count() == 0


def test_packing_keeps_every_token_once(spellings, docs, library):
    table = spellings.union(docs.select((F.col("doc_id") + 1000).alias("doc_id"), "text").dropDuplicates(["doc_id"]))
    pieces = packing.pack_documents(table).toPandas()
    pieces["length"] = pieces["ids"].str.len() // 4
    for d, t in _rows(table):
        own = pieces[pieces.doc_id.isna() if d is None else pieces.doc_id == d].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*library.encode(t or "", add_special_tokens=False).ids, 0]
        assert (own.start == own.length.cumsum() - own.length).all() and (own.doc_tokens == len(ids)).all()
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.offset == ordered.groupby("sequence_id").length.cumsum() - ordered.length).all()
    assert pieces.groupby("sequence_id").length.sum().max() <= 1024
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_packing_copes_with_long_white_space(spark, library):
    texts = ["a" + " " * 2_000_000 + "b c", "\n" * 1_200_000, "a b" + " " * 99_999 + "<|endoftext|>"]
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).toPandas()
    for d, text in enumerate(texts):
        ids = np.frombuffer(b"".join(pieces[pieces.doc_id == d].sort_values("start").ids), "<u4")
        assert ids.tolist() == [*library.encode(text, add_special_tokens=False).ids, 0]


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(8)
    for _ in range(50):
        ends = np.cumsum(rng.integers(1, 6, 9))
        costs = rng.integers(0, 9, 9).astype(float)
        best = {0: 0.0}
        for e, c in zip(ends.tolist(), costs):
            best[e] = min(v + 10 + c for p, v in best.items() if e - p <= 10)
        cuts = packing.best_cuts(ends, costs, 10)
        assert np.diff(np.append(0, cuts)).max() <= 10
        assert sum(10 + costs[ends.tolist().index(c)] for c in cuts) == best[int(ends[-1])]


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(0, 0.3, 6).tolist()) for i in range(300)] + [(300 + i, [0.5] * 6) for i in range(30)]
    rows += [(400, None), (401, [None] * 6), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (404, [1e12] * 6), (405, [0.25]), rows[3]]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)}
    expected = set()
    for q in (i for i in whole if i % 50 == 0 or i == 404):
        scores = sorted((-min(sum(a * b for a, b in zip(whole[q], v)), 2**63 - 1), i) for i, v in whole.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)}
    got = {tuple(r) for r in neighbours.top_k(data, data.where("vec_id % 50 = 0 or vec_id = 404")).collect()}
    assert got == expected
    assert neighbours.top_k(data.limit(0), data).count() == 0
    assert neighbours.top_k(data.where("vec_id < 4"), data.where("vec_id = 0")).count() == 3


def test_queries_of_one_pivot_are_split(spark, monkeypatch):
    scores = neighbours._scores

    def bounded(a, b):
        assert len(b) <= 16 or len(a) <= 100, f"{len(a)} queries in one task"
        return scores(a, b)

    monkeypatch.setattr(neighbours, "SAMPLE", 16)
    monkeypatch.setattr(neighbours, "QUERIES_PER_GROUP", 50)
    monkeypatch.setattr(neighbours, "_scores", bounded)
    copies = spark.range(0, 100_000, 100).select(F.col("id").alias("vec_id"), F.expr("array(1D, 2D)").alias("embedding"))
    got = neighbours.top_k(copies, copies, k=2).groupBy("query_id").agg(F.sort_array(F.collect_list("vec_id")).alias("best")).collect()
    assert {r["query_id"]: r["best"] for r in got} == {i: [j for j in (0, 100, 200) if j != i][:2] for i in range(0, 100_000, 100)}


def test_snapshots_collapse(spark):
    first = [("user", "hi"), ("bot", "hello"), ("user", None), ("bot", "bye")]
    logged = {1: first[:1], 2: first[:2], 3: first, 4: first, 5: [("user", "hi"), ("bot", "other")], 6: [("user", "hi"), ("bot", None)]}
    rows = [(c, i, r, t) for c, turns in logged.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + rows[:3], "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: (r["n_turns"], r["n_logged"], r["rendered"]) for r in chat.render_conversations(turns, "%s:%s\n").collect()}
    assert got == {3: (4, 2, "user:hi\nbot:hello\nuser:\nbot:bye\n"), 5: (2, 1, "user:hi\nbot:other\n"), 6: (2, 1, "user:hi\nbot:\n")}
    assert chat.render_conversations(turns.limit(0)).count() == 0


def test_toxicity_learns_from_labels(spark):
    slurs = ["blarg", "snutt"]
    rows, labels = [(1000, None, "en"), (1001, "", None), (1002, "?! 12", "en")], []
    for i in range(400):
        words = _words(60, 3000 + i)
        if i % 4 == 0:
            words[i % 50] = slurs[i % 8 // 4]
        rows.append((i, " ".join(words), "en" if i % 2 else "de"))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, known.where("doc_id < 280"))
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(docs, model).collect()}
    right = [(scores[i] >= 0.5) == (i % 4 == 0) for i in range(280, 400)]
    assert np.mean(right) > 0.95 and all(0 <= s <= 1 for s in scores.values()) and scores[1000] == scores[1001] == scores[1002] < 0.5
    assert toxicity.drop_toxic(docs, known.limit(0)).count() == len(rows)
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_toxicity_learns_from_every_document(spark):
    """12 of 7,000 toxic texts hold a slur of their own, made up for this test: too few to be learnt from half of them."""
    rng = np.random.default_rng(8)
    texts = [" ".join(f"w{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in rng.integers(0, 600, 9)) for _ in range(14000)]
    rows = [(i, t + (" snutt" if i < 12 else " blarg" if i < 7000 else ""), "en") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    model = toxicity.train_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id < 7000) as toxic"))
    asked = spark.createDataFrame([(1, "wab wcd snutt wef"), (2, "wab wcd blarg wef"), (3, "wab wcd wef wgh")], "doc_id long, text string")
    assert {r["doc_id"]: r["toxicity"] >= 0.5 for r in toxicity.score_toxicity(asked, model).collect()} == {1: True, 2: True, 3: False}


def test_near_copies_anywhere_count_once(spark):
    rng = np.random.default_rng(9)
    apart = [rng.integers(0, 1 << 22, 200) for _ in range(20)]
    edited = [np.append(apart[0], n) for n in range(10)]
    smallest = toxicity._smallest_triples([*apart, *edited, apart[1]])
    triples = np.where(smallest == toxicity.NO_TRIPLE, 0, 1 + smallest % np.uint64(255)).astype(np.uint8)
    rows = [(i, int(i == 30), bytearray(t.tobytes())) for i, t in enumerate(triples)]
    once = toxicity.one_of_each(spark.createDataFrame(rows, "part long, toxic int, triples binary").repartition(5))
    assert sorted(r["part"] for r in once.collect()) == [*range(20), 30]


def test_words_move_to_their_labels_once(spark, monkeypatch):
    rows = [(i, " ".join(_words(30, 5000 + i)), "en") for i in range(60)]
    docs = spark.createDataFrame(rows + rows[:7], "doc_id long, text string, lang string").repartition(3)
    kept, found, save = {}, [], toxicity.saved
    join = toxicity.words_with_labels
    monkeypatch.setattr(toxicity, "saved", lambda df, name: kept.setdefault(name, save(df, name)))
    monkeypatch.setattr(toxicity, "words_with_labels", lambda *tables: found.append(join(*tables)) or found[0])
    toxicity.train_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id % 2) as toxic").where("doc_id < 50"))
    assert "words" not in kept["labelled"].columns + kept["labelled-once"].columns
    plan = found[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Broadcast" not in plan, plan
    assert found[0].count() == kept["labelled-once"].where("pmod(part, 5) <> 0").count() > 0


def test_packed_buckets_come_back():
    for buckets in (np.arange(0), np.array([0, 65535, 65536, (1 << 22) - 1]), np.arange(1 << 17)):
        assert np.array_equal(toxicity._unpack(toxicity._pack(buckets)), buckets)


def test_cutting_silent_words_keeps_scores():
    rng = np.random.default_rng(10)
    model = toxicity.new_network(np.arange(5), rng.normal(0, 3, 5))
    texts = [np.where(rng.random(n) < 0.2, rng.integers(1, 6, n), 0) for n in range(60)]
    short = [toxicity._shorten(t) for t in texts]
    scores = [model.logits(np.concatenate(x), np.append(0, np.cumsum([len(t) for t in x])), model.tables()) for x in (texts, short)]
    assert np.array_equal(*scores) and sum(map(len, short)) < sum(map(len, texts))


def test_toxic_words_of_a_small_language_are_learnt():
    """12 of 1,500 toxic texts hold a word of their own, and no clean text does."""
    rng = np.random.default_rng(6)
    texts = [np.append(rng.integers(100, 1000, 20), 7 if i < 12 else 8 if i < 1500 else 9) for i in range(3000)]
    model = toxicity.fit_network(texts, np.arange(3000) < 1500)
    assert {7, 8, 9} <= set(model.buckets.tolist())


def test_only_near_copies_with_one_label_count_once():
    rng = np.random.default_rng(5)
    shared = rng.integers(0, 1 << 22, 100)
    apart = [np.concatenate([shared, rng.integers(0, 1 << 22, 200)]) for _ in range(30)]
    edited = apart[0].copy()
    edited[150] += 1
    texts = [*apart, edited, apart[1], apart[2], shared[:0], shared[:0], shared[:1]]
    toxic = np.array([False] * 31 + [False, True] + [False] * 3)
    assert np.flatnonzero(~toxicity._one_of_each(texts, toxic)).tolist() == [30, 31, 34]


def test_digest_of_kept_words(spark, tmp_path):
    spark.createDataFrame([(1, "a  b\tc"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r["kept_sha256"] for r in substrings.repeated_passage_digest(spark, str(tmp_path)).collect()}
    assert got == {1: hashlib.sha256(b"a b c").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}
