"""Chunked encoding against the tokenizer library, on texts made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from playlens.llm import bpe
from playlens.llm.words import split_column


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))


def _texts() -> list[str | None]:
    rng = np.random.default_rng(4)
    marks = [*"abcdeLVs '\n\t.1$", "\x0b", "é", "̧", "각", "İ", "Σ", "日本", "\U0001f600", "　", " ", "'ll", "'re", "<|endoftext|>", "<|EndOfText|>", "<|startoftext|>"]
    texts: list[str | None] = ["".join(rng.choice(marks, n)) for n in rng.integers(1, 200, 300)]
    return [*texts, None, "", " \n ", "Plain words, said twice. Plain words, said twice.", "x" * 300_000, "ab" + " " * 1_100_000 + "c", "'" * 5000]


def test_ids_and_text_match_the_library(spark, library):
    rows = [(i, t, b"clash") for i, t in enumerate(_texts())]
    docs = spark.createDataFrame([*rows, rows[3], (None, "no id", None)], "doc_id long, text string, ids binary").repartition(3)
    got = bpe.encode_documents(docs, decode=True).collect()
    texts = {i: t for i, t, _ in rows} | {None: "no id"}
    assert len(got) == len(rows) + 2
    for row in got:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(docs.limit(0), decode=True).count() == 0
    assert bpe.encode_documents(docs).columns == ["doc_id", "ids"]


def test_known_chunks_are_not_encoded_again(library, monkeypatch):
    encoder = bpe.ChunkEncoder(library.to_str())
    encoded = []
    plain = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: encoded.extend(texts) or plain(texts))
    passage = "some words that several documents share, at different places"
    for text in (f"first {passage} end", f"another beginning, then {passage}", passage):
        (_, words), = split_column(pa.array([text]))
        ids, _ = encoder.encode(words)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(encoded) == len(set(encoded))
    monkeypatch.setattr(bpe, "MOST_CHUNKS", 3)
    assert encoder.encode(words)[0].tolist() == ids.tolist() and len(encoder.met) < len(encoded)


def test_tokenizers_that_keep_white_space_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError, match="white space"):
            bpe.ChunkEncoder(file.read())
