"""Encoding by distinct words and the token files, against the tokenizers library text by text."""

from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spendweave.llm import bpe, token_files
from spendweave.llm.wordids import tokenizer_file

# Made-up texts: white space inside and outside ASCII, special tokens, accents, marks, digits.
TEXTS = ["Hello  world,\n\n it's 2024!", "", None, " ", " a    b  c　 d \u0085 e\x1c f\x0b\x0cg",
         "x<|endoftext|>  y <|endoftext|>z <|startoftext|> b", "Straße ΟΔΟΣ Σ é ́a İ 日本語 です नमस्ते दुनिया",
         "word### $$$ don't DON'T 'll  ", "a" * 3000 + " " * 500 + "b\t\t", "\U0001f600\U0001f1eb\U0001f1f7 ok ​ ﻿ x",
         "Hello  world,\n\n it's 2024!", "tail \r\n \n"]


def test_byte_level_round_trip(documents):
    path = tokenizer_file("byte_bpe_50k.json")
    own, docs = Tokenizer.from_file(path), documents(list(enumerate(TEXTS)))
    found = {r.doc_id: r for r in bpe.round_trip_digests(docs, path).collect()}
    ids = {r.doc_id: r.ids for r in bpe.encode(docs, path).collect()}
    texts = {r.doc_id: r.text for r in bpe.decode(bpe.encode(docs, path), path).collect()}
    for i, text in enumerate(TEXTS):
        right = own.encode(text or "", add_special_tokens=False).ids
        assert ids[i] == right
        assert texts[i] == own.decode(right, skip_special_tokens=False) == (text or "")
        assert found[i].n_tokens == len(right)
        assert found[i].ids_sha256 == sha256(",".join(map(str, right)).encode()).hexdigest()
        assert found[i].decoded_sha256 == sha256(texts[i].encode()).hexdigest()


def test_token_files(spark, documents, tmp_path):
    path, folder = tokenizer_file("word_bpe_49k.json"), str(tmp_path / "ids")
    own = Tokenizer.from_file(path)
    docs = documents([(3 * i, t) for i, t in enumerate(TEXTS)][::-1]).repartition(5)
    token_files.write_token_files(docs, folder, path)
    found = token_files.token_documents(token_files.read_token_files(spark, folder)).orderBy("doc_id").collect()
    start = 0
    for (i, text), row in zip(enumerate(TEXTS), found, strict=True):
        ids = own.encode(text or "", add_special_tokens=False).ids + [1]
        assert tuple(row) == (3 * i, start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize("size", [0, 1, 5, 4000])
def test_packed_ids_come_back(size):
    ids = (np.random.default_rng(size).pareto(0.3, size) % 70_000).astype(np.uint32)
    ranked, control, data = token_files.pack(ids)
    assert (token_files.unpack(ranked, control, data, size) == ids).all()
    assert len(control) == -(-size // 4) and len(data) <= 3 * size


def test_empty_tables_and_repeated_ids(spark, documents, tmp_path):
    byte, word = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("word_bpe_49k.json")
    assert bpe.round_trip_digests(documents([]), byte).collect() == []
    token_files.write_token_files(documents([]), str(tmp_path / "none"), word)
    assert token_files.token_documents(token_files.read_token_files(spark, str(tmp_path / "none"))).collect() == []
    docs = documents([(None, "b"), (2, "b"), (2, "a"), (2, "a")]).withColumnRenamed("lang", "ids")
    token_files.write_token_files(docs, str(tmp_path / "some"), word)
    rows = token_files.token_documents(token_files.read_token_files(spark, str(tmp_path / "some"))).collect()
    assert sorted(r.start for r in rows) == [0, 2, 4, 6] and rows[0].doc_id is None
    assert bpe.round_trip_digests(docs, byte).count() == 4
