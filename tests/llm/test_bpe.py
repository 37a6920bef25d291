import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwise.llm import bpe

# Made-up texts with special tokens, runs, controls and rare letters.
ODD = [
    "", " ", "a", "a" * 70000, "!?" * 500 + "." * 999, "ΑΣ ΣΑΣ ς", "İstanbul ǅ ß ẞ", "x\x1cy\x1fz\x85w q",
    "<|startoftext|>Hi<|endoftext|><|ENDOFTEXT|>", "don't we'll I'M 'S ''s", "é 日本語 123 ٣٤ ½ \U0001f600 a\x00b",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.vocabulary_path())


def test_encodes_and_decodes_like_the_tokenizers_library(library):
    chance = random.Random(5)
    texts = ODD + ["".join(chance.choice("abcdefinth rsto.,'!=-019éüß\n\t") for _ in range(300)) for _ in range(400)]
    encoder = bpe.Encoder(bpe.Vocabulary(bpe.read_definition(bpe.vocabulary_path())))
    for text, ids in zip(texts, encoder.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected, text[:50]
        assert encoder.vocabulary.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_forgetting_words_changes_nothing(monkeypatch):
    vocabulary = bpe.Vocabulary(bpe.read_definition(bpe.vocabulary_path()))
    once = bpe.Encoder(vocabulary).encode(["one two", "two three", "one"])
    monkeypatch.setattr(bpe, "REMEMBERED_CHUNKS", 1)
    encoder = bpe.Encoder(vocabulary)
    again = [encoder.encode([t])[0] for t in ["one two", "two three", "one"]]
    assert all(np.array_equal(a, b) for a, b in zip(once, again))


def test_columns_round_trip(spark, table, library):
    docs = table(["One two", None, "", "One two"], "token_ids")
    coded = bpe.tokenize(spark, docs, "")
    assert coded.columns == ["doc_id", "text", "token_ids", "_token_ids"]
    back = bpe.decode_documents(coded, bpe.vocabulary_path(), "_token_ids").orderBy("doc_id").collect()
    assert [r.decoded for r in back] == ["one</w> two</w>", "", "", "one</w> two</w>"]
    assert bpe.tokenize(spark, docs.where("false"), "").count() == 0
