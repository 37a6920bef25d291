"""Byte-pair encoding and decoding of whole documents in batched numpy rounds.

Texts are cut into words as the vocabulary file prescribes. The words that a
task has not met yet are encoded together: their symbols lie in one flat array, the
rank of every adjacent pair is found by binary search over the sorted merge
keys, and each round merges the lowest-ranked pair of every word, until no word
has a pair left. Documents then gather the ids of their words.

The file is the JSON form of a lower-casing BPE with word-end marks. A text
that is null counts as empty; empty texts have no ids and decode to "". White
space is not encoded. Decoding joins the token strings with single spaces, as
such files do that name no decoder, so it gives back the words' pieces, not the
white space between them.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections import defaultdict
from functools import lru_cache
from itertools import count

import numpy as np
import regex
from pyspark.sql import DataFrame

from shelfwise.llm.batches import add_columns, free_name, read_documents

#: Chunks kept per Python worker before its memory of them starts afresh.
REMEMBERED_CHUNKS = 300_000
#: Control characters that ``str.split`` takes for white space but Unicode does not.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
SPACE = regex.compile(r"\p{White_Space}+")
#: Rank of a pair that no merge joins.
NO_MERGE = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value in such vocabularies.

    Printable Latin-1 bytes stand for themselves; the others follow in order
    from code point 256.
    """
    spare = count(256)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return [chr(b) if b in set(shown) else chr(next(spare)) for b in range(256)]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Vocabulary:
    """Merge table, split pattern and token strings of one vocabulary file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        ids, merges = spec["model"]["vocab"], spec["model"]["merges"]
        end = spec["model"]["end_of_word_suffix"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_specials = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.width = max([*ids.values(), *self.specials.values()]) + 1
        self.tokens = [""] * self.width
        for token, i in [*ids.items(), *self.specials.items()]:
            self.tokens[i] = token
        shown = byte_characters()
        self.inner = np.array([ids[c] for c in shown], np.int64)
        self.last = np.array([ids[c + end] for c in shown], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        left, right = (np.array([ids[p[k]] for p in pairs], np.int64) for k in (0, 1))
        made = np.array([ids[a + b] for a, b in pairs], np.int64)
        keys = left * self.width + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order, made
        # A merge may join all its places of a word in one round only if no
        # pair with the symbol that it makes comes before it.
        first_use = np.full(self.width, len(pairs))
        np.minimum.at(first_use, np.concatenate([left, right]), np.tile(np.arange(len(pairs)), 2))
        self.at_once = first_use[made] > np.arange(len(pairs))

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_MERGE)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after the other, and the count for each word."""
        if not words:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        encoded = [w.encode("utf-8", "replace") for w in words]
        sizes = np.array([len(b) for b in encoded], np.int64)
        data = np.frombuffer(b"".join(encoded), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(sizes)
        symbols[ends - 1] = self.last[data[ends - 1]]
        word = np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        ranks = np.full(len(symbols), NO_MERGE)
        inside = np.flatnonzero(word[:-1] == word[1:])
        ranks[inside] = self.pair_ranks(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(starts, append=len(word))
            lowest = np.minimum.reduceat(ranks, starts)
            over = np.repeat(lowest == NO_MERGE, lengths)
            if over.any():
                done.append((word[over], symbols[over]))
                symbols, word, ranks = symbols[~over], word[~over], ranks[~over]
                going = lowest != NO_MERGE
                lowest, lengths = lowest[going], lengths[going]
                if not len(symbols):
                    break
            places = np.flatnonzero(ranks == np.repeat(lowest, lengths))
            # In a run such as "aaaa" every second place merges; a merge that is
            # not safe at once only takes its first place in the word.
            run = np.flatnonzero(np.diff(places, prepend=-2) != 1)
            offset = np.arange(len(places)) - np.repeat(run, np.diff(run, append=len(places)))
            first = np.diff(word[places], prepend=-1) != 0
            places = places[np.where(self.at_once[ranks[places]], offset % 2 == 0, first)]
            symbols[places] = self.made[ranks[places]]
            keep = np.ones(len(symbols), bool)
            keep[places + 1] = False
            places = places - np.arange(len(places))
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            changed = np.zeros(len(symbols), bool)
            changed[places] = changed[places[places > 0] - 1] = True
            ranks[changed] = NO_MERGE
            changed[:-1] &= word[:-1] == word[1:]
            changed[-1] = False
            stale = np.flatnonzero(changed)
            ranks[stale] = self.pair_ranks(symbols[stale], symbols[stale + 1])
        word = np.concatenate([w for w, _ in done]) if done else np.zeros(0, np.int64)
        symbols = np.concatenate([s for _, s in done]) if done else np.zeros(0, np.int64)
        return symbols[np.argsort(word, kind="stable")].astype(np.uint32), np.bincount(word, minlength=len(words))

    def chunks(self, text: str) -> list[str]:
        """Stretches between white space, in the form in which they are encoded.

        A special token is its own chunk and starts with a line feed, which no
        other chunk holds.
        """
        parts = self.split_specials.split(text) if self.split_specials else [text]
        found: list[str] = []
        for k, part in enumerate(parts):
            if k % 2:
                found.append("\n" + part)
            elif part:
                # Letters are lower-cased one by one, so a sigma at a word's end is like any other.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += SPACE.split(plain) if SEPARATORS.search(plain) else plain.split()
        return found

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


class Encoder:
    """Encodes batches of texts and remembers the chunks it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = defaultdict(count().__next__)
        self.ids = np.zeros(0, np.uint32)
        self.starts = self.lengths = np.zeros(0, np.int64)
        for special, token in self.vocabulary.specials.items():
            self.index["\n" + special]
            self.append(np.array([token], np.uint32), np.array([1]))

    def append(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.index) > REMEMBERED_CHUNKS:
            self.forget()
        known = len(self.index)
        places = [np.fromiter(map(self.index.__getitem__, self.vocabulary.chunks(t or "")), np.int64) for t in texts]
        new = list(self.index)[known:]
        words = [self.vocabulary.words.findall(chunk) for chunk in new]
        if new:
            ids, lengths = self.vocabulary.encode_words([w for found in words for w in found])
            ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([len(found) for found in words])]
            self.append(ids, np.diff(ends, prepend=0))
        return [self.ids[ragged(self.starts[p], self.lengths[p])] for p in places]


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder per Python worker and vocabulary."""
    return Encoder(Vocabulary(definition))


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_definition(vocabulary_file: str) -> str:
    """The vocabulary travels with the tasks, so only the session's host needs the file."""
    with open(vocabulary_file, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary_file: str, ids: str = "token_ids") -> DataFrame:
    """Add an array column with the token ids of ``text``."""
    definition = read_definition(vocabulary_file)
    return add_columns(docs, ["text"], f"`{ids}` array<int>", lambda texts: [encoder(definition).encode(texts)])


def decode_documents(docs: DataFrame, vocabulary_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the decoded text of an array column of token ids (null: empty)."""
    definition = read_definition(vocabulary_file)

    def decode(lists: list[list[int] | None]) -> list[list[str]]:
        vocabulary = encoder(definition).vocabulary
        return [[vocabulary.decode(np.array(found or [], np.int64)) for found in lists]]

    return add_columns(docs, [ids], f"`{text}` string", decode)


def token_digests(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add the token count and SHA-256 of the ids and of the decoded text.

    Ids are hashed as little-endian 32-bit integers, the text as UTF-8.
    """
    definition = read_definition(vocabulary_file)

    def digest(texts: list[str | None]) -> list[list]:
        coder = encoder(definition)
        encoded = coder.encode(texts)
        return [
            [len(ids) for ids in encoded],
            [hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest() for ids in encoded],
            [hashlib.sha256(coder.vocabulary.decode(ids).encode()).hexdigest() for ids in encoded],
        ]

    return add_columns(docs, ["text"], "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def document_tokens(spark, root: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(read_documents(spark, root), vocabulary_path()).drop("text")


def tokenize(spark, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their token ids in a new last column."""
    return encode_documents(docs, vocabulary_path(), free_name(docs, "token_ids"))
