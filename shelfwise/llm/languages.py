"""Language identification with string kernels.

Two texts are alike when the same short character sequences (1 to 3
characters, a blended spectrum) occur in both, however often. A bounded sample
of labelled texts is compared with a few landmark texts (the Nyström method),
and a ridge regression per language separates it from the rest. The kernel is
linear in the presence of each sequence, so the landmarks and coefficients fold
into one weight per sequence and language, and scoring a batch of documents is
a single matrix product.

Defined results: a text that is null or has no letter is ``und`` with score 0,
and so is every text when no labelled text exists. Equal texts get equal
answers; of tied languages the first in alphabetical order wins. An empty
table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.batches import add_columns, free_name

UNDETERMINED = "und"
#: Presence slots; character sequences are hashed into them.
SLOTS = 1 << 16
#: Code points handled at once within one text.
PIECE = 1 << 20
#: Texts scored by one matrix product.
BLOCK = 64


def presence(texts: list[str]) -> np.ndarray:
    """One row per text with a 1 for each character sequence that occurs."""
    rows = np.zeros((len(texts), SLOTS), np.uint8)
    for row, text in zip(rows, texts):
        codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        for start in range(0, len(codes), PIECE):
            one = codes[start : start + PIECE + 2] * np.uint32(2654435761)
            two = one[:-1] * np.uint32(2246822519) + one[1:]
            three = two[:-1] * np.uint32(3266489917) + one[2:]
            for grams in (one, two, three):
                row[(grams ^ (grams >> np.uint32(15))) * np.uint32(668265263) >> np.uint32(16)] = 1
    return rows


def normalised(rows: np.ndarray) -> np.ndarray:
    """Presence rows of unit length, so that a text's length does not count."""
    rows = rows.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # slot x language

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score (0 to 1) of each text; None is undetermined."""
        found, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        known = [i for i, t in enumerate(texts) if t is not None] if self.languages else []
        for start in range(0, len(known), BLOCK):
            block = known[start : start + BLOCK]
            margins = normalised(presence([texts[i] for i in block])) @ self.weights
            for i, best, margin in zip(block, margins.argmax(axis=1), margins.max(axis=1)):
                found[i] = self.languages[best]
                scores[i] = float(np.clip((margin + 1) / 2, 0, 1))
        return found, scores


def fit(packed: list[bytes], labels: list[str], landmarks: int = 64, ridge: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression over ``landmarks`` texts of each language."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))

    def rows(chosen: list[int]) -> np.ndarray:
        bits = np.frombuffer(b"".join(packed[i] for i in chosen), np.uint8).reshape(len(chosen), -1)
        return normalised(np.unpackbits(bits, axis=1))

    chosen = [i for name in languages for i in [j for j, x in enumerate(labels) if x == name][:landmarks]]
    marks = rows(chosen)
    kernel = np.vstack([rows(list(range(s, min(s + BLOCK, len(packed))))) @ marks.T for s in range(0, len(packed), BLOCK)])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    solid = values > 1e-6 * values.max()
    whiten = vectors[:, solid] / np.sqrt(values[solid])
    features = kernel @ whiten
    targets = np.where(np.array(labels)[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    share = 1 / np.array([labels.count(x) for x in labels])[:, None]  # every language weighs the same
    gram = features.T @ (features * share) + ridge * np.eye(features.shape[1])
    coefficients = whiten @ np.linalg.solve(gram, features.T @ (targets * share))
    return LanguageModel(languages, (marks.T @ coefficients.astype(np.float32)).astype(np.float32))


def labelled_sample(labelled: DataFrame, per_language: int) -> tuple[list[bytes], list[str]]:
    """Presence bits and language of up to ``per_language`` different texts each.

    Texts are drawn by their hash. Only the hashes are shuffled, and 8 KB per
    sampled text reach the driver, however long the text is.
    """
    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    keyed = rows.where(F.col("text").rlike(r"\p{L}")).withColumn("key", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("key")
    drawn = keyed.select("lang", "key").distinct().withColumn("n", F.row_number().over(order))
    drawn = drawn.where(F.col("n") <= per_language).drop("n")
    texts = keyed.join(drawn, ["lang", "key"])

    def pack(values: list[str]) -> list:
        return [[np.packbits(presence([v])[0]).tobytes() for v in values]]

    bits = add_columns(texts, ["text"], "bits binary", pack, drop=["text"])
    sample = bits.groupBy("lang", "key").agg(F.first("bits").alias("bits")).orderBy("lang", "key").collect()
    return [bytes(r.bits) for r in sample], [r.lang for r in sample]


def train(labelled: DataFrame, per_language: int = 300) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of a bounded sample of labelled rows."""
    return fit(*labelled_sample(labelled, per_language))


def identify(docs: DataFrame, model: LanguageModel, language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the predicted language and its score to ``docs``; only ``text`` is looked at."""
    seen = free_name(docs, "lettered_text")
    lettered = docs.withColumn(seen, F.when(F.col("text").rlike(r"\p{L}"), F.col("text")))
    return add_columns(lettered, [seen], f"`{language}` string, `{score}` double", model.predict, drop=[seen])


def held_out(doc_id) -> F.Column:
    """A fifth of the documents, by their id, that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def document_languages(spark, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    model = train(docs.where(~held_out("doc_id")))
    rows = docs.select("doc_id", held_out("doc_id").alias("held_out"), "text")
    return identify(rows, model).drop("text")


def keep_identified(spark, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told; those without any letter go.

    Where no document is labelled, there is nothing to learn from, and all
    documents with a letter stay.
    """
    model = train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    language, score = free_name(docs, "lang_found"), free_name(docs, "lang_score")
    found = identify(docs, model, language, score)
    return found.where(F.col(language) != UNDETERMINED).select(*docs.columns)
