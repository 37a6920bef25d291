"""Leaked credentials: known forms, and how many owners share each value.

Assignments such as ``password=...``, access keys and long hexadecimal strings
are found by their form. Documentation is full of such strings that are no
secret, but those are copied: the hash of every value is counted over the
different repositories and owners that hold it. A value that few of both hold looks live,
one that many owners hold, or many repositories of one owner, is an example. The same count tells live keys
among long mixed words that no keyword announces. Everything is SQL expressions
and joins; counts build up per task first, so a value that a third of all rows
hold does not gather in one place.

Defined results: null text counts as empty and holds nothing. A null repository
or owner is not counted, but a value is taken to have one owner at least.
Repeated rows each get their result. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import spans as S
from shelfwise.llm.batches import free_name, pinned

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Words of 20 characters or more that may be a key without a keyword.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex")
LEARNED = "key"


def known_spans(text: Column) -> Column:
    """Spans of the three known forms."""
    long_enough = lambda value: F.length(F.regexp_extract(value, ASSIGN, 2)) >= 6
    return F.concat(
        S.find(text, ASSIGN, "assign", 0, long_enough),
        S.find(text, ACCESS, "access", 1),
        S.find(text, HEX, "hex", 2),
    )


def candidate_spans(text: Column) -> Column:
    """Long words with small and capital letters and three digits or more."""
    mixed = lambda v: v.rlike("[a-z]") & v.rlike("[A-Z]") & v.rlike("[0-9].*[0-9].*[0-9]")
    return S.find(text, CANDIDATE, LEARNED, len(KINDS), mixed)


def secret_of(span: Column) -> Column:
    """Hash of the credential itself, without the keyword that announces it."""
    assigned = F.regexp_extract(span["value"], ASSIGN, 2)
    return F.xxhash64(F.when(span["kind"] == "assign", assigned).otherwise(span["value"]))


def ownership(found: DataFrame) -> DataFrame:
    """(secret, repositories, owners): how many different ones hold each secret."""
    held = found.select("secret", "owner", "repository").distinct()
    by_owner = held.groupBy("secret", "owner").agg(F.count("repository").alias("repositories"))
    return by_owner.groupBy("secret").agg(F.sum("repositories").alias("repositories"), F.count("owner").alias("owners"))


def find_secrets(texts: DataFrame, repository: str, owner: str, live_owners: int = 2, live_repositories: int = 20) -> DataFrame:
    """Replace ``text`` by ``known`` and ``learned`` spans, ``n_live`` and ``n_example``.

    A secret held by up to ``live_owners`` owners in up to ``live_repositories``
    repositories looks live. Only live-looking candidates become ``learned``
    spans. The counts are of known spans. Input columns of these four names are
    replaced too.
    """
    texts = texts.drop("known", "learned", "n_live", "n_example")
    text, row, maybe = F.coalesce("text", F.lit("")), free_name(texts, "row"), free_name(texts, "candidates")
    kept = [c for c in texts.columns if c != "text"]
    found = texts.withColumn("known", known_spans(text)).withColumn(maybe, candidate_spans(text))
    found = found.withColumn(maybe, S.outside(F.col(maybe), F.col("known"))).drop("text")
    found = pinned(found.withColumn(row, F.monotonically_increasing_id()))
    spans = found.select(
        row, F.col(repository).alias("repository"), F.col(owner).alias("owner"), F.explode(F.concat("known", maybe)).alias("span")
    ).withColumn("secret", secret_of(F.col("span")))
    few = (F.col("owners") <= live_owners) & (F.col("repositories") <= live_repositories)
    judged = spans.join(ownership(spans), "secret").withColumn("live", few)
    learned = F.col("span.kind") == LEARNED
    judged = judged.groupBy(row).agg(
        F.collect_list(F.when(learned & F.col("live"), F.col("span"))).alias("learned"),
        F.count_if(~learned & F.col("live")).alias("n_live"),
        F.count_if(~learned & ~F.col("live")).alias("n_example"),
    )
    none = F.array().cast(S.SPAN)
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_example")]
    return found.join(judged, row, "left").select(*kept, "known", F.coalesce("learned", none).alias("learned"), *counts)


def document_secrets(spark, root: str) -> DataFrame:
    """Counts and positions of the credentials in every document.

    Each document stands for a repository, and its source for the owner.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source")
    found = find_secrets(docs, "doc_id", "source")
    return found.select(
        "doc_id",
        *(S.count_of(F.col("known"), kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(S.listing(F.col("known")), 256).alias("base_sha256"),
        S.listing(F.concat("known", "learned")).alias("spans"),
        "n_live",
        "n_example",
    )
