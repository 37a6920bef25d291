"""Prepare a corpus for training: from raw documents to token ids.

``run(spark, root)`` reads ``documents`` (and ``benchmark``) under ``root`` and
takes the documents through ``STAGES`` in order. Every stage works on all that
the one before it kept, and its result is written as Parquet under the shared
checkpoint folder before the next one starts, so a lost executor costs no more
than the tasks it ran.

Documents whose text is null or has no letter go in the first stage. Of repeated
rows, one stays. Nulls in other columns and extra columns pass through as they
are. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import benchmarks, bpe, languages, personal, simhash
from shelfwise.session import new_work_dir

STAGES = [
    ("language", languages.keep_identified),
    ("near_duplicates", simhash.keep_one_of_each),
    ("benchmarks", benchmarks.drop_leaking),
    ("personal_data", personal.mask_documents),
    ("tokens", bpe.tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Documents that pass all stages, masked and with their token ids."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
