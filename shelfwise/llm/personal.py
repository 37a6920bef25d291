"""Personal data: known forms, and identifiers learned from what announces them.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form. They then act as seeds: the words before them ("call me at",
"account:") become patterns, and each pattern is scored by how many of the
different identifiers it announces are known ones. What a high-confidence
pattern announces counts as known in the next round, so the patterns around it
gain too. The final patterns also reveal identifiers whose form is not known.
Everything is SQL expressions and joins.

Defined results: null text counts as empty and holds nothing. Repeated rows
each get their result; repeats of one identifier count once in a pattern's
score. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import spans as S
from shelfwise.llm.batches import free_name, pinned, read_documents, text_key

#: Possessive forms of the patterns that define each kind; they match the same
#: text but never try a run of characters again from its middle.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Words with a digit that may be an identifier of another form.
CANDIDATE = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9](?:[./_-]?[A-Za-z0-9])*+"
KINDS = ("email", "ip", "card", "phone")
LEARNED = "id"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_ip(value: Column) -> Column:
    small = lambda part: F.regexp_replace(part, "^0+", "").rlike("^([0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$")
    return F.forall(F.split(value, r"\."), small)


def is_card(value: Column) -> Column:
    """14 to 19 digits whose Luhn sum is a multiple of ten."""
    number = F.reverse(digits(value))

    def step(total: Column, at: Column) -> Column:
        digit = F.substring(number, at, F.lit(1)).cast("int") * F.when(at % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    luhn = F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), step) % 10 == 0
    return F.when(F.length(number).between(14, 19), luhn).otherwise(False)


def known_spans(text: Column) -> Column:
    """Spans of the four known forms."""
    return F.concat(
        S.find(text, EMAIL, "email", 0, present="@"),
        S.find(text, IP, "ip", 1, is_ip),
        S.find(text, CARD, "card", 2, is_card, present=r"[0-9](?:[\x20-]?[0-9]){13}"),
        S.find(text, PHONE, "phone", 3, lambda v: F.length(digits(v)).between(10, 15)),
    )


def candidate_spans(text: Column) -> Column:
    """Words of 6 characters or more with 3 digits or more."""
    shaped = lambda v: (F.length(v) >= 6) & (F.length(digits(v)) >= 3)
    return S.find(text, CANDIDATE, LEARNED, len(KINDS), shaped, present="[0-9]")


def cue(before: Column) -> Column:
    """What announces a span: a word ending in a sign such as ``:``, else the last two words."""
    signed = F.regexp_extract(before, r"(?<!\S)(\S++)(?<=[:=#])\s*+\z", 1)
    words = F.regexp_extract(before, r"(?<!\S)(\S++\s++\S++)\s++\z", 1)
    return F.lower(F.regexp_replace(F.when(signed != "", signed).otherwise(words), r"\s+", " "))


def confident_cues(rows: DataFrame, rounds: int = 3, confidence: float = 0.8, support: int = 3) -> DataFrame:
    """Cues that announce mostly known identifiers, grown over ``rounds``.

    A cue needs ``support`` different known identifiers, and these must be at
    least ``confidence`` of all different identifiers that it announces, one
    unknown added for caution.
    """
    told = lambda column, seed: rows.select(F.explode(column).alias("s")).select(
        cue(F.col("s.before")).alias("cue"), F.xxhash64("s.value").alias("instance"), F.lit(seed).alias("known"))
    graph = told("known", 1).union(told("candidates", 0)).where("cue != ''")
    graph = pinned(graph.groupBy("cue", "instance").agg(F.max("known").alias("known")))
    scored = graph
    for left in reversed(range(rounds)):
        totals = scored.groupBy("cue").agg(F.sum("known").alias("known"), F.count("*").alias("seen"))
        cues = totals.where((F.col("known") >= support) & (F.col("known") >= confidence * (F.col("seen") + 1))).select("cue")
        if left:
            revealed = graph.join(cues, "cue", "left_semi").select("instance").distinct().withColumn("revealed", F.lit(1))
            scored = graph.join(revealed, "instance", "left").select("cue", "instance", F.greatest("known", "revealed").alias("known"))
    return cues


def find_personal_data(texts: DataFrame) -> DataFrame:
    """Replace ``text``, and columns of these names, by ``known`` and ``learned`` spans; other columns stay."""
    texts = texts.drop("known", "learned")
    text, row, maybe = F.coalesce("text", F.lit("")), free_name(texts, "row"), free_name(texts, "candidates")
    kept = [c for c in texts.columns if c != "text"]
    found = texts.withColumn("known", known_spans(text)).withColumn(maybe, candidate_spans(text))
    found = found.withColumn(maybe, S.outside(F.col(maybe), F.col("known"))).drop("text")
    found = pinned(found.withColumn(row, F.monotonically_increasing_id()))
    candidates = found.select(row, F.explode(maybe).alias("span")).withColumn("cue", cue(F.col("span.before")))
    learned = candidates.join(confident_cues(found.select("known", F.col(maybe).alias("candidates"))), "cue", "left_semi").groupBy(row).agg(F.collect_list("span").alias("learned"))
    return found.join(learned, row, "left").select(*kept, "known", F.coalesce("learned", F.array().cast(S.SPAN)).alias("learned"))


def document_personal_data(spark, root: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = find_personal_data(read_documents(spark, root))
    counts = [S.count_of(F.col("known"), kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(S.listing(F.col("known")), 256).alias("base_sha256"),
        S.listing(F.concat("known", "learned")).alias("spans"),
    )


def mask_documents(spark, docs: DataFrame, root: str) -> DataFrame:
    """Documents with all personal data replaced by labels such as ``[EMAIL]``.

    Spans are joined to the texts that can hold any, by the texts' hashes, so
    copies are masked alike; all other rows pass by the join.
    """
    may_hold = F.coalesce(F.col("text").rlike("[0-9@]"), F.lit(False))
    key, found = free_name(docs, "text_key"), free_name(docs, "found_spans")
    keyed = docs.where(may_hold).withColumn(key, text_key(F.col("text")))
    spans = find_personal_data(keyed.select("text", key)).withColumn(found, F.concat("known", "learned"))
    spans = spans.where(F.size(found) > 0).groupBy(key).agg(F.first(found).alias(found))
    text = F.when(F.col(found).isNull(), F.col("text")).otherwise(S.masked(F.col("text"), F.col(found)))
    hidden = keyed.join(spans, key, "left").withColumn("text", text).select(*docs.columns)
    return hidden.union(docs.where(~may_hold))
