from random import Random

from pyspark.sql import functions as F

from shelfwise.llm import spans as S

WORDS = ["ab1", "7", "x.y.z", "\U0001f600", "é", "-", "1.2"]


def hidden(text: str, found: list) -> str:
    out, at = "", 0
    for s in sorted(found):
        if s.start >= at:
            out += text[at:s.start] + f"[{s.kind.upper()}]"
        at = max(at, s.end)
    return out + text[at:]


def test_many_spans_of_one_text_match_plain_python(spark):
    """Texts with none, few and far more spans than one slice holds."""
    random = Random(5)
    texts = ["", "no match", "ab1", *(" ".join(random.choices(WORDS, k=size)) for size in (5, 300, 3000))]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    text = F.col("text")
    known = F.concat(S.find(text, r"[a-z0-9]+[ .]+[0-9]", "known", 0), S.find(text, r"[.][a-z0-9]", "dot", 1))
    found = docs.select("text", known.alias("known"), S.find(text, r"[a-z]?[0-9a-z.]+", "word", 2).alias("words"))
    rows = found.select("*", S.outside(F.col("words"), F.col("known")).alias("free"), S.masked(text, F.concat("known", "words")).alias("masked"))
    for r in rows.collect():
        assert all(r.text[s.start:s.end] == s.value for s in r.known + r.words)
        taken = [any(s.start < o.end and o.start < s.end for o in r.known) for s in r.words]
        assert r.free == [s for s, hit in zip(r.words, taken) if not hit]
        assert r.masked == hidden(r.text, r.known + r.words)


def test_keeps_two_whole_words_before_a_span(spark):
    long = "w" * 20000
    docs = spark.createDataFrame([(f"some {long} {long}: 5 then 6",)], "text string")
    found = docs.select(S.find(F.col("text"), "[0-9]", "digit", 0).alias("s")).first().s
    assert [s.before for s in found] == [f"{long} {long}: ", "then "]
