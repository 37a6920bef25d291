import re

from pyspark.sql import functions as F

from shelfwise.llm import personal
from shelfwise.llm.spans import listing

# The identifiers below are made up for these tests.
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def luhn(number: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def expected(text: str | None) -> str:
    found = []
    for rank, (kind, form) in enumerate(FORMS.items()):
        for match in re.finditer(form, text or ""):
            number = re.sub("[^0-9]", "", match[0])
            if (kind != "ip" or all(int(p) < 256 for p in match[0].split("."))) \
                    and (kind != "card" or 14 <= len(number) <= 19 and luhn(number)) \
                    and (kind != "phone" or 10 <= len(number) <= 15):
                found.append((match.start(), rank, f"{kind}:{match.start()}:{match.end()}"))
    return ",".join(span for _, _, span in sorted(found))


def test_known_forms_match_plain_regular_expressions(table):
    texts = [
        "", None, "a@b.c_x@d.e.f @ x@y a.b@c..d é\U0001f600 1.2.3.4.5.6.7.8 300.1.1.1 001.002.003.0255",
        "4111 1111 1111 1111 4111-1111-1111-1112 +1 (988) 555-2485) +12", "9" * 50000 + "." + "a" * 50000 + "@",
        "+1 555 123 4567 +1.555.123.4567 1.1.1." + "1.1.1.1." * 300,
    ]
    found = table(texts).select("doc_id", listing(personal.known_spans(F.coalesce("text", F.lit("")))).alias("spans"))
    assert {r.doc_id: r.spans for r in found.collect()} == {i: expected(t) for i, t in enumerate(texts, 1)}


def test_learns_what_announces_identifiers(table):
    texts = [f"please call me at +1 555 123 45{i:02d} now" for i in range(12)]
    texts += ["please call me at 555-987-1234 now", "it sold at 555-987-9999 now"]
    found = personal.find_personal_data(table(texts)).where("size(learned) > 0").collect()
    assert [(r.doc_id, [s.value for s in r.learned]) for r in found] == [(13, ["555-987-1234"])]


def test_masks_every_row_and_keeps_the_rest(spark, table):
    docs = table(["mail ann@example.org or 10.0.0.1!", "nothing here", None, "", "mail ann@example.org or 10.0.0.1!"], "text_key")
    masked = personal.mask_documents(spark, docs, "").orderBy("doc_id").collect()
    hidden = "mail [EMAIL] or [IP]!"
    assert [r.text for r in masked] == [hidden, "nothing here", None, "", hidden]
    assert personal.mask_documents(spark, docs.where("false"), "").count() == 0
