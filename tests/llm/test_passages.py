import hashlib
import random
import re

from shelfwise.llm import passages


def expected(docs: list[tuple[int, str | None]]) -> dict[int, tuple]:
    """Every window looked up among all windows before it."""
    seen, found = set(), {}
    for doc_id, text in sorted(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                gone.update(range(start, start + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        found[doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return found


def result(spark, folder: str, docs) -> dict[int, tuple]:
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    rows = passages.deduplicated_documents(spark, folder).collect()
    assert len(rows) == len(docs)
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows}


def test_removes_what_a_search_of_all_earlier_windows_removes(spark, scratch):
    chance = random.Random(4)
    word = lambda: f"w{chance.randrange(4000)}"
    shared = [[word() for _ in range(n)] for n in (19, 20, 21, 60)]
    texts = []
    for _ in range(60):
        words = [word() for _ in range(chance.randint(0, 60))]
        for _ in range(chance.randint(0, 3)):
            at = chance.randint(0, len(words))
            words[at:at] = chance.choice(shared)
        texts.append(chance.choice([" ", "\n", "\t "]).join(words))
    texts += [texts[3], texts[40], None, None, "", "same " * 500, "a b c " * 90, "é\x1cx ü " * 30, "short text", "short text"]
    docs = list(zip(chance.sample(range(1000), len(texts)), texts))
    assert result(spark, scratch, docs) == expected(docs)


def test_empty_table(spark, scratch):
    assert result(spark, scratch, []) == {}


def test_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passages.deduplicated_documents(spark, root).collect()}
    assert found == expected(docs)
