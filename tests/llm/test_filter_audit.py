import random
import re
from itertools import permutations

import pytest

from claimwright.llm.filter_audit import audit_filters, text_counts
from tests.llm.made_up import DOCS, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LABELS = "doc_id bigint, quality int, toxic int"


def plain_failures(rows: list[tuple]) -> list[str]:
    out = []
    for doc_id, text in rows:
        words = WORD.findall(text)
        copy = doc_id is not None and any(i is not None and i < doc_id and t == text for i, t in rows)
        failed = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                  re.search(r"[#$%&*|]", text) is not None, copy)
        out.append("".join(f for f, x in zip("ABCDE", failed) if x))
    return out


def plain_audit(docs: list[tuple], labels: dict) -> dict:
    failed = plain_failures([(i, t or "") for i, t, _ in docs])
    out = {}
    for part in {lang or "" for *_, lang in docs}:
        own = [(f, *labels.get(i, (0, 0))) for f, (i, _, lang) in zip(failed, docs) if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                removed = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                out[part, order, step] = [len(left), len(removed), sum(f in d[0] for d in own) - len(removed), sum(d[0] == f for d in own),
                                          sum(d[1] == 1 for d in removed), sum(d[2] == 1 for d in removed)]
        for f in "ABCDE":
            steps = [(part, order, order.index(f) + 1) for order in map("".join, permutations("ABCDE"))]
            total = sum(out[s][1] for s in steps)
            for s in steps:
                out[s].append(total)
    return out


@pytest.mark.parametrize("text", ["", " ", "a", " Ab\tab\x0bAB\x0c#é ", " x y 𝄞𝄞 É$", "a\x1cb c\x85d", "x " * 5_000 + "Z"])
def test_one_pass_counts_like_regular_expressions(text):
    words = WORD.findall(text)
    assert text_counts(text.encode()) == (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text)))


def test_audit_equals_applying_every_order(spark):
    rng = random.Random(4)
    unlike = " ".join(f"w{i}" for i in range(130))
    texts = [unlike, unlike + " $", unlike.upper(), prose(2, 130), prose(3, 20), prose(3, 20) + " *", "ABC " * 120, "", None, "É" * 50]
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", "", None])) for i in range(120)]
    docs += [(7, unlike, "en"), (7, unlike, "en"), (None, unlike, "de"), (None, unlike, "de"), (-5, unlike + " $", "fr")]
    labels = {i: (i % 2, i % 3 % 2) for i in range(0, 90, 3)} | {8: (None, 1)}
    df = spark.createDataFrame([(i, t, lang, "src", 0) for i, t, lang in docs], DOCS.replace("lang string, source", "lang string, digest")).repartition(5)
    rows = spark.createDataFrame([(i, *q) for i, q in labels.items()] + [(3, 0, 0), (3, None, None)], LABELS)
    got = {tuple(r[:3]): list(r[3:]) for r in audit_filters(df, rows).collect()}
    assert got == plain_audit(docs, labels)


def test_no_documents(spark):
    assert audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).collect() == []
