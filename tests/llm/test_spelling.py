import random
import re
from collections import Counter

import numpy as np

from claimwright.llm import spelling
from claimwright.llm.spelling import count_words, near_words, spelling_variants
from tests.llm.made_up import documents


def plain_words(docs) -> dict:
    counts = Counter("".join(c.lower() if c.isascii() else c for c in run) for _, text in docs for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    return {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(words: dict) -> dict:
    out = {}
    for word, n in words.items():
        others = sorted((-words[w], w) for w in words if near(word, w))
        form = others[0][1] if others and -others[0][0] >= 2 * n else None
        out[word] = [form, n, len(others), words.get(form)]
    for word in out:
        root = word
        while out[root][0] is not None:
            root = out[root][0]
        out[word].insert(1, root)
    return out


def made_up_texts() -> list:
    """Chains of misspelt words, repeated letters, accents, and an end of the alphabet."""
    rng = random.Random(8)
    stems = ["letter", "lettér", "aaaaaa", "aaaaaaa", "bananas", "ÀÈÌÒÙ", "zzzzzÿ", "ÿÿÿÿÿ", "straße", "tomorrow"]
    words = []
    for stem in stems:
        own, n = stem, 60
        while n > 2:
            words += [own] * n
            at = rng.randrange(len(own))
            own = rng.choice([own[:at] + own[at + 1:], own[:at] + rng.choice("aeiñÿ") + own[at:], own[:at] + rng.choice("bxéÞ") + own[at + 1:]])
            n //= rng.choice([1, 2, 3]) + 1
    words += ["tie" + c + "nd" for c in "aeio" for _ in range(9)] + ["tiend"] * 3 + ["Tiend", "TIEÀND", "ab", "x1yyyyy"] * 4
    rng.shuffle(words)
    return [(i, " ".join(words[i::40]) + ("×÷-") * (i % 3)) for i in range(40)] + [(40, None), (41, ""), (42, "longword" * 9_000), (5, "letter letter"), (5, "letter letter")]


def test_variants_equal_comparing_all_pairs(spark):
    texts = made_up_texts()
    got = {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in spelling_variants(documents(spark, texts, word="clash", n="clash")).collect()}
    want = plain_variants(plain_words(texts))
    assert got == want
    assert sum(v[0] is not None and v[0] != v[1] for v in want.values()) > 3  # chains of forms


def test_full_filters_change_nothing(spark):
    docs = documents(spark, made_up_texts())
    pairs = [sorted(map(tuple, near_words(count_words(docs), most_bytes=most).collect())) for most in (1, 1 << 20)]
    assert pairs[0] == pairs[1] and len(pairs[0]) > 20


def test_filters_let_few_other_words_through(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=8)) for _ in range(4_000)]
    vocabulary = spark.createDataFrame([(w, 3) for w in set(words)], "word string, n bigint")
    own = spelling.bloom_filters(vocabulary)[8]
    others = ["".join(rng.choices("stuvwxyz", k=8)) for _ in range(20_000)]

    def held(some):
        at, bits = spelling._place_and_bits(spelling._mixed(spelling._letters(some) @ spelling._powers(8)), len(own))
        return np.mean(own[at] & bits == bits)

    assert held(words) == 1 and held(others) < 0.01


def test_no_documents(spark):
    assert spelling_variants(documents(spark, {})).collect() == []
