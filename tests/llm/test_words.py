"""Spelling variants, token counts and collocations against plain Python versions.

All texts and words here are made up for the tests.
"""

import collections
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revue.llm import phrases, spelling, token_counts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b))) if len(b) - len(a) == 1 else False


def test_variants_match_a_comparison_of_all_words(spark):
    draw = random.Random(5)
    counts = {"aaaaaaa": 300, "aaaaaaaa": 30, "aaaaaaaaa": 3, "tieword": 2, "tiewore": 20, "tieworf": 20, "short": 90, "seldomly": 1}
    for _ in range(60):
        word = "".join(draw.choices("abé", k=draw.randrange(7, 13)))
        counts[word] = draw.choice([2, 2, 3, 20, 25, 400])
        i = draw.randrange(len(word))
        counts.setdefault(word[:i] + "a" + word[i + draw.randrange(2):], 2)
    rows = [(w, None) for w, n in counts.items() for _ in range(n)] + [(None, 1), ("", 1)]
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    form = {}
    for w, n in words.items():
        best = min((v for v in words if near(v, w)), key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * n else None
    want = {}
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        want[w] = (form[w], root, n, sum(near(v, w) for v in words), words.get(form[w]))
    assert want["aaaaaaaaa"][:2] == ("aaaaaaaa", "aaaaaaa") and want["tieword"][0] == "tiewore"
    # The column n of the table is not the n of the result.
    table = spark.createDataFrame(rows, "word string, n long")
    assert {r["word"]: tuple(r)[1:] for r in spelling.variants(table).collect()} == want
    assert spelling.variants(table.limit(0)).count() == 0


def test_runs_are_maximal_and_keep_accents(spark):
    texts = spark.createDataFrame([("ABCDEFG abcdef É-ÉÀbcdefG1straße-éé\n" + "x" * 100_000,), (None,)], "text string")
    found = texts.select(F.explode(spelling.runs(F.col("text"))).alias("w")).collect()
    assert [r["w"] for r in found] == ["abcdefg", "ÉÀbcdefg", "x" * 100_000]


def test_token_counts_match_the_tokenizer(spark):
    draw = random.Random(2)
    parts = ["a", "The", " the", "'s", "'", " ", "  ", "\n", "\t", "12", "٣", "é", "日本", "՘", "<|endoftext|>", "<|", "!", " ", "\x85", "🙂", "²"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(15))) for _ in range(3000)]
    texts += [None, "", "word " * 500_000, "x" * 30_000, "  " * 1000]
    tokenizer = Tokenizer.from_file(VOCABULARY)
    want = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    table = spark.createDataFrame(list(enumerate(texts)), "n_tokens long, text string")
    got = table.select("n_tokens", token_counts.token_count(F.col("text"), VOCABULARY).alias("n")).collect()
    assert [r["n"] for r in sorted(got)] == want
    assert table.limit(0).select(token_counts.token_count(F.col("text"), VOCABULARY)).count() == 0


def test_whole_tokens_are_single_tokens():
    with open(VOCABULARY, encoding="utf-8") as f:
        whole = token_counts.whole_tokens(f.read())
    assert " the" in whole and "\n" in whole and "the cat" not in whole and len(whole) > 40_000


def test_other_kinds_of_vocabulary_are_refused():
    with open(os.path.join(os.path.dirname(VOCABULARY), "word_bpe_49k.json"), encoding="utf-8") as f, pytest.raises(ValueError):
        token_counts.whole_tokens(f.read())


def plain_collocations(rows, fewest, top):
    count, n, out = collections.defaultdict(collections.Counter), collections.Counter(), []
    for lang, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            own = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(own)
            count[lang or "und"].update(tuple(own[i:i + k]) for k in range(1, 5) for i in range(len(own) - k + 1))
    for lang, c in count.items():
        often = {p: a for p, a in c.items() if len(p) > 1 and a >= fewest}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 80 * c[p[i:j]]}
        scored = []
        for p in often.keys() - inside:
            score, k = min((2_000_000 * c[p] // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_collocations_match_plain_counts(spark):
    draw = random.Random(8)
    some = ["a", "b", "New", "York", "city", "é", "日本", "x", "x x x", "new york city hall", ".", ",", "\n", "\t", "  "]
    rows = [(draw.choice(["en", "en", "de", None, "und"]), " ".join(draw.choices(some, k=draw.randrange(60)))) for _ in range(200)]
    rows += [("en", None), ("en", ""), ("fr", " . "), ("de", "long phrase " * 20_000)]
    table = spark.createDataFrame([(*r, 1, "b") for r in rows], "lang string, text string, n int, block string").repartition(5)
    for fewest, top in ((5, 2000), (30, 7)):
        assert sorted(map(tuple, phrases.collocations(table, fewest=fewest, top=top).collect())) == plain_collocations(rows, fewest, top)
    assert phrases.collocations(table.limit(0)).count() == 0


def test_full_and_sparse_tiles_count_alike():
    import numpy as np
    draw = np.random.default_rng(1)
    left, right = (np.append(draw.integers(0, 900, 100_000), draw.integers(0, 5000, 20_000)) for _ in range(2))
    codes, n, place = phrases.count_pairs(left, right, 5000)
    want = collections.Counter((left * 5000 + right).tolist())
    assert dict(zip(codes.tolist(), n.tolist(), strict=True)) == want
    assert (codes[place] == left * 5000 + right).all()


def test_long_texts_are_cut_at_punctuation(monkeypatch):
    monkeypatch.setattr(phrases, "_BLOCK", 10)
    text = "one two three four. five six, seven eight nine ten eleven"
    assert list(phrases._parts(text)) == ["one two three four", " five six, seven eight nine ten eleven"]
