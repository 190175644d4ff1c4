"""Phrase mining against plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from cohortlab.llm.phrases import collocations, frequent_phrases


def _plain(rows, longest, support, top, contained=80):
    """Counts of all phrases by language, and the ranked list, by loops over every position."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = counts[lang or "und"]
        found[()] += 0
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            found[()] += len(words)
            found.update(tuple(words[k : k + size]) for size in range(1, longest + 1) for k in range(len(words) - size + 1))
    ranked = []
    for lang, f in counts.items():
        frequent = {p: n for p, n in f.items() if n >= support and len(p) > 1}
        rows = []
        for p, a in frequent.items():
            if any(100 * n >= contained * a and len(q) > len(p) and any(q[k : k + len(p)] == p for k in range(len(q))) for q, n in frequent.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        ranked += [(lang, k, p.decode(), -a, l, r, f[()], -s) for k, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return counts, ranked


@pytest.mark.parametrize("parts", [1, 3, 9])  # Shards have to hold 8, 3 or 1 of 8 occurrences.
def test_phrases_match_plain_counting(spark, parts):
    rng = random.Random(parts)
    words = ["a", "the", "The", "ÉCOLE", "école", "new", "york", "city", "x-ray", "日本"]
    rows = [("".join(rng.choice(words[: 3 + k % 8]) + rng.choice([" ", " ", " ", "\t ", ". ", "\n", ",", " "]) for _ in range(rng.randrange(60))), rng.choice(["en", "en", "en", None, "fr"])) for k in range(120)]
    rows += [(None, "en"), ("", None), (" .. ", "de"), ("new york city " * 3000, "en"), ("new york city " * 40, "en"), ("new york city " * 40, "en")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, n long, phrase long").repartition(parts)
    counts, ranked = _plain(rows, 4, 8, 25)
    for size, frame in enumerate(frequent_phrases(docs, 4, 8), 1):
        assert sorted(r.n for r in frame.collect()) == sorted(n for f in counts.values() for p, n in f.items() if n >= 8 and len(p) == size)
    assert sorted(tuple(r) for r in collocations(docs, 4, 8, 25).collect()) == sorted(ranked)


def test_no_documents_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
