"""Phrases are counted in two readings of the texts, however long they are."""

import random
import re
from collections import Counter

from wordbond.operators.phrase_counts import phrase_counts
from wordbond.session import WorkFolder

TEXTS = "lang string, text string"


def test_phrase_counts_match_a_plain_count(spark):
    """Invented texts, some repeated; words may be their language's name, start with a digit or be marks."""
    rng = random.Random(3)
    words = ["en", "de", "a", "An", "an", "שלום", "ת", "é", "3d", ",", "naïve", " ", "x" * 300]
    rows = [(rng.choice(["en", "de"]), " \n".join(rng.choice(words) for _ in range(rng.randint(0, 60)))) for _ in range(80)]
    rows += rows[:20] + [("en", ""), ("en", "  "), ("", "a an a an a an")]
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        t = re.split("[ \n]+", text)
        for i in range(len(t)):
            for k in range(1, 5):
                if i + k <= len(t) and all(re.match("[A-Za-zא-ת]", w) for w in t[i:i + k]):
                    counts[lang, " ".join(t[i:i + k]), k] += 1
                    sizes[lang] += k == 1
    phrases, found = phrase_counts(spark.createDataFrame(rows, TEXTS), 4, 3, WorkFolder(spark, "phrases"))
    got = [((r.lang, r.phrase, r.words), r.c) for r in phrases.collect()]
    assert len(got) == len(dict(got)) and dict(got) == {p: c for p, c in counts.items() if c >= 3}
    assert {r.lang: r.n for r in found.collect()} == sizes


def test_no_texts_have_no_phrases(spark):
    phrases, sizes = phrase_counts(spark.createDataFrame([], TEXTS), 3, 1, WorkFolder(spark, "phrases"))
    assert phrases.count() == sizes.count() == 0
