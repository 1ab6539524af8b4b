import random
import re
from collections import Counter, defaultdict

import pytest

from kraal.llm import phrases

LOWER = str.maketrans({chr(code): chr(code + 32) for code in range(65, 91)})


def brute_force(rows, top, least):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[at:at + size]) for at in range(len(words) - size + 1))
    for lang, count in counts.items():
        found = {phrase: a for phrase, a in count.items() if a >= least and len(phrase) > 1}
        inside = lambda short, long: any(long[at:at + len(short)] == short for at in range(len(long) - len(short) + 1))
        ranked = []
        for phrase, a in found.items():
            if any(100 * b >= 80 * a and len(other) > len(phrase) and inside(phrase, other) for other, b in found.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score) for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def texts():
    """Made-up texts: common words, a passage in many copies, a long text, marks, odd white space and no text."""
    draw = random.Random(12)
    words = [*"abcdefgh", "Été", "ß", "x\x1cy"]
    free = [(draw.choice(["en", "de", None]), draw.choice([" ", "  ", "\t"]).join(draw.choices(words, range(1, 12), k=draw.randrange(60)))) for _ in range(150)]
    return free + [("en", "One two, three four five six. " * 2)] * 60 + [("en", "a b c. D e!f " * 900), ("fr", None), (None, ""), ("und", "a b c")]


@pytest.mark.parametrize("bucket, chunk", [(1 << 22, 1 << 21), (600, 500)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, bucket, chunk):
    monkeypatch.setattr(phrases, "BUCKET_SUFFIXES", bucket)
    monkeypatch.setattr(phrases, "CHUNK_WORDS", chunk)
    monkeypatch.setattr(phrases, "PART_BYTES", 1000)
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in texts()], "lang string, text string, phrase int").repartition(3)
    assert sorted(map(tuple, phrases.collocations(docs, 40, 25).collect())) == brute_force(texts(), 40, 25)


def test_no_texts(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(docs).count() == 0
