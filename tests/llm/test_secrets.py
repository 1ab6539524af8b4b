import random
import re
import string

from pyspark.sql import functions as F

from kraal.llm.secrets import known_secrets, labels, masked, random_strings

# All credentials here are made up for the test.
KEY = "AKIA" + "Q7" * 8
HEX = "0123456789abcdef" * 2
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def scan(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").withColumn("known", known_secrets(F.col("text")))
    docs = docs.withColumn("more", random_strings(F.col("text"), F.col("known")))
    rows = docs.select("i", labels(F.col("known")).alias("known"), labels(F.col("more")).alias("more"),
                       masked(F.col("text"), F.concat("known", "more")).alias("text")).orderBy("i").collect()
    return [(r.known, r.more, r.text) for r in rows]


def plain(text):
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_known_forms_equal_a_plain_scan(spark):
    draw = random.Random(2)
    parts = ["token", "Secret", "API_KEY", "password", "=", ":", " ", '"', "abcdefgh", "x1", KEY, KEY[:15], HEX, HEX[1:], "é😀", "\n", "AKIA", "ſecret"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(400)] + ["secret=token:abcdefgh", "token==abcdefg"]
    assert [known for known, _, _ in scan(spark, texts)] == [plain(text) for text in texts]


def test_entropy_finds_random_strings_and_the_allow_list_holds(spark):
    draw = random.Random(4)
    odd = ["".join(draw.choices(string.ascii_letters + string.digits, k=40)) for _ in range(30)]
    usual = ["internationalizationworkshop", "path/to/some/long/directory/name", "550e8400-e29b-41d4-a716-446655440000", "1" * 40,
             "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "aaaaaaaaaa1aaaaaaaaaaaaaaaa", "THISISAVERYLONGSHOUTEDWORD"]
    found = scan(spark, [f"see {word} now" for word in odd + usual])
    assert all(more.startswith("entropy:") for _, more, _ in found[:30])
    assert all(more == "" for _, more, _ in found[30:])


def test_secrets_beside_known_or_allowed_parts_are_found(spark):
    draw = random.Random(5)
    some = lambda chars, count: "".join(draw.choices(chars, k=count))
    mixed, lower = string.ascii_letters + string.digits, string.ascii_lowercase + string.digits
    for before, chars, count in ((KEY + "/", mixed, 40), ("example_key=", mixed, 40), ("sig=", "0123456789ABCDEF", 40),
                                 ("id=", "0123456789abcdef", 24), ("", lower, 20), ("", lower, 24)):
        made = [some(chars, count) for _ in range(50)]
        found = scan(spark, [f"see {before}{secret} now" for secret in made])
        assert sum("entropy:" in more for _, more, _ in found) >= 46, before
        left = [len(text) - len("see  now") - len(before) for _, _, text in found if "[SECRET]" in text]
        assert sorted(left)[len(left) // 2] <= len("[SECRET]"), before


def test_masking_and_odd_texts(spark):
    found = scan(spark, [None, "", f"a {KEY} b token = {HEX}, {HEX}", "word " * 200_000 + KEY, "token=x " * 3000])
    assert found[0] == ("", "", None) and found[1] == ("", "", "")
    assert found[2][2] == "a [SECRET] b [SECRET], [SECRET]"
    assert found[3][2].endswith("word [SECRET]") and found[4][0] == ""


def test_long_rules_words_and_blobs_take_linear_time(spark):
    blob = "".join(random.Random(6).choices(string.ascii_letters + string.digits, k=100_000))
    found = scan(spark, ["-" * 100_000 + "1a", "a-" * 50_000 + "b2c", blob])
    assert [more for _, more, _ in found[:2]] == ["", ""]
    assert found[2][1].startswith("entropy:") and found[2][1].endswith(":100000")


def test_window_entropy_equals_a_plain_count(spark):
    from collections import Counter
    from math import log2

    from kraal.llm.secrets import LEAST_BITS, WINDOW
    draw = random.Random(9)
    texts = ["".join(draw.choices("abcdefghijKLMNOP123456"[:draw.randint(8, 22)], k=60)) + "z9" for _ in range(60)]
    for text, (_, more, _) in zip(texts, scan(spark, texts)):
        windows = [Counter(text[i:i + WINDOW]).values() for i in range(len(text) - WINDOW + 1)]
        hot = [i for i, counts in enumerate(windows) if -sum(n / WINDOW * log2(n / WINDOW) for n in counts) >= LEAST_BITS]
        assert more == (f"entropy:{hot[0]}:{hot[-1] + WINDOW}" if hot and "abcdefghij" not in text else "")


def test_places_hold_over_many_matches(spark):
    part = f"é token={'x1' * 4} {KEY} "
    text = part * 5000
    (known, _, clean), = scan(spark, [text])
    assert known == plain(text)
    assert clean == "é [SECRET] [SECRET] " * 5000
