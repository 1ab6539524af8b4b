import random
from itertools import combinations

from kraal.llm.decontamination import MASKS, PASSAGE_WORDS, mark_leaks

DRAW = random.Random(8)
VOCABULARY = ["".join(DRAW.choices("abcdefgh", k=6)) for _ in range(3000)]


def words(count):
    return DRAW.choices(VOCABULARY, k=count)


def leaks(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    return [[tuple(leak) for leak in row.leaks] for row in sorted(mark_leaks(docs, benchmark).collect())]


def test_a_seed_survives_any_three_replaced_words():
    for lost in combinations(range(PASSAGE_WORDS), 3):
        assert any(not {start + offset for offset in mask} & set(lost) for mask in MASKS[:2] for start in range(PASSAGE_WORDS - mask[-1]))


def test_passages_are_found_with_replaced_words_and_parts(spark):
    item, short = words(30), words(8)
    changed = [word if n % 6 else "new" for n, word in enumerate(item)]
    texts = [words(50) + item + words(9), words(50) + changed, item[10:25] + words(50), words(50), words(5) + short + words(5),
             words(5) + short[:6] + words(5), item[:6] + words(40) + item[6:12]]
    found = leaks(spark, [" ".join(t).title() for t in texts] + [None, ""], [(1, " ".join(item)), (2, " ".join(short)), (3, None), (4, "a b")])
    assert found[0] == [(1, 50, 30, 30)]
    assert [leak[0] for leak in found[1]] == [1] and 20 <= found[1][0][3] <= 25
    assert found[2] == [(1, 0, 15, 15)]
    assert found[4] == [(2, 5, 8, 8)]
    assert [found[n] for n in (3, 5, 6, 7, 8)] == [[]] * 5


def brute_force(text, items):
    """Every alignment of every item with a text, compared word by word."""
    text, out = text.lower().split(), set()
    for item, passage in items:
        passage = passage.lower().split()
        window = min(15, len(passage))
        least = window if window < 6 else -(-window * 4 // 5)
        for shift in range(-len(passage), len(text)):
            same = [0 <= shift + n < len(text) and text[shift + n] == word for n, word in enumerate(passage)]
            inside = [n for n in range(len(passage) - window + 1) if 0 <= shift + n and shift + n + window <= len(text)]
            if window and any(sum(same[n:n + window]) >= least for n in inside):
                out.add(item)
    return out


def test_equal_to_comparing_all_windows(spark):
    few = ["".join(DRAW.choices("ab", k=3)) for _ in range(8)]
    items = [(n, " ".join(DRAW.choices(few, k=size))) for n, size in enumerate([1, 2, 3, 4, 5, 6, 8, 9, 10, 12, 14, 15, 18, 30] * 3)]
    texts = [" ".join(DRAW.choices(few, k=DRAW.randrange(60))) for _ in range(60)]
    for _, item in items:
        changed = item.split()
        for place in DRAW.sample(range(len(changed)), min(len(changed), DRAW.randrange(4))):
            changed[place] = "new"
        texts.append(" ".join(words(5) + changed + words(5)))
    found = leaks(spark, texts, items)
    assert [{leak[0] for leak in row} for row in found] == [brute_force(text, items) for text in texts]


def test_one_replaced_word_in_ten(spark):
    item = words(10)
    for place in range(10):
        text = " ".join(words(9) + item[:place] + ["new"] + item[place + 1:] + words(9))
        assert leaks(spark, [text], [(1, " ".join(item))])[0][0][:1] == (1,)


def test_repeated_documents_and_items_and_a_clashing_column(spark):
    items = [(n, " ".join(words(20))) for n in range(12)]
    docs = spark.createDataFrame([(1, text, "x") for _, text in items] * 2, "doc_id long, text string, leaks string")
    marked = mark_leaks(docs, spark.createDataFrame(items + items[:1], "item_id long, text string"))
    assert marked.columns == docs.columns
    assert sorted([leak.item_id for leak in row.leaks] for row in marked.collect()) == sorted([[0, 0], *([n] for n in range(1, 12))] * 2)


def test_no_benchmark(spark):
    assert leaks(spark, ["a b c"], []) == [[]]
