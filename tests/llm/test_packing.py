import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kraal.llm.packing import pack, plan, token_pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Odd texts made up for the test.
TEXTS = ["", None, " ", "  two  spaces \n\n", "Don't stop, it's 2024!", "ΟΔΟΣ. naïve, café Straße", "a<|endoftext|>b", "x" * 5000, "\x1c tab\there", "word, " * 3000]


def test_ids_are_those_of_the_tokenizer(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("ids", F.lit("clash"))
    plain = Tokenizer.from_file(TOKENIZER)
    plain.encode_special_tokens = True
    rows = sorted(token_pieces(docs, TOKENIZER, 50).collect())
    for number, text in enumerate(TEXTS):
        own = [row for row in rows if row.doc_id == number]
        ids = np.concatenate([np.frombuffer(row.ids, "<u4") for row in own]).tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert [row.piece for row in own] == list(range(len(own)))
        assert [row.start for row in own] == list(range(0, len(ids), 50))
        assert all(row.length == len(row.ids) // 4 <= 50 for row in own)


@pytest.mark.parametrize("seed", range(5))
def test_plan_places_every_piece_as_well_as_one_by_one(seed):
    draw = random.Random(seed)
    counts = {length: draw.randrange(1, 40) for length in draw.sample(range(1, 101), 30)}
    rooms = []
    for length in sorted((length for length, n in counts.items() for _ in range(n)), reverse=True):
        fitting = [place for place, room in enumerate(rooms) if room >= length]
        place = min(fitting, key=rooms.__getitem__) if fitting else len(rooms)
        rooms += [100] * (not fitting)
        rooms[place] -= length
    runs = sorted(plan(counts, 100))
    places = [(first + (rank - start) // each, offset + (rank - start) % each * length, length)
              for length, n in counts.items() for rank in range(n)
              for _, start, first, each, offset in [max(run for run in runs if run[0] == length and run[1] <= rank)]]
    assert_gapless(places, 100)
    assert len({sequence for sequence, *_ in places}) == len(rooms)


def assert_gapless(places, capacity):
    ends = {}
    for sequence, offset, length in sorted(places):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= capacity


def test_every_row_gets_a_place(spark):
    # A third of the rows have one length; repeated rows are placed like any other.
    lengths = [7] * 400 + [n % 60 + 1 for n in range(800)] + [None, 0, 65]
    rows = spark.createDataFrame([(n % 300, length, "x") for n, length in enumerate(lengths)], "doc_id long, length int, offset string").repartition(5)
    out = pack(rows, 64).collect()
    assert len(out) == len(lengths)
    assert all((row.sequence_id is None) == (row.length in (None, 0, 65)) for row in out)
    places = [(row.sequence_id, row.offset, row.length) for row in out if row.sequence_id is not None]
    assert_gapless(places, 64)
    assert len({sequence for sequence, *_ in places}) <= sum(length for *_, length in places) / 64 * 1.05
    assert pack(rows.limit(0), 64).count() == 0
