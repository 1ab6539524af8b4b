import random

import pytest

from kraal.llm import hard_negatives
from kraal.llm.hard_negatives import mine


def brute_force(rows, anchors):
    out = set()
    for anchor_id, label, vector in set(anchors):
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), number, kind) for number, kind, other in rows if number != anchor_id and len(other) == len(vector))
        for score, positive, _ in [row for row in scored if row[2] == label][:5]:
            fits = [row for row in scored if row[2] != label and 30 * -score <= 100 * -row[0] <= 90 * -score][:10]
            out |= {(anchor_id, positive, rank, number, -int(score), -int(negative)) for rank, (negative, number, _) in enumerate(fits, 1)}
    return out


def vectors(count, size=20, spread=9):
    draw = random.Random(13)
    return [(number, draw.randrange(3), tuple(float(draw.randrange(-spread, spread + 3)) for _ in range(size))) for number in range(count)]


def mined(spark, rows, anchors):
    schema = "vec_id long, label int, vector array<double>"
    table = spark.createDataFrame([(*row, 1) for row in rows], schema + ", score int").repartition(4)
    found = [tuple(row) for row in mine(table, spark.createDataFrame(anchors, schema)).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("block", [8192, 7])
def test_equal_to_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    rows = vectors(600)
    assert mined(spark, rows, rows[::30] + rows[:1]) == brute_force(rows, rows[::30])


def test_ties_few_rows_and_odd_rows(spark):
    rows = vectors(60, 3, 1) + [(60, 1, (5.0,)), (61, 2, (2.0,)), (62, 1, (4.0,))]
    unusable = [(70, None, (1.0, 1.0, 1.0)), (71, 1, None), (None, 1, (1.0, 1.0, 1.0))]
    assert mined(spark, rows + unusable, rows[::4] + unusable) == brute_force(rows, rows[::4])
    assert mined(spark, [], rows[:2]) == mined(spark, rows, []) == set()
