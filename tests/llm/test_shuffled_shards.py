"""The shuffle is a permutation, can be undone, and fills shards evenly."""

from __future__ import annotations

import numpy as np
import pytest

from sitesift.llm.shuffled_shards import permuted, rows_at, with_places, write_shards


@pytest.mark.parametrize("size", [1, 2, 3, 5, 64, 65, 1000, 70_001])
def test_every_number_comes_once_and_back(size):
    numbers = np.arange(size)
    shuffled = permuted(numbers, size, 7)
    assert (np.sort(shuffled) == numbers).all()
    assert (permuted(shuffled, size, 7, undo=True) == numbers).all()
    if size > 999:
        assert (shuffled != permuted(numbers, size, 8)).mean() > 0.99
        assert abs(np.corrcoef(numbers, shuffled)[0, 1]) < 0.1


def test_places_are_even_gapless_and_computable(spark, tmp_path):
    # Repeated and null keys, an empty text, and columns named like those the operator works with.
    rows = [(i if i % 9 else None, "same" if i % 3 else "", i, -i, "old") for i in range(1001)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, number long, p long, place string")
    got = with_places(docs, ["doc_id", "number"], 7, 3).collect()
    assert sorted((r.number, r.p) for r in got) == [(i, -i) for i in range(1001)]
    order = sorted(range(1001), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, i))
    for shard in range(7):
        mine = sorted((r.place.slot, r.number) for r in got if r.place.shard == shard)
        assert [slot for slot, _ in mine] == list(range(143))
        assert [order[n] for n in rows_at(shard, np.arange(143), 1001, 7, 3)] == [n for _, n in mine]
    again = with_places(docs.repartition(5), ["doc_id", "number"], 7, 3)
    assert {r.number: r.place for r in again.collect()} == {r.number: r.place for r in got}
    write_shards(again, str(tmp_path / "shards"))
    read = spark.read.parquet(str(tmp_path / "shards"))
    assert read.where("_shard = place.shard").count() == 1001
    assert with_places(docs.limit(0), ["doc_id"], 7, 3).count() == 0
