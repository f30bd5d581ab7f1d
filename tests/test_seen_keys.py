"""The stored keys of a stream, against a plain set."""

import random

from alphaloom.sources.warehouse import Warehouse
from alphaloom.streaming import seen_keys


def test_merged_runs_hold_every_earlier_key(spark, monkeypatch):
    monkeypatch.setattr(seen_keys, "RUNS_PER_MERGE", 2)
    warehouse = Warehouse.for_run(spark, "seen-keys-test")
    keys, chance, seen = seen_keys.SeenKeys(warehouse), random.Random(4), set()

    def rows(found):
        return spark.createDataFrame(list(found), "ticker string, id string")

    for batch_id in range(7):
        if batch_id == 2:  # a batch that never came
            continue
        batch = {(chance.choice(["A", "B"]), chance.choice([None, *map(str, range(30))])) for _ in range(12)}
        for attempt in range(2 if batch_id in (3, 4) else 1):  # some are replayed after a stop
            earlier = {tuple(r) for r in keys.before(batch_id, rows(batch)).collect()}
            assert earlier <= seen and batch & earlier == batch & seen
            keys.add(batch_id, rows(batch - earlier))
        seen |= batch
    assert keys.runs_before(7) == ["seen_keys/0-4", "seen_keys/4-6", "seen_keys/6-7"]
    assert sorted(map(str, keys._read(keys.runs_before(7)).select("ticker", "id").collect())) == sorted(
        map(str, rows(seen).collect()))
