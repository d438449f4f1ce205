"""A mirrored table equals its source after every run."""

from collections import Counter

from storelens.sources.mirror import Mirror

SCHEMA = "id string, v int, w string"


def test_copy_follows_changes_and_deletions(spark, scratch):
    rows = [(f"k{i}", i, None) for i in range(200)] + [(None, 1, "x"), (None, 1, "x"), ("twice", 5, None), ("twice", 5, None)]
    made = lambda rows: spark.createDataFrame(rows, SCHEMA)
    content = lambda mirror: Counter(map(tuple, mirror.read(made(rows)).collect()))
    mirror = Mirror(spark, f"{scratch}/m", "id", parts=16)
    assert {r.change for r in mirror.refresh(made(rows)).collect()} == {"added"}
    assert content(mirror) == Counter(rows)
    assert mirror.refresh(made(rows[::-1])).collect() == []

    later = [r for r in rows if r[0] not in ("k1", "k2")] + [("new", 1, None)]
    later[5] = (later[5][0], None, "x")
    later.remove(("twice", 5, None))
    later[6] = (later[6][0], later[6][1], "")  # empty text instead of NULL
    found = {r.id: (r.change, r.copied_rows, r.source_rows) for r in mirror.refresh(made(later)).collect()}
    assert found == {"k1": ("deleted", 1, 0), "k2": ("deleted", 1, 0), "new": ("added", 0, 1), later[5][0]: ("changed", 1, 1),
                     later[6][0]: ("changed", 1, 1), "twice": ("changed", 2, 1)}
    assert content(mirror) == Counter(later)
    before = {f for f in mirror.read(made(rows)).inputFiles()}
    mirror.refresh(made([(i, 0 if i == "k9" else v, w) for i, v, w in later]))
    after = {f for f in mirror.read(made(rows)).inputFiles()}
    assert len({f.rpartition("/")[0] for f in after - before}) == 1  # only the changed part was written again

    assert len(Mirror(spark, f"{scratch}/m", "id", parts=16).refresh(made([])).collect()) == len({r[0] for r in later})
    assert content(mirror) == Counter()
    assert len(mirror.refresh(made(rows[:3])).collect()) == 3
