"""Batches with a manifest each, in a store that refuses some objects."""

from __future__ import annotations

import functools

from skein.sinks.batches import publish_batches, published_objects
from skein.sinks.kv import FileKeyValueStore


def test_a_refused_object_keeps_its_batch_unpublished(spark, scratch_dir):
    plain = functools.partial(FileKeyValueStore, scratch_dir)

    def strict():
        class Strict(FileKeyValueStore):
            def set_many(self, items):
                items = list(items)
                if any(k == "b2" for k, _ in items):
                    raise OSError("full")
                return super().set_many(items)

        return Strict(scratch_dir)

    rows = [("a", 1, "a1", b"x"), ("a", 2, "a2", b""), ("b", 3, "b1", b"yy"), ("b", 4, "b2", b"zz"), ("c", 5, "c1", b"yy")]
    objects = spark.createDataFrame(rows, "batch string, id long, key string, content binary").repartition(3)
    names = objects.select("batch")
    assert published_objects(names, plain).collect() == []
    errors = {r.key: r.error for r in publish_batches(objects, strict, 1).collect()}
    assert errors == {"a1": None, "a2": None, "b1": None, "b2": "OSError: full", "c1": None}
    assert sorted(tuple(r) for r in published_objects(names, plain).collect()) == [("a", "1", "a1", 1, 1), ("a", "2", "a2", 0, 1), ("c", "5", "c1", 2, 1)]
    assert sorted(r.key for r in publish_batches(objects, plain, 2).collect()) == ["b1", "b2"]
    assert sorted(tuple(r)[1:] for r in published_objects(names, plain).where("batch = 'b'").collect()) == [("3", "b1", 2, 2), ("4", "b2", 2, 2)]
    assert publish_batches(objects, plain, 3).collect() == []
