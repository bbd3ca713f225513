"""A feed without a schema as a table that a later run replaces."""

from __future__ import annotations

import json
import os

import pytest

from skein.plans.files import json_feed_to_parquet
from skein.sinks.versions import current_table


def test_types_over_all_files_and_replacement(spark, scratch_dir):
    # Records made up for the test.
    days = [[{"id": 1, "n": None, "code": "007", "x": 1}], [{"id": 2, "n": None, "code": None, "x": 0.5, "late": 3}, {"id": 2, "n": None, "code": "a", "x": 1}]]
    for i in (1, 2):
        os.makedirs(f"{scratch_dir}/in{i}")
        for d, rows in enumerate(days[:i]):
            with open(f"{scratch_dir}/in{i}/day{d}.json", "w") as f:
                json.dump(rows, f, indent=2)
    table = f"{scratch_dir}/table"
    with pytest.raises(FileNotFoundError):
        current_table(spark, table)
    assert json_feed_to_parquet(spark, f"{scratch_dir}/in1", table).count() == 1
    os.makedirs(f"{table}/v=2")  # another process was cut off while writing this
    assert current_table(spark, table).count() == 1
    got = json_feed_to_parquet(spark, f"{scratch_dir}/in2", table)
    assert dict(got.dtypes) == {"id": "bigint", "n": "string", "code": "string", "x": "double", "late": "bigint"}
    assert sorted((r.id, r.code, r.x, r.late) for r in got.collect() if r.code) == [(1, "007", 1.0, None), (2, "a", 1.0, None)]
    assert current_table(spark, table).count() == 3
