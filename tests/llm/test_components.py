"""Connected components of small graphs."""

from pyspark.sql import functions as F

from skein.llm.components import connected_components


def test_edges_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    pairs = [(1, 2), (3, 2), (3, 4), (4, 3), (3, 4), (9, 8), (7, 7), (None, 5), (6, None)]
    edges = spark.createDataFrame(pairs, "a long, b long").mapInArrow(counted, "a long, b long")
    found = {(r.node, r.component) for r in connected_components(edges).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (4, 1), (8, 8), (9, 8)}
    assert computed.value == len(pairs)


def test_no_edges(spark):
    assert connected_components(spark.range(3).select(F.col("id").alias("a"), F.col("id").alias("b"))).collect() == []
