from voxspark.operators.counts import row_counts, side_by_side


def test_row_counts_one_row_in_argument_order(spark):
    a = spark.range(5)
    b = spark.range(3).filter("id > 10")
    c = spark.range(1000).repartition(7)
    got = row_counts(first=a, empty=b, many=c)
    assert got.columns == ["first", "empty", "many"]
    assert [tuple(r) for r in got.collect()] == [(5, 0, 1000)]
    assert dict(got.dtypes) == {"first": "bigint", "empty": "bigint", "many": "bigint"}


def test_side_by_side_keeps_mixed_columns(spark):
    x = spark.createDataFrame([(2, 1.5)], "n int, m double")
    y = spark.createDataFrame([("a",)], "tag string")
    assert [tuple(r) for r in side_by_side(x, y).collect()] == [(2, 1.5, "a")]
