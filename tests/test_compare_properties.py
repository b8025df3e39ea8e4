"""Properties of the result comparison: order and partitioning do not matter, multiplicity does."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sqlmarker.plans.compare import equal_pairs

cell = st.one_of(st.none(), st.text(alphabet="ab ,'\"n", max_size=3))
rows_strategy = st.lists(st.tuples(cell, cell), min_size=0, max_size=12)


def _rows(spark, rid, rows):
    return [(rid, i + 1, list(r)) for i, r in enumerate(rows)]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, seed=st.randoms(use_true_random=False))
def test_multiset_equality(spark, rows, seed):
    shuffled = list(rows)
    seed.shuffle(shuffled)
    data = _rows(spark, "key", rows) + _rows(spark, "same", shuffled)
    if rows:
        data += _rows(spark, "dup", rows + [rows[0]])
        data += _rows(spark, "drop", rows[1:])
    df = spark.createDataFrame(data, "rid string, ordinal bigint, cells array<string>").repartition(3)
    pairs = spark.createDataFrame([("same", "key"), ("dup", "key"), ("drop", "key")], "a string, k string")
    equal = {r.a for r in equal_pairs(pairs, df, by_position=False).collect()}
    assert "same" in equal
    if rows:
        assert "dup" not in equal
        assert ("drop" in equal) == (len(rows) == 0)
    ordered = {r.a for r in equal_pairs(pairs, df, by_position=True).collect()}
    assert ("same" in ordered) == (shuffled == rows)


def test_rows_of_both_results_are_read_once(spark, scratch, capsys):
    rows = [("a", 1, ["x", None]), ("a", 2, ["y", "1"]), ("k", 1, ["y", "1"]), ("k", 2, ["x", None]), ("b", 1, ["x", "null"]), ("b", 2, ["y", "1"])]
    spark.createDataFrame(rows, "rid string, ordinal bigint, cells array<string>").write.parquet(f"{scratch}/rows")
    pairs = spark.createDataFrame([("a", "k"), ("b", "k"), ("k", "a")], "a string, k string")
    equal = equal_pairs(pairs, spark.read.parquet(f"{scratch}/rows"), by_position=False)
    equal.explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 1
    assert sorted(tuple(row) for row in equal.collect()) == [("a", "k"), ("k", "a")]
