import pytest

from carewright.results import ResultTables


def test_tables_are_replaced_together_or_not_at_all(spark, tmp_path):
    results = ResultTables(spark, "job", str(tmp_path))
    with pytest.raises(LookupError):
        results.table("a")

    def write(n, fail=False):
        with results.replaced() as new:
            assert new.write("a", spark.range(n)).count() == n
            if fail:
                raise RuntimeError
            new.write("b", spark.range(2 * n))

    sizes = lambda: [ResultTables(spark, "job", str(tmp_path)).table(name).count() for name in "ab"]
    write(3)
    assert sizes() == [3, 6]
    with pytest.raises(RuntimeError):
        write(5, fail=True)
    assert sizes() == [3, 6]
    for n in range(12):
        write(n)
    assert sizes() == [11, 22]
