"""Currencies whose quote unit a batch would change, on small rows made up for the test."""

from fxspark.operators.merge import nominal_changes

DIM = "board_id bigint, currency_code string, nominal int"


def test_lists_only_changed_units_of_stored_currencies(spark):
    stored = spark.createDataFrame(
        [(1, "AAA", 100), (1, "AAA", 100), (1, "BBB", 1), (2, "AAA", 10), (3, "AAA", None)], DIM
    )
    batch = spark.createDataFrame([(1, "AAA", 10), (1, "BBB", 1), (1, "NEW", 5), (3, "AAA", 1)], DIM)
    found = {tuple(row) for row in nominal_changes(stored, batch).collect()}
    assert found == {(1, "AAA", 100, 10), (3, "AAA", None, 1)}
