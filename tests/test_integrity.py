"""Constraint checks return exactly the offending rows."""

from __future__ import annotations

from trilha.operators.integrity import check_domain, check_not_null, check_references, check_unique


def test_constraint_checks(spark):
    child = spark.createDataFrame([(1, 10, "A", "x"), (2, None, "B", None), (2, 99, "Z", "y" * 1001)],
                                  "id long, parent long, code string, text string")
    parent = spark.createDataFrame([(10,), (11,)], "id long")
    assert {(r["column_name"], r["rows"]) for r in check_not_null(child, ["id", "parent", "text"]).collect()} == {
        ("parent", 1), ("text", 1)}
    assert [(r["id"], r["rows"]) for r in check_unique(child, ["id"]).collect()] == [(2, 2)]
    assert [r["parent"] for r in check_references(child, "parent", parent, "id").collect()] == [99]
    assert sorted(r["code"] for r in check_domain(child, "code", ["A", "B"]).collect()) == ["Z"]
    assert [r["id"] for r in check_domain(child, "text", None, 1000).collect()] == [2]
