"""Rows that cannot meet a partner are told apart by their ids alone."""

from martkit.llm.filters import likely_member


def test_members_are_found_and_few_others(spark):
    docs = spark.range(20_000).selectExpr("nullif(id, 7) AS doc_id", "'text' AS text")
    ids = docs.where("doc_id IS NULL OR doc_id % 100 = 0").select("doc_id")
    found = {row["doc_id"] for row in docs.where(likely_member(ids)).collect()}
    assert found >= {None, *range(0, 20_000, 100)}
    assert len(found) < 300
