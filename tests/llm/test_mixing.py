"""Mixing of made-up documents without ids."""

from daybook.llm import mixing


def test_documents_without_an_id_are_mixed_too(spark):
    rows = [(i if i % 3 else None, f"made up text {i}", "a") for i in range(30)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(r.text for r in mixing.mixed_documents(documents).collect()) == sorted(text for _, text, _ in rows)


def test_longer_documents_are_taken_more_often(spark):
    # Made-up sizes: the target is half of the source, so every document is taken at most once.
    rows = [(i, i, "a", 100 if i % 2 else 900, 0.5 if i % 2 else 1.5) for i in range(4000)]
    sized = spark.createDataFrame(rows, "doc_id long, text_key long, source string, size long, preference double")
    targets = spark.createDataFrame([("a", 2_000_000, 1_000_000.0)], "source string, source_size long, target double")
    taken = {r.size: r.n for r in mixing.take_copies(sized, targets).groupBy("size").agg({"copies": "sum"}).toDF("size", "n").collect()}
    assert taken[900] > 1.8 * taken[100] > 0
    assert abs(900 * taken[900] + 100 * taken[100] - 1_000_000) <= 900
