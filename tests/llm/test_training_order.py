"""The training order of made-up documents, against the positions of the mix."""

from ledgerflow.llm.mixing import mix_sources, training_order


def test_rows_come_as_often_and_in_the_order_that_the_mix_gives(spark):
    rows = [(i % 40 or None, "word " * (i % 9), f"s{i % 3}" if i % 7 else None, i) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _row int").repartition(3)
    expected = sorted(
        (position, r.document._row) for r in mix_sources(docs, ["_row"]).collect() for position in r.positions
    )
    got = training_order(docs).collect()
    assert set(got[0].asDict()) == {"doc_id", "text", "source", "_row"}
    place = {}
    for position, row in expected:
        place.setdefault(row, []).append(position)
    taken = [place[r._row].pop(0) for r in got]
    assert taken == sorted(taken) and len(got) == len(expected)
    assert training_order(docs.limit(0)).collect() == []


def test_texts_are_joined_before_they_are_sorted(spark):
    docs = spark.createDataFrame([(1, "some words", "x")], "doc_id long, text string, source string")
    plan = training_order(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
