"""Documents made up for these tests, with missing and repeated ids."""

from corpus_pipeline import keep_good_quality, keep_one_of_near_duplicates, redact_private_data, run


def test_missing_and_repeated_ids_keep_their_own_texts(spark, tmp_path):
    text = lambda name: " ".join(f"{name}{n}" for n in range(60))
    rows = [(None, text("a")), (None, text("b")), (4, text("c")), (4, text("d")), (3, text("c")), (None, "short"), (4, "too short")]
    rows = [(*row, f"r{n}") for n, row in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    good = keep_good_quality(spark, docs, str(tmp_path))
    assert sorted(map(str, map(tuple, good.collect()))) == sorted(map(str, rows[:5]))
    kept = keep_one_of_near_duplicates(spark, good, str(tmp_path))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[0], rows[1], rows[3], rows[4]]))


def test_good_documents_are_kept_where_they_are(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words " * 9, "x")], "doc_id long, text string, source string")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    plan = keep_good_quality(spark, docs, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_pipeline_packs_what_its_stages_keep(spark, data_dir):
    pieces = run(spark, f"{data_dir}/sf0.001")
    rows = pieces.select("sequence_id", "offset", "length").collect()
    filled = {}
    for r in sorted(rows):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert rows and max(filled.values()) <= 4096


def test_private_data_stage_keeps_columns_and_rows(spark):
    # Made up for this test: the address is not real.
    docs = spark.createDataFrame([(1, "mail a@b.example", "x"), (1, None, None)], "doc_id long, text string, _row string")
    clean = redact_private_data(spark, docs, "")
    assert clean.columns == docs.columns
    assert {tuple(r) for r in clean.collect()} == {(1, "mail [email]", "x"), (1, None, None)}
