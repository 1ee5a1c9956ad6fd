"""Each stage of the pipeline acts on what the one before kept."""

from pyspark.sql import functions as F

import corpus_pipeline
from sensorlake.llm import queries
from tests.llm.corpus import INSULTS, labelled


def test_what_is_predicted_toxic_goes(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 0) for i in range(20)], "doc_id long, toxic int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    scores = lambda docs, labels: docs.select("doc_id", (F.col("doc_id") * 0.2).cast("double").alias("score"))
    monkeypatch.setattr(corpus_pipeline, "score_toxicity", scores)
    monkeypatch.setattr(queries, "score_toxicity", scores)
    fine = {r.doc_id for r in queries.toxicity_scores(spark, str(tmp_path)).filter("predicted = 0").collect()}
    assert {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()} == fine == {1}


def test_documents_left_with_blank_lines_go(spark):
    line = "An invented line that stands in all of these texts."
    texts = [f"{line}\n", f"{line}\n \t\n{line}", f"{line}\nmore", f"{line}\n", "\n", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in corpus_pipeline.drop_shared_lines(spark, docs, "").collect()}
    assert kept == {2: "more", 3: f"{line}\n", 4: "\n", 5: "", 6: kept[6]} and not kept[6]


def test_stages_decide_one_after_the_other(spark, tmp_path):
    rows = labelled(300)
    clean = [r for r in rows if not r[2]]
    shared = "An invented line that stands in many of these texts."
    # Made-up cases: a repeated line, a near copy, a leaked test item, and insults.
    texts = {i: t for i, t, _, _ in rows}
    for r in clean[:5]:
        texts[r[0]] += "\n" + shared
    texts[1001] = clean[20][1] + " more"
    item = " ".join(f"item{i}" for i in range(12))
    texts[1002] = clean[30][1].replace("\n", f"\n{item} ", 1)
    frame = spark.createDataFrame([(i, t, len(t)) for i, t in texts.items()], "doc_id long, text string, n_chars int")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, x) for i, _, x, _ in rows], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = frame, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema == frame.schema
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    insulting = {i for i, t in texts.items() if any(w in t.lower() for w in INSULTS)}
    assert set(kept["toxicity"]) == set(texts) - insulting
    assert sum(shared in t for t in kept["line dedup"].values()) == 1
    assert set(kept["line dedup"]) == set(kept["toxicity"])
    gone = set(kept["line dedup"]) - set(kept["near duplicates"])
    assert {1001} <= gone
    assert 1002 not in kept["decontamination"]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept["decontamination"])
