"""Learned operators: held-out accuracy, recall against brute force, and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from llm.corpus import read_table
from llm.language import fit_languages, identify_documents, predicted_language
from llm.neighbours import deal_blocks, nearest_neighbours, usable_vectors
from llm.toxicity import fit_toxicity, score_documents, toxicity_score


def test_languages_of_held_out_documents(spark, medium_dir):
    rows = identify_documents(spark, medium_dir).join(read_table(spark, medium_dir, "documents").select("doc_id", "lang"), "doc_id").collect()
    held = [r for r in rows if r.held_out]
    assert sum(r.lang == r.lang_pred for r in held) >= 0.95 * len(held) > 0
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_have_no_language(spark):
    texts = spark.createDataFrame([(1, "the cat", "en"), (2, "le chat", "fr"), (3, "12 !", "en"), (4, None, "fr")], "doc_id long, text string, lang string")
    for model in (fit_languages(texts), fit_languages(texts.limit(0))):
        found = {r.doc_id: r.p.lang for r in texts.select("doc_id", predicted_language(F.col("text"), model, spark).alias("p")).collect()}
        assert found[3] == found[4] == "und"


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = score_documents(spark, folder).where("held_out").join(read_table(spark, folder, "labels").select("doc_id", "toxic"), "doc_id").collect()
    toxic, clean = [r for r in rows if r.toxic], [r for r in rows if not r.toxic]
    assert sum(r.predicted for r in toxic) >= 0.6 * len(toxic)
    assert sum(r.predicted for r in clean) <= 0.01 * len(clean)


def test_toxicity_without_labels(spark):
    rows = spark.createDataFrame([(1, "text", None), (2, None, None)], "doc_id long, text string, toxic int")
    assert [r[0] for r in rows.select(toxicity_score(F.col("text"), fit_toxicity(rows), spark)).collect()] == [0.5, 0.5]


def test_neighbours_of_few_vectors_are_exact(spark):
    vectors = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 2.0]), (4, [0.0, 0.0]), (5, None), (6, [float("nan"), 1.0]), (7, [1.0]), (8, [1.0, None]), (None, [1.0, 1.0]), (3, [0.0, 2.0])]
    usable = usable_vectors(spark.createDataFrame(vectors, "id long, v array<double>"), "id", "v")
    found = nearest_neighbours(usable, F.lit(True), 20).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 1.0), (1, 2, 3, 0.0), (2, 1, 1, 1.0), (2, 2, 3, 0.0), (3, 1, 1, 0.0), (3, 2, 2, 0.0)]
    assert nearest_neighbours(usable.limit(0), F.lit(True)).count() == 0


def test_queries_of_a_partition_meet_its_rows_in_bounded_blocks(spark):
    members = spark.range(900).select("id", F.array(F.lit(1.0)).alias("vector"), (F.col("id") % 2).cast("int").alias("part"), F.when(F.col("id") % 3 > 0, F.array(F.lit(0), F.lit(1), F.lit(2))).alias("visits"))
    left, right = deal_blocks(members, 100)
    meeting = ["part", "block", "query_block"]
    for side in (left, right):
        assert max(r["count"] for r in side.groupBy(*meeting).count().collect()) < 200
    pairs = left.select(*meeting, "id").join(right.select(*meeting, F.col("id").alias("query")), meeting)
    assert pairs.count() == pairs.select("id", "query").distinct().count() == 900 * 600


def test_neighbour_recall(spark, data_root):
    vectors = usable_vectors(read_table(spark, f"{data_root}/sf0.1", "embeddings"), "vec_id", "embedding")
    rows = vectors.orderBy("id").collect()
    ids, x = np.array([r.id for r in rows]), np.array([r.vector for r in rows])
    found = {}
    for r in nearest_neighbours(vectors, F.col("id") % 20 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.id)
    hits = 0
    for i in np.flatnonzero(ids % 20 == 0):
        scores = x @ x[i]
        scores[i] = -np.inf
        hits += len(found[ids[i]] & set(ids[np.lexsort((ids, -scores))[:20]].tolist()))
    assert hits >= 0.9 * 20 * len(found)
