"""The stages of the corpus pipeline on documents made up for the test."""

import os
import random

import pytest

pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, key string, secrets string, _key long, row string"


def prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklm", k=draw.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents, labels and a benchmark; the toxic word, the password and the copied passages are made up."""
    root = str(tmp_path_factory.mktemp("corpus"))
    extra = ("a", "b", 1, "c")
    rows = [(i, prose(i) + (" grobnik" if i % 3 == 0 and i < 300 else ""), *extra) for i in range(400)]
    passage = prose(5001, 15)
    rows += [(1000, prose(350) + " more", *extra), (1001, prose(1001) + " " + passage.upper(), *extra), (1002, "password = hunter2hunter2 " + prose(1002), *extra)]
    rows += [(1003, None, *extra), (1004, "", *extra), (1005, prose(1005), None, None, None, None), (1005, prose(1005), None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("item", passage), (None, None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_every_stage_takes_effect(spark, folder):
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in pipeline.STAGES:
        docs = pipeline.stored(stage(spark, docs, folder), name)
        seen[name] = {r.doc_id: r for r in docs.collect()}
        if name != pipeline.STAGES[-1][0]:
            assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
            assert seen[name][301]["secrets"] == "b" and seen[name][301]["_key"] == 1
    toxic = {i for i in range(0, 300, 3)}
    assert len(toxic & set(seen["toxicity"])) <= 5 and {i for i in range(400) if i not in toxic} <= set(seen["toxicity"])
    assert 1000 in seen["toxicity"] and 1000 not in seen["near_duplicates"] and 350 in seen["near_duplicates"]
    assert 1001 in seen["near_duplicates"] and 1001 not in seen["decontamination"]
    assert "hunter2" in seen["decontamination"][1002]["text"] and "hunter2" not in seen["secrets"][1002]["text"]
    assert docs.count() == len(seen["tokens"]) == len(seen["secrets"])
    assert seen["tokens"][1003]["n_tokens"] == seen["tokens"][1004]["n_tokens"] == 0
    assert [name for name, _ in pipeline.STAGES] == ["toxicity", "near_duplicates", "decontamination", "secrets", "tokens"]


def test_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(os.path.join(str(tmp_path), f"{name}.parquet"))
    assert pipeline.run(spark, str(tmp_path)).count() == 0
