"""Every stage of the corpus pipeline on made-up documents with planted copies and passages."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from meterlens.llm.common import tokenizer_json


def words(draw, n):
    return " ".join("".join(draw.choice(["ba", "lo", "ti", "ra", "shu"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents 0 to 39 are clean; the others hold something that a stage removes."""
    draw, path = random.Random(9), str(tmp_path_factory.mktemp("corpus"))
    clean = [words(draw, 150) for _ in range(40)]
    item, passage = words(draw, 30), words(draw, 60)
    texts = [*clean, None, "", "12 %%", clean[3], clean[4] + " more", f"{words(draw, 80)} {passage} {words(draw, 80)}",
             f"{words(draw, 80)} {passage} {words(draw, 80)}", f"{words(draw, 90)} {item} {words(draw, 90)}"]
    # The last two columns have names that stages use themselves.
    rows = [(i, t, "aa" if i % 3 else None, "s", len(t or ""), "mine", -i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, component_id long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_removes_what_it_is_for(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        kept[name] = {r.doc_id: r for r in docs.collect()}
        if name != "tokens":
            assert docs.columns == columns
    ids = {name: sorted(rows) for name, rows in kept.items()}
    assert ids["language"] == [*range(40), *range(43, 48)]
    assert ids["near_duplicates"] == [*range(40), 45, 46, 47]
    assert ids["repeated_passages"] == ids["near_duplicates"]
    before, after = kept["near_duplicates"], kept["repeated_passages"]
    assert [i for i in before if before[i].text != after[i].text] == [46]
    assert after[46].lang_pred == "mine" and after[46].n_chars == len(after[46].text) < before[46].n_chars - 100
    assert ids["contamination"] == [*range(40), 45, 46]
    library = Tokenizer.from_str(tokenizer_json("word_bpe_49k.json"))
    for i, row in kept["tokens"].items():
        assert row.ids == library.encode(after[i].text, add_special_tokens=False).ids
    assert sorted(kept["tokens"]) == ids["contamination"]


def test_no_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
