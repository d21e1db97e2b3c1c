"""The corpus job over small made-up tables with odd rows."""

import random
import zlib

import pytest

import corpus_pipeline
from trendlake.llm import queries
from trendlake.session import new_run_dir

DOCUMENTS = "doc_id long, text string, source string, Score string, fingerprint string, token_ids string"


@pytest.fixture(scope="module")
def words():
    rng = random.Random(12)
    return ["".join(rng.choices("abdeilmnorstu", k=rng.randrange(4, 9))) for _ in range(400)]


def folder_with(spark, documents, labels, benchmark) -> str:
    folder = new_run_dir(spark, "corpus-test")
    tables = {
        "documents": ([(*row, None, "own", "own", "own") for row in documents], DOCUMENTS),
        "labels": (labels, "doc_id long, toxic int"),
        "benchmark": (benchmark, "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_each_stage_takes_out_what_it_names_and_nothing_else(spark, words):
    # Invented texts; "grumble" stands for a toxic word.
    rng = random.Random(13)
    plain = {i: " ".join(rng.choices(words, k=40)) for i in range(240)}
    toxic = {i for i in plain if i % 4 == 0}
    documents = [(i, text + " grumble" * (i in toxic)) for i, text in plain.items()]
    item = " ".join(rng.choices(words, k=60))
    documents += [(1000, plain[1]), (1001, f"{plain[2]} {item}"), (1002, None), (1003, ""), (None, "nobody knows my number")]
    documents += [(1004, " ".join(rng.choices(words, k=50_000)))]
    labels = [(i, int(i in toxic)) for i in plain] + [(None, 1), (5000, None)]
    folder = folder_with(spark, documents, labels, [(1, item), (2, None), (None, plain[3])])
    result = corpus_pipeline.run(spark, folder).collect()
    kept = sorted((r.doc_id for r in result), key=lambda i: -1 if i is None else i)
    assert kept == [None, *(i for i in plain if i not in toxic), 1002, 1004]
    assert {r.doc_id: r.n_tokens for r in result}[1002] == 0


def test_rows_are_told_apart_without_ids_of_their_own(spark, words):
    # Invented texts.
    rng = random.Random(14)
    one, two, three, item = (" ".join(rng.choices(words, k=60)) for _ in range(4))
    documents = [(1, one), (1, one), (None, one), (None, two), (None, two), (3, three), (3, f"{three[:9]} {item}"), (None, f"{item} {two[:9]}")]
    folder = folder_with(spark, documents, [], [(1, item)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    unique = corpus_pipeline.drop_near_duplicates(spark, docs.where(~docs.text.contains(item)), folder)
    assert sorted((r.text, r.doc_id) for r in unique.collect()) == sorted([(one, 1), (two, None), (three, 3)])
    clean = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert sorted(r.text for r in clean.collect()) == sorted([one] * 3 + [two] * 2 + [three])


def test_stages_keep_the_columns_and_take_empty_tables(spark):
    folder = folder_with(spark, [], [], [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_a_toxic_word_rare_among_many_labelled_documents_is_dropped(spark):
    # Invented sentences; "grumble" stands for a toxic word.
    docs = spark.range(60_000).selectExpr("id as doc_id", "concat('the river ', id, if(id % 12000 = 7, ' grumble', '')) as text")
    folder = new_run_dir(spark, "corpus-test")
    docs.selectExpr("doc_id", "int(doc_id % 12000 = 7) as toxic").write.parquet(f"{folder}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.count() == 59_995 and kept.where("text like '%grumble'").count() == 0


def test_toxic_words_are_learnt_from_every_label(spark, words):
    # Invented texts; "grumble" stands for a toxic word that only documents of the held-out quarter hold.
    rng = random.Random(15)
    toxic = {i for i in range(400) if zlib.crc32(str(i).encode()) % 4 == 2}
    documents = [(i, " ".join(rng.choices(words, k=40)) + " grumble" * (i in toxic)) for i in range(400)]
    folder = folder_with(spark, documents, [(i, int(i in toxic)) for i in range(400)], [])
    kept = corpus_pipeline.drop_toxic(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert {r.doc_id for r in kept.collect()} == set(range(400)) - toxic
    assert not any(r.predicted for r in queries.document_toxicity(spark, folder).collect())
