"""The whole pipeline on small tables: each stage keeps the columns and what it should."""

from __future__ import annotations

import random

import corpus_pipeline
from trackscope.llm import exact_dedup, jobs, simhash

# Made-up sentences of clean prose in several scripts.
SENTENCES = [
    "Компания IBM открыла новый завод у реки и жители города пришли посмотреть на него утром.",
    "Η εταιρεία IBM άνοιξε ένα νέο εργοστάσιο κοντά στο ποτάμι και όλοι ήρθαν να το δουν.",
    "افتتحت شركة IBM مصنعا جديدا قرب النهر وجاء سكان المدينة كلهم في الصباح لرؤيته",
    "कंपनी IBM ने नदी के पास नया कारखाना खोला और शहर के लोग सुबह उसे देखने आए",
    "今天早上 城里的人 都来看 河边的 新工厂。 IBM 公司说， 工厂 明年春天 开始生产， 需要 很多工人。 大家 听了 都很高兴。",
]


def test_stages_keep_columns_and_clean_documents(spark, tables):
    docs = jobs.documents(spark, tables)
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, tables)
        assert set(left.columns) == set(docs.columns)
        docs = left.select(docs.columns).checkpoint()
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True)
    assert sizes[-1] > sizes[0] / 2


def test_run_packs_what_the_stages_keep(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    assert {"doc_id", "sequence_id", "offset"} <= set(packed.columns)
    assert 0 < packed.select("doc_id").distinct().count() < jobs.documents(spark, tables).count()


def test_clean_prose_in_other_scripts_survives_all_stages(spark, tables):
    rng = random.Random(4)
    rows = [(10**9 + i, "\n".join(" ".join(rng.sample(w := s.split(), len(w))) for _ in range(12))) for i, s in enumerate(SENTENCES)]
    docs = jobs.documents(spark, tables)
    docs = docs.unionByName(spark.createDataFrame(rows, "doc_id long, text string"), allowMissingColumns=True)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
    assert docs.where("doc_id >= 1000000000").count() == len(rows)


def test_stages_take_odd_and_empty_documents(spark, tables, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, tables).count() <= docs.count()
        packed = corpus_pipeline.pack(spark, docs, tables)
        assert packed.select("doc_id").distinct().count() == docs.count()


def test_one_row_stays_of_each_text_where_ids_repeat(spark):
    long = [" ".join(f"{w}{n}" for n in range(60)) for w in "abc"]
    rows = [(1, long[0]), (1, long[1]), (2, long[0].upper()), (3, long[2]), (3, long[2]), (None, long[2]), (4, None), (4, ""), (5, "x")]
    docs = spark.createDataFrame([(*r, {"a": 1}) for r in rows], "doc_id long, text string, more map<string,int>")
    left = sorted((r["doc_id"], (r["text"] or "").lower()) for r in exact_dedup.drop_copies(docs).collect())
    assert left == [(1, long[1]), (2, long[0]), (3, long[2]), (4, ""), (5, "x")]
    near = sorted((r["doc_id"], (r["text"] or "").lower()) for r in simhash.drop_near_copies(docs).collect())
    assert near == [(1, long[0]), (1, long[1]), (3, long[2]), (4, ""), (5, "x")]
