"""The whole corpus pipeline on a small table with odd rows and clashing columns. All texts and secrets are made up."""

import corpus_pipeline
from pyspark.sql import functions as F

WORDS = "river road house field mill bridge garden forest winter summer letter window".split()
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, copies long, copy string, spans string, "
          "_blob string, row int, rest int, component string, score double, token_ids string")


def made_up_documents():
    def prose(i):
        return " ".join(WORDS[(i * 7 + k * k + k * i) % 12] + ("" if k % 5 else f" n{i}x{k}") for k in range(40))

    rows = [(i, prose(i) if i % 4 else f"BUY!! {i} zz### qq### " * 8, "en", "ab"[i % 2]) for i in range(240)]
    rows += [(1001, prose(1), "en", "a"), (1002, prose(2) + " password = hunter2secret", None, None)]
    rows += [rows[5], rows[5], (None, prose(3000), "en", "a"), (2000, None, None, None), (2001, "", "en", "b")]
    return [(i, text, lang, source, None if text is None else len(text), 7, "own", "own", "own", 1, 2, "own", 0.5, "own") for i, text, lang, source in rows]


def test_stages_keep_every_column_and_take_effect(spark, tmp_path):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.where("doc_id < 240").select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("quality")).distinct().write.parquet(
        str(tmp_path / "labels.parquet"))
    kept = [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept.append(corpus_pipeline.store(stage(spark, kept[-1], str(tmp_path)), "stage"))
        assert kept[-1].schema.names == docs.schema.names
        assert kept[-1].where("copies != 7 or copy != 'own' or spans != 'own' or _blob != 'own' or row != 1 or rest != 2").count() == 0
    ids = [{r.doc_id for r in d.select("doc_id").collect()} for d in kept]
    junk = set(range(0, 240, 4))
    assert not ids[1] & junk and set(range(240)) - junk <= ids[1] and None in ids[1]
    assert 1001 not in ids[2] and {1, 5, None} <= ids[2] and kept[2].where("doc_id = 5").count() == 3
    leaky = kept[3].where("doc_id = 1002").collect()
    assert ids[3] == ids[2] and all("hunter2" not in r.text and len(r.text) == r.n_chars for r in leaky)
    assert kept[3].where("doc_id = 7").first() == docs.where("doc_id = 7").first()
    assert kept[4].groupBy("doc_id", "text").count().agg(F.max("count")).first()[0] <= 6 and kept[4].where("doc_id is null").count() == 1
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.count() == kept[4].count() and encoded.where("size(token_ids) != n_tokens").count() == 0


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
