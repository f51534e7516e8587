"""The whole pipeline over a small corpus. All texts are made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the a river water stone bridge morning light with over under house small garden walked looked found bright evening song".split(),
    "de": "der die das Fluss Wasser Stein Brücke Morgen Licht mit über unter Haus klein Garten ging schaute fand hell Abend".split(),
}


def _documents(labelled=True):
    rng = random.Random(4)

    def text(lang, n):
        return " ".join(rng.choice(WORDS[lang]) + str(rng.randrange(90)) * (rng.random() < 0.3) for _ in range(n))

    rows = [[i, text("en" if i % 3 else "de", rng.randint(60, 160)), "en" if i % 3 else "de", f"s{i % 2}"] for i in range(60)]
    shared = text("en", 70)
    rows += [[100, rows[1][1], "en", "s0"], [101, rows[1][1] + " end", None, "s1"]]  # an exact and a near copy
    rows += [[102, text("en", 80) + "\n" + shared, "en", "s0"], [103, shared + "\n" + text("en", 80), "en", "s1"]]
    rows += [[104, None, "en", None], [105, "", None, "s0"], [106, "12 34 ½", "de", "s1"]]
    return [(i, t, lang if labelled else None, s, len(t or "")) for i, t, lang, s in rows], shared


def _written(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_stages_keep_what_they_should(spark, tmp_path, tokenizers):
    rows, shared = _documents()
    docs, base, found = spark.createDataFrame(rows, SCHEMA), str(tmp_path), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        result = stage(spark, docs, base)
        assert result.columns == docs.columns
        result.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        found[name] = {r.doc_id: r for r in docs.collect()}
    ids = {r[0] for r in rows}
    assert set(found["language"]) == ids - {104, 105, 106} and found["language"][101].lang == "en"
    assert set(found["repeated lines"]) == ids - {100, 104, 105, 106} and found["repeated lines"][101].text == "end"
    assert shared in found["repeated lines"][102].text and shared not in found["repeated lines"][103].text
    assert set(found["near copies"]) <= set(found["repeated lines"]) and len(found["near copies"]) >= 60
    assert all(r.n_chars == len(r.text) for r in docs.collect())


def test_the_whole_run(spark, tmp_path, tokenizers):
    packed = corpus_pipeline.run(spark, _written(spark, tmp_path, _documents()[0]))
    assert packed.count() > 0 and {r.doc_id for r in packed.select("doc_id").collect()} <= {r[0] for r in _documents()[0]}


def test_documents_without_labels_stay(spark, tmp_path, tokenizers):
    docs = spark.createDataFrame(_documents(labelled=False)[0], SCHEMA)
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == docs.count()


def test_no_documents(spark, tmp_path, tokenizers):
    assert corpus_pipeline.run(spark, _written(spark, tmp_path, [])).count() == 0
