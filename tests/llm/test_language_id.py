import random

from pyspark.sql import functions as F

from panelcast.llm import language_id

#: Made-up languages: the syllables that their words are built of.
SYLLABLES = {"aa": ["ka", "to", "ri", "mu", "ne"], "bb": ["sch", "ung", "ber", "ein", "tz"], "cc": ["éa", "oux", "que", "lle", "ai"]}


def text(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(words))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(2)
    truth = {i: rng.choice(list(SYLLABLES)) for i in range(300)}
    rows = [(i, text(rng, lang, rng.randrange(5, 60)), lang) for i, lang in truth.items()]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "12 ?! \n", None), (None, text(rng, "bb", 30), "bb"), (903, text(rng, "cc", 60_000), None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in [*rows, rows[0], *odd]], "doc_id long, text string, lang string, score double")
    got = language_id.identify(docs, F.col("doc_id") % 3 == 1).collect()
    assert len(got) == len(rows) + 1 + len(odd)
    found = {r.doc_id: r for r in got}
    held_out = [i for i in truth if i % 3 == 1]
    assert all(found[i].held_out for i in held_out)
    assert sum(found[i].lang_pred == truth[i] for i in held_out) >= 0.97 * len(held_out)
    assert [found[i].lang_pred for i in (900, 901, 902, None, 903)] == ["und", "und", "und", "bb", "cc"]
    assert all(0 <= r.score <= 1 for r in got)


def test_labels_of_held_out_documents_do_not_matter(spark):
    rng = random.Random(3)
    rows = [(i, text(rng, lang, 20), lang) for i, lang in enumerate([*SYLLABLES] * 20)]
    ask = lambda r: sorted(map(tuple, language_id.identify(spark.createDataFrame(r, "doc_id long, text string, lang string"), F.col("doc_id") % 5 == 1).collect()))
    assert ask(rows) == ask([(i, t, "zz" if i % 5 == 1 else lang) for i, t, lang in rows])


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in language_id.identify(docs, F.lit(False)).collect()] == ["und"]
    assert language_id.in_known_language(docs.limit(0)).count() == 0


def test_leaves_out_languages_without_a_profile(spark):
    rng = random.Random(5)
    rows = [(i, text(rng, lang, rng.randrange(5, 60)), lang) for i, lang in enumerate([*SYLLABLES] * 40)]
    other = [(900, "Привет мир, как дела сегодня", None), (901, "xyvw wyxv vxwy yvxw " * 5, None), (902, "12 ?!", None), (903, None, None)]  # made up
    docs = spark.createDataFrame([*rows, *other], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in language_id.in_known_language(docs).collect()) == [r[0] for r in rows]
    assert language_id.in_known_language(docs.withColumn("lang", F.lit(None).cast("string"))).count() == docs.count()
