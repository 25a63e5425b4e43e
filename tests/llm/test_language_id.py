"""Language identification by held-out accuracy. The sentences are made up for these tests."""

import random

from pollstar.llm.language_id import identified, train

WORDS = {
    "en": "the of and house with which they have been thought light water under morning street",
    "de": "der und nicht schön über haus werden durch straße wasser morgen zwischen könnte licht",
    "fr": "le des où être maison avec qu'elle été très lumière l'eau matin sous rue garçon",
    "el": "και το σπίτι με που έχουν ήταν φως νερό κάτω πρωί δρόμος σκέψη",
}


def _rows(seed: int, n: int):
    r = random.Random(seed)
    return [(k, " ".join(r.choices(WORDS[lang].split(), k=r.randrange(3, 40))).capitalize(), lang) for k in range(n) for lang in [r.choice([*WORDS])]]


def test_held_out_accuracy_and_odd_texts(spark):
    schema = "doc_id long, text string, lang string"
    odd_labels = [(None, "the", "en"), (5001, None, "en"), (5002, "the", None), (5003, "", "en")]
    model = train(spark.createDataFrame(_rows(1, 600) + odd_labels, schema), most_texts=300)
    assert sorted({*model.languages}) == sorted(WORDS)
    assert model.languages.count("de") > 1
    rows = _rows(2, 300)
    odd = [(900, None, "en"), (901, "", "en"), (902, "12 -- 34!", "en"), (903, "und nicht durch " * 60_000, "de"), (904, "大きな家の朝", None), (None, "der", "de"), (1, rows[1][1], rows[1][2])]
    found = identified(spark.createDataFrame([(*x, "x") for x in rows + odd], schema + ", language string"), model).collect()
    assert len(found) == len(rows) + len(odd)
    by_id = {}
    for r in found:
        assert 0 <= r.similarity <= 1
        assert r.language in (r.nearest, "und")
        assert by_id.setdefault(r.doc_id, r) == r
    right = sum(by_id[k].nearest == lang for k, _, lang in rows)
    assert right >= 0.98 * len(rows)
    assert sum(by_id[k].language == "und" for k, _, _ in rows) < 0.1 * len(rows)
    assert [by_id[k].nearest for k in (900, 901, 902, 903)] == ["und", "und", "und", "de"]
    assert by_id[904].language == "und" != by_id[904].nearest


def test_nothing_to_learn_from(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = train(nothing)
    assert identified(nothing, model).collect() == []
    assert [tuple(r) for r in identified(spark.createDataFrame(_rows(1, 1), nothing.schema), model).collect()] == [(0, "und", 0.0, "und")]
