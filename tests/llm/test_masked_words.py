"""The masked word model: gradients, and natural against shuffled text."""

import random

import numpy as np

from pollstar.llm import masked_words as m


def test_gradient_step_matches_differences():
    rng = np.random.default_rng(1)
    values = m.start(rng.integers(0, 9, m.WORDS)).astype(np.float64)
    line = np.concatenate([[m.WORDS] * 2, rng.integers(0, m.WORDS, 30), [m.WORDS] * 2])
    places = np.arange(2, 32)
    speed = np.zeros_like(values) + 1e12  # so slow that the step shows the slope
    moved = values.copy()
    m.learn(moved, speed, line, places)
    slope = (values - moved) * 1e6 / m.RATE
    for at in rng.choice(np.flatnonzero(np.abs(slope) > 1e-3), 30):
        near = [values.copy(), values.copy()]
        near[0][at] += 1e-5
        near[1][at] -= 1e-5
        up, down = (-m.predict(m.parts(x), line, places)[0].mean() for x in near)
        assert np.isclose((up - down) / 2e-5, slope[at], rtol=0.02, atol=1e-4)


def test_natural_text_beats_shuffled_words(spark):
    rng = random.Random(4)
    subjects, verbs, things = ["the cat", "a dog", "my horse"], ["sees", "likes", "hears"], ["old trees .", "blue water .", "cold rain ."]

    def text():
        return " ".join(f"{rng.choice(subjects)} {rng.choice(verbs)} {rng.choice(things)}" for _ in range(40))

    rows = [(k, text()) for k in range(400)]
    for k in range(20):
        words = rows[k][1].split()
        rng.shuffle(words)
        rows.append((1000 + k, " ".join(words)))
    rows += [(2000, None), (2001, ""), (0, rows[0][1]), (None, "the cat")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n_words").repartition(2)
    result = m.document_scores(documents)
    scores = {r["doc_id"]: r["mean_log_probability"] for r in result.collect()}
    assert result.count() == len(rows) and scores[2000] is None and scores[2001] is None
    assert min(scores[k] for k in range(20)) > max(scores[1000 + k] for k in range(20)) + 0.5
    assert m.document_scores(documents.limit(0)).count() == 0


def test_random_strings_score_below_prose(spark, monkeypatch):
    rng = random.Random(6)
    syllables = ["ber", "lin", "ton", "mar", "sel", "vik", "dor", "gen", "hal", "ost", "ram", "nes", "wick", "field", "ford", "ham", "by", "ley"]
    names = sorted({"".join(rng.choices(syllables, k=3)) for _ in range(9000)})
    # Shouted strings of random letters, made up for this test.
    junk = [" ".join("".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=8)) for _ in range(60)) for _ in range(20)]
    prose = [" ".join(f"the road from {rng.choice(names)} to {rng.choice(names)} is long ." for _ in range(20)) for _ in range(600)]
    documents = spark.createDataFrame(list(enumerate(junk + prose)), "doc_id long, text string").repartition(2)
    found = []
    for common in (m.COMMON_WORDS, 2000, 0):  # counts looked up, some of them joined, all joined
        monkeypatch.setattr(m, "COMMON_WORDS", common)
        scores = {r["doc_id"]: r["mean_log_probability"] for r in m.document_scores(documents).collect()}
        assert len(scores) == len(junk + prose)
        assert max(scores[k] for k in range(20)) < min(scores[k] for k in range(20, 620)) - 5
        found.append([scores[k] for k in range(620)])
    assert np.allclose(found[0], found[1]) and np.allclose(found[0], found[2])
