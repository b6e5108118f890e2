"""Language and toxicity models on small corpora made up for the test."""

from __future__ import annotations

import random

from logtiming.llm.language import fit_languages, predict_languages
from logtiming.llm.toxicity import LexiconAutomaton, ToxicityModel, fit_toxicity, score_toxicity

WORDS = {
    "en": "the house stands near river with many friendly people walking through green fields".split(),
    "de": "das haus steht nahe am fluss und viele freundliche menschen gehen durch grüne felder".split(),
    "fr": "la maison est près de la rivière avec beaucoup de gens qui marchent dans les champs".split(),
}


def distance(one, other):
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def test_automaton_agrees_with_edit_distances():
    rng = random.Random(4)
    for _ in range(60):
        entries = {("".join(rng.choices("abc", k=rng.randrange(1, 7))), rng.random() < 0.3): rng.randrange(3) for _ in range(5)}
        automaton = LexiconAutomaton(entries)
        for _ in range(60):
            word = "".join(rng.choices("abcd", k=rng.randrange(1, 9)))
            near = []
            for (entry, is_stem), edits in entries.items():
                ends = range(1, len(word) + 1) if is_stem else [len(word)]
                near += [d for end in ends if (d := distance(entry, word[:end])) <= edits]
            assert automaton.edits(word) == min(near, default=None), (entries, word)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=rng.randrange(3, 60))), lang, "x") for i, lang in enumerate(list(WORDS) * 80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = fit_languages(docs.where("doc_id < 180"))
    got = {r.doc_id: r for r in predict_languages(docs.where("doc_id >= 180"), model).collect()}
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, _, lang, _ in rows[180:])
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?\n"), (4, "The"), (4, "The"), (None, "das haus " * 20000)], "doc_id long, text string")
    found = [(r.lang_pred, r.score == 0) for r in predict_languages(odd, model).collect()]
    assert found == [("und", True)] * 3 + [("en", False)] * 2 + [("de", False)]
    assert predict_languages(odd.limit(0), model).count() == 0
    nothing = fit_languages(docs.selectExpr("doc_id", "text", "cast(null as string) lang"))
    assert {r.lang_pred for r in predict_languages(odd, nothing).collect()} == {"und"}


def test_toxic_words_misspellings_and_quotation(spark):
    rng = random.Random(2)
    # Made-up insults stand for a lexicon.
    insults = ["blurgh", "snarfle", "grobnak", "grobnix", "grobnul", "grobnor"]
    rows, labels = [], []
    for i in range(400):
        words = rng.choices([f"{a}{b}" for a in WORDS["en"] for b in "aeiou"], k=60)
        if i % 4 == 0:
            for _ in range(3):
                words[rng.randrange(60)] = rng.choice(insults)
        rows.append((i, " ".join(words), 5))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    known = spark.createDataFrame([*labels, (None, 1), (9999, 1), (3, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, known.where("doc_id < 300 or doc_id is null"))
    predicted = {r.doc_id: r.predicted for r in score_toxicity(docs.where("doc_id >= 300"), model).collect()}
    assert all(predicted[i] == label for i, label in labels[300:])
    odd = [None, "", "you snarfel, you blurg and snarflee", "grobnew grobner grobnox", 'he said the word "snarfle" here', "fine words " * 50000]
    got = score_toxicity(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r.predicted for r in got] == [0, 0, 1, 1, 0, 0] and got[0].score == got[1].score == got[5].score < got[4].score
    untaught = fit_toxicity(docs, known.limit(0))
    assert {r.score for r in score_toxicity(docs, untaught).collect()} == {0.0}


def test_clean_words_near_an_entry_leave_its_misspellings(spark):
    # Made-up insults stand for a lexicon; "snarfly" is a clean word near one of them.
    rng = random.Random(3)
    words = [f"{a}{b}" for a in WORDS["en"] for b in "aeiou"]
    texts = [" ".join([*rng.choices(words, k=30), "snarfle blurgh" if toxic else "snarfly", *rng.choices(words, k=30)]) for toxic in (0, 1) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = fit_toxicity(docs, docs.selectExpr("doc_id", f"int(doc_id >= {len(texts) // 2}) toxic"))
    assert model.evidence("you snarfle") == 1 and model.evidence("you snarffle") > 0 == model.evidence("you snarfly")


def test_digits_and_signs_in_words_are_edits():
    # Made-up insults stand for a lexicon.
    model = ToxicityModel({("snarfle", False): 1, ("blurgh", False): 1})
    assert model.evidence("snarfle") == 1 and model.evidence("snarfle!blurgh") == 2
    assert model.evidence("sn4rfle") == model.evidence("bl*rgh") == model.evidence("snarffle") > 0
    assert model.evidence("sn 4 rfle, 12 b2b") == 0
