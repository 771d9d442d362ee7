"""The clause grammar by hand-worked clauses, and the model on texts it has not seen.

All insults, threats and texts here are made up for the tests."""

from __future__ import annotations

import random

import pytest

from redeemscope.llm import toxicity


def kinds(text: str) -> dict:
    lexicon = toxicity.Lexicon({"idiot": ("insult", 2.0), "murder": ("threat", 3.0)})
    return {toxicity.KINDS[i]: round(v, 3) for clause in lexicon.clauses(text) for i, v in toxicity.read_clause(clause).items()}


@pytest.mark.parametrize("text, kind", [
    ("What an idiot.", ("insult", "meant", "free")),
    ("You are idiots!", ("insult", "meant", "aimed")),
    ("An IDIOT is what you are", ("insult", "meant", "aimed")),
    ("This is not an idiot", ("insult", "negated", "free")),
    ("Not now. An idiot", ("insult", "meant", "free")),
    ("He said that you are an idiot", ("insult", "told", "aimed")),
    ("I will murder you", ("threat", "meant", "aimed")),
])
def test_clauses_are_read_as_a_whole(text, kind):
    assert kinds(text) == {kind: 3.0 if kind[0] == "threat" else 2.0}


def test_words_only_count_from_their_start():
    assert kinds("nonidiot, éidiot") == {} and kinds(None) == {} and kinds("") == {}
    assert kinds("idiot " * 50_000) == {("insult", "meant", "free"): 100_000.0}


def labelled_texts(seed: int, count: int) -> list[tuple]:
    """Texts in an invented language, toxic if they hold a word that begins with "grumsh"."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        words = ["".join(rng.choice(("la", "mi", "to", "ne", "su")) for _ in range(3)) for _ in range(60)]
        if i % 4 == 0:
            words[rng.randrange(60)] = "grumsh" + rng.choice(("o", "ak", "im", ""))
        rows.append((" ".join(words), int(i % 4 == 0), 0.5))
    return rows


def test_stems_are_learned_from_labels(spark):
    schema = "text string, toxic int, toxicity double"
    train = [*labelled_texts(1, 200), (None, 1, 0.5), ("", 0, 0.5), ("no label", None, 0.5), ("odd label", 7, 0.5)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(train)], f"id long, {schema}")
    model = toxicity.fit_toxicity(docs.select("id", "text").unionByName(docs.select("id", "text")), docs, "id")
    assert "grumsh" in model.stems
    assert [stem for stem in model.stems if stem not in toxicity.INSULTS + toxicity.THREATS] == ["grumsh"]
    unseen = spark.createDataFrame([*labelled_texts(2, 80), (None, 0, 0.5), ("", 0, 0.5), ("You idiot!", 1, 0.5)], schema)
    scored = toxicity.score_toxicity(unseen, "text", model).collect()
    assert len(scored) == 83 and all((row["toxicity"] >= 0.5) == row["toxic"] for row in scored)


def test_without_labels_the_listed_words_stand(spark):
    df = spark.createDataFrame([], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df, df)
    lexicon = toxicity.Lexicon(model.stems)
    assert model.score(lexicon, "You idiot") > 0.5 > model.score(lexicon, "They said he is not an idiot") > model.score(lexicon, "")
    assert toxicity.score_toxicity(df, "text", model).count() == 0
