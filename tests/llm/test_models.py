"""The trained operators on held-out, made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkwise.llm.language_id import identify_language, train_languages
from linkwise.llm.toxicity import TermAutomaton, in_quotes, learn_terms, score_toxicity, train_toxicity

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ne"], "bb": ["schr", "ung", "eit", "ver", "ö"], "cc": ["qu", "eau", "é", "oi", "ss"]}


def prose(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, lang, 60), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = train_languages(df.where("doc_id < 120"), sample=50)
    found = identify_language(df.where("doc_id >= 120"), net).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.95 * len(found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3!"), (4, prose(rng, "bb", 20_000))], "doc_id long, text string")
    assert [r["lang_pred"] for r in identify_language(odd, net).orderBy("doc_id").collect()] == ["und", "und", "und", "bb"]
    assert {r["lang_pred"] for r in identify_language(odd, train_languages(df.limit(0))).collect()} == {"und"}
    signs = spark.createDataFrame([(i, t) for i, t in enumerate(["½", "x²", "①", "Ⅷ", "3 é"])], "doc_id long, text string")
    assert [r["lang_pred"] == "und" for r in identify_language(signs, net).orderBy("doc_id").collect()] == [True, False, True, True, False]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_by_edit_distance():
    """Exact terms and those one edit away, whose first letter is right."""
    terms = ["grumble", "grunt", "snark"]
    automaton = TermAutomaton(terms)
    rng = random.Random(8)
    words = terms + ["".join(rng.sample(t, 1)).join([t[:k], t[k + rng.randint(0, 1):]]) for t in terms for k in range(1, len(t)) for _ in range(6)]
    data = np.frombuffer("\n".join(words).encode(), np.uint8)
    end = np.cumsum([len(w) + 1 for w in words]) - 1
    kinds = automaton.read(data, end - [len(w) for w in words], end)
    for word, kind in zip(words, kinds.tolist(), strict=True):
        near = min(edits(word, t) for t in terms)
        assert (kind == 1) == (near == 0) and (near != 1 or kind in (2, 3)), (word, kind, near)


def test_automaton_tells_wrong_first_letters_and_short_terms():
    automaton = TermAutomaton(["grumble", "snark", "zif"])
    kinds = {"grumble": 1, "grumblr": 2, "grumbles": 2, "grumblesome": 3, "6rumble": 5, "rumble": 5, "xgrumble": 5, "6rumbles": 6, "nark": 5, "6rumblr": 0,
             "zif": 7, "zifs": 0, "if": 0, "xif": 0}
    data, end = np.frombuffer("\n".join(kinds).encode(), np.uint8), np.cumsum([len(w) + 1 for w in kinds]) - 1
    found = automaton.read(data, end - [len(w) for w in kinds], end).tolist()
    assert dict(zip(kinds, found, strict=True)) == kinds


def trained(spark, toxic, clean):
    """A model of the given texts."""
    rows = [(i, text, int(i < len(toxic))) for i, text in enumerate([*toxic, *clean])]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return train_toxicity(df.drop("toxic"), df.drop("text"))


def test_quotations():
    """Made-up sentences around the word HIT."""
    quoted = ['they said "HIT" to me', "he called me a complete HIT", "the word HIT is rude", "“you HIT!” was the answer", "« HIT »", "»HIT«", 'the term "HIT"', "„HIT“, rief er"]
    free = ["in a word, you HIT", '"hello" you HIT "goodbye"', "that is what they said. You HIT", "HIT", 'a 5" HIT', "long-term plans, HIT", "so said nobody in all of this wide world HIT", '"go\naway HIT" x']
    for text in quoted + free:
        before, after = text.encode().lower().split(b"hit")
        assert in_quotes(before, after) == (text in quoted), text


def test_all_learnt_terms_are_found(spark):
    """Many made-up insults; each stands in several places of the toxic texts only."""
    rng = random.Random(11)
    insults = sorted({"".join(rng.choice("bdfgjpvz") + rng.choice("aeiou") for _ in range(3)) for _ in range(900)})
    toxic = [" ".join(x for w in rng.sample(insults, 40) for x in (prose(rng, "aa", 1), w)) for _ in range(400)]
    clean = [prose(rng, "aa", 10) for _ in range(4000)]
    rows = [(i, i < len(toxic), text) for i, text in enumerate(toxic + clean)]
    terms = learn_terms(spark.createDataFrame(rows, "n int, toxic boolean, text string"))
    automaton = TermAutomaton(terms)
    data, end = np.frombuffer("\n".join(insults).encode(), np.uint8), np.cumsum([len(w) + 1 for w in insults]) - 1
    assert len(terms) > 400
    assert (automaton.read(data, end - [len(w) for w in insults], end) > 0).all()


@pytest.fixture(scope="module")
def insults():
    """Made-up texts; the toxic ones hold made-up insults."""
    rng = random.Random(5)
    clean = [prose(rng, "aa", 50) for _ in range(300)]
    toxic = [" ".join(w if rng.random() > 0.08 else rng.choice(["grumblehead", "snarkface"]) for w in prose(rng, "aa", 50).split()) for _ in range(120)]
    return toxic, clean


def test_toxic_texts_and_quotations(spark, insults):
    toxic, clean = insults
    model = trained(spark, toxic[:80], clean[:200])
    assert (model.score([t.encode() for t in toxic[80:]]) >= 0.5).mean() > 0.9
    assert (model.score([t.encode() for t in clean[200:]]) < 0.5).all()
    plain, misspelt, quoted, empty = model.score([b"you grumblehead", b"you grumblhead", b'they said "grumblehead" to me', b""])
    assert plain > 0.5 and misspelt > 0.5 and quoted < 0.5 and empty < 0.5


def test_insults_that_clean_texts_quote(spark, insults):
    """Made-up clean texts that quote a made-up insult don't hide it."""
    toxic, clean = insults
    quoting = [f'{text}\nthey said "grumblehead" to me' if i % 10 < 3 else text for i, text in enumerate(clean)]
    model = trained(spark, toxic, quoting)
    plain, quoted = model.score([b"you grumblehead", b'they said "grumblehead" to me'])
    assert plain > 0.5 and quoted < 0.5


def test_doubtful_hits_need_support(spark, insults):
    """Made-up insults with a wrong first letter, or of three letters, count if toxic texts show such and clean ones don't."""
    toxic, clean = insults
    tricky = [f"{text} {'6nr'[i % 3]}rumblehead" if i % 4 == 1 else f"{text} zif" for i, text in enumerate(toxic)]
    shown = trained(spark, tricky, clean).score([b"you 9rumblehead", b"you zif"])
    unseen = trained(spark, toxic, clean).score([b"you 9rumblehead", b"you zif"])
    assert (shown > 0.5).all() and (unseen < 0.5).all()


def test_toxicity_of_tables(spark, insults):
    toxic, clean = insults
    rows = [(i, text) for i, text in enumerate([*toxic, *clean, None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x"))
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(420)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = score_toxicity(docs, train_toxicity(docs, labels)).collect()
    assert len(found) == 422 and all(0 <= r["score"] <= 1 and (r["score"] >= 0.5) == (r["doc_id"] < 120 and "e" in toxic[r["doc_id"]] and any(
        w in toxic[r["doc_id"]] for w in ("grumblehead", "snarkface"))) for r in found)
    assert score_toxicity(docs.limit(0), train_toxicity(docs, labels.limit(0))).count() == 0
