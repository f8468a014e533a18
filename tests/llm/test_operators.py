"""Every corpus operator against a brute-force version, on made-up documents with odd rows among them."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkwise.llm import license_rules, ngram_counts
from linkwise.llm.components import components
from linkwise.llm.jaccard_join import near_duplicates
from linkwise.llm.license_rules import PHRASES, rules, scan_licenses
from linkwise.llm.line_dedup import drop_shared_lines
from linkwise.llm.repetition import longest_repeats, repetition_rules
from linkwise.llm.source_mix import mix_sources, source_targets
from linkwise.llm.substring_dedup import remove_repeats
from linkwise.llm.token_ids import encode
from linkwise.llm.vector_search import nearest_vectors
from tests.llm.corpus import SCHEMA, WORD, documents, lower

ROWS = documents()
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns are named like those that operators add or use.
    return spark.createDataFrame(ROWS, SCHEMA).repartition(5).withColumns({"id": F.lit("x"), "block": F.lit(1), "score": F.lit(2)}).cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_passages(docs):
    counts = Counter()
    words = {i: WORD.findall(text or "") for i, text, *_ in ROWS}
    for w in words.values():
        counts.update(tuple(w[k:k + 35]) for k in range(len(w) - 34))
    got = by_id(remove_repeats(docs, block_bytes=20_000))
    removed = 0
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - 34):
            if counts[tuple(w[k:k + 35])] > 1:
                gone.update(range(k, k + 35))
        removed += len(gone)
        assert got[i]["n_words"] == len(w)
        assert got[i]["kept_text"] == " ".join(x for k, x in enumerate(w) if k not in gone)
        assert {k for s in got[i]["spans"] for k in range(s["start"], s["end"])} == gone
    assert removed > 1000


def test_repeated_rows_and_ids(spark):
    rows = [(1, "a b c x"), (1, "a b c x"), (None, "a b c"), (None, None), (2, "b c")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["kept_text"] for r in remove_repeats(df, window=3).collect()) == ["", "", "", "", "b c"]
    near = {(r["doc_id"], r["n_shingles"]): r["component_id"] for r in near_duplicates(df, width=1).collect()}
    assert near == {(1, 4): 1, (None, 3): 1, (None, 0): None, (2, 2): 2}
    lines = drop_shared_lines(df, min_chars=1, min_docs=2).collect()
    assert Counter((r["doc_id"], r["text"]) for r in lines) == {(1, "a b c x"): 2, (None, "a b c"): 1, (None, ""): 1, (2, "b c"): 1}


@pytest.mark.parametrize("apply", [remove_repeats, near_duplicates, drop_shared_lines, repetition_rules, mix_sources, scan_licenses,
                                   lambda df: encode(df, TOKENIZER)])
def test_empty_tables(docs, apply):
    assert apply(docs.limit(0)).count() == 0


def test_near_duplicates(docs):
    sets = {}
    for i, text, *_ in ROWS:
        w = WORD.findall(lower(text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:  # smallest labels spread until nothing changes
        before = dict(root)
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    got = by_id(near_duplicates(docs, block_bytes=20_000))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), root[i]) for i in sets}
    assert sum(root[i] != i for i in root) > 8


def test_chain_of_near_copies_is_one_group(spark):
    """Neighbours are similar, distant members aren't."""
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[i * 8:i * 8 + 100])) for i in range(30)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["component_id"] for r in got.collect()} == {0}


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40), (40, 50), (7, 7), (None, 3)], "a long, b long")
    got = {r["node"]: r["root"] for r in components(links).collect()}
    assert got == {i: 0 for i in range(1, 21)} | {50: 40}


def test_shared_lines(docs):
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for i, text, *_ in ROWS:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    shared = {k for k, v in holders.items() if len(k) >= 20 and len(v) >= 3}
    got = by_id(drop_shared_lines(docs))
    for i, text, *_ in ROWS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if key(x) not in shared or i == max(holders[key(x)])]
        assert (got[i]["text"], got[i]["n_lines"], got[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert shared and docs.columns == [c for c in drop_shared_lines(docs).columns if c not in ("n_lines", "n_dropped")]


def test_repetition_counts_and_verdict(docs):
    got = by_id(repetition_rules(docs))
    for i, text, *_ in ROWS:
        text = text or ""
        w = WORD.findall(text)
        grams = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        repeated = {k + j for k in range(len(w) - 2) for j in range(3) if grams[tuple(w[k:k + 3])] > 1}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert r["base_failed"] == (len(w) < 50 or 2 * len(repeated) > len(w)) and not (r["kept"] and r["base_failed"])


def test_longest_repeats_by_brute_force():
    for values in (np.random.default_rng(0).integers(0, 3, 200), np.zeros(40, int), np.arange(5), np.zeros(1, int)):
        n, v = len(values), values.tolist()
        want = [0] * n
        for i in range(n):
            for j in range(n):
                k = 0
                while i != j and max(i, j) + k < n and v[i + k] == v[j + k]:
                    k += 1
                want[i] = max(want[i], k)
        assert longest_repeats(values.astype(np.uint64)).tolist() == want


def test_mix_reaches_its_targets(docs):
    mixed = mix_sources(docs).cache()
    size = Counter()
    for _, text, _, source, _ in ROWS:
        size[source] += len(WORD.findall(text or ""))
    order = [*sorted(s for s in size if s), None]
    weight, full, target = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, set(), {}
    while True:
        rest = sum(size.values()) - sum(3 * size[s] for s in full)
        share = sum(weight[s] for s in order if s not in full)
        target = {s: 3 * size[s] if s in full else rest * weight[s] / share for s in order}
        new = {s for s in order if s not in full and target[s] > 3 * size[s]}
        if not new:
            break
        full |= new
    taken = Counter()
    for r in mixed.collect():
        assert 0 <= r["copies"] <= 3 and r["source_size"] == size[r["source"]]
        assert math.isclose(r["target"], target[r["source"]])
        taken[r["source"]] += r["size"] * r["copies"]
    for s in order[:-1]:
        assert abs(taken[s] - target[s]) <= 200  # about half a document
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mix_sources(docs).collect()))


def test_targets_of_empty_sources(spark):
    sizes = spark.createDataFrame([("a", 0), (None, 0)], "source string, source_size long")
    assert {r["target"] for r in source_targets(sizes).collect()} == {0.0}


def test_license_phrases_and_rules(spark, docs):
    rows = [(1, "Licensed under the Apache License, Version 2.0."), (2, "SPDX-License-Identifier: MIT. All rights reserved"),
            (3, "GPL; the GNU General Public License version 3 license"), (4, "mit der Lizenz"), (5, None), (6, "CC-BY cc by")]
    got = by_id(scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i]["labels"] for i in range(1, 7)] == ["apache-2.0", "mit,reserved", "gpl,gpl-3.0", "", "", "cc-by"]
    assert (got[6]["n_base"], got[6]["first_word"], got[6]["last_word"], got[6]["n_words"]) == (2, 0, 2, 4)
    assert got[5]["n_words"] == 0 and got[5]["first_word"] is None and got[5]["score"] == 0
    assert len(rules()) > 200 and set(PHRASES.values()) == {"cc-by", "gpl", "reserved"}
    assert scan_licenses(docs).count() == len(ROWS)


def test_common_notices(spark):
    texts = {"This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by", "licensed under the BSD license": "bsd",
             "License: MIT": "mit", '"license": "MIT"': "mit", "either version 3 of the License, or (at your option) any later version": "gpl",
             "Licensed under either of Apache License, Version 2.0 or MIT license": "apache-2.0,mit",
             "you may not use this file except in compliance with the License.": "apache-2.0",
             "licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License": "cc-by-sa", "a license to kill, with the best of intentions": ""}
    got = by_id(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i]["labels"] for i in range(len(texts))] == list(texts.values())
    assert all((got[i]["score"] > 0) == bool(label) for i, label in enumerate(texts.values()))


def test_plain_phrases_by_brute_force(docs, spark):
    """Made-up texts of few words, so that phrases stand next to each other and repeat."""
    rng = np.random.default_rng(3)
    words = ["cc", "by", "general", "public", "license", "all", "rights", "reserved", "x"]
    rows = [(i, "".join(w + str(rng.choice([" ", "-", "\n", ". "])) for w in rng.choice(words, rng.integers(0, 60)))) for i in range(300)]
    got = by_id(scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    for i, text in rows:
        own = re.findall("[a-z]+", text)
        at = [(k, label) for phrase, label in PHRASES.items() for k in range(len(own)) if own[k:k + len(phrase.split())] == phrase.split()]
        r = got[i]
        assert (r["n_words"], r["n_base"], r["base_labels"]) == (len(own), len(at), ",".join(sorted({label for _, label in at})))
        assert (r["first_word"], r["last_word"]) == ((min(at)[0], max(at)[0]) if at else (None, None))


def test_short_license_names(spark):
    texts = {"Licensed under MIT": "mit", "under the MIT licence": "mit", "SPDX-License-Identifier: 0BSD": "0bsd", "licensed under 0BSD": "0bsd",
             "released under GPL2": "gpl-2.0", "released under the GPLv3.": "gpl-3.0", "licensed under LGPL3": "lgpl-3.0",
             "covered by the LGPLv2.1": "lgpl-2.1", "licensed under Apache2": "apache-2.0", "licensed under the Mozilla Public License v2.0": "mpl-2.0"}
    got = by_id(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i]["labels"] for i in range(len(texts))] == list(texts.values())


def matches(pattern):
    """All texts that a license pattern matches, with one digit for any."""
    part = re.search(r"\(\?:([^()]*)\)(\??)|\[([^]]*)\](\??)|([^(?])(\?)", pattern)
    if not part:
        return {pattern}
    options = part[1].split("|") if part[1] is not None else list(part[3].replace("0-9", "7")) if part[3] else [part[5]]
    options += [""] if part[2] or part[4] or part[6] else []
    return set().union(*(matches(pattern[:part.start()] + o + pattern[part.end():]) for o in options))


def test_keywords_hide_no_license(spark, monkeypatch):
    """Every name of every license in every form, and every signature, is found as if all rules ran on all texts."""
    forms = [sorted(matches(line.split(None, 2)[2])) for line in license_rules.FORMS.strip().splitlines()]
    every, per_form = rules(), len(license_rules.LICENSES.strip().splitlines())
    names = [sorted(matches(r["pattern"][7:-6].removesuffix(" licen[cs]e"))) for r in every[3 * per_form:4 * per_form]]
    texts = [form[i % len(form)].replace("{}", name) for form in forms for i, name in enumerate(n for some in names for n in some)]
    texts += [text for r in every[4 * per_form:] for text in sorted(matches(r["pattern"][7:-6]))]
    df = spark.createDataFrame([(i, f"always {text}") for i, text in enumerate(texts)], "doc_id long, text string").repartition(8)
    gated = by_id(scan_licenses(df))
    monkeypatch.setattr(license_rules, "rules", lambda: [r | {"keywords": [["always"]]} for r in every])
    assert gated == by_id(scan_licenses(df))
    assert all(r["labels"] and r["score"] > 0 for r in gated.values())


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs TOKENIZER_DIR")
def test_token_ids_equal_the_library(spark):
    import random

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    rng = random.Random(1)
    signs = list("ab'sre tdlmv1 2.!,-<|>\n\té́ß…½日 \x1c\x85 ΣAÀ×'S")
    texts = [text for _, text, *_ in ROWS] + ["it's DOGS' !'s", "<|endoftext|>x <|startoftext|>!<|end"]
    texts += ["".join(rng.choice(signs) for _ in range(50)) for _ in range(500)]
    got = by_id(encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), TOKENIZER))
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert bytes(got[i]["ids"]) == np.array(ids, "<u4").tobytes(), text
        assert got[i]["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = {i: v for i, v in enumerate(rng.normal(size=(700, 16)))}
    vectors |= {i: vectors[5] for i in range(700, 760)}  # ties
    rows = [(i, v.tolist()) for i, v in vectors.items()]
    rows += [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16), (1150, [1.0, None] * 8), (1200, [1.0]), (None, [1.0] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest_vectors(df, F.col("id") % 50 == 0, block=300).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    assert set(got) == {i for i in vectors if i % 50 == 0}
    hits = 0
    for q, found in got.items():
        cosine = {i: float((v * vectors[q]).sum() / math.sqrt((v * v).sum() * (vectors[q] ** 2).sum())) for i, v in vectors.items() if i != q}
        best = sorted(cosine, key=lambda i: (-round(cosine[i], 12), i))[:5]
        hits += len({i for i, _ in found} & set(best))
        assert len(found) == 5 and all(math.isclose(s, cosine[i], abs_tol=1e-12) for i, s in found)
    assert hits >= 0.9 * 5 * len(got)
    assert nearest_vectors(df.limit(0), F.col("id") % 50 == 0).count() == 0


def test_counts_through_teams_of_blocks(docs, monkeypatch):
    """Blocks that may send few rows each count the same n-grams through several levels of buckets."""
    plain = by_id(remove_repeats(docs, block_bytes=4_000)), by_id(near_duplicates(docs, block_bytes=4_000))
    monkeypatch.setattr(ngram_counts, "FAN_BITS", 3)
    assert plain == (by_id(remove_repeats(docs, block_bytes=4_000)), by_id(near_duplicates(docs, block_bytes=4_000)))


def test_rows_sent_do_not_grow_with_blocks():
    hashes = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 50_000).astype(np.uint64) * np.uint64(2))
    sent = ngram_counts.in_ranges(hashes, np.ones(len(hashes), int), 7, ngram_counts.FAN_BITS)
    assert sent.num_rows <= 1 << ngram_counts.FAN_BITS
    assert np.array_equal(np.concatenate([ngram_counts.unpack(x) for x in sent["hashes"].to_pylist()]), hashes)


def test_hashes_are_stable():
    from linkwise.llm.words import Batch

    one, two = Batch([b"a bb a", b"", b"bb"]), Batch([b"bb a"])
    assert one.hashes()[[0, 1]].tolist() == two.hashes()[[1, 0]].tolist() and one.n_words.tolist() == [3, 0, 1]
    assert hashlib.sha256(one.hashes().tobytes()).hexdigest() == hashlib.sha256(Batch([b"a bb a", b"", b"bb"]).hashes().tobytes()).hexdigest()


def test_nearest_of_extreme_and_unusual_vectors(spark):
    vectors = {1: [1e200, 1e200], 2: [1e-200, 1.1e-200], 3: [1.0, -1.0], 4: [5e-324, 5e-324], 5: [1.0, 2.0, 3.0], 6: [3.0, 2.0, 1.0], 7: [-1e200, 1e-200], 8: [2.0]}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_vectors(df, F.lit(True), nearest=2).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], round(r["score"], 6)))
    side = round(2.1 / math.sqrt(2 * 2.21), 6)
    assert got[1] == [(4, 1.0), (2, side)] and got[4] == [(1, 1.0), (2, side)] and got[2] == [(1, side), (4, side)]
    assert got[5] == [(6, round(10 / 14, 6))] and got[6] == [(5, round(10 / 14, 6))] and 8 not in got
    assert got[7][0] == (2, round(-1 / math.sqrt(2.21), 6)) and len(got[7]) == 2


def test_mix_keeps_columns_with_clashing_names(docs):
    clashing = docs.select("doc_id", "text", "source", F.lit(7).alias("cutoff"), F.lit(8).alias("rank"))
    mixed = mix_sources(clashing)
    assert mixed.where("cutoff = 7 AND rank = 8").count() == len(ROWS)


def test_encoder_that_forgets_still_encodes(docs, spark, monkeypatch):
    from linkwise.llm import token_ids

    want = {r["doc_id"]: (r["ids"], r["decoded"]) for r in encode(docs, TOKENIZER).collect()}
    texts = [(t or "").encode() for _, t, *_ in ROWS]
    with open(TOKENIZER, encoding="utf-8") as f:
        spec = f.read()
    small, cut = token_ids.Encoder(spec), token_ids.cut_table(spec)
    monkeypatch.setattr(token_ids, "MOST_KEPT", 20_000)
    for (i, *_), text in zip(ROWS, texts, strict=True):
        buf = np.frombuffer(text + b"\n", np.uint8)
        number = small.encode(buf, *token_ids.fragments(buf, cut))
        ids, _ = small.ids.fetch(number)
        assert ids.tobytes() == bytes(want[i][0]), i
