"""Citation loops, hard non-links and error bars: against plain searches, counts and resampling on small and odd tables."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from linkwise.operators import non_links
from linkwise.operators.bootstrap import accuracy_intervals
from linkwise.operators.loops import citation_loops
from linkwise.operators.non_links import sample_non_links
from linkwise.plans import quality, sampling
from linkwise.sources.tables import read_table


def reachable(links, start):
    seen, todo = {start}, [start]
    while todo:
        for v in links[todo.pop()] - seen:
            seen.add(v)
            todo.append(v)
    return seen


def plain_loops(citations, years):
    links, back = defaultdict(set), defaultdict(set)
    for a, b in citations:
        if a is not None and b is not None and a != b:
            links[a].add(b)
            back[b].add(a)
    out, done = set(), set()
    for i in sorted({*links, *back}):
        if i not in done:
            loop = reachable(links, i) & reachable(back, i)
            done |= loop
            if len(loop) > 1:
                later = lambda p: sum(1 for q in links[p] & loop if None not in (years.get(p), years.get(q)) and years[q] > years[p])
                out |= {(p, i, len(loop), later(p)) for p in loop}
    return out


def test_loops_of_random_networks(spark):
    rng = random.Random(3)
    links = [(rng.randrange(150), rng.randrange(150)) for _ in range(190)]
    links += [(1000 + i, 1000 + (i + 1) % 9) for i in range(9)] + [(1005, 5), (2000, 2001), (2001, 2002), (2001, 2000), (3000, 3000), (None, 4), (7, None)]
    links += [(4000 + i, 4001 + i) for i in range(6)] + links[:40]
    years = {i: rng.choice([None, 1999, 2000, 2001]) for i in [*range(0, 150, 2), *range(1000, 1009), 2000]}
    found = citation_loops(spark.createDataFrame(links, "citing_id long, cited_id long"), spark.createDataFrame(list(years.items()), "paper_id long, year int"))
    want = plain_loops(links, years)
    rows = found.collect()
    assert len({r[1] for r in want}) == 3 and len(rows) == len(want) and set(map(tuple, rows)) == want
    assert citation_loops(spark.createDataFrame([(1, 2)], "citing_id long, cited_id long"), spark.createDataFrame([], "paper_id long, year int")).count() == 0


def test_loops_of_the_network(spark, sf001):
    links = [tuple(r) for r in read_table(spark, sf001, "citations").select("citing_id", "cited_id").collect()]
    years = dict(map(tuple, read_table(spark, sf001, "papers").select("paper_id", "year").collect()))
    assert set(map(tuple, quality.citation_loops(spark, sf001).collect())) == plain_loops(links, years)


def check_non_links(papers, train, test, drawn):
    known = {(a, b) for a, b, label in train if label == 1 and a != b and a in papers and b in papers}
    cited = Counter(b for _, b in known)
    level = {p: (1 + cited[p]).bit_length() - 1 for p in papers}
    ruled_out = {(a, b) for a, b, *_ in [*train, *test]}
    members = Counter(level.values())
    want = Counter((a, level[b]) for a, b in known)
    out = Counter((a, level[b]) for a, b in ruled_out if b in papers)
    for a, n in list(want):
        own = level[a] == n and (a, a) not in ruled_out
        want[a, n] = min(want[a, n], members[n] - out[a, n] - own)
    assert len({r[:2] for r in drawn}) == len(drawn) and not {r[:2] for r in drawn} & ruled_out
    assert all(level[b] == n and a != b for a, b, n in drawn)
    assert Counter((a, n) for a, _, n in drawn) == +want


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_non_links_match_in_number_and_level(spark, data_root, which):
    folder = str(data_root / which)
    rows = lambda name, *cols: [tuple(r) for r in read_table(spark, folder, name).select(*cols).collect()]
    drawn = list(map(tuple, sampling.sample_hard_non_links(spark, folder).collect()))
    check_non_links({p for p, in rows("papers", "paper_id")}, rows("train_pairs", "source_id", "target_id", "label"), rows("test_pairs", "source_id", "target_id"), drawn)


def test_seeds_and_even_chances(spark):
    papers = {*range(400)}
    train = [(a, 200 + (7 * a + 13 * b) % 150, 1) for a in range(100) for b in range(a % 5)] + [(0, b, None) for b in range(300)]
    tables = (spark.createDataFrame([(p,) for p in papers], "paper_id long"), spark.createDataFrame(train, "source_id long, target_id long, label int"),
              spark.createDataFrame([(1, 2)], "source_id long, target_id long"))
    draws = [sorted(map(tuple, sample_non_links(*tables, seed=s).collect())) for s in (1, 1, 2)]
    assert draws[0] == draws[1] != draws[2]
    for drawn in draws:
        check_non_links(papers, train, [(1, 2)], drawn)


def test_few_draws_choose_what_many_do(spark, monkeypatch):
    papers = spark.range(600).toDF("paper_id")
    train = spark.createDataFrame([(a, 500 + b, 1) for a in range(60) for b in range(a % 4)], "source_id long, target_id long, label int")
    found = []
    for draws in ((non_links.DRAWS, non_links.MORE_DRAWS), (9, 40)):
        monkeypatch.setattr(non_links, "DRAWS", draws[0])
        monkeypatch.setattr(non_links, "MORE_DRAWS", draws[1])
        found.append(sorted(map(tuple, sample_non_links(papers, train, train.limit(0)).collect())))
    assert found[0] and found[0] == found[1]


def test_intervals_cover_what_resampling_gives(spark):
    rng = np.random.default_rng(4)
    groups = [(g, int(rng.random() < p), int(rng.random() < 0.5)) for g, p in enumerate(rng.beta(2, 2, 150)) for _ in range(rng.integers(1, 12))]
    rows = [(g, float(y if right else 1 - y), y) for g, right, y in groups]
    df = spark.createDataFrame([*rows, (1, None, 1), (2, 1.0, None)], "source_id long, prediction double, label int")
    found = {r["metric"]: r for r in accuracy_intervals(df).collect()}
    assert sorted(map(tuple, found.values())) == sorted(map(tuple, accuracy_intervals(df.repartition(7)).collect()))
    g, p, y = np.array(rows).T
    sums = np.array([[(g == i).sum(), ((g == i) & (p == y)).sum(), ((g == i) & (p == 1) & (y == 1)).sum(), p[g == i].sum() + y[g == i].sum()] for i in range(150)])
    n, right, hits, positives = (rng.poisson(1, (40_000, 150)) @ sums).T
    for name, value, whole in (("accuracy", right / n, (p == y).mean()), ("f1", 2 * hits / positives, 2 * (p * y).sum() / (p.sum() + y.sum()))):
        r = found[name]
        assert r["value"] == pytest.approx(whole)
        assert (value < r["low"]).mean() <= 0.04 and (value <= r["low"]).mean() >= 0.01
        assert (value > r["high"]).mean() <= 0.04 and (value >= r["high"]).mean() >= 0.01
    assert [tuple(r)[1:] for r in accuracy_intervals(df.limit(0)).collect()] == [(None, None, None)] * 2


def test_frequent_papers_are_counted_once_for_all_passes(spark, monkeypatch):
    from linkwise.operators import loops

    counted, count = [], loops.hot_keys
    monkeypatch.setattr(loops, "hot_keys", lambda df, key: counted.append(key) or count(df, key))
    cited = spark.createDataFrame([(1, 2), (2, 1), (2, 3)], "citing_id long, cited_id long")
    papers = spark.createDataFrame([(1, 2000), (2, 2001)], "paper_id long, year int")
    found = loops.citation_loops(cited, papers).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 2, 1), (2, 1, 2, 0)]
    assert counted == ["low"]
