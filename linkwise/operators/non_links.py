"""Non-links for training whose targets are cited about as often as those of the true links.

Papers are grouped by level, the whole part of the base-2 logarithm of one more than their known
citations. For every paper and level as many non-links are drawn as the paper has links there.

Most draws are rejection sampling: a hash names a position in the level, and the paper found there
is taken unless it was drawn already or the pair is known. That needs few draws as long as most of a
level qualifies. Where it doesn't, the level is small next to what the paper already has there, so
it is listed whole and sorted by a hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkwise.operators.joins import hot_keys, salted_join
from linkwise.session import materialize

SEED = 5
#: A level is listed whole if it has at most so many papers for each one wanted or ruled out.
LISTED = 4
#: First draws for each non-link wanted, and for each paper and level besides. Three in four papers or more qualify, so these
#: are enough for nearly all. Their number changes no result.
DRAWS, MORE_DRAWS = 2, 4
#: Parts of a level that are numbered side by side.
PARTS = 4096


def known_links(labelled: DataFrame, papers: DataFrame) -> DataFrame:
    """Distinct links between different papers that both exist."""
    links = labelled.where("label = 1 AND source_id <> target_id").select("source_id", "target_id").distinct()
    for end in ("source_id", "target_id"):
        links = salted_join(links, end, papers.select(F.col("paper_id").alias("known")), "known", "left_semi", hot_keys(links, end))
    return links


def numbered(levels: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Papers with their position in their level, from 0 without gaps, and the number of papers of every level."""
    parts = levels.withColumn("part", F.pmod(F.xxhash64(F.lit(seed), "paper_id"), F.lit(PARTS)))
    counts = parts.groupBy("level", "part").count()  # levels are logarithms, so this table is small
    before = F.sum("count").over(Window.partitionBy("level").orderBy("part")) - F.col("count")
    starts = counts.select("level", "part", before.alias("start"))
    at = F.row_number().over(Window.partitionBy("level", "part").orderBy("paper_id")) - 1
    placed = parts.join(F.broadcast(starts), ["level", "part"]).select("level", (F.col("start") + at).alias("position"), F.col("paper_id").alias("target_id"))
    return placed, counts.groupBy("level").agg(F.sum("count").alias("members"))


def sample_non_links(papers: DataFrame, labelled: DataFrame, others: DataFrame, seed: int = SEED) -> DataFrame:
    """``source_id``, ``target_id`` and ``level`` of non-links, as many for every source and level as it has known links there.

    No pair stands in ``labelled`` (with any label) or in ``others``, and none joins a paper to itself. Every choice of
    targets is equally likely; ``seed`` fixes it. Where fewer papers qualify, all of them are taken.
    """
    links = materialize(known_links(labelled, papers), "known-links")
    cited = links.groupBy(F.col("target_id").alias("cited")).agg(F.count("*").alias("citations"))
    level = F.length(F.bin(1 + F.coalesce("citations", F.lit(0)))) - 1
    levels = materialize(papers.select("paper_id").distinct().join(cited, F.col("paper_id") == F.col("cited"), "left").select("paper_id", level.alias("level")), "citation-levels")
    placed, members = numbered(levels, seed)
    placed = materialize(placed, "numbered-papers")

    ruled_out = labelled.select("source_id", "target_id").union(others.select("source_id", "target_id"))
    ruled_out = materialize(ruled_out.union(papers.select("paper_id", "paper_id")).distinct(), "ruled-out")

    def by_level(pairs: DataFrame, name: str) -> DataFrame:
        at = salted_join(pairs, "target_id", levels, "paper_id", "inner", hot_keys(pairs, "target_id"))
        return at.groupBy("source_id", "level").agg(F.count("*").alias(name))

    wanted = by_level(links, "k").join(by_level(ruled_out, "out"), ["source_id", "level"]).join(F.broadcast(members), "level")
    wanted = materialize(wanted.withColumn("k", F.least("k", F.col("members") - F.col("out"))).where("k > 0"), "wanted-non-links")
    small = F.col("members") <= LISTED * (F.col("k") + F.col("out"))

    def drawn(rows: DataFrame, position: str, draws: str) -> DataFrame:
        """Qualifying papers at drawn positions, in order of the first draw that names them."""
        some = rows.withColumn("draw", F.explode(F.expr(f"sequence(0L, {draws})"))).withColumn("position", F.expr(position))
        found = some.join(placed, ["level", "position"]).join(ruled_out, ["source_id", "target_id"], "left_anti")
        return found.groupBy("source_id", "level", "k", "target_id").agg(F.min("draw").alias("draw"))

    listed = drawn(wanted.where(small), "draw", "members - 1").withColumn("draw", F.xxhash64(F.lit(seed), "source_id", "target_id"))
    first = Window.partitionBy("source_id", "level").orderBy("draw", "target_id")
    taken = [listed.withColumn("n", F.row_number().over(first)).where("n <= k")]
    rest, draws = wanted.where(~small), DRAWS
    while not rest.isEmpty():
        found = drawn(rest, f"pmod(xxhash64({seed}, source_id, level, draw), members)", f"{draws} * k + {MORE_DRAWS}")
        found = materialize(found.withColumn("n", F.row_number().over(first)).where("n <= k"), "drawn-non-links")
        done = found.where("n = k").select("source_id", "level")
        taken.append(found.join(done, ["source_id", "level"], "left_semi"))
        # Those who didn't get enough draw again, more often; their first draws stay the same.
        rest, draws = materialize(rest.join(done, ["source_id", "level"], "left_anti"), "unfinished-non-links"), 4 * draws
    columns = ["source_id", "target_id", "level"]
    out = taken[0].select(columns)
    for more in taken[1:]:
        out = out.union(more.select(columns))
    return out
