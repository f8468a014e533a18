"""Groups of papers that cite each other in a circle: strongly connected components.

Papers that cite or are cited by nobody left can't be in a loop and are cut away. Then every paper
learns the smallest id from which citations lead to it. Such an id and the papers that lead back to
it form a loop. What is left starts again. All loops are searched at once, and the passes grow with
the citations that lie between two papers, not with their number.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwise.operators.joins import hot_keys, hot_keys_of, salted_join
from linkwise.session import materialize


def ends_in(links: DataFrame, end: str, papers: DataFrame, hot: Mapping, how: str = "left_semi") -> DataFrame:
    """Links whose ``end`` is (or with left_anti isn't) in ``papers`` (one column of ids).

    ``hot`` has the hot keys of both ends. Those of all links will do for fewer, since no paper gains links.
    """
    return salted_join(links, end, papers.toDF("__id"), "__id", how, hot[end])


def trimmed(links: DataFrame, hot: Mapping) -> DataFrame:
    """Links from papers that are cited to papers that cite, as long as that drops any."""
    n = links.count()
    while n:
        kept = ends_in(links, "a", links.select("b").distinct(), hot)
        links = materialize(ends_in(kept, "b", links.select("a").distinct(), hot), "trimmed-links")
        left = links.count()
        if left == n:
            break
        n = left
    return links


def smallest_before(links: DataFrame) -> DataFrame:
    """``id`` and ``low``, the smallest id from which links lead to it, its own included."""
    nodes = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
    found = materialize(nodes.withColumn("low", F.col("id")), "smallest-before")
    changed = found
    while not changed.isEmpty():
        step = links.join(changed.select(F.col("id").alias("a"), "low"), "a").groupBy(F.col("b").alias("id")).agg(F.min("low").alias("new"))
        found = found.select("id", "low").join(step, "id", "left")
        found = materialize(found.select("id", F.least("low", "new").alias("low"), (F.col("new") < F.col("low")).alias("changed")), "smallest-before")
        changed = found.where("changed")
    return found.select("id", "low")


def leading_back(links: DataFrame, low: DataFrame, hot: Mapping) -> DataFrame:
    """The rows of ``low`` whose id leads to its ``low`` by ``links``."""
    same = salted_join(links, "a", low.toDF("ida", "low"), "ida", "inner", hot["a"])
    same = salted_join(same, "b", low.toDF("idb", "lowb"), "idb", "inner", hot["b"])
    same = materialize(same.where("low = lowb").select("a", "b", "low"), "links-within")
    reached = latest = materialize(low.where("id = low"), "leading-back")
    while not latest.isEmpty():
        new = ends_in(same, "b", latest.select("id"), hot).select(F.col("a").alias("id"), "low").distinct()
        latest = materialize(new.join(reached.select("id"), "id", "left_anti"), "leading-back")
        reached = reached.union(latest)
    return materialize(reached, "loop-members")


def citation_loops(citations: DataFrame, papers: DataFrame) -> DataFrame:
    """``paper_id``, ``loop_id``, ``loop_size`` and ``later_cited`` of every paper that citations lead back to.

    ``citations`` has ``citing_id`` and ``cited_id``; nulls, self-citations and repeats don't count. A loop is named by its
    smallest paper. ``later_cited`` counts papers of the loop that a paper cites though their year in ``papers`` is later.
    """
    all_links = citations.where("citing_id <> cited_id").select(F.col("citing_id").alias("a"), F.col("cited_id").alias("b")).distinct()
    all_links = materialize(all_links, "citation-links")
    hot = hot_keys_of(all_links, ["a", "b"])
    found, links = [], trimmed(all_links, hot)
    while not links.isEmpty():
        loops = leading_back(links, smallest_before(links), hot)
        found.append(loops)
        for end in ("a", "b"):
            links = ends_in(links, end, loops.select("id"), hot, "left_anti")
        links = trimmed(materialize(links, "links-left"), hot)
    none = all_links.select(F.col("a").alias("id"), F.col("b").alias("low")).limit(0)
    loops = materialize(reduce(DataFrame.union, found, none), "loops")
    sizes = loops.groupBy(F.col("low").alias("loop_id")).agg(F.count("*").alias("loop_size")).where("loop_size > 1")
    members = salted_join(loops, "low", sizes, "loop_id", "inner", hot_keys(loops, "low"))
    members = members.join(papers.select(F.col("paper_id").alias("known"), "year"), F.col("id") == F.col("known"), "left")
    members = materialize(members.select("id", "loop_id", "loop_size", "year"), "loop-papers")
    cited = salted_join(all_links, "b", members.select(F.col("id").alias("idb"), F.col("loop_id").alias("loop_b"), F.col("year").alias("year_b")), "idb", "inner", hot["b"])
    later = members.join(cited, F.col("id") == F.col("a")).where("loop_id = loop_b AND year_b > year").groupBy("id").agg(F.count("*").alias("later_cited"))
    out = members.join(later, "id", "left")
    return out.select(F.col("id").alias("paper_id"), "loop_id", "loop_size", F.coalesce("later_cited", F.lit(0)).alias("later_cited"))
