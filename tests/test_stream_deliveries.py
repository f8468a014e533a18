"""Pairs of a delivery get the same scores in whatever order its lines arrive, also after a restart."""

from pyspark.sql import functions as F

from linkwise.operators.vocabulary import fit_vocabularies
from linkwise.plans.ingest import ingest_node_lines, ingest_pair_lines
from linkwise.plans.scoring import STORED_MODEL
from linkwise.operators.features import pair_features
from linkwise.sources.tables import SCHEMAS, read_table
from linkwise.streaming.deliveries import delivered_rejects, delivered_scores, stream_deliveries, stream_score_deliveries_job


def expected(spark, folder, scratch):
    """The same scores from whole tables: parse, join and score in one batch."""
    lines = read_table(spark, folder, "run_lines")
    nodes = ingest_node_lines(lines.where(F.col("file").startswith("node_information")), f"{scratch}/nodes", "string").valid(spark)
    pairs = ingest_pair_lines(lines, "testing", f"{scratch}/pairs", id_type="string").valid(spark)
    scored = STORED_MODEL.score(pair_features(pairs, nodes, vocab=fit_vocabularies(read_table(spark, folder, "papers"))))
    return rows(scored)


def rows(scored):
    return sorted((r["file"], r["line_no"], r["source_id"], r["target_id"], round(r["score"], 12), r["prediction"]) for r in scored.collect())


def test_late_papers_complete_their_pairs(spark, sf001, scratch):
    lines = read_table(spark, sf001, "run_lines").where(F.col("file").startswith("node") | F.col("file").startswith("testing"))
    node = F.col("file").startswith("node")
    half = F.pmod(F.xxhash64("file", "line_no"), F.lit(2)) == 0
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    vocab = fit_vocabularies(read_table(spark, sf001, "papers"))
    seen = []
    # Pairs first, then their papers in two parts; the stream stops and starts again after each.
    for i, part in enumerate((~node, node & half, node & ~half)):
        lines.where(part).coalesce(1).write.parquet(f"{landing}/part_{i}")
        stream = spark.readStream.schema(SCHEMAS["run_lines"]).option("recursiveFileLookup", "true").parquet(landing)
        stream_deliveries(stream, vocab, STORED_MODEL, out)
        seen.append(delivered_scores(spark, out).count())
    want = expected(spark, sf001, scratch)
    assert seen[0] == 0 < seen[1] < seen[2] == len(want)
    assert rows(delivered_scores(spark, out)) == want
    assert {r["reason"] for r in delivered_rejects(spark, out).collect()} >= {"field_count", "bad_year"}


def test_one_batch_gives_the_same(spark, sf001, scratch):
    assert rows(stream_score_deliveries_job(spark, sf001)) == expected(spark, sf001, scratch)
