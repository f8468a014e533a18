"""Run one job over a table folder and write its result as Parquet.

    python -m linkwise <job> <tables_dir> <output_dir> [--master local[*]]
    python -m linkwise predict_files <files_dir> <output_dir>
    python -m linkwise --list

``predict_files`` takes a folder with node-information, training, testing and
ground-truth files instead of tables, and writes predictions as CSV, the model,
both F1 curves and the quarantined lines into the output folder.

Outputs of jobs that write side tables (models, curves, predictions,
quarantines) go under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from linkwise.plans import (
    backtest,
    delivery,
    evidence,
    features,
    ingest,
    joins,
    matching,
    quality,
    sampling,
    scoring,
    selection,
    text,
    training,
)
from linkwise.streaming import deliveries
from linkwise.streaming import jobs as streaming

JOBS = {
    "ingest_node_file": ingest.ingest_node_file,
    "node_file_rejects": ingest.node_file_rejects,
    "ingest_labelled_pairs": ingest.ingest_labelled_pairs,
    "ingest_candidate_pairs": ingest.ingest_candidate_pairs,
    "ingest_ground_truth": ingest.ingest_ground_truth,
    "pair_file_rejects": ingest.pair_file_rejects,
    "validate_papers": quality.validate_papers,
    "validate_training_pairs": quality.validate_training_pairs,
    "missing_endpoints": quality.missing_endpoints,
    "outer_join_source": joins.outer_join_source,
    "outer_join_target": joins.outer_join_target,
    "enrich_source_first": joins.enrich_source_first,
    "enrich_target_first": joins.enrich_target_first,
    "tokenize_papers": text.tokenize_papers,
    "normalize_abstracts": text.normalize_abstracts,
    "term_statistics": text.term_statistics,
    "title_vocabulary": text.title_vocabulary,
    "abstract_vocabulary": text.abstract_vocabulary,
    "vocabulary_per_side": features.vocabulary_per_side,
    "count_vectors": text.count_vectors,
    "nonempty_title_vectors": text.nonempty_title_vectors,
    "approx_distinct_terms": text.approx_distinct_terms,
    "approx_term_counts": text.approx_term_counts,
    "pair_features": features.pair_features,
    "candidate_pair_features": features.candidate_pair_features,
    "pair_features_per_side": features.pair_features_per_side,
    "candidate_pair_features_per_side": features.candidate_pair_features_per_side,
    "feature_summary": features.feature_summary,
    "penalty_check": features.penalty_check,
    "link_rate_by_year_gap": features.link_rate_by_year_gap,
    "score_pairs": scoring.score_pairs,
    "score_candidates": scoring.score_candidates,
    "label_candidates": scoring.label_candidates,
    "f1_by_threshold": scoring.f1_by_threshold,
    "test_f1_by_threshold": scoring.test_f1_by_threshold,
    "best_f1_threshold": scoring.best_f1_threshold,
    "approx_f1_curve": scoring.approx_f1_curve,
    "roc_auc": scoring.roc_auc_by_split,
    "pr_auc": scoring.pr_auc_by_split,
    "ground_truth_accuracy": scoring.ground_truth_accuracy,
    "approx_score_quantiles": scoring.approx_score_quantiles,
    "write_predictions": scoring.write_predictions,
    "write_predictions_only": scoring.write_single_column_predictions,
    "fit_link_model": training.fit_link_model,
    "fit_link_model_ten_iterations": training.fit_link_model_ten_iterations,
    "predict_links": training.predict_links,
    "predict_links_per_side": training.predict_links_per_side,
    "f1_by_threshold_per_side": training.f1_by_threshold_per_side,
    "predict_links_from_files": delivery.predict_links_from_files,
    "author_overlap_features": evidence.author_overlap_features,
    "neighbour_features": evidence.neighbour_features,
    "suggest_citations": evidence.suggest_citations,
    "evidence_as_of_year": evidence.evidence_as_of_year,
    "research_communities": evidence.research_communities,
    "match_new_papers": matching.match_new_papers,
    "backtest_link_model": backtest.backtest_link_model,
    "sample_hard_non_links": sampling.sample_hard_non_links,
    "accuracy_intervals": scoring.accuracy_intervals,
    "citation_loops": quality.citation_loops,
    "stream_score_deliveries": deliveries.stream_score_deliveries_job,
    "select_link_model": selection.select_link_model,
    "stream_ingest_node_file": streaming.stream_ingest_node_file_job,
    "stream_vocabulary_counts": streaming.stream_vocabulary_counts_job,
    "stream_candidate_features": streaming.stream_candidate_features_job,
    "stream_score_candidates": streaming.stream_score_candidates_job,
    "stream_ground_truth_accuracy": streaming.stream_ground_truth_accuracy_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linkwise", description="Run one link-prediction job.")
    parser.add_argument("job", nargs="?", choices=sorted([*JOBS, "predict_files"]))
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, job in sorted(JOBS.items()):
            print(f"{name}: {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.tables_dir and args.output_dir):
        parser.error("job, tables_dir and output_dir are required")
    from pyspark.sql import SparkSession

    from linkwise.session import RECOMMENDED_CONF, drop_materialized

    builder = SparkSession.builder.appName(f"linkwise-{args.job}").config("spark.ui.enabled", "false")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    try:
        if args.job == "predict_files":
            delivery.predict_files(spark, args.tables_dir, args.output_dir)
        else:
            JOBS[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)
    finally:
        drop_materialized(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
