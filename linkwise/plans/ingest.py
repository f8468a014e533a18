"""Ingest jobs for delivered node-information and pair files.

Each ingest parses its lines once and writes one table partitioned by status:
the ``status=valid`` folder is the table of typed rows and the ``status=reject``
folder the quarantine (raw line and reason), under a fresh folder of the work
folder. The jobs return the rows as written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkwise.session import new_output_path
from linkwise.sources.lines import NODE_COLUMNS, parse_all_pair_lines, parse_node_lines, parse_pair_lines, rejects
from linkwise.sources.tables import read_table

# Whitespace of any Unicode kind, for the reference SQL (RE2 syntax).
_WS = "[\\s\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def _pair_sql(prefix: str, sep: str, counts: str, label: str, comment: str = "") -> str:
    skip = f"regexp_full_match(t, '{_WS}*')" + (f" OR starts_with(t, '{comment}')" if comment else "")
    return f"""
WITH l AS (SELECT file, line_no, line, regexp_replace(line, '\\r$', '') AS t FROM pair_lines
           WHERE starts_with(file, '{prefix}')),
f AS (SELECT *, string_split(t, '{sep}') AS p FROM l WHERE NOT ({skip})),
v AS (SELECT file, line_no, line, len(p) AS n,
             TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(p[1], '^{_WS}+|{_WS}+$', '', 'g'), '[+-]?[0-9]+')
                      THEN regexp_replace(p[1], '^{_WS}+|{_WS}+$', '', 'g') END AS BIGINT) AS id1,
             TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(p[2], '^{_WS}+|{_WS}+$', '', 'g'), '[+-]?[0-9]+')
                      THEN regexp_replace(p[2], '^{_WS}+|{_WS}+$', '', 'g') END AS BIGINT) AS id2,
             {label} AS label_text
      FROM f),
c AS (SELECT *, TRY_CAST(CASE WHEN regexp_full_match(trim(label_text), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                              THEN regexp_replace(label_text, '^{_WS}+|{_WS}+$', '', 'g') END AS DECIMAL(38,18)) AS lv
      FROM v)
SELECT file, line_no, line, id1, id2,
       CASE WHEN lv IN (0, 1) THEN lv::DOUBLE END AS label,
       CASE WHEN n NOT IN ({counts}) THEN 'field_count'
            WHEN id1 IS NULL OR id2 IS NULL THEN 'bad_id'
            WHEN label_text IS NOT NULL AND (lv IS NULL OR lv NOT IN (0, 1)) THEN 'bad_label' END AS reason
FROM c
"""


TRAINING_LINES_SQL = _pair_sql("training_set", ",", "3", "CASE WHEN len(p) >= 3 THEN p[3] END")
TESTING_LINES_SQL = _pair_sql("testing_set", ",", "2, 3", "CASE WHEN len(p) >= 3 THEN p[3] END")
GROUND_TRUTH_LINES_SQL = _pair_sql("ground_truth", "\t", "2", "NULL", comment="#")

INGEST_LABELLED_PAIRS_SQL = f"""
SELECT file, line_no, id1 AS source_id, id2 AS target_id, label FROM ({TRAINING_LINES_SQL}) x WHERE reason IS NULL
"""
INGEST_CANDIDATE_PAIRS_SQL = f"""
SELECT file, line_no, id1 AS source_id, id2 AS target_id, label FROM ({TESTING_LINES_SQL}) x WHERE reason IS NULL
"""
INGEST_GROUND_TRUTH_SQL = f"""
SELECT file, line_no, id1 AS citing_id, id2 AS cited_id FROM ({GROUND_TRUTH_LINES_SQL}) x WHERE reason IS NULL
"""
PAIR_FILE_REJECTS_SQL = f"""
SELECT file, line_no, line, reason FROM ({TRAINING_LINES_SQL}) a WHERE reason IS NOT NULL
UNION ALL SELECT file, line_no, line, reason FROM ({TESTING_LINES_SQL}) b WHERE reason IS NOT NULL
UNION ALL SELECT file, line_no, line, reason FROM ({GROUND_TRUTH_LINES_SQL}) c WHERE reason IS NOT NULL
"""


def _trimmed(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _integer(x: str, type_: str) -> str:
    return f"TRY_CAST(CASE WHEN regexp_full_match({_trimmed(x)}, '[+-]?[0-9]+') THEN {_trimmed(x)} END AS {type_})"


# Node lines split at ';' outside double quotes (a field is a run of quoted
# strings and other characters), quotes removed from quoted fields, then
# classified as valid or rejected with the first reason that applies.
NODE_LINES_SQL = f"""
WITH l AS (SELECT file, line_no, line, regexp_replace(line, '\r$', '') AS t FROM node_lines),
f AS (SELECT *, list_transform(regexp_extract_all(t || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
                   lambda x: CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS p
      FROM l WHERE NOT regexp_full_match(t, '{_WS}*')),
v AS (SELECT file, line_no, line, p, len(p) AS n, {_integer('p[1]', 'BIGINT')} AS paper_id,
             {_integer('p[2]', 'INTEGER')} AS year FROM f)
SELECT file, line_no, line, paper_id, year, nullif(p[3], '') AS title, nullif(p[4], '') AS authors,
       nullif(p[5], '') AS journal, nullif(p[6], '') AS abstract,
       CASE WHEN n <> 6 THEN 'field_count' WHEN paper_id IS NULL THEN 'bad_id'
            WHEN year IS NULL THEN 'bad_year' END AS reason
FROM v
"""
INGEST_NODE_FILE_SQL = f"""
SELECT file, line_no, paper_id, year, title, authors, journal, abstract FROM ({NODE_LINES_SQL}) x WHERE reason IS NULL
"""
NODE_FILE_REJECTS_SQL = f"""
SELECT file, line_no, line, reason FROM ({NODE_LINES_SQL}) x WHERE reason IS NOT NULL
"""


@dataclass
class Ingested:
    """Where an ingest wrote its valid rows and its quarantine, with their columns."""

    path: str
    valid_schema: T.StructType

    def valid(self, spark: SparkSession) -> DataFrame:
        return _read_part(spark, self.path, "valid", self.valid_schema)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return _read_part(spark, self.path, "reject", QUARANTINE_SCHEMA)


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
])


def _read_part(spark: SparkSession, path: str, status: str, schema: T.StructType) -> DataFrame:
    """The rows of one status in a classified table; empty if no line had it. A missing table is an error."""
    full = T.StructType([*schema, T.StructField("status", T.StringType())])
    return spark.read.schema(full).parquet(path).where(F.col("status") == status).drop("status")


def write_classified(parsed: DataFrame, typed: list[str], output_dir: str) -> Ingested:
    """Write valid and rejected lines in one pass, as the two ``status`` partitions of one table.

    Valid rows keep their typed columns (the raw line is dropped); rejected rows
    keep the raw line and the reason. Blank and comment lines are not written.
    """
    valid = F.col("status") == "valid"
    out = parsed.where(F.col("status").isin("valid", "reject")).select(
        "file", "line_no", *[F.when(valid, F.col(c)).alias(c) for c in typed],
        F.when(~valid, F.col("line")).alias("line"), "reason", "status")
    out.write.mode("errorifexists").partitionBy("status").parquet(output_dir)
    schema = T.StructType([f for f in out.schema.fields if f.name not in ("line", "reason", "status")])
    return Ingested(output_dir, schema)


def ingest_node_lines(lines: DataFrame, output_dir: str, id_type: str = "bigint") -> Ingested:
    """Parse node-information lines once; write valid papers and quarantined lines under ``output_dir``."""
    return write_classified(parse_node_lines(lines, id_type), list(NODE_COLUMNS), output_dir)


def ingest_pair_lines(lines: DataFrame, kind: str, output_dir: str, sep: str | None = None,
                      comment: str | None = None, id_type: str = "bigint") -> Ingested:
    """Parse one kind of pair file once; write valid pairs and quarantined lines under ``output_dir``."""
    parsed = parse_pair_lines(lines, kind, sep, comment, id_type)
    if kind == "ground_truth":
        parsed = parsed.withColumnsRenamed({"id1": "citing_id", "id2": "cited_id"})
        typed = ["citing_id", "cited_id"]
    else:
        parsed = parsed.withColumnsRenamed({"id1": "source_id", "id2": "target_id"})
        typed = ["source_id", "target_id", "label"]
    return write_classified(parsed, typed, f"{output_dir}/{kind}")


def ingest_node_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed paper rows from delivered node-information lines (invalid lines go to quarantine)."""
    out = ingest_node_lines(read_table(spark, tables_dir, "node_lines"), new_output_path(spark, "node-ingest"))
    return out.valid(spark)


def node_file_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The node-information lines the ingest sets aside, with the reason for each."""
    out = ingest_node_lines(read_table(spark, tables_dir, "node_lines"), new_output_path(spark, "node-ingest"))
    return out.quarantine(spark)


def _pairs(spark: SparkSession, tables_dir: str, kind: str) -> Ingested:
    return ingest_pair_lines(read_table(spark, tables_dir, "pair_lines"), kind,
                             new_output_path(spark, f"pair-ingest-{kind}"))


def ingest_labelled_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed labelled pairs from delivered training-pair lines."""
    return _pairs(spark, tables_dir, "training").valid(spark)


def ingest_candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed candidate pairs (optional label) from delivered testing-pair lines."""
    return _pairs(spark, tables_dir, "testing").valid(spark)


def ingest_ground_truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed citation rows from delivered ground-truth edge lists, comments skipped."""
    return _pairs(spark, tables_dir, "ground_truth").valid(spark)


def pair_file_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invalid lines of all delivered pair files, with the reason for each."""
    return rejects(parse_all_pair_lines(read_table(spark, tables_dir, "pair_lines")))
