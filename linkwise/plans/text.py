"""Text jobs over the papers table: tokens, cleaning, term statistics, vocabularies, vectors.

Each job takes a session and the folder holding the tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
the tables registered as views; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwise.functions.text import normalize_text, tokenize
from linkwise.functions.vectors import vector_terms, vector_tokens
from linkwise.operators.sketches import distinct_terms_estimate, frequent_terms
from linkwise.operators.topk import collect_bounded
from linkwise.operators.vectors import count_vectors_long, drop_empty_vectors, paper_vectors
from linkwise.operators.vocabulary import fit_vocabularies, term_statistics as _term_statistics, vocabulary_of
from linkwise.sources.tables import read_table

MIN_DF = 10
VOCAB_SIZE = 1000
MAX_STOPWORDS = 100_000

# The feature tokenizer on a text expression {x}: lowercase, drop trailing
# separators, split at each of space, tab, newline, vertical tab, form feed and
# carriage return; '' gives [''], separators only or null give [].
TOKENS_SQL = (
    "CASE WHEN {x} IS NULL THEN []::VARCHAR[] "
    "WHEN {x} = '' THEN [''] "
    "WHEN regexp_full_match({x}, '[ \\t\\n\\x0B\\f\\r]+') THEN []::VARCHAR[] "
    "ELSE string_split_regex(regexp_replace(lower({x}), '[ \\t\\n\\x0B\\f\\r]+$', ''), '[ \\t\\n\\x0B\\f\\r]') END"
)


def tokens_sql(expr: str) -> str:
    return TOKENS_SQL.replace("{x}", expr)


TOKENIZE_PAPERS_SQL = f"""
SELECT paper_id, {tokens_sql('title')} AS title_tokens, {tokens_sql('abstract')} AS abstract_tokens FROM papers
"""

# Per (field, term): total occurrences and number of papers holding the term.
TERM_STATISTICS_SQL = f"""
WITH tok AS (
  SELECT paper_id, 'title' AS field, {tokens_sql('title')} AS toks FROM papers
  UNION ALL
  SELECT paper_id, 'abstract' AS field, {tokens_sql('abstract')} AS toks FROM papers
), occ AS (SELECT paper_id, field, unnest(toks) AS term FROM tok)
SELECT field, term, count(*)::BIGINT AS term_count, count(DISTINCT paper_id)::BIGINT AS doc_freq
FROM occ GROUP BY field, term
"""

# Shared vocabularies of both fields: doc_freq >= 10, first 1000 by term_count desc, term asc.
VOCABULARIES_SQL = f"""
SELECT field, (row_number() OVER (PARTITION BY field ORDER BY term_count DESC, term) - 1)::INTEGER AS idx,
       term, term_count, doc_freq
FROM ({TERM_STATISTICS_SQL}) s WHERE doc_freq >= 10
QUALIFY idx < 1000
"""

TITLE_VOCABULARY_SQL = f"SELECT idx, term, term_count, doc_freq FROM ({VOCABULARIES_SQL}) v WHERE field = 'title'"
ABSTRACT_VOCABULARY_SQL = f"SELECT idx, term, term_count, doc_freq FROM ({VOCABULARIES_SQL}) v WHERE field = 'abstract'"

# Long-form count vectors over the shared vocabularies.
COUNT_VECTORS_SQL = f"""
WITH tok AS (
  SELECT paper_id, 'title' AS field, unnest({tokens_sql('title')}) AS term FROM papers
  UNION ALL
  SELECT paper_id, 'abstract' AS field, unnest({tokens_sql('abstract')}) AS term FROM papers
), vocab AS ({VOCABULARIES_SQL})
SELECT t.paper_id, t.field, v.idx, count(*)::BIGINT AS n
FROM tok t JOIN vocab v ON v.field = t.field AND v.term = t.term
GROUP BY t.paper_id, t.field, v.idx
"""

NONEMPTY_TITLE_VECTORS_SQL = f"""
SELECT paper_id, count(*)::INTEGER AS n_terms, sum(n)::BIGINT AS n_tokens
FROM ({COUNT_VECTORS_SQL}) cv WHERE field = 'title' GROUP BY paper_id
"""


# Abstract cleaning: words are runs of letters, digits and dashes; end dashes and
# stopwords dropped; joined by single spaces.
NORMALIZE_ABSTRACTS_SQL = """
WITH sw AS (SELECT list(lower(word)) AS stop FROM stopwords)
SELECT paper_id,
       CASE WHEN abstract IS NULL THEN NULL ELSE array_to_string(list_filter(
         list_transform(regexp_extract_all(lower(abstract), '[\\p{L}\\p{N}-]+'),
                        lambda w: regexp_replace(w, '^-+|-+$', '', 'g')),
         lambda w: w <> '' AND NOT list_contains(sw.stop, w)), ' ') END AS abstract_clean
FROM papers, sw
"""


def _papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "papers")


def tokenize_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paper's title and abstract split into lowercase tokens by the feature rule."""
    papers = _papers(spark, tables_dir)
    return papers.select("paper_id", tokenize("title").alias("title_tokens"),
                         tokenize("abstract").alias("abstract_tokens"))


def stopword_list(spark: SparkSession, tables_dir: str) -> list[str]:
    """The stopword table as a list; it is a fixed list and must stay small."""
    rows = collect_bounded(read_table(spark, tables_dir, "stopwords").where(F.col("word").isNotNull()),
                           MAX_STOPWORDS, "stopword list")
    return [r["word"] for r in rows]


def normalize_abstracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw abstracts cleaned to lowercase words without stopwords or punctuation."""
    papers = _papers(spark, tables_dir)
    stop = stopword_list(spark, tables_dir)
    return papers.select("paper_id", normalize_text("abstract", stop).alias("abstract_clean"))


def term_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total occurrences and document frequency of every title and abstract term."""
    return _term_statistics(_papers(spark, tables_dir)).select("field", "term", "term_count", "doc_freq")


def title_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared title vocabulary fitted on papers (min_df 10, 1,000 terms)."""
    vocab = fit_vocabularies(_papers(spark, tables_dir), MIN_DF, VOCAB_SIZE, fields=("title",))
    return vocabulary_of(vocab, "title")


def abstract_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared abstract vocabulary fitted on papers (min_df 10, 1,000 terms)."""
    vocab = fit_vocabularies(_papers(spark, tables_dir), MIN_DF, VOCAB_SIZE, fields=("abstract",))
    return vocabulary_of(vocab, "abstract")


def count_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw term counts of each paper's title and abstract over the shared vocabularies.

    The result is the job's own output, so it stays a lazy plan: papers are
    tokenized once for the vocabulary fit and once more while counting, rather
    than writing and re-reading an output-sized table. Only the fit shuffles.
    """
    papers = _papers(spark, tables_dir)
    vocab = fit_vocabularies(papers, MIN_DF, VOCAB_SIZE)
    return count_vectors_long(papers, vocab).select("paper_id", "field", F.col("idx").cast("int"),
                                                     F.col("n").cast("bigint"))


def nonempty_title_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers whose title count vector has at least one non-zero entry."""
    papers = _papers(spark, tables_dir)
    vocab = fit_vocabularies(papers, MIN_DF, VOCAB_SIZE, fields=("title",))
    vectors = paper_vectors(papers, vocab, fields=("title",), keep=())
    return (drop_empty_vectors(vectors, "title_vec")
            .select("paper_id", vector_terms("title_vec").cast("int").alias("n_terms"),
                    vector_tokens("title_vec").cast("bigint").alias("n_tokens")))


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct title and abstract terms, from a mergeable sketch."""
    return distinct_terms_estimate(_papers(spark, tables_dir))


def approx_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent abstract terms (support 0.1% of tokens) with counts over by at most 0.05%."""
    terms = _papers(spark, tables_dir).select(F.explode(tokenize("abstract")).alias("term"))
    return frequent_terms(terms, "term", support=0.001)
