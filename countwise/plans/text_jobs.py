"""Word-count jobs over ``text_lines`` (lines of large files) and ``text_files`` (small files, whole).

Rows of ``text_lines`` that are equal in ``(file_id, line_no)`` are repeated
deliveries of one line. Every job derives the narrow values it needs (token
count, flags, length) before de-duplicating, so the shuffle that removes copies
moves a few longs per line, never the text, unless the job needs the text.

Each job has a transform taking DataFrames and a ``run_*`` function taking a
session and the folder holding the tables. Reference SQL for DuckDB, over views
named after the tables, sits next to the jobs it checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwise.functions import text as tx
from countwise.functions.timefn import hour_of
from countwise.operators.basic import one_per_key, top_k
from countwise.operators.ordered import carry_forward, chunk_of, running_totals, whole_table_totals
from countwise.operators.sessions import session_buckets, sessions_of
from countwise.operators.sinks import write_table
from countwise.session import run_dir
from countwise.sources.tables import read_table

LINE_KEY = ["file_id", "line_no"]

# DuckDB forms of the token and sentence rules, used by the reference SQL below.
TOKENS_SQL = ("CASE WHEN {s} = '' THEN 1 WHEN rtrim({s}, ' ') = '' THEN 0 "
              "ELSE strlen(rtrim({s}, ' ')) - strlen(replace(rtrim({s}, ' '), ' ', '')) + 1 END")
SENTENCES_SQL = ("CASE WHEN {s} = '' THEN [''] WHEN regexp_replace({s}, '(\\. )+$', '') = '' "
                 "THEN []::VARCHAR[] ELSE string_split(regexp_replace({s}, '(\\. )+$', ''), '. ') END")


def _tok(s: str) -> str:
    return TOKENS_SQL.format(s=s)


DISTINCT_LINES_SQL = "(SELECT DISTINCT file_id, line_no, line, loaded_at FROM text_lines)"


# ---------------------------------------------------------------- token counts

def line_tokens(lines: DataFrame) -> DataFrame:
    """One row per distinct line: ``file_id, line_no, n_words``."""
    return one_per_key(lines, LINE_KEY, tx.tokens("line").alias("n_words"))


def corpus_word_count(lines: DataFrame) -> DataFrame:
    """One row ``(n_lines, total_words)`` over every distinct line; 0 and 0 on empty input."""
    return line_tokens(lines).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum("n_words"), F.lit(0)).cast("bigint").alias("total_words"))


CORPUS_WORD_COUNT_SQL = f"""
SELECT count(*)::BIGINT AS n_lines, coalesce(sum({_tok('line')}), 0)::BIGINT AS total_words
FROM {DISTINCT_LINES_SQL}
"""


def run_corpus_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Flagship: total lines and tokens of the corpus, written as a one-row table."""
    result = corpus_word_count(read_table(spark, tables, "text_lines"))
    return write_table(result, f"{run_dir(spark, 'corpus_word_count')}/totals")


def file_word_count(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_id, n_lines, n_words``."""
    return line_tokens(lines).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("n_words").cast("bigint").alias("n_words"))


FILE_WORD_COUNT_SQL = f"""
SELECT file_id, count(*)::BIGINT AS n_lines, sum({_tok('line')})::BIGINT AS n_words
FROM {DISTINCT_LINES_SQL} GROUP BY file_id
"""


def run_file_word_count(spark: SparkSession, tables: str) -> DataFrame:
    result = file_word_count(read_table(spark, tables, "text_lines"))
    return write_table(result, f"{run_dir(spark, 'file_word_count')}/file_totals")


def run_words_per_line(spark: SparkSession, tables: str) -> DataFrame:
    return line_tokens(read_table(spark, tables, "text_lines"))


WORDS_PER_LINE_SQL = f"""
SELECT file_id, line_no, ({_tok('line')})::BIGINT AS n_words FROM {DISTINCT_LINES_SQL}
"""


def line_count(lines: DataFrame) -> DataFrame:
    """Distinct lines per file, blank and empty ones included."""
    return one_per_key(lines, LINE_KEY).groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))


LINE_COUNT_SQL = """
SELECT file_id, count(DISTINCT line_no)::BIGINT AS n_lines FROM text_lines GROUP BY file_id
"""


def run_line_count(spark: SparkSession, tables: str) -> DataFrame:
    return line_count(read_table(spark, tables, "text_lines"))


def hourly_word_totals(lines: DataFrame) -> DataFrame:
    """Lines and tokens per hour of ``loaded_at`` (UTC); late chunks count in their landing hour."""
    return (one_per_key(lines, LINE_KEY, hour_of("loaded_at").alias("hour"),
                        tx.tokens("line").alias("n_words"))
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("n_words").cast("bigint").alias("n_words")))


HOURLY_WORD_TOTALS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, loaded_at) AS hour, count(*)::BIGINT AS n_lines,
       sum({_tok('line')})::BIGINT AS n_words
FROM {DISTINCT_LINES_SQL} GROUP BY 1
"""


def run_hourly_word_totals(spark: SparkSession, tables: str) -> DataFrame:
    return hourly_word_totals(read_table(spark, tables, "text_lines"))


def top_lines_by_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lines with the most tokens (ties by file_id, line_no) with rank 1..k."""
    ranked = top_k(line_tokens(lines), k,
                   [F.col("n_words").desc(), F.col("file_id").asc(), F.col("line_no").asc()])
    return ranked.select("rank", "file_id", "line_no", "n_words")


TOP_LINES_BY_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY n_words DESC, file_id, line_no))::INTEGER AS rank,
       file_id, line_no, n_words
FROM (SELECT file_id, line_no, ({_tok('line')})::BIGINT AS n_words FROM {DISTINCT_LINES_SQL})
ORDER BY n_words DESC, file_id, line_no LIMIT 10
"""


def run_top_lines_by_words(spark: SparkSession, tables: str) -> DataFrame:
    return top_lines_by_words(read_table(spark, tables, "text_lines"))


# ------------------------------------------------------------------- sentences

def split_sentences(lines: DataFrame) -> DataFrame:
    """One row per sentence of every distinct line: ``file_id, line_no, sentence_no, sentence``."""
    distinct = one_per_key(lines, LINE_KEY, "line")
    return distinct.select(
        "file_id", "line_no",
        F.posexplode(tx.sentences("line")).alias("sentence_no", "sentence")
    ).withColumn("sentence_no", F.col("sentence_no").cast("int"))


SPLIT_SENTENCES_SQL = f"""
SELECT file_id, line_no, (generate_subscripts(a, 1) - 1)::INTEGER AS sentence_no, unnest(a) AS sentence
FROM (SELECT file_id, line_no, {SENTENCES_SQL.format(s='line')} AS a FROM {DISTINCT_LINES_SQL})
"""


def run_split_sentences(spark: SparkSession, tables: str) -> DataFrame:
    return split_sentences(read_table(spark, tables, "text_lines"))


def _line_sentence_counts(lines: DataFrame) -> DataFrame:
    return one_per_key(lines, LINE_KEY,
                       F.size(tx.sentences("line")).cast("bigint").alias("n_sentences"),
                       tx.sentence_tokens("line").alias("n_words"))


def sentence_word_count(lines: DataFrame) -> DataFrame:
    """Per file: sentences of all its lines and tokens counted sentence by sentence."""
    return _line_sentence_counts(lines).groupBy("file_id").agg(
        F.sum("n_sentences").cast("bigint").alias("n_sentences"),
        F.sum("n_words").cast("bigint").alias("n_words"))


def corpus_sentence_word_count(lines: DataFrame) -> DataFrame:
    """One row: sentences and sentence-based tokens of the whole corpus (0, 0 when empty)."""
    return _line_sentence_counts(lines).agg(
        F.coalesce(F.sum("n_sentences"), F.lit(0)).cast("bigint").alias("n_sentences"),
        F.coalesce(F.sum("n_words"), F.lit(0)).cast("bigint").alias("n_words"))


_SENTENCE_ROWS_SQL = f"""
(SELECT file_id, line_no, unnest({SENTENCES_SQL.format(s='line')}) AS sentence FROM {DISTINCT_LINES_SQL})
"""

SENTENCE_WORD_COUNT_SQL = f"""
SELECT d.file_id, coalesce(s.n_sentences, 0)::BIGINT AS n_sentences, coalesce(s.n_words, 0)::BIGINT AS n_words
FROM (SELECT DISTINCT file_id FROM text_lines) d
LEFT JOIN (SELECT file_id, count(*) AS n_sentences, sum({_tok('sentence')}) AS n_words
           FROM {_SENTENCE_ROWS_SQL} GROUP BY file_id) s USING (file_id)
"""

CORPUS_SENTENCE_WORD_COUNT_SQL = f"""
SELECT count(*)::BIGINT AS n_sentences, coalesce(sum({_tok('sentence')}), 0)::BIGINT AS n_words
FROM {_SENTENCE_ROWS_SQL}
"""


def run_sentence_word_count(spark: SparkSession, tables: str) -> DataFrame:
    return sentence_word_count(read_table(spark, tables, "text_lines"))


def run_corpus_sentence_word_count(spark: SparkSession, tables: str) -> DataFrame:
    return corpus_sentence_word_count(read_table(spark, tables, "text_lines"))


# --------------------------------------------------------------------- offsets

def lines_from_offset(lines: DataFrame, offset: int = 3) -> DataFrame:
    """Distinct lines with ``line_no >= offset``; the filter is pushed into the parquet scan."""
    kept = lines.filter(F.col("line_no") >= F.lit(offset))
    return one_per_key(kept, LINE_KEY, "line")


LINES_FROM_OFFSET_SQL = "SELECT DISTINCT file_id, line_no, line FROM text_lines WHERE line_no >= 3"


def run_lines_from_offset(spark: SparkSession, tables: str, offset: int = 3) -> DataFrame:
    return lines_from_offset(read_table(spark, tables, "text_lines"), offset)


# Offsets are clamped into a range where 2 * offset cannot overflow.
_OFFSET_BOUND = 1 << 61


def word_count_from_offset(jobs: DataFrame, lines: DataFrame) -> DataFrame:
    """Each count job: its file's line count, and lines and tokens from the job's own offset.

    A job needs the totals of the lines before its offset, which is an as-of
    lookup into the file's running totals. Lines and jobs are merged into one
    ordered stream per file (a job sorts just before line ``start_offset``), so
    many jobs on one big file cost one pass over the file, not one per job. Each
    distinct file and offset is looked up once, and so is each file's end.
    """
    running = running_totals(
        line_tokens(lines).withColumn("one", F.lit(1).cast("bigint")),
        partition_by=["file_id"], levels=[(chunk_of("line_no"), True)],
        order=[F.col("line_no")], sums=["one", "n_words"])
    line_events = running.select(
        "file_id", (F.col("line_no") * 2 + 1).alias("_pos"), F.lit(False).alias("_asked"),
        F.struct(F.col("one_running").alias("n"), F.col("n_words_running").alias("w")).alias("_state"))
    offset = F.coalesce(F.col("start_offset"), F.lit(-_OFFSET_BOUND))
    offset = F.least(F.greatest(offset, F.lit(-_OFFSET_BOUND)), F.lit(_OFFSET_BOUND))
    placed = jobs.withColumn("_pos", offset * 2)
    end = F.lit(2 * _OFFSET_BOUND)
    asked = (placed.select("file_id", "_pos").union(placed.select("file_id", end)).distinct()
             .select("file_id", "_pos", F.lit(True).alias("_asked"),
                     F.lit(None).cast("struct<n:bigint,w:bigint>").alias("_state")))
    found = carry_forward(line_events.unionByName(asked), partition_by=["file_id"],
                          chunk=chunk_of("_pos", 2 * (1 << 16)), order="_pos",
                          value="_state", out="_so_far").filter("_asked")
    before = found.select("file_id", "_pos", F.col("_so_far").alias("_before"))
    whole = found.filter(F.col("_pos") == end).select("file_id", F.col("_so_far").alias("_file"))

    def known(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint")

    return (placed.join(before, ["file_id", "_pos"], "left").join(whole, "file_id", "left")
            .select("job_id", "file_id", "start_offset", known("_file.n").alias("n_lines_file"),
                    (known("_file.n") - known("_before.n")).alias("n_lines_done"),
                    (known("_file.w") - known("_before.w")).alias("n_words")))


WORD_COUNT_FROM_OFFSET_SQL = f"""
WITH l AS (SELECT file_id, line_no, ({_tok('line')}) AS n_words FROM {DISTINCT_LINES_SQL}),
f AS (SELECT file_id, count(*) AS n FROM l GROUP BY file_id),
d AS (SELECT j.job_id, count(l.line_no) AS n_done, coalesce(sum(l.n_words), 0) AS w
      FROM count_jobs j LEFT JOIN l ON l.file_id = j.file_id
       AND (j.start_offset IS NULL OR l.line_no >= j.start_offset)
      GROUP BY j.job_id)
SELECT j.job_id, j.file_id, j.start_offset, coalesce(f.n, 0)::BIGINT AS n_lines_file,
       d.n_done::BIGINT AS n_lines_done, d.w::BIGINT AS n_words
FROM count_jobs j JOIN d USING (job_id) LEFT JOIN f USING (file_id)
"""


def run_word_count_from_offset(spark: SparkSession, tables: str) -> DataFrame:
    result = word_count_from_offset(read_table(spark, tables, "count_jobs"),
                                    read_table(spark, tables, "text_lines"))
    return write_table(result, f"{run_dir(spark, 'word_count_from_offset')}/job_results")


# ------------------------------------------------------------- running totals

def running_word_count(lines: DataFrame) -> DataFrame:
    """Cumulative tokens after each line of its file, in ``line_no`` order."""
    out = running_totals(line_tokens(lines), partition_by=["file_id"],
                         levels=[(chunk_of("line_no"), True)], order=[F.col("line_no")],
                         sums=["n_words"])
    return out.select("file_id", "line_no", "n_words",
                      F.col("n_words_running").cast("bigint").alias("running_words"))


RUNNING_WORD_COUNT_SQL = f"""
SELECT file_id, line_no, n_words,
       (sum(n_words) OVER (PARTITION BY file_id ORDER BY line_no))::BIGINT AS running_words
FROM (SELECT file_id, line_no, ({_tok('line')})::BIGINT AS n_words FROM {DISTINCT_LINES_SQL})
"""


def run_running_word_count(spark: SparkSession, tables: str) -> DataFrame:
    return running_word_count(read_table(spark, tables, "text_lines"))


def corpus_running_word_count(lines: DataFrame) -> DataFrame:
    """Running tokens over the whole corpus in ``(file_id, line_no)`` order with a gap-free position."""
    out = whole_table_totals(line_tokens(lines), order=[F.col("file_id"), F.col("line_no")],
                             sums=["n_words"], position="position")
    return out.select("file_id", "line_no", F.col("position").cast("bigint").alias("position"),
                      F.col("n_words_running").cast("bigint").alias("running_words"))


CORPUS_RUNNING_WORD_COUNT_SQL = f"""
SELECT file_id, line_no, (row_number() OVER (ORDER BY file_id, line_no))::BIGINT AS position,
       (sum(n_words) OVER (ORDER BY file_id, line_no))::BIGINT AS running_words
FROM (SELECT file_id, line_no, ({_tok('line')})::BIGINT AS n_words FROM {DISTINCT_LINES_SQL})
"""


def run_corpus_running_word_count(spark: SparkSession, tables: str) -> DataFrame:
    return corpus_running_word_count(read_table(spark, tables, "text_lines"))


def progress_marks(lines: DataFrame, every: int = 100) -> DataFrame:
    """Lines at which the file's tokens so far (before the line) are a multiple of ``every``."""
    out = running_totals(line_tokens(lines), partition_by=["file_id"], levels=[(chunk_of("line_no"), True)],
                         order=[F.col("line_no")], sums=["n_words"], position="_pos", count="_lines")
    before = F.col("n_words_running") - F.col("n_words")
    return (out.filter(F.pmod(before, F.lit(every)) == 0)
            .select("file_id", "line_no", (F.col("_pos") - 1).cast("bigint").alias("idx"),
                    (F.col("_lines") - 1).cast("bigint").alias("last_idx"),
                    before.cast("bigint").alias("words_before")))


PROGRESS_MARKS_SQL = f"""
WITH l AS (SELECT file_id, line_no, ({_tok('line')}) AS n_words FROM {DISTINCT_LINES_SQL}),
r AS (SELECT file_id, line_no,
             row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS idx,
             count(*) OVER (PARTITION BY file_id) - 1 AS last_idx,
             coalesce(sum(n_words) OVER (PARTITION BY file_id ORDER BY line_no
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS words_before
      FROM l)
SELECT file_id, line_no, idx::BIGINT AS idx, last_idx::BIGINT AS last_idx, words_before::BIGINT AS words_before
FROM r WHERE words_before % 100 = 0
"""


def run_progress_marks(spark: SparkSession, tables: str) -> DataFrame:
    return progress_marks(read_table(spark, tables, "text_lines"))


# ----------------------------------------------------------- words and lengths

def line_words(lines: DataFrame) -> DataFrame:
    """One row per word occurrence of every distinct line: ``file_id, word``."""
    distinct = one_per_key(lines, LINE_KEY, "line")
    return distinct.select("file_id", F.explode(tx.words("line")).alias("word"))


def word_frequencies(lines: DataFrame) -> DataFrame:
    """Occurrences of each distinct word (case and punctuation kept)."""
    return line_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


_WORD_ROWS_SQL = f"""
(SELECT file_id, w AS word FROM (SELECT file_id, unnest(string_split(line, ' ')) AS w FROM {DISTINCT_LINES_SQL})
 WHERE w <> '')
"""

WORD_FREQUENCIES_SQL = f"SELECT word, count(*)::BIGINT AS n FROM {_WORD_ROWS_SQL} GROUP BY word"


def run_word_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    return word_frequencies(read_table(spark, tables, "text_lines"))


def word_weights(counts: DataFrame, n_files: Column) -> DataFrame:
    """Weight ``n`` occurrences of each word in each file by how rare the word is among ``n_files`` files.

    ``counts`` has one row per ``file_id`` and ``word``. A word that every file holds weighs 0.
    """
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    return counts.join(spread, "word").select(
        "file_id", "word", "n", "n_files", (F.col("n") * F.ln(n_files / F.col("n_files"))).alias("weight"))


FILE_WORD_WEIGHTS_SQL = f"""
WITH c AS (SELECT file_id, word, count(*)::BIGINT AS n FROM {_WORD_ROWS_SQL} GROUP BY ALL),
     s AS (SELECT word, count(*)::BIGINT AS n_files FROM c GROUP BY word)
SELECT file_id, word, n, n_files, n * ln((SELECT count(DISTINCT file_id) FROM text_lines) / n_files) AS weight
FROM c JOIN s USING (word)
"""


def run_file_word_weights(spark: SparkSession, tables: str) -> DataFrame:
    """The words that set each file apart. Counts are kept as a table, so the text is split once."""
    lines = read_table(spark, tables, "text_lines")
    counts = write_table(line_words(lines).groupBy("file_id", "word").agg(F.count(F.lit(1)).alias("n")),
                         f"{run_dir(spark, 'file_word_weights')}/counts")
    return word_weights(counts, lines.agg(F.count_distinct("file_id")).scalar())


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order, with rank 1..k."""
    ranked = top_k(word_frequencies(lines), k, [F.col("n").desc(), F.col("word").asc()])
    return ranked.select("rank", "word", "n")


TOP_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n
FROM ({WORD_FREQUENCIES_SQL}) ORDER BY n DESC, word LIMIT 20
"""


def run_top_words(spark: SparkSession, tables: str) -> DataFrame:
    return top_words(read_table(spark, tables, "text_lines"))


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each file's vocabulary (relative standard deviation ``rsd``).

    Repeated deliveries add no new word, so they needn't be dropped first.
    """
    exploded = lines.select("file_id", F.explode_outer(tx.words("line")).alias("word"))
    return exploded.groupBy("file_id").agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("n_distinct"))


def run_approx_distinct_words(spark: SparkSession, tables: str) -> DataFrame:
    return approx_distinct_words(read_table(spark, tables, "text_lines"))


def line_length_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of line length (code points) per file."""
    lengths = one_per_key(lines, LINE_KEY, tx.code_points("line").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9], accuracy)
    return (lengths.groupBy("file_id").agg(q.alias("_q"))
            .select("file_id", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))


def run_line_length_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return line_length_quantiles(read_table(spark, tables, "text_lines"))


# ------------------------------------------------------------------ validation

def numbered_deliveries(lines: DataFrame) -> DataFrame:
    """Every row with ``copy_no``, its place among the deliveries of its line, and ``extra`` for all but the first."""
    by_time = Window.partitionBy(*LINE_KEY).orderBy("loaded_at")
    return (lines.withColumn("copy_no", F.row_number().over(by_time))
            .withColumn("extra", F.col("copy_no") > 1))


def duplicate_line_deliveries(numbered: DataFrame) -> DataFrame:
    """``(file_id, line_no)`` pairs delivered more than once, with the number of copies."""
    return (numbered.filter("extra").groupBy(*LINE_KEY)
            .agg((F.count(F.lit(1)) + 1).alias("copies")))


DUPLICATE_LINE_DELIVERIES_SQL = """
SELECT file_id, line_no, count(*)::BIGINT AS copies FROM text_lines GROUP BY ALL HAVING count(*) > 1
"""


def run_duplicate_line_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Write clean lines and extra copies apart, in one pass, and report the repeated deliveries."""
    deliveries = write_table(numbered_deliveries(read_table(spark, tables, "text_lines")),
                             f"{run_dir(spark, 'duplicate_line_deliveries')}/deliveries", ["extra"])
    return duplicate_line_deliveries(deliveries)


def line_anomalies(lines: DataFrame) -> DataFrame:
    """Per file: lines that are empty, blank, ragged (edge or double spaces) or hold other space characters."""
    line = F.col("line")
    empty = line == ""
    blank = (line != "") & (F.rtrim(line) == "")
    ragged = (~blank & ~empty) & (line.startswith(" ") | line.endswith(" ") | line.contains("  "))
    other = line.rlike("[\\t\\u00A0\\u3000]")
    flags = one_per_key(lines, LINE_KEY,
                        empty.cast("int").alias("e"), blank.cast("int").alias("b"),
                        ragged.cast("int").alias("r"), other.cast("int").alias("o"))
    return flags.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("e").cast("bigint").alias("n_empty"), F.sum("b").cast("bigint").alias("n_blank"),
        F.sum("r").cast("bigint").alias("n_ragged"), F.sum("o").cast("bigint").alias("n_other_space"))


LINE_ANOMALIES_SQL = f"""
SELECT file_id, count(*)::BIGINT AS n_lines,
  sum(CASE WHEN line = '' THEN 1 ELSE 0 END)::BIGINT AS n_empty,
  sum(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN 1 ELSE 0 END)::BIGINT AS n_blank,
  sum(CASE WHEN NOT (line <> '' AND rtrim(line, ' ') = '') AND line <> ''
            AND (starts_with(line, ' ') OR suffix(line, ' ') OR contains(line, '  ')) THEN 1 ELSE 0 END)::BIGINT AS n_ragged,
  sum(CASE WHEN regexp_matches(line, '[\\t\\x{{00A0}}\\x{{3000}}]') THEN 1 ELSE 0 END)::BIGINT AS n_other_space
FROM {DISTINCT_LINES_SQL} GROUP BY file_id
"""


def run_line_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    return line_anomalies(read_table(spark, tables, "text_lines"))


# ----------------------------------------------------------------- whole files

def numbered_lines(files: DataFrame) -> DataFrame:
    """Every line of every file body with its 0-based position; blank lines kept."""
    return files.select(
        "file_id", F.posexplode(tx.lines("body")).alias("line_no", "line")
    ).withColumn("line_no", F.col("line_no").cast("bigint"))


_LINES_OF_BODY_SQL = ("CASE WHEN body = '' THEN []::VARCHAR[] "
                      "ELSE regexp_split_to_array(regexp_replace(body, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') END")

NUMBERED_LINES_SQL = f"""
SELECT file_id, (generate_subscripts(a, 1) - 1)::BIGINT AS line_no, unnest(a) AS line
FROM (SELECT file_id, {_LINES_OF_BODY_SQL} AS a FROM text_files)
"""


def run_numbered_lines(spark: SparkSession, tables: str) -> DataFrame:
    return numbered_lines(read_table(spark, tables, "text_files"))


def file_body_counts(files: DataFrame) -> DataFrame:
    """Lines and tokens of each whole file body, computed without exploding lines."""
    ls = tx.lines("body")
    return files.select(
        "file_id", "path",
        F.size(ls).cast("bigint").alias("n_lines"),
        F.aggregate(ls, F.lit(0).cast("bigint"), lambda acc, s: acc + tx.tokens(s)).alias("n_words"))


TEXT_FILE_WORD_COUNT_SQL = f"""
SELECT file_id, path, len(a)::BIGINT AS n_lines,
       coalesce(list_sum(list_transform(a, lambda s: {_tok('s')})), 0)::BIGINT AS n_words
FROM (SELECT file_id, path, {_LINES_OF_BODY_SQL} AS a FROM text_files)
"""


def run_text_file_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count every file of the table of whole files and write per-file totals."""
    return write_table(file_body_counts(read_table(spark, tables, "text_files")),
                       f"{run_dir(spark, 'text_file_word_count')}/file_totals")


def count_text_folder(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per-file lines and tokens of files read whole from a folder, keyed through ``manifest``.

    ``files`` has ``(path, body)``; ``manifest`` maps ``path`` to ``file_id``. A file
    of the manifest that was not read fails the job.
    """
    counted = file_body_counts(files.withColumn("file_id", F.lit(None).cast("bigint")))
    missing = F.raise_error(F.concat(F.lit("listed but not read: "), F.col("path"))).cast("bigint")
    return (manifest.select("file_id", "path")
            .join(counted.select("path", "n_lines", "n_words"), "path", "left")
            .select("file_id", "path", F.coalesce("n_lines", missing).alias("n_lines"), "n_words"))


# ------------------------------------------------------------------ load sessions

def load_buckets(per_line: DataFrame, gap_minutes: int) -> DataFrame:
    """Tokens per file and stretch of loading time; ``per_line`` has each line once."""
    return session_buckets(per_line, "file_id", "loaded_at", "n_words", gap_minutes * 60)


def load_sessions(buckets: DataFrame, gap_minutes: int) -> DataFrame:
    return (sessions_of(buckets, "file_id", gap_minutes * 60)
            .withColumnsRenamed({"total": "n_words", "cumulative": "cumulative_words"}))


def idle_flush(lines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per file, load sessions closed by ``gap_minutes`` without new lines, with session and cumulative tokens.

    Sessions are on event time (``loaded_at``), so a late line joins the session its
    time falls in. ``streaming.word_streams`` keeps the same report current as lines arrive.
    """
    per_line = one_per_key(lines, LINE_KEY, "loaded_at", tx.tokens("line").alias("n_words"))
    return load_sessions(load_buckets(per_line, gap_minutes), gap_minutes)


IDLE_FLUSH_SQL = f"""
WITH a AS (SELECT file_id, line_no, loaded_at, ({_tok('line')}) AS n_words FROM {DISTINCT_LINES_SQL}),
p AS (SELECT *, lag(loaded_at) OVER (PARTITION BY file_id ORDER BY loaded_at, line_no) AS prev FROM a),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR loaded_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY file_id ORDER BY loaded_at, line_no) AS sid FROM p),
g AS (SELECT file_id, sid, min(loaded_at) AS session_start, max(loaded_at) + INTERVAL 30 MINUTE AS session_end,
             sum(n_words) AS n_words FROM s GROUP BY file_id, sid)
SELECT file_id, session_start, session_end, n_words::BIGINT AS n_words,
       (sum(n_words) OVER (PARTITION BY file_id ORDER BY session_start))::BIGINT AS cumulative_words
FROM g
"""


def run_idle_flush(spark: SparkSession, tables: str) -> DataFrame:
    return idle_flush(read_table(spark, tables, "text_lines"))
