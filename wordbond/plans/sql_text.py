"""SQL text shared by the DuckDB reference queries that state what the jobs return.

These are plain SQL over the tables (registered as views under their names);
the jobs never run them.  Tests run them in DuckDB and compare.
"""

# Characters at or below U+0020 trimmed from both ends, as Java's String.trim does.
JAVA_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def java_trim(x: str) -> str:
    return JAVA_TRIM.format(x=x)


def strict_int(x: str, type_name: str) -> str:
    t = java_trim(x)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {type_name}) END"


def parsed_lines(source: str = "ngram_lines") -> str:
    return f"""
parsed AS (
  SELECT *, f[1] AS ngram, {strict_int('f[2]', 'INTEGER')} AS year, {strict_int('f[3]', 'BIGINT')} AS occurrences
  FROM (SELECT *, string_split(coalesce(value, ''), chr(9)) AS f FROM {source})
),
good AS (
  SELECT * FROM parsed
  WHERE len(f) >= 3 AND contains(ngram, ' ') AND year IS NOT NULL AND occurrences IS NOT NULL
)"""


PARSED_LINES = f"""
parsed AS (
  SELECT *, f[1] AS ngram, {strict_int('f[2]', 'INTEGER')} AS year, {strict_int('f[3]', 'BIGINT')} AS occurrences
  FROM (SELECT *, string_split(coalesce(value, ''), chr(9)) AS f FROM ngram_lines)
),
good AS (
  SELECT * FROM parsed
  WHERE len(f) >= 3 AND contains(ngram, ' ') AND year IS NOT NULL AND occurrences IS NOT NULL
)"""


CLEAN_STOP = f"""
clean_stop AS (
  SELECT DISTINCT lang, lower({java_trim('word')}) AS word FROM stop_words
  WHERE lower({java_trim('word')}) <> '' AND NOT starts_with(lower({java_trim('word')}), '#')
)"""


def clean_records(corpus_filter: str = "corpus = 'eng'", remove_stop: bool = False,
                  source: str = "ngram_lines") -> str:
    """CTEs ending in ``records``; with ``remove_stop``, pairs holding an English stop word are left out."""
    stop = (" AND lower(w1) NOT IN (SELECT word FROM clean_stop WHERE lang = 'eng')"
            " AND lower(w2) NOT IN (SELECT word FROM clean_stop WHERE lang = 'eng')") if remove_stop else ""
    return parsed_lines(source) + "," + CLEAN_STOP + f""",
split AS (
  SELECT corpus, year, occurrences, {java_trim("string_split(ngram, ' ')[1]")} AS w1,
         {java_trim("string_split(ngram, ' ')[2]")} AS w2
  FROM good WHERE {corpus_filter}
),
records AS (
  SELECT corpus, year - year % 10 AS decade, w1, w2, occurrences FROM split
  WHERE regexp_matches(w1, '^[A-Za-zא-ת]') AND regexp_matches(w2, '^[A-Za-zא-ת]'){stop}
)"""


SCORED = """,
counts AS (
  SELECT decade, w1, w2, sum(occurrences)::BIGINT AS c12, count(*)::BIGINT AS n_records FROM records GROUP BY ALL
),
stats AS (
  SELECT decade, w1, w2, c12,
         (sum(c12) OVER (PARTITION BY decade, w1))::BIGINT AS c1,
         (sum(c12) OVER (PARTITION BY decade, w2))::BIGINT AS c2
  FROM counts
),
totals AS (
  SELECT decade, sum(c1::HUGEINT)::DECIMAL(38,0) AS n_weighted, sum(c12)::BIGINT AS n_corpus,
         count(*)::BIGINT AS n_pairs
  FROM stats GROUP BY decade
),
scores AS (
  SELECT s.*, CASE WHEN s.c12 > 0 AND s.c1 > 0 AND s.c2 > 0 AND t.{n} > 0
                   THEN ln(s.c12) + ln(t.{n}::DOUBLE) - ln(s.c1) - ln(s.c2) END AS pmi
  FROM stats s JOIN totals t USING (decade)
),
sums AS (SELECT decade, coalesce(sum(pmi), 0) AS pmi_sum FROM scores GROUP BY decade),
rel AS (
  SELECT s.decade, s.w1, s.w2, s.pmi, CASE WHEN s.pmi IS NOT NULL AND m.pmi_sum <> 0 THEN s.pmi / m.pmi_sum END AS rel_pmi
  FROM scores s JOIN sums m USING (decade)
)"""


def scored(corpus_filter: str = "corpus = 'eng'", total: str = "weighted", remove_stop: bool = False,
           source: str = "ngram_lines", prefix: str = "") -> str:
    n = "n_weighted" if total == "weighted" else "n_corpus"
    return "WITH " + prefix + clean_records(corpus_filter, remove_stop, source) + SCORED.replace("{n}", n)


# The launcher's default run: English, English stop words removed, thresholds 15.0 and 0.
DEFAULT_RUN = scored(remove_stop=True) + """,
result AS (SELECT * FROM rel WHERE pmi >= 15.0 AND rel_pmi >= 0.0)"""


def sorted_result(min_pmi: float, rel_min: float) -> str:
    return f"""
SELECT decade, w1, w2, pmi, rel_pmi,
       row_number() OVER (ORDER BY decade, round(pmi, 6), w1, w2) AS position
FROM rel WHERE pmi >= {min_pmi!r} AND rel_pmi >= {rel_min!r}"""


NPMI = """,
npmi AS (
  SELECT s.decade, s.w1, s.w2, s.c12, s.pmi,
         CASE WHEN s.pmi IS NULL THEN NULL WHEN s.c12 = t.n_corpus THEN 1.0
              WHEN ln(t.n_corpus) - ln(s.c12) <> 0 THEN s.pmi / (ln(t.n_corpus) - ln(s.c12)) END AS npmi
  FROM scores s JOIN totals t USING (decade)
)"""


def records_by_own_stop_list() -> str:
    """CTEs ending in ``records`` for both corpora, each without pairs holding a word of its own stop list."""
    return PARSED_LINES + "," + CLEAN_STOP + f""",
split AS (
  SELECT corpus, year, occurrences, {java_trim("string_split(ngram, ' ')[1]")} AS w1,
         {java_trim("string_split(ngram, ' ')[2]")} AS w2
  FROM good
),
records AS (
  SELECT corpus, year - year % 10 AS decade, w1, w2, occurrences FROM split s
  WHERE regexp_matches(w1, '^[A-Za-zא-ת]') AND regexp_matches(w2, '^[A-Za-zא-ת]')
    AND NOT EXISTS (SELECT 1 FROM clean_stop c WHERE c.lang = s.corpus AND c.word = lower(s.w1))
    AND NOT EXISTS (SELECT 1 FROM clean_stop c WHERE c.lang = s.corpus AND c.word = lower(s.w2))
)"""


DOCUMENT_RECORDS = r"""
tk AS (SELECT doc_id, regexp_extract_all(text, '[\p{L}\p{M}\p{N}]+|\S') AS t FROM documents),
bigrams AS (
  SELECT (1950 + doc_id % 70)::INTEGER AS year, a AS w1, b AS w2
  FROM (SELECT doc_id, unnest(t[1:len(t) - 1]) AS a, unnest(t[2:len(t)]) AS b FROM tk WHERE len(t) > 1)
),
records AS (
  SELECT year - year % 10 AS decade, w1, w2, 1::BIGINT AS occurrences FROM bigrams
  WHERE regexp_matches(w1, '^[A-Za-zא-ת]') AND regexp_matches(w2, '^[A-Za-zא-ת]')
)"""


# Scoring per (corpus, decade) from a ``records`` CTE that carries ``corpus``; ends in ``rel``.
PER_CORPUS_SCORED = """,
counts AS (SELECT corpus, decade, w1, w2, sum(occurrences)::BIGINT AS c12 FROM records GROUP BY ALL),
stats AS (
  SELECT *, (sum(c12) OVER (PARTITION BY corpus, decade, w1))::BIGINT AS c1,
            (sum(c12) OVER (PARTITION BY corpus, decade, w2))::BIGINT AS c2
  FROM counts
),
totals AS (SELECT corpus, decade, sum(c1::HUGEINT)::DOUBLE AS n FROM stats GROUP BY corpus, decade),
scores AS (
  SELECT s.*, CASE WHEN s.c12 > 0 AND s.c1 > 0 AND s.c2 > 0 AND t.n > 0
                   THEN ln(s.c12) + ln(t.n) - ln(s.c1) - ln(s.c2) END AS pmi
  FROM stats s JOIN totals t USING (corpus, decade)
),
sums AS (SELECT corpus, decade, coalesce(sum(pmi), 0) AS pmi_sum FROM scores GROUP BY corpus, decade),
rel AS (
  SELECT s.corpus, s.decade, s.w1, s.w2, s.pmi,
         CASE WHEN s.pmi IS NOT NULL AND m.pmi_sum <> 0 THEN s.pmi / m.pmi_sum END AS rel_pmi
  FROM scores s JOIN sums m USING (corpus, decade)
)"""


def records_by_english_stop_list() -> str:
    """CTEs ending in ``records`` for both corpora, without pairs holding an English stop word."""
    return clean_records(corpus_filter="true", remove_stop=True)

# One scan of every page with a text and a year, with its tokens as t.
DATED_PAGES = r"""
dated_pages AS (
  SELECT *, regexp_extract_all(text, '[\p{L}\p{M}\p{N}]+|\S') AS t FROM (
    SELECT *, row_number() OVER (PARTITION BY volume_id, page_no ORDER BY page_id) AS k FROM scanned_pages
  ) WHERE k = 1 AND pub_year IS NOT NULL AND text IS NOT NULL
)"""
