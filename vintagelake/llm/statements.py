"""Reference implementations of selected corpus queries in DuckDB SQL.

They are written for clarity rather than scale. Tests compare each query against its reference SQL.
"""

from vintagelake.llm.quality import STOP_WORDS

NEAR_DUPLICATE_DOCUMENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN generate_series(1, least(len(words), greatest(len(words) - 4, 1)))]) AS shingles
    FROM worded
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS own, b.doc_id AS other
    FROM postings a JOIN postings b USING (shingle)
    WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON own = reached
)
SELECT doc_id, len(shingles)::BIGINT AS n_shingles, component_id
FROM sets
JOIN (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY 1) USING (doc_id)
"""

QUALITY_VERDICTS = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN split(whole, chr(10))
         IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), stop_words AS (
    SELECT unnest([word, upper(word[1]) || word[2:], upper(word)]) AS word
    FROM unnest(split('{" ".join(STOP_WORDS.values())}', ' ')) AS listed(word)
), stopped AS (
    SELECT doc_id, count(*) AS found FROM placed SEMI JOIN stop_words USING (word) GROUP BY 1
), windows AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS three
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS found
    FROM repeats, range(3) AS t(step) GROUP BY 1
), counts AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated.found, 0) AS n_repeat_words,
        coalesce(stopped.found, 0) AS n_stop_words, len(lines) AS n_lines
    FROM parts LEFT JOIN stopped USING (doc_id) LEFT JOIN repeated USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'length' END,
        CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 10 * n_words THEN 'word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbols' END,
        CASE WHEN 100 * n_stop_words < 4 * n_words THEN 'stop_words' END,
        CASE WHEN n_words < 3 * n_lines THEN 'line_length' END,
        CASE WHEN 100 * n_dup_lines > 40 * n_lines THEN 'repeated_lines' END,
        CASE WHEN 100 * n_repeat_words > 50 * n_words THEN 'repeated_words' END) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, failed_rules = '' AS kept,
    n_stop_words, n_lines, failed_rules
FROM judged
"""

REPEATED_PASSAGES = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS fifty
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), flagged AS (
    SELECT doc_id, place, word,
        fifty IS NOT NULL AND min(doc_id) OVER (PARTITION BY fifty) < doc_id AS copied
    FROM windows
), covered AS (
    SELECT *, bool_or(copied) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM flagged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
