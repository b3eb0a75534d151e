"""DuckDB reference SQL for the corpus queries that can be expressed in SQL, run on views named after the tables.

These are brute-force implementations that assume IDs are unique and non-null.
"""

DOCUMENT_CLASSES = r"""
WITH RECURSIVE texts AS (
    SELECT text, min(doc_id) AS node, count(*) AS copies,
           regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words
    FROM documents
    WHERE text IS NOT NULL
    GROUP BY text
), windows AS (
    SELECT node, place, string_agg(word, ' ') OVER ahead AS shingle, count(*) OVER ahead AS size
    FROM (SELECT node, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY node ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), shingles AS (
    SELECT node, place, shingle, count(DISTINCT node) OVER (PARTITION BY shingle) AS holders
    FROM windows
    WHERE size = 5 OR place = 1
), passages AS (
    SELECT node, max(holders) OVER ahead AS sharers
    FROM shingles
    WINDOW ahead AS (PARTITION BY node ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20 OR place = 1
), counts AS (
    SELECT node, shingle, times, greatest(sum(1 / class_size) OVER (PARTITION BY shingle), 1) AS frequency
    FROM (SELECT node, shingle, count(*) AS times FROM shingles GROUP BY ALL)
    JOIN (SELECT node, min(sharers) AS class_size FROM passages GROUP BY ALL) USING (node)
), weights AS (
    SELECT node, shingle, (1 + ln(times)) * (1 + ln((SELECT count(*) FROM texts) / frequency)) AS weight FROM counts
), totals AS (
    SELECT node, sum(weight) AS total FROM weights GROUP BY node
), intersections AS (
    SELECT one.node AS a, other.node AS b, sum(least(one.weight, other.weight)) AS common
    FROM weights one JOIN weights other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT a, b
    FROM intersections JOIN totals one ON one.node = a JOIN totals other ON other.node = b
    WHERE common / (one.total + other.total - common) >= 0.8 * (1 - 1e-9)
), reached(node, reachable) AS (
    SELECT node, node FROM texts UNION SELECT node, b FROM reached JOIN links ON a = reachable
), classes AS (
    SELECT reached.node, min(reachable) AS class_id, sum(copies)::BIGINT AS class_size
    FROM reached JOIN texts ON texts.node = reachable
    GROUP BY reached.node
)
SELECT doc_id, coalesce(class_id, doc_id) AS class_id, coalesce(class_size, 1) AS class_size,
       coalesce(class_id, doc_id) = doc_id AS kept
FROM documents LEFT JOIN texts USING (text) LEFT JOIN classes USING (node)
"""

EMBEDDING_COMPONENTS = """
WITH RECURSIVE vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(part), false) FOR part IN embedding])
      AND list_bool_or([part <> 0 FOR part IN embedding])
), links AS (
    SELECT one.vec_id AS a, other.vec_id AS b
    FROM vectors one JOIN vectors other ON len(one.vector) = len(other.vector) AND one.vec_id <> other.vec_id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.9
), reached(vec_id, reachable) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reached JOIN links ON a = reachable
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(reachable) AS component_id,
       vec_id = min(reachable) AS kept
FROM reached
GROUP BY vec_id
"""

EMBEDDING_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(part), false) FOR part IN embedding])
      AND list_bool_or([part <> 0 FOR part IN embedding])
), distances AS (
    SELECT one.vec_id AS query_id, other.vec_id, list_distance(one.vector, other.vector) AS score
    FROM vectors one JOIN vectors other ON len(one.vector) = len(other.vector) AND one.vec_id <> other.vec_id
    WHERE one.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank, vec_id, score
FROM distances
QUALIFY rank <= 10
"""

REPEATED_SPAN_REMOVAL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), positions AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead AS size
    FROM positions
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    FROM windows WHERE size = 20 QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM positions
    ANTI JOIN (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

QUALITY_RULE_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS content
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeat_words
    FROM (FROM windows QUALIFY count(content) OVER (PARTITION BY doc_id, content) > 1), range(3) steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, source, unnest(string_split(body, chr(10))) AS line FROM texts
), doubled AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS dup_lines
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
), counted AS (
    SELECT *,
           count(DISTINCT doc_id) OVER (PARTITION BY source) AS host_documents,
           count(DISTINCT doc_id) OVER (
               PARTITION BY source,
                   regexp_replace(regexp_replace(lower(line), '[^\pL\pM\pN]+', '', 'g'), '[0-9]+', '0', 'g')
           ) AS line_documents
    FROM lines
    WHERE regexp_matches(line, '[\pL\pN]')
), removed AS (
    SELECT doc_id, count(*) AS removed_lines, sum(length(line)) AS removed_chars
    FROM counted
    WHERE line_documents > 3 AND line_documents > 0.01 * host_documents
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(dup_lines, 0) AS n_dup_lines,
       coalesce(repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 2 * coalesce(removed_chars, 0) <= length(body) AS kept,
       coalesce(removed_lines, 0) AS n_removed_lines,
       2 * coalesce(removed_chars, 0) > length(body) AS depleted
FROM texts LEFT JOIN repeated USING (doc_id) LEFT JOIN doubled USING (doc_id) LEFT JOIN removed USING (doc_id)
"""
