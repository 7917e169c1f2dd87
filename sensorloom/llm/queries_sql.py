"""DuckDB SQL equivalents of the corpus queries."""

EXACT_COPIES = r"""
WITH contents AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
  FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM contents WINDOW same AS (PARTITION BY content)
"""

REPEATED_SPAN_REMOVAL = r"""
WITH texts AS MATERIALIZED (
  SELECT row_number() OVER () AS n, doc_id,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
words AS (
  SELECT n, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM texts),
windows AS (
  SELECT *, CASE WHEN place + 34 <= n_words THEN string_agg(word, ' ') OVER (
    PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) END AS wording
  FROM words),
counted AS (
  SELECT n, place, word, count(wording) OVER (PARTITION BY wording) AS places FROM windows),
judged AS (
  SELECT *, max(places) OVER (PARTITION BY n ORDER BY place ROWS 34 PRECEDING) > 1 AS removed
  FROM counted)
SELECT any_value(doc_id) AS doc_id, count(word) AS n_words,
       count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
         AS kept_sha256
FROM texts LEFT JOIN judged USING (n) GROUP BY n
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS MATERIALIZED (
  SELECT row_number() OVER () AS n, * EXCLUDE (text), regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark)),
words AS (
  SELECT n, is_item, item_id, len(words) AS n_words,
         unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM texts),
ahead AS (
  SELECT *, list(word) OVER (
    PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS wording
  FROM words),
hits AS (
  SELECT d.n, i.item_id, unnest(range(d.place, d.place + len(i.wording))) AS place
  FROM ahead d JOIN ahead i ON d.word = i.word AND d.wording[:len(i.wording)] = i.wording
  WHERE NOT d.is_item AND i.is_item AND i.n_words < 10 AND i.place = 1
  UNION ALL
  SELECT d.n, i.item_id, unnest(range(d.place, d.place + 10))
  FROM ahead d JOIN ahead i USING (wording)
  WHERE NOT d.is_item AND i.is_item AND len(wording) = 10)
SELECT any_value(doc_id) AS doc_id, any_value(len(words)) AS n_words,
       count(DISTINCT place) AS n_hit, count(DISTINCT hits.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), ''))
         AS items_sha256,
       count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (n) WHERE NOT is_item GROUP BY n
"""

ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
         sha256(coalesce(html, '')) AS payload_digest
  FROM pages),
judged AS (
  SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id,
         payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id AS is_revisit
  FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, first_id, NULL) AS refers_to
FROM judged
"""
