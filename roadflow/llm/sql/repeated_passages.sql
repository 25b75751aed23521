WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS start,
           unnest([md5_number(array_to_string(words[i:i + 49], ' ')) FOR i IN range(1, len(words) - 48)]) AS phrase
    FROM texts),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place, true AS gone
    FROM (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase))),
kept AS (
    SELECT doc_id, count(gone) AS n_removed, string_agg(word, ' ' ORDER BY place) FILTER (WHERE gone IS NULL) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    LEFT JOIN removed USING (doc_id, place)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
