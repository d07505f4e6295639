WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), trigrams AS (
    SELECT *, lag(word) OVER reading AS back1, lag(word, 2) OVER reading AS back2
    FROM words WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS total,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS c1,
        count(back1) OVER (PARTITION BY word, back1)
            - count(back1) OVER (PARTITION BY word, back1, doc_id) AS c2,
        count(back2) OVER (PARTITION BY word, back1, back2)
            - count(back2) OVER (PARTITION BY word, back1, back2, doc_id) AS c3
    FROM trigrams
), scored AS (
    SELECT doc_id, c1,
        least(place, 3) - CASE WHEN c3 > 0 THEN 3 WHEN c2 > 0 THEN 2 ELSE 1 END AS backoffs,
        CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER reading
            WHEN c2 > 0 THEN c2 / lag(c1) OVER reading
            ELSE greatest(c1::DOUBLE, 0.5) / greatest(total, 1) END AS frequency
    FROM elsewhere WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(c1) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
    count(*) FILTER (c1 = 0) AS n_unseen,
    coalesce(sum(ln(frequency) + backoffs * ln(0.4)), 0) AS log_score,
    exp(-log_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
