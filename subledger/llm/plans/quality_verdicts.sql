WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(documents.text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) t(step)
    GROUP BY doc_id
), lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+') AS plain
    FROM (
        SELECT doc_id, [source] AS host, min(doc_id) OVER (PARTITION BY source, text) AS first_copy,
            unnest(string_split(text, chr(10))) AS line
        FROM texts
    )
    WHERE len(plain) > 0
), held AS (
    FROM (SELECT DISTINCT first_copy AS doc_id, host, plain FROM lines)
    QUALIFY count(*) OVER (PARTITION BY host, plain) > 5
), merits AS (
    SELECT *, [-sum(len(plain)) OVER (PARTITION BY doc_id), doc_id] AS merit FROM held
), models AS (
    SELECT doc_id, best[2] AS model
    FROM (SELECT *, min(merit) OVER (PARTITION BY host, plain) AS best FROM merits)
    GROUP BY doc_id, best
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY sum(len(plain)) DESC, best) = 1
), outlines AS (
    SELECT doc_id AS model, sum(len(plain)) AS model_words, flatten(list([plain[:3], plain[-3:]])) AS ends
    FROM lines
    GROUP BY doc_id
), near_copies AS (
    SELECT doc_id, model
    FROM models JOIN outlines USING (model) JOIN lines USING (doc_id)
    GROUP BY doc_id, model, model_words
    HAVING 100 * sum(len(plain)) FILTER (list_has_any(ends, [plain[:3], plain[-3:]]))
        >= 75 * greatest(sum(len(plain)), model_words)
), boilerplate AS (
    SELECT host, plain, count(DISTINCT coalesce(model, doc_id)) > 5 AS is_boilerplate
    FROM held LEFT JOIN near_copies USING (doc_id)
    GROUP BY host, plain
), line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
        sum(len(plain)) FILTER (is_boilerplate) AS lost, count(*) FILTER (is_boilerplate) AS n_removed_lines
    FROM lines LEFT JOIN boilerplate USING (host, plain)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    coalesce(n_dup_lines, 0) AS n_dup_lines,
    coalesce(n_repeat_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * coalesce(n_repeat_words, 0) > 50 * n_words AS base_failed,
    NOT base_failed AND n_words - coalesce(lost, 0) >= greatest(25, n_words / 2) AS kept,
    coalesce(lost, 0)::BIGINT AS n_removed_words,
    coalesce(n_removed_lines, 0) AS n_removed_lines
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN line_counts USING (doc_id)
