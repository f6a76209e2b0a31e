WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, source,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
), single_words AS (
    SELECT place, unnest(words) AS word, generate_subscripts(words, 1) AS start, len(words) AS n_words FROM texts
), windows AS (
    SELECT place, start, list(word) OVER (PARTITION BY place ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM single_words
    QUALIFY start + 4 <= n_words
), repeats AS (
    SELECT place, count(DISTINCT start + step) AS n_repeat_words
    FROM (SELECT place, start FROM windows QUALIFY count(*) OVER (PARTITION BY place, five) > 1), range(5) AS steps(step)
    GROUP BY place
), counted AS (
    SELECT doc_id, source, n_symbols,
           len(words) AS n_words,
           coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
           len(lines) AS n_lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeats USING (place)
), judged AS (
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed FROM counted
), hosts AS (
    SELECT source, count(*) AS n,
           count_if(base_failed OR 10 * n_symbols > n_words OR 10 * n_dup_lines > 3 * n_lines
                    OR word_chars NOT BETWEEN 2 * n_words AND 20 * n_words) AS failed
    FROM judged WHERE source IS NOT NULL GROUP BY source
), prior AS (
    SELECT avg(failed / n) AS mean,
           (var_samp(failed / n) / nullif(mean * (1 - mean), 0) - avg(1 / n)) / nullif(1 - avg(1 / n), 0) AS correlation,
           if(correlation > 0, least(greatest(1 / correlation - 1, 2), 1000), 1000) AS strength
    FROM hosts
), rates AS (
    SELECT source, (failed + mean * strength) / (n + strength) AS host_rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND NOT coalesce(host_rate > 0.5, false) AS kept,
       host_rate, coalesce(host_rate > 0.5, false) AS host_rejected
FROM judged LEFT JOIN rates USING (source)
