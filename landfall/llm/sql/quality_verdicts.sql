WITH runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS place,
           unnest([array_to_string(words[place:place + 7], ' ') FOR place IN range(1, len(words) - 6)]) AS run
    FROM document_words
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word FROM runs
          QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, coalesce(n_repeat_words, 0) AS n_repeat_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(body, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
           length(regexp_replace(body, '[^A-Za-z\x{80}-\x{10FFFF}]+', '', 'g')) AS n_letters,
           length(regexp_replace(body, '[^A-Z]+', '', 'g')) AS n_capitals,
           len([pair FOR pair IN list_zip(words, words[2:]) IF pair[1] = pair[2]]) AS n_echoes,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(regexp_extract_all(array_to_string(list_distinct(lines), ' '), '[^\x20\x09-\x0D]+')) AS in_new_lines
    FROM document_words LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND 100 * in_new_lines >= 70 * n_words
           AND 100 * n_echoes <= 30 * n_words AND 100 * n_symbols <= 10 * n_words
           AND 100 * n_capitals <= 50 * n_letters AND 100 * n_letters >= 60 * word_chars
           AND word_chars BETWEEN 3 * n_words AND 10 * n_words AS kept
FROM measured
