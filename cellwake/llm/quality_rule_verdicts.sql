WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), phrases AS (
    SELECT *, string_agg(word, ' ') OVER next_five AS phrase, count(*) OVER next_five AS width,
           word = lag(word) OVER along AND word = lag(word, 2) OVER along AS stutters,
           word = lag(word) OVER along AS doubles
    FROM words
    WINDOW along AS (PARTITION BY doc_id ORDER BY place),
           next_five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), repeated_phrases AS (
    SELECT doc_id, place FROM phrases WHERE width = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeat_counts AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM repeated_phrases, range(5) AS steps(step)
    GROUP BY doc_id
), word_counts AS (
    SELECT doc_id, count(*) AS n_words, sum(length(word)) AS word_chars,
           sum(length(regexp_replace(word, '[^#*$%&|<>]', '', 'g'))) AS n_symbols,
           count_if(regexp_matches(word, '\pL')) AS n_letter_words,
           count_if(regexp_matches(word, '\p{Lu}{2}') AND NOT regexp_matches(word, '\p{Ll}')) AS n_shouted,
           count_if(regexp_matches(word, '[!?]{2}')) AS n_exclaimed,
           count_if(stutters) AS n_stuttered,
           count_if(doubles AND stutters IS NOT TRUE) AS n_first_echoes
    FROM phrases
    GROUP BY doc_id
), line_counts AS (
    SELECT doc_id, count(*) AS n_lines, count(*) - count(DISTINCT line) AS n_dup_lines,
           count_if(regexp_matches(line, '^[\s\v]*([•‣◦▪●]|[-*]\s[\s\v]*[^\s\v])')) AS n_bullets,
           count_if(regexp_matches(line, '(\.\.\.|…)[\s\v]*$')) AS n_ellipses
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents)
    WHERE regexp_matches(line, '[^\s\v]')
    GROUP BY doc_id
), judged AS (
    SELECT *, [
        if(n_words IS NULL OR n_words < 10, 'too_short', NULL),
        if(n_repeat_words * 5 > n_words, 'repeated_phrases', NULL),
        if(n_symbols * 20 > word_chars, 'many_symbols', NULL),
        if(n_dup_lines * 2 > n_lines, 'duplicate_lines', NULL),
        if(word_chars NOT BETWEEN 2 * n_words AND 15 * n_words, 'odd_word_length', NULL),
        if(n_letter_words * 10 < n_words * 7, 'few_letter_words', NULL),
        if(n_shouted * 10 > n_words * 3, 'shouting', NULL),
        if(n_exclaimed * 5 > n_words, 'exclaiming', NULL),
        if(n_stuttered * 5 > n_words, 'stuttering', NULL),
        if(n_bullets * 10 > n_lines * 9, 'bullet_list', NULL),
        if(n_ellipses * 10 > n_lines * 3, 'teasers', NULL),
        if(n_words IS NULL OR n_words < 50, 'under_fifty_words', NULL),
        if(n_words > 100000, 'very_long', NULL),
        if(n_first_echoes * 20 > n_words * 7, 'doubled_words', NULL)] AS failed
    FROM documents
    LEFT JOIN word_counts USING (doc_id)
    LEFT JOIN repeat_counts USING (doc_id)
    LEFT JOIN line_counts USING (doc_id)
)
SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(word_chars, 0)::BIGINT AS word_chars,
       coalesce(n_symbols, 0)::BIGINT AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
       coalesce(n_repeat_words, 0) AS n_repeat_words,
       list_count(failed[1:2]) > 0 AS base_failed,
       list_count(failed[1:11] || failed[14:14]) = 0 AS kept,
       list_sum(list_transform(failed, lambda name, i: if(name IS NULL, 0, 1 << (i - 1))))::BIGINT
           AS failure_bits,
       coalesce(array_to_string(failed[1:11] || failed[14:14], ','), '') AS failed_rules
FROM judged
