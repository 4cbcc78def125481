"""DuckDB reference implementations, used in tests, of the corpus queries expressible in SQL."""

QUALITY_VERDICTS = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS body,
            regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
            [line FOR line IN string_split(body, chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents),
    tokens AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    phrases AS (
        SELECT *, word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w AS phrase
        FROM tokens WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
    repeats AS (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM phrases
        QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1),
    word_counts AS (SELECT doc_id, count(*) AS n FROM tokens GROUP BY doc_id, word),
    measures AS (
        SELECT *, len(words) AS n_words,
            length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
            len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
            len(lines) - len(list_distinct(lines)) AS n_dup_lines,
            (SELECT count(DISTINCT covered) FROM repeats WHERE doc_id = texts.doc_id)
                AS n_repeat_words,
            (SELECT max(n) FROM word_counts WHERE doc_id = texts.doc_id) AS top_word_count,
            strlen(array_to_string(lines, '')) - strlen(array_to_string(list_distinct(lines), ''))
                AS dup_line_bytes,
            len([word FOR word IN words IF regexp_matches(word, '[^[:digit:][:punct:]]')])
                AS n_lettered_words
        FROM texts)
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        NOT base_failed
            AND dup_line_bytes <= 0.3::DOUBLE * strlen(body)
            AND top_word_count <= 0.3::DOUBLE * n_words
            AND word_chars BETWEEN 3 * n_words AND 10 * n_words
            AND n_symbols <= 0.1::DOUBLE * n_words
            AND n_lettered_words >= 0.8::DOUBLE * n_words
            AND len(regexp_extract_all(body, '[A-Z]')) <= 0.4::DOUBLE * word_chars AS kept
    FROM measures"""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT query.vec_id AS query_id, other.vec_id,
            list_dot_product(query.vector, other.vector)::BIGINT AS score
        FROM vectors query JOIN vectors other ON other.vec_id != query.vec_id
        WHERE query.vec_id % 100 = 0)
    SELECT query_id,
        (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
        vec_id, score
    FROM scores QUALIFY rank <= 10"""
