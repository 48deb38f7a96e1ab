"""Simple DuckDB SQL reference implementations for validating the results of the corpus queries."""

# Formatting adds one start id per sequence, 17 characters of control strings per turn and one backslash per escape.
# Turns with a null turn number form a separate sequence.
CHAT_DIGESTS = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        count(DISTINCT coalesce(floor(turn / 1024), 0.5)) AS n_sequences,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS transcript,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS learned
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(transcript) AS turns_sha256,
    length(learned) AS loss_chars, sha256(learned) AS loss_sha256,
    3 * n_sequences + (17 - 2) * n_turns + length(transcript)
        + len(regexp_extract_all(transcript, '\\|</?s>|\[/?INST\]|<\|endoftext\|>')) AS formatted_chars
FROM joined
"""

BASE_QUALITY_MEASURES = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
         IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text_order || ' ' || lead(word, 2) OVER text_order AS words
    FROM placed WINDOW text_order AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE words IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps (step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH items AS (
    SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark
), windows AS (
    SELECT item_id, size, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
    FROM items WHERE size > 0
), texts AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), following AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
), stretches AS (
    SELECT doc_id, place, size, words[1 : size] AS words FROM following, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(place, place + size)) AS hit
    FROM stretches JOIN windows USING (size, words)
), found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""
