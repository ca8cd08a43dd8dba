"""Mail cleaning and word statistics stated in plain SQL (DuckDB dialect).

Each constant computes one result of :mod:`ledgerline.plans.mail` directly from
the ``mail_files`` and ``stop_words`` tables; the tests compare the two.
"""

# Messages, their lines (numbered from 1, no empty piece after a final newline)
# and every cleaning step, shared by the statements below.
_LINES = r"""
WITH msgs AS (
    SELECT path AS message_id, raw,
           regexp_extract(path, '^.*?maildir/(.*)$', 1) AS rel
    FROM mail_files WHERE raw IS NOT NULL
), msgs2 AS (
    SELECT *, split_part(rel, '/', 1) AS mailbox,
              regexp_extract(rel, '^[^/]*/(.*)/[^/]*$', 1) AS folder,
              string_split(raw, chr(10)) AS pieces
    FROM msgs
), raw_lines AS (
    SELECT mailbox, folder, message_id, len(pieces) AS n,
           unnest(pieces) AS text, unnest(generate_series(1, len(pieces))) AS line_no
    FROM msgs2
), lines AS (
    SELECT mailbox, message_id, line_no::BIGINT AS line_no, text
    FROM raw_lines WHERE NOT (line_no = n AND text = '')
), stops AS (
    SELECT list(DISTINCT word) AS words FROM stop_words
), stripped AS (
    SELECT mailbox, message_id, line_no, replace(text, 'Subject:', '') AS text FROM lines
), lead AS (
    SELECT *, regexp_replace(text, '^[^A-Za-z0-9 ]+', '') AS rest FROM stripped
), scrubbed AS (
    SELECT mailbox, message_id, line_no,
           CASE WHEN contains(rest, ':') OR contains(rest, 'Forwarded by')
                  OR contains(rest, 'Internet MIME message format')
                  OR contains(rest, 'MIME-compliant system')
                  OR contains(rest, 'save it or view it from within your mailer')
                  OR contains(rest, 'please ask your system administrator') THEN ''
                ELSE regexp_replace(
                       regexp_replace(rest, '(www\.|The following section of this message contains a file attachment)(.|\n)*$', ''),
                       '[^A-Za-z0-9 ]', '', 'g')
           END AS text
    FROM lead
), cleaned AS (
    SELECT mailbox, message_id, line_no,
           array_to_string(list_filter(string_split_regex(text, '[ \t\r\n\f\x0B]+'),
                                       lambda x: x <> '' AND NOT list_contains(stops.words, x)), ' ') AS text
    FROM scrubbed, stops
), corpus AS (
    SELECT m.mailbox,
           coalesce(string_agg(c.text, ' ' ORDER BY c.message_id, c.line_no)
                    FILTER (WHERE c.text <> ''), '') AS text
    FROM (SELECT DISTINCT mailbox FROM msgs2) m LEFT JOIN cleaned c USING (mailbox)
    GROUP BY m.mailbox
), tokens AS (
    SELECT mailbox, unnest(list_filter(string_split_regex(lower(text), '[^A-Za-z0-9_]+'), lambda x: x <> '')) AS word
    FROM cleaned
), counts AS (
    SELECT mailbox, word, count(*) AS word_count FROM tokens WHERE length(word) >= 5
    GROUP BY mailbox, word
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY mailbox ORDER BY word_count DESC, word) AS word_rank
    FROM counts
), features AS (
    SELECT mailbox, word, word_rank::BIGINT AS word_rank, length(word)::BIGINT AS word_len,
           word_count, word_count / sum(word_count) OVER (PARTITION BY mailbox) AS word_share
    FROM ranked WHERE word_rank <= 300
)
"""

READ_MAIL_STORE_SQL = _LINES + """
SELECT mailbox, folder, message_id, raw FROM msgs2
"""

MAILBOX_FROM_PATH_SQL = r"""
SELECT path, split_part(rel, '/', 1) AS mailbox,
       regexp_extract(rel, '^[^/]*/(.*)/[^/]*$', 1) AS folder,
       regexp_extract(rel, '([^/]*)$', 1) AS file_name
FROM (SELECT path, regexp_extract(path, '^.*?maildir/(.*)$', 1) AS rel FROM mail_files)
"""

MAILBOX_STATS_SQL = _LINES + """
SELECT mailbox, count(*) AS messages, (sum(strlen(raw)) // count(*))::BIGINT AS avg_bytes
FROM msgs2 GROUP BY mailbox HAVING sum(strlen(raw)) > 0
"""

SENT_MAIL_STATS_SQL = _LINES + """
SELECT mailbox, count(*) AS messages, (sum(strlen(raw)) // count(*))::BIGINT AS avg_bytes
FROM msgs2 WHERE split_part(folder, '/', 1) IN ('sent', 'sent_items', '_sent_mail')
GROUP BY mailbox HAVING sum(strlen(raw)) > 0
"""

STRIP_SUBJECT_TAG_SQL = _LINES + """
SELECT message_id, line_no, text FROM stripped
"""

SCRUB_MAIL_LINES_SQL = _LINES + """
SELECT message_id, line_no, text FROM scrubbed
"""

REMOVE_STOP_WORDS_SQL = _LINES + r"""
SELECT message_id, line_no,
       array_to_string(list_filter(string_split_regex(text, '[ \t\r\n\f\x0B]+'),
                                   lambda x: x <> '' AND NOT list_contains(stops.words, x)), ' ') AS text
FROM lines, stops
"""

CLEAN_MESSAGE_LINES_SQL = _LINES + """
SELECT mailbox, message_id, line_no, text FROM cleaned
"""

MAILBOX_CORPUS_SQL = _LINES + """
SELECT mailbox, text FROM corpus
"""

TOKENIZE_WORDS_SQL = _LINES + """
, corpus_tokens AS (
    SELECT mailbox, list_filter(string_split_regex(lower(text), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS words
    FROM corpus
)
SELECT mailbox, unnest(generate_series(0, len(words) - 1))::BIGINT AS position, unnest(words) AS word
FROM corpus_tokens
"""

LONG_WORDS_SQL = "SELECT * FROM (" + TOKENIZE_WORDS_SQL + ") WHERE length(word) >= 5"

WORD_COUNTS_SQL = _LINES + """
SELECT mailbox, word, word_count FROM counts
"""

DISTINCTIVE_WORDS_SQL = _LINES + """
SELECT mailbox, word, word_count, count(*) OVER (PARTITION BY word) AS mailboxes,
       word_count / sum(word_count) OVER (PARTITION BY mailbox)
       * ln((SELECT count(DISTINCT mailbox) FROM counts) / count(*) OVER (PARTITION BY word)) AS score
FROM counts
"""

TOP_WORDS_SQL = _LINES + """
SELECT mailbox, word, word_rank::BIGINT AS word_rank, word_count FROM ranked WHERE word_rank <= 300
"""

WORD_SHARE_SQL = _LINES + """
SELECT mailbox, word, word_rank, word_count, word_share FROM features
"""

WORD_FEATURES_SQL = _LINES + """
SELECT mailbox, word, word_rank, word_len, word_count, word_share FROM features
"""

WORD_FEATURE_LINES_SQL = _LINES + """
SELECT mailbox, word_rank - 1 AS row_id,
       word_len::VARCHAR || ',' || word_count::VARCHAR || ',' || printf('%.6f', word_share) AS line
FROM features
"""

INDEXED_WORD_VECTORS_SQL = _LINES + """
SELECT mailbox, word_rank - 1 AS row_id,
       [word_len::DOUBLE, word_count::DOUBLE, word_share] AS features
FROM features
"""

MAILBOX_PROFILE_SQL = _LINES + """
, stats AS (SELECT mailbox, count(*) AS messages, sum(strlen(raw))::BIGINT AS total_bytes
            FROM msgs2 GROUP BY mailbox)
, totals AS (SELECT mailbox, sum(word_count)::BIGINT AS long_words, count(*) AS distinct_long_words
             FROM counts GROUP BY mailbox)
SELECT s.mailbox, s.messages, s.total_bytes,
       coalesce(t.long_words, 0)::BIGINT AS long_words,
       coalesce(t.distinct_long_words, 0)::BIGINT AS distinct_long_words,
       f.word AS top_word, f.word_share AS top_share
FROM stats s LEFT JOIN totals t USING (mailbox)
LEFT JOIN (SELECT * FROM features WHERE word_rank = 1) f USING (mailbox)
"""

UNREADABLE_MAIL_FILES_SQL = """
SELECT path, modified_at FROM mail_files WHERE raw IS NULL
"""
