"""Reference SQL (DuckDB) for the jobs that SQL can state exactly.

Each constant is a complete query over tables registered as views under
their names (posts, chat_messages, keyword_lists). The tests run them next
to the Spark jobs and compare the rows. They are built from the same word
lists as the library (stop words, keywords, token pattern) so both sides
read one definition of the job.
"""

from __future__ import annotations

from chatsieve.config import DEFAULT_KEYWORDS, DEFAULT_STOP_WORDS, DELETED_AUTHOR, TOKEN_PATTERN


def sql_list(words) -> str:
    """A DuckDB string-list literal."""
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]::VARCHAR[]"


STOP_WORDS = sql_list(DEFAULT_STOP_WORDS)
KEYWORDS = sql_list(DEFAULT_KEYWORDS)

VALID_CHAT = (
    "domain IS NOT NULL AND author IS NOT NULL AND title IS NOT NULL AND selftext IS NOT NULL "
    f"AND created_utc IS NOT NULL AND author <> '{DELETED_AUTHOR}' AND selftext <> ''"
)


def tokens_of(text: str) -> str:
    """SQL for the tokens of a text expression."""
    return f"regexp_extract_all(lower({text}), '{TOKEN_PATTERN}')"


def terms_of(tokens: str) -> str:
    """SQL for tokens without the stop words."""
    return f"list_filter({tokens}, lambda t: NOT list_contains({STOP_WORDS}, t))"


def matched_of(terms: str, keywords: str = KEYWORDS) -> str:
    """SQL for the distinct keywords among the terms, ascending."""
    return f"list_sort(list_distinct(list_filter({keywords}, lambda k: list_contains({terms}, k))))"


# Valid chats of posts with tokens, terms and word count; every row kept.
LOADED = f"""
loaded AS (
  SELECT *, CAST(len(tokens) AS INTEGER) AS word_count, {terms_of('tokens')} AS terms,
         author || '@' || domain AS sender
  FROM (SELECT *, {tokens_of('selftext')} AS tokens FROM posts WHERE {VALID_CHAT})
)"""

# Screening candidates of posts: more than 50 tokens, a keyword among the terms.
CANDIDATES = LOADED + f""",
cand AS (SELECT * FROM loaded WHERE word_count > 50 AND list_has_any(terms, {KEYWORDS}))"""


def screen_sql(source: str, min_words: int = 50, keywords: str = KEYWORDS, pick: str = "DESC",
               one_per_sender: bool = False, cap: int | None = 1000, extra: tuple[str, ...] = ()) -> str:
    """Screening of the chats in ``source`` (a SELECT with the five chat
    columns and any ``extra`` ones) as SQL."""
    extra_cols = "".join(f", {c}" for c in extra)
    extra_order = "".join(f", {c}" for c in extra)
    fn = "row_number()" if one_per_sender else "rank()"
    tie = ", created_utc, subject, body" + extra_order + ", message_id" if one_per_sender else ""
    ranked = f"""
WITH src AS ({source}),
toks AS (SELECT *, {tokens_of('selftext')} AS tokens FROM src WHERE {VALID_CHAT}),
cand AS (
  SELECT created_utc || '@' || domain AS message_id, author || '@' || domain AS sender,
         title AS subject, created_utc, lower(selftext) AS body,
         CAST(len(tokens) AS INTEGER) AS word_count{extra_cols}
  FROM toks WHERE len(tokens) > {min_words} AND list_has_any({terms_of('tokens')}, {keywords})
),
best AS (
  SELECT * FROM cand
  QUALIFY {fn} OVER (PARTITION BY sender ORDER BY word_count {pick}{tie}) = 1
)"""
    cols = f"{extra_cols[2:]}, " if extra else ""
    if cap is None:
        return ranked + f"\nSELECT {cols}message_id, sender, subject, created_utc, body, word_count FROM best"
    return ranked + f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY word_count DESC, sender, created_utc, subject, body{extra_order},
                                  message_id) AS INTEGER) AS position,
         {cols}message_id, sender, subject, created_utc, body, word_count
  FROM best
) WHERE position <= {cap}"""


POSTS_AS_CHATS = "SELECT * FROM posts"

SELECT_INPUT_COLUMNS = "SELECT domain, author, title, selftext, created_utc FROM posts"

DROP_INCOMPLETE = (
    "SELECT post_id, domain, author, title, selftext, created_utc FROM posts "
    "WHERE domain IS NOT NULL AND author IS NOT NULL AND title IS NOT NULL "
    "AND selftext IS NOT NULL AND created_utc IS NOT NULL"
)

DROP_DELETED_AUTHORS = f"SELECT post_id, author FROM posts WHERE author <> '{DELETED_AUTHOR}'"

DROP_EMPTY_TEXT = "SELECT post_id, selftext FROM posts WHERE selftext <> ''"

LOAD_CHATS = f"SELECT domain, author, title, selftext, created_utc FROM posts WHERE {VALID_CHAT}"

QUARANTINE_INVALID_POSTS = f"""
SELECT * FROM (
  SELECT post_id, retrieved_on,
         CASE WHEN domain IS NULL THEN 'null_domain'
              WHEN author IS NULL THEN 'null_author'
              WHEN title IS NULL THEN 'null_title'
              WHEN selftext IS NULL THEN 'null_selftext'
              WHEN created_utc IS NULL THEN 'null_created_utc'
              WHEN author = '{DELETED_AUTHOR}' THEN 'deleted_author'
              WHEN selftext = '' THEN 'empty_text' END AS reason
  FROM posts
) WHERE reason IS NOT NULL"""

LOWERCASE_TEXT = "SELECT post_id, author, title, lower(selftext) AS selftext FROM posts"

EMAIL_COLUMNS = f"""
SELECT created_utc || '@' || domain AS message_id, author || '@' || domain AS sender,
       title AS subject, created_utc, lower(selftext) AS body
FROM posts WHERE {VALID_CHAT}"""

SCREEN_CHATS = screen_sql(POSTS_AS_CHATS)

EMAIL_RECORDS = f"SELECT message_id, sender, subject, created_utc, body FROM ({SCREEN_CHATS})"

SCREEN_CHATS_SHORTEST = screen_sql(POSTS_AS_CHATS, pick="ASC")

SCREEN_CHATS_UNCAPPED = screen_sql(POSTS_AS_CHATS, cap=None)

SCREEN_CHATS_ONE_PER_SENDER = screen_sql(POSTS_AS_CHATS, one_per_sender=True)

CHAT_MESSAGES_AS_CHATS = """
SELECT room AS domain, sender AS author, 'Message ' || message_id AS title, body AS selftext,
       epoch_us(sent_at) // 1000000 AS created_utc
FROM chat_messages"""

SCREEN_OTHER_SCHEMA = screen_sql(CHAT_MESSAGES_AS_CHATS, min_words=10)

LATEST_POSTS = """
SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY retrieved_on DESC) = 1"""

UPSERT_POSTS_BY_ID = LATEST_POSTS

SCREEN_LATEST_POSTS = screen_sql(LATEST_POSTS, extra=("post_id",))

SCREEN_FUNNEL_COUNTS = f"""
WITH t AS (
  SELECT *, {tokens_of('selftext')} AS tokens,
         (domain IS NOT NULL AND author IS NOT NULL AND title IS NOT NULL AND selftext IS NOT NULL
          AND created_utc IS NOT NULL) AS complete
  FROM posts
),
s AS (
  SELECT *, complete AND author <> '{DELETED_AUTHOR}' AS not_deleted,
         complete AND author <> '{DELETED_AUTHOR}' AND selftext <> '' AS not_empty
  FROM t
),
m AS (
  SELECT *, not_empty AND len(tokens) > 50 AS over_min,
         not_empty AND len(tokens) > 50 AND list_has_any({terms_of('tokens')}, {KEYWORDS}) AS hit
  FROM s
),
best AS (
  SELECT count(*) AS n FROM (
    SELECT * FROM m WHERE hit
    QUALIFY rank() OVER (PARTITION BY author || '@' || domain ORDER BY len(tokens) DESC) = 1
  )
)
SELECT CAST(1 AS INTEGER) AS stage_order, 'input' AS stage, count(*) AS row_count FROM m
UNION ALL SELECT 2, 'complete', count(*) FILTER (WHERE complete) FROM m
UNION ALL SELECT 3, 'not_deleted', count(*) FILTER (WHERE not_deleted) FROM m
UNION ALL SELECT 4, 'not_empty', count(*) FILTER (WHERE not_empty) FROM m
UNION ALL SELECT 5, 'over_min_words', count(*) FILTER (WHERE over_min) FROM m
UNION ALL SELECT 6, 'keyword_hit', count(*) FILTER (WHERE hit) FROM m
UNION ALL SELECT 7, 'best_per_sender', n FROM best
UNION ALL SELECT 8, 'result', least(n, 1000) FROM best"""

MAIL_DATE = f"""
SELECT post_id, created_utc,
       strftime(make_timestamp(created_utc * 1000000), '%a, %-d %b %Y %H:%M:%S +0000 (UTC)') AS mail_date
FROM posts WHERE {VALID_CHAT}"""

# Greedy wrap at spaces to 100 UTF-16 units: every code point outside the
# Basic Multilingual Plane gets a U+FFFF companion while the regex counts.
WRAP_BODY = f"""
SELECT post_id,
       replace(array_to_string(regexp_extract_all(
           regexp_replace(lower(selftext) || ' ', '([\\x{{10000}}-\\x{{10FFFF}}])', '\\1' || chr(65535), 'g'),
           '(?s) *([^ ].{{0,99}}|[^ ]+) ', 1), chr(10)), chr(65535), '') AS wrapped
FROM posts WHERE {VALID_CHAT}"""

MESSAGE_ID = f"SELECT post_id, created_utc || '@' || domain AS message_id FROM posts WHERE {VALID_CHAT}"

SENDER_ADDRESS = f"SELECT post_id, author || '@' || domain AS sender FROM posts WHERE {VALID_CHAT}"

TOKENIZE = f"SELECT post_id, {tokens_of('selftext')} AS tokens FROM posts"

WORD_COUNT = f"SELECT post_id, CAST(len({tokens_of('selftext')}) AS INTEGER) AS word_count FROM posts"

REMOVE_STOP_WORDS = f"SELECT post_id, {terms_of(tokens_of('selftext'))} AS terms FROM posts"

MIN_WORD_FILTER = f"WITH {LOADED} SELECT post_id, word_count FROM loaded WHERE word_count > 50"

KEYWORD_FILTER = f"""
WITH {LOADED}
SELECT post_id, {matched_of('terms')} AS matched FROM loaded WHERE list_has_any(terms, {KEYWORDS})"""

RANK_BY_SENDER = f"""
WITH {CANDIDATES}
SELECT post_id, sender, word_count,
       CAST(rank() OVER (PARTITION BY sender ORDER BY word_count DESC) AS INTEGER) AS sender_rank
FROM cand"""

BEST_PER_SENDER = f"""
WITH {CANDIDATES}
SELECT post_id, sender, created_utc, word_count FROM cand
QUALIFY rank() OVER (PARTITION BY sender ORDER BY word_count DESC) = 1"""

BEST_PER_SENDER_SHORTEST = f"""
WITH {CANDIDATES}
SELECT post_id, sender, created_utc, word_count FROM cand
QUALIFY rank() OVER (PARTITION BY sender ORDER BY word_count ASC) = 1"""

BEST_PER_SENDER_FIRST = f"""
WITH {CANDIDATES}
SELECT sender, post_id, created_utc, word_count FROM cand
QUALIFY row_number() OVER (PARTITION BY sender
                           ORDER BY word_count DESC, created_utc, title, lower(selftext), post_id) = 1"""

ORDERED_BEST = f"""
WITH {CANDIDATES},
best AS (
  SELECT * FROM cand QUALIFY rank() OVER (PARTITION BY sender ORDER BY word_count DESC) = 1
),
ordered AS (
  SELECT CAST(row_number() OVER (ORDER BY word_count DESC, sender, created_utc, title, lower(selftext), post_id)
              AS INTEGER) AS position, post_id, sender, word_count
  FROM best
)"""

ORDER_BY_LENGTH = ORDERED_BEST + "\nSELECT * FROM ordered"

TOP_POSTS = ORDERED_BEST + "\nSELECT * FROM ordered WHERE position <= 100"

SENDER_ACTIVITY = f"""
WITH {LOADED}
SELECT sender, count(*) AS posts, CAST(sum(word_count) AS BIGINT) AS total_words,
       max(word_count) AS max_words, min(created_utc) AS first_created, max(created_utc) AS last_created,
       count(*) FILTER (WHERE list_has_any(terms, {KEYWORDS})) AS keyword_posts
FROM loaded GROUP BY sender"""

DOMAIN_ACTIVITY = f"""
WITH {LOADED}
SELECT domain, count(*) AS posts, count(DISTINCT author) AS senders,
       count(*) FILTER (WHERE word_count > 50 AND list_has_any(terms, {KEYWORDS})) AS candidates
FROM loaded GROUP BY domain"""

KEYWORD_DAILY_COUNTS = f"""
WITH {LOADED},
hits AS (
  SELECT CAST(make_timestamp(created_utc * 1000000) AS DATE) AS day, sender,
         unnest({matched_of('terms')}) AS keyword
  FROM loaded
)
SELECT day, keyword, count(*) AS posts, count(DISTINCT sender) AS senders FROM hits GROUP BY day, keyword"""

KEYWORD_TREND_WEEKLY = f"""
WITH {LOADED},
hits AS (
  SELECT CAST(date_trunc('week', make_timestamp(created_utc * 1000000)) AS DATE) AS week, sender,
         unnest({matched_of('terms')}) AS keyword
  FROM loaded
),
weekly AS (SELECT week, keyword, count(*) AS posts, count(DISTINCT sender) AS senders FROM hits GROUP BY week, keyword)
SELECT w.week, w.keyword, w.posts, w.senders, coalesce(p.posts, 0) AS previous_posts,
       w.posts - coalesce(p.posts, 0) AS change
FROM weekly w LEFT JOIN weekly p ON p.keyword = w.keyword AND p.week = w.week - 7"""

KEYWORD_HITS = f"""
WITH {LOADED},
hits AS (SELECT post_id, retrieved_on, terms, unnest({matched_of('terms')}) AS keyword FROM loaded)
SELECT post_id, retrieved_on, keyword,
       CAST(len(list_filter(terms, lambda t: t = keyword)) AS INTEGER) AS occurrences
FROM hits"""

KEYWORD_COOCCURRENCE = f"""
WITH {LOADED},
sets AS (SELECT row_number() OVER () AS rid, {matched_of('terms')} AS m FROM loaded),
one AS (SELECT rid, unnest(m) AS k FROM sets)
SELECT a.k AS keyword_a, b.k AS keyword_b, count(*) AS posts
FROM one a JOIN one b ON a.rid = b.rid AND a.k < b.k
GROUP BY a.k, b.k"""

MESSAGE_ID_COLLISIONS = f"""
SELECT created_utc || '@' || domain AS message_id, count(DISTINCT post_id) AS posts,
       count(*) AS row_count, count(DISTINCT author || '@' || domain) AS senders
FROM posts WHERE {VALID_CHAT}
GROUP BY 1 HAVING count(DISTINCT post_id) >= 2"""

# Term statistics over documents: every valid chat (TERM_DOC_FREQ) or those
# with more than 50 tokens (the topic documents).
_DOC_TERMS = f"""
WITH {LOADED},
docs AS (SELECT row_number() OVER () AS did, post_id, retrieved_on, domain, terms FROM loaded {{where}}),
pairs AS (SELECT did, post_id, retrieved_on, unnest(terms) AS term FROM docs),
per_doc AS (SELECT did, post_id, retrieved_on, term, count(*) AS n FROM pairs GROUP BY ALL),
stats AS (SELECT term, CAST(sum(n) AS BIGINT) AS term_freq, count(*) AS doc_freq FROM per_doc GROUP BY term)"""

TERM_DOC_FREQ = _DOC_TERMS.format(where="") + "\nSELECT term, term_freq, doc_freq FROM stats"

_VOCABULARY = _DOC_TERMS.format(where="WHERE word_count > 50") + """,
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY term_freq DESC, term) - 1 AS INTEGER) AS term_index,
         term, term_freq, doc_freq
  FROM stats WHERE doc_freq >= 5 ORDER BY term_freq DESC, term LIMIT 10000
)"""

VOCABULARY = _VOCABULARY + "\nSELECT term_index, term, term_freq, doc_freq FROM vocab"

TERM_COUNTS = _VOCABULARY + """
SELECT p.post_id, p.retrieved_on, v.term_index, p.term, CAST(p.n AS INTEGER) AS count
FROM per_doc p JOIN vocab v ON p.term = v.term"""

TOP_TERMS_PER_DOMAIN = f"""
WITH {LOADED},
pairs AS (SELECT domain, unnest(terms) AS term FROM loaded),
freq AS (SELECT domain, term, count(*) AS term_freq FROM pairs GROUP BY domain, term)
SELECT domain, CAST(rank AS INTEGER) AS rank, term, term_freq FROM (
  SELECT *, row_number() OVER (PARTITION BY domain ORDER BY term_freq DESC, term) AS rank FROM freq
) WHERE rank <= 20"""

STREAM_KEYWORD_ALERTS = f"""
WITH {CANDIDATES}
SELECT post_id, retrieved_on, created_utc || '@' || domain AS message_id, sender, title AS subject,
       created_utc, word_count
FROM cand"""

STREAM_BEST_PER_SENDER = f"""
WITH {CANDIDATES}
SELECT sender, post_id, created_utc, word_count FROM cand
QUALIFY rank() OVER (PARTITION BY sender ORDER BY word_count DESC) = 1"""

STREAM_KEYWORD_COUNTS_HOURLY = f"""
WITH {LOADED},
hits AS (
  SELECT make_timestamp((created_utc // 3600) * 3600 * 1000000) AS window_start,
         unnest({matched_of('terms')}) AS keyword
  FROM loaded
)
SELECT window_start, keyword, count(*) AS posts FROM hits GROUP BY window_start, keyword"""

STREAM_CHAT_KEYWORD_ALERTS = f"""
WITH t AS (
  SELECT *, {tokens_of('body')} AS tokens FROM chat_messages
  WHERE room IS NOT NULL AND sender IS NOT NULL AND body IS NOT NULL AND sent_at IS NOT NULL
    AND sender <> '{DELETED_AUTHOR}' AND body <> ''
),
m AS (SELECT *, {matched_of(terms_of('tokens'))} AS matched FROM t WHERE len(tokens) > 10)
SELECT message_id, room, sender, sent_at, CAST(len(tokens) AS INTEGER) AS word_count, matched
FROM m WHERE len(matched) > 0"""

SCREEN_REPLY_THREADS = f"""
WITH RECURSIVE flagged AS (
  SELECT message_id, reply_to, sent_at FROM ({STREAM_CHAT_KEYWORD_ALERTS}) JOIN chat_messages USING (message_id, sent_at)
),
chain(flagged_id, depth, message_id, reply_to, sent_at) AS (
  SELECT message_id, 0, message_id, reply_to, sent_at FROM flagged
  UNION ALL
  SELECT c.flagged_id, c.depth + 1, m.message_id, m.reply_to, m.sent_at
  FROM chain c JOIN chat_messages m ON m.message_id = c.reply_to AND m.sent_at < c.sent_at
)
SELECT c.flagged_id, c.depth, m.message_id, m.room, m.sender, m.sent_at, m.reply_to, m.body
FROM chain c JOIN chat_messages m USING (message_id)"""

SCREEN_BY_KEYWORD_LISTS = f"""
WITH {LOADED},
kw AS (
  SELECT DISTINCT list_name, k AS keyword FROM (
    SELECT list_name, lower(regexp_replace(keyword, '^\\s+|\\s+$', '', 'g')) AS k FROM keyword_lists
  ) WHERE k IS NOT NULL AND k <> '' AND regexp_full_match(k, '{TOKEN_PATTERN}')
    AND NOT list_contains({STOP_WORDS}, k)
),
docs AS (SELECT row_number() OVER () AS rid, * FROM loaded WHERE word_count > 50),
tagged AS (
  SELECT DISTINCT d.rid, kw.list_name FROM docs d JOIN kw ON list_contains(d.terms, kw.keyword)
),
mails AS (
  SELECT t.list_name, d.created_utc || '@' || d.domain AS message_id, d.sender, d.title AS subject,
         d.created_utc, lower(d.selftext) AS body, d.word_count
  FROM tagged t JOIN docs d ON t.rid = d.rid
),
best AS (
  SELECT * FROM mails QUALIFY rank() OVER (PARTITION BY list_name, sender ORDER BY word_count DESC) = 1
)
SELECT list_name, position, message_id, sender, subject, created_utc, word_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY list_name
                                    ORDER BY word_count DESC, sender, created_utc, subject, body, message_id)
                 AS INTEGER) AS position
  FROM best
) WHERE position <= 1000"""

# Messages whose edits took a keyword out: first text against current text.
SCREEN_EDITED_MESSAGES = f"""
WITH firsts AS (
  SELECT DISTINCT e.message_id, e.body_before AS original_body FROM message_edits e
  JOIN (SELECT message_id, min(edited_at) AS edited_at FROM message_edits GROUP BY 1) f USING (message_id, edited_at)
),
texts AS (
  SELECT m.message_id, room, sender, sent_at, original_body, body,
         list_sort(list_filter({KEYWORDS}, lambda k: list_contains({tokens_of('original_body')}, k)
                   AND NOT coalesce(list_contains({tokens_of('body')}, k), false))) AS removed
  FROM chat_messages m JOIN firsts USING (message_id) WHERE sender <> '{DELETED_AUTHOR}'
)
SELECT * FROM texts WHERE len(removed) > 0"""

# Every distinct capture of a post, with whether it would pass the screening.
CAPTURES = f"""
captures AS (
  SELECT DISTINCT post_id, retrieved_on, domain, author, title, selftext, created_utc,
         coalesce({VALID_CHAT} AND len({tokens_of('selftext')}) > 50
                  AND list_has_any({tokens_of('selftext')}, {KEYWORDS}), false) AS on_topic
  FROM posts
)"""

RECOVER_WITHDRAWN_POSTS = f"""
WITH {CAPTURES},
seen AS (
  SELECT *, lead(retrieved_on) OVER (PARTITION BY post_id ORDER BY retrieved_on) AS gone_by,
         max(CASE WHEN on_topic THEN retrieved_on END) OVER (PARTITION BY post_id) AS last_seen
  FROM captures
)
SELECT post_id, created_utc || '@' || domain AS message_id, author || '@' || domain AS sender, title AS subject,
       created_utc, lower(selftext) AS body, last_seen, gone_by
FROM seen WHERE retrieved_on = last_seen AND gone_by IS NOT NULL"""

BUILD_POST_HISTORY = f"""
WITH {CAPTURES},
states AS (SELECT *, row(domain, author, title, selftext, created_utc)::VARCHAR AS state FROM captures),
changes AS (
  SELECT *, CAST(lag(state) OVER w IS DISTINCT FROM state AS INTEGER) AS is_new FROM states
  WINDOW w AS (PARTITION BY post_id ORDER BY retrieved_on)
),
numbered AS (
  SELECT *, CAST(sum(is_new) OVER (PARTITION BY post_id ORDER BY retrieved_on) AS INTEGER) AS version FROM changes
),
versions AS (
  SELECT post_id, version, any_value(domain) AS domain, any_value(author) AS author, any_value(title) AS title,
         any_value(selftext) AS selftext, any_value(created_utc) AS created_utc, min(retrieved_on) AS valid_from,
         count(*) AS captures, bool_or(on_topic) AS on_topic
  FROM numbered GROUP BY post_id, version
)
SELECT post_id, version, domain, author, title, selftext, created_utc, valid_from,
       lead(valid_from) OVER (PARTITION BY post_id ORDER BY version) AS valid_to, captures, on_topic
FROM versions"""

SUGGEST_KEYWORDS = f"""
WITH {LOADED},
docs AS (SELECT terms, list_has_any(terms, {KEYWORDS}) AS hit FROM loaded WHERE word_count > 50),
every AS (SELECT count(*) AS n, count(*) FILTER (hit) AS hits FROM docs),
used AS (SELECT hit, unnest(list_distinct(terms)) AS term FROM docs),
counts AS (SELECT term, count(*) AS posts, count(*) FILTER (hit) AS on_topic_posts FROM used GROUP BY term)
SELECT term, posts, on_topic_posts,
       CASE WHEN hits > 0 THEN (on_topic_posts / posts) / (hits / n) END AS lift
FROM counts, every WHERE posts >= 5 AND NOT list_contains({KEYWORDS}, term)"""

RANK_BY_RELEVANCE = f"""
WITH {LOADED},
docs AS (SELECT row_number() OVER () AS row_no, * FROM loaded WHERE word_count > 50),
every AS (SELECT count(*) AS docs, avg(word_count) AS mean_length FROM docs),
kw AS (SELECT DISTINCT list_name, lower(regexp_replace(keyword, '^\\s+|\\s+$', '', 'g')) AS keyword FROM keyword_lists),
found AS (SELECT row_no, unnest(terms) AS keyword FROM docs),
counts AS (
  SELECT row_no, keyword, count(*) AS f FROM found
  WHERE keyword IN (SELECT keyword FROM kw WHERE keyword IS NOT NULL) GROUP BY 1, 2
),
holding AS (SELECT keyword, count(*) AS n FROM counts GROUP BY 1)
SELECT kw.list_name, any_value(d.post_id) AS post_id, any_value(d.retrieved_on) AS retrieved_on,
       list(c.keyword ORDER BY c.keyword) AS matched,
       sum(ln(1 + (docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * word_count / mean_length))) AS score
FROM counts c JOIN kw USING (keyword) JOIN holding USING (keyword) JOIN docs d USING (row_no), every
GROUP BY kw.list_name, row_no"""

MAIL_NEW_POSTS_DAILY = f"""
WITH {CANDIDATES},
mails AS (
  SELECT CAST(to_timestamp(retrieved_on) AS DATE) AS day, created_utc || '@' || domain AS message_id, sender,
         title AS subject, created_utc, lower(selftext) AS body, word_count
  FROM cand
),
due AS (
  SELECT *, max(word_count) OVER (PARTITION BY sender ORDER BY day RANGE UNBOUNDED PRECEDING) AS longest FROM mails
)
SELECT min(day) AS day, min(message_id) AS message_id, sender, subject, created_utc, body, any_value(word_count) AS word_count
FROM due WHERE word_count = longest GROUP BY sender, subject, created_utc, body"""

CHAT_TRANSCRIPTS_TO_EML = f"""
WITH valid AS (
  SELECT *, CAST(sent_at AS DATE) AS day, {tokens_of('body')} AS tokens FROM chat_messages
  WHERE sender <> '{DELETED_AUTHOR}' AND body <> ''
)
SELECT room, day, count(*) AS messages, count(DISTINCT sender) AS senders,
       CAST(sum(len(tokens)) AS BIGINT) AS word_count,
       string_agg(strftime(sent_at, '%H:%M:%S') || ' ' || sender || ': ' || lower(body), chr(10)
                  ORDER BY sent_at, message_id) AS body
FROM valid GROUP BY room, day
HAVING sum(len(tokens)) > 50 AND bool_or(list_has_any(tokens, {KEYWORDS}))"""

BY_JOB = {
    "select_input_columns": SELECT_INPUT_COLUMNS,
    "drop_incomplete": DROP_INCOMPLETE,
    "drop_deleted_authors": DROP_DELETED_AUTHORS,
    "drop_empty_text": DROP_EMPTY_TEXT,
    "load_chats": LOAD_CHATS,
    "quarantine_invalid_posts": QUARANTINE_INVALID_POSTS,
    "screen_funnel_counts": SCREEN_FUNNEL_COUNTS,
    "lowercase_text": LOWERCASE_TEXT,
    "email_columns": EMAIL_COLUMNS,
    "email_records": EMAIL_RECORDS,
    "screen_chats": SCREEN_CHATS,
    "screen_chats_shortest": SCREEN_CHATS_SHORTEST,
    "screen_chats_uncapped": SCREEN_CHATS_UNCAPPED,
    "screen_chats_one_per_sender": SCREEN_CHATS_ONE_PER_SENDER,
    "screen_other_schema": SCREEN_OTHER_SCHEMA,
    "screen_by_keyword_lists": SCREEN_BY_KEYWORD_LISTS,
    "upsert_posts_by_id": UPSERT_POSTS_BY_ID,
    "screen_latest_posts": SCREEN_LATEST_POSTS,
    "mail_date": MAIL_DATE,
    "wrap_body": WRAP_BODY,
    "message_id": MESSAGE_ID,
    "sender_address": SENDER_ADDRESS,
    "tokenize": TOKENIZE,
    "word_count": WORD_COUNT,
    "remove_stop_words": REMOVE_STOP_WORDS,
    "min_word_filter": MIN_WORD_FILTER,
    "keyword_filter": KEYWORD_FILTER,
    "rank_by_sender": RANK_BY_SENDER,
    "best_per_sender": BEST_PER_SENDER,
    "best_per_sender_shortest": BEST_PER_SENDER_SHORTEST,
    "best_per_sender_first": BEST_PER_SENDER_FIRST,
    "order_by_length": ORDER_BY_LENGTH,
    "top_posts": TOP_POSTS,
    "sender_activity": SENDER_ACTIVITY,
    "domain_activity": DOMAIN_ACTIVITY,
    "keyword_daily_counts": KEYWORD_DAILY_COUNTS,
    "keyword_trend_weekly": KEYWORD_TREND_WEEKLY,
    "keyword_hits": KEYWORD_HITS,
    "keyword_cooccurrence": KEYWORD_COOCCURRENCE,
    "message_id_collisions": MESSAGE_ID_COLLISIONS,
    "term_doc_freq": TERM_DOC_FREQ,
    "vocabulary": VOCABULARY,
    "term_counts": TERM_COUNTS,
    "top_terms_per_domain": TOP_TERMS_PER_DOMAIN,
    "stream_keyword_alerts": STREAM_KEYWORD_ALERTS,
    "stream_best_per_sender": STREAM_BEST_PER_SENDER,
    "stream_keyword_counts_hourly": STREAM_KEYWORD_COUNTS_HOURLY,
    "stream_chat_keyword_alerts": STREAM_CHAT_KEYWORD_ALERTS,
    "screen_reply_threads": SCREEN_REPLY_THREADS,
    "screen_edited_messages": SCREEN_EDITED_MESSAGES,
    "recover_withdrawn_posts": RECOVER_WITHDRAWN_POSTS,
    "build_post_history": BUILD_POST_HISTORY,
    "suggest_keywords": SUGGEST_KEYWORDS,
    "rank_by_relevance": RANK_BY_RELEVANCE,
    "mail_new_posts_daily": MAIL_NEW_POSTS_DAILY,
    "chat_transcripts_to_eml": CHAT_TRANSCRIPTS_TO_EML,
}
