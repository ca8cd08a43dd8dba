"""The failed-login results stated in plain SQL (DuckDB dialect).

Each constant computes one result of :mod:`ledgerline.plans.authlog` directly
from the ``auth_log`` table and serves as an independent statement of what
that function returns; the tests compare the two.
"""

# Failed-password lines split at the literal delimiters; shared by the others.
_PARSED = """
WITH marked AS (
    SELECT host, seq, received_at, line,
           split_part(line, 'Failed password for ', 2) AS rec
    FROM auth_log
    WHERE contains(line, 'Failed password for ')
), pieces AS (
    SELECT *, split_part(rec, ' from ', 1) AS user_field,
              split_part(rec, ' from ', 2) AS rest
    FROM marked
), parsed AS (
    SELECT *, split_part(rest, ' port ', 1) AS remote_ip,
              split_part(rest, ' port ', 2) AS tail,
              CASE WHEN NOT contains(rec, ' from ') THEN 'no_from'
                   WHEN NOT contains(rest, ' port ') THEN 'no_port'
                   WHEN NOT contains(split_part(rest, ' port ', 2), ' ') THEN 'no_version'
              END AS reason,
              CASE WHEN instr(user_field, 'invalid user ') > 0
                   THEN substr(user_field, instr(user_field, 'invalid user ') + 13)
                   ELSE user_field END AS username
    FROM pieces
), failures AS (
    SELECT DISTINCT host, seq, received_at, user_field, username, remote_ip,
           split_part(tail, ' ', 1) AS remote_port,
           split_part(tail, ' ', 2) AS version, line AS raw_line
    FROM parsed WHERE reason IS NULL
), pairs AS (
    SELECT remote_ip, username, count(*) AS attempts
    FROM failures GROUP BY remote_ip, username
)
"""

FILTER_FAILED_LOGINS_SQL = """
SELECT DISTINCT host, seq, line FROM auth_log
WHERE contains(line, 'Failed password for ')
"""

PARSE_FAILED_LOGINS_SQL = _PARSED + """
SELECT host, seq, received_at, username, remote_ip, remote_port, version, raw_line
FROM failures
"""

FAILED_LOGIN_REJECTS_SQL = _PARSED + """
SELECT DISTINCT host, seq, line, reason FROM parsed WHERE reason IS NOT NULL
"""

NORMALIZE_USERNAMES_SQL = _PARSED + """
SELECT user_field, any_value(username) AS username, count(*) AS failures
FROM failures GROUP BY user_field
"""

FAILURES_BY_USER_SQL = _PARSED + """
SELECT username, sum(attempts)::BIGINT AS attempts FROM pairs
GROUP BY username ORDER BY attempts DESC, username
"""

FAILURES_BY_IP_SQL = _PARSED + """
SELECT remote_ip, sum(attempts)::BIGINT AS attempts FROM pairs
GROUP BY remote_ip ORDER BY attempts DESC, remote_ip
"""

IP_USER_SETS_SQL = _PARSED + """
SELECT remote_ip, sum(attempts)::BIGINT AS attempts,
       list(username ORDER BY username) AS usernames
FROM pairs GROUP BY remote_ip
"""

FAILURES_BY_IP_USER_SQL = _PARSED + """
SELECT remote_ip, username, attempts FROM pairs ORDER BY remote_ip DESC, username
"""

FAILURES_BY_USER_IP_SQL = _PARSED + """
SELECT username, remote_ip, attempts FROM pairs ORDER BY username DESC, remote_ip
"""

USERS_BY_IP_SQL = _PARSED + """
SELECT remote_ip,
       list({'name': username, 'attempts': attempts} ORDER BY attempts DESC, username) AS users
FROM pairs GROUP BY remote_ip
"""

IPS_BY_USER_SQL = _PARSED + """
SELECT username,
       list({'name': remote_ip, 'attempts': attempts} ORDER BY attempts DESC, remote_ip) AS ips
FROM pairs GROUP BY username
"""

IP_PROFILE_SQL = _PARSED + """
SELECT remote_ip, sum(attempts)::BIGINT AS attempts,
       list({'name': username, 'attempts': attempts} ORDER BY attempts DESC, username) AS users
FROM pairs GROUP BY remote_ip ORDER BY attempts DESC, remote_ip
"""

USER_PROFILE_SQL = _PARSED + """
SELECT username, sum(attempts)::BIGINT AS attempts,
       list({'name': remote_ip, 'attempts': attempts} ORDER BY attempts DESC, remote_ip) AS ips
FROM pairs GROUP BY username ORDER BY attempts DESC, username
"""

AUTH_REPORT_TOTALS_SQL = _PARSED + """
, by_ip AS (SELECT remote_ip, sum(attempts) AS attempts FROM pairs GROUP BY remote_ip)
, by_user AS (SELECT username, sum(attempts) AS attempts FROM pairs GROUP BY username)
SELECT report, report_rows::BIGINT AS report_rows, attempts_total::BIGINT AS attempts_total FROM (
    SELECT 'failures_by_user' AS report, count(*) AS report_rows, sum(attempts) AS attempts_total FROM by_user
    UNION ALL SELECT 'failures_by_ip', count(*), sum(attempts) FROM by_ip
    UNION ALL SELECT 'ip_user_sets', count(*), sum(attempts) FROM by_ip
    UNION ALL SELECT 'failures_by_ip_user', count(*), sum(attempts) FROM pairs
    UNION ALL SELECT 'users_by_ip', count(*), sum(attempts) FROM by_ip
    UNION ALL SELECT 'ip_profile', count(*), sum(attempts) FROM by_ip
    UNION ALL SELECT 'ips_by_user', count(*), sum(attempts) FROM by_user
    UNION ALL SELECT 'user_profile', count(*), sum(attempts) FROM by_user
)
"""

# Event time: the syslog stamp read as UTC in the year of received_at, or the
# year before when that would place it more than a day after receipt.
_EVENTS = _PARSED + """
, stamped AS (
    SELECT host, seq, username, remote_ip, received_at::TIMESTAMP AS received,
           regexp_extract(raw_line, '^([A-Z][a-z]{2}) +([0-9]{1,2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})',
                          ['mon', 'd', 'h', 'mi', 's']) AS p
    FROM failures WHERE received_at IS NOT NULL
), timed AS (
    SELECT host, seq, username, remote_ip, received,
           list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct',
                          'Nov', 'Dec'], p.mon) AS mon,
           TRY_CAST(p.d AS INTEGER) AS d, TRY_CAST(p.h AS INTEGER) AS h,
           TRY_CAST(p.mi AS INTEGER) AS mi, TRY_CAST(p.s AS INTEGER) AS s
    FROM stamped
), candidates AS (
    SELECT host, seq, username, remote_ip, received,
           try(make_timestamp(year(received), mon, d, h, mi, s)) AS same_year,
           try(make_timestamp(year(received) - 1, mon, d, h, mi, s)) AS year_before
    FROM timed WHERE mon > 0
), events AS (
    SELECT host, seq, username, remote_ip,
           CASE WHEN same_year > received + INTERVAL 1 DAY THEN year_before ELSE same_year END AS event_time
    FROM candidates
)
"""

FAILURES_HOURLY_BY_IP_SQL = _EVENTS + """
SELECT remote_ip, date_trunc('hour', event_time) AS hour_start, count(*) AS attempts
FROM events WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

# Sessions of each address: a failure more than 30 minutes after the one
# before it (in event time) opens a new session; running count of openings.
# Failures numbered by session: a gap of over 30 minutes opens a new one.
_SESSIONS = _EVENTS + """
, gaps AS (
    SELECT remote_ip, username, event_time,
           lag(event_time) OVER (PARTITION BY remote_ip ORDER BY event_time) AS previous
    FROM events WHERE event_time IS NOT NULL
), numbered AS (
    SELECT remote_ip, username, event_time,
           sum(CASE WHEN previous IS NULL OR epoch(event_time) - epoch(previous) > 1800
                    THEN 1 ELSE 0 END)
               OVER (PARTITION BY remote_ip ORDER BY event_time) AS session_no
    FROM gaps
), sessions AS (
    SELECT remote_ip, session_no, min(event_time) AS session_start, max(event_time) AS session_end,
           CAST(epoch(max(event_time)) - epoch(min(event_time)) AS BIGINT) AS duration_seconds,
           count(*) AS attempts
    FROM numbered GROUP BY remote_ip, session_no
)
"""

ATTACK_SESSIONS_SQL = _SESSIONS + """
SELECT remote_ip, session_start, session_end, duration_seconds, attempts FROM sessions
"""

ATTACK_SESSIONS_STREAM_SQL = _SESSIONS + """
SELECT remote_ip, session_start, session_end, duration_seconds, attempts,
       session_end + INTERVAL 30 MINUTE < (SELECT max(event_time) FROM events) - INTERVAL 3 DAY AS closed
FROM sessions
"""

SESSION_ACCOUNTS_SQL = _SESSIONS + """
, tried AS (
    SELECT remote_ip, session_no, username, count(*) AS n
    FROM numbered GROUP BY remote_ip, session_no, username
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY remote_ip, session_no ORDER BY n DESC, username) AS place,
           count(*) OVER (PARTITION BY remote_ip, session_no) AS accounts
    FROM tried
)
SELECT s.remote_ip, s.session_start, s.attempts, r.accounts, r.username AS top_account, r.n AS top_attempts
FROM sessions s JOIN ranked r USING (remote_ip, session_no) WHERE r.place = 1
"""

_EVENT_ROWS = _EVENTS + "SELECT * FROM events WHERE event_time IS NOT NULL"

LOGINS_AFTER_FAILURES_SQL = f"""
WITH failed AS ({_EVENT_ROWS}),
     accepted AS ({_EVENT_ROWS.replace('Failed password for ', 'Accepted password for ')})
SELECT a.host, a.seq, a.event_time, a.username, a.remote_ip, count(*) AS failures_before,
       count(*) FILTER (f.username = a.username) AS account_failures_before,
       max(f.event_time) AS last_failure_at
FROM accepted a JOIN failed f ON f.remote_ip = a.remote_ip AND f.event_time < a.event_time
GROUP BY ALL
"""

# Days of event time with their attempts; an address is new on the day of its first failure.
DAILY_LOGIN_REPORT_SQL = f"""
WITH failed AS ({_EVENT_ROWS}),
     accepted AS ({_EVENT_ROWS.replace('Failed password for ', 'Accepted password for ')}),
     attempts AS (
    SELECT event_time::DATE AS day, remote_ip, true AS failure FROM failed
    UNION ALL SELECT event_time::DATE, remote_ip, false FROM accepted
), firsts AS (
    SELECT remote_ip, min(event_time)::DATE AS first_day FROM failed GROUP BY remote_ip
)
SELECT day, count(*) FILTER (failure) AS failures, count(*) FILTER (NOT failure) AS logins,
       count(DISTINCT remote_ip) FILTER (failure) AS addresses,
       count(DISTINCT remote_ip) FILTER (failure AND day = first_day) AS new_addresses
FROM attempts LEFT JOIN firsts USING (remote_ip) GROUP BY day
"""

# Every hour that starts at one of an account's failures, with what falls into it.
DISTRIBUTED_ATTACKS_SQL = f"""
WITH failed AS ({_EVENT_ROWS}),
     starts AS (SELECT DISTINCT username, event_time AS window_start FROM failed),
     hours AS (
    SELECT s.username, s.window_start, count(DISTINCT f.remote_ip) AS addresses, count(*) AS attempts
    FROM starts s JOIN failed f ON f.username = s.username AND f.event_time >= s.window_start
                               AND f.event_time < s.window_start + INTERVAL 60 MINUTE
    GROUP BY ALL
)
SELECT * FROM hours
QUALIFY row_number() OVER (PARTITION BY username ORDER BY addresses DESC, window_start) = 1
"""

# Each address's failures numbered in time; a ban starts at the first one whose
# fourth predecessor is at most an hour older and not before the last ban's end.
ADDRESS_BANS_SQL = f"""
WITH RECURSIVE failed AS ({_EVENT_ROWS}),
     numbered AS (
    SELECT remote_ip, event_time, row_number() OVER w AS place, lag(event_time, 4) OVER w AS first_of_five
    FROM failed WINDOW w AS (PARTITION BY remote_ip ORDER BY event_time, host, seq)
), fifths AS (
    SELECT * FROM numbered WHERE first_of_five >= event_time - INTERVAL 60 MINUTE
), bans AS (
    SELECT remote_ip, min(place) AS place, min(event_time) AS ban_start FROM fifths GROUP BY remote_ip
    UNION ALL
    SELECT b.remote_ip, min(f.place), min(f.event_time)
    FROM bans b JOIN fifths f ON f.remote_ip = b.remote_ip AND f.first_of_five >= b.ban_start + INTERVAL 24 HOUR
    GROUP BY b.remote_ip
)
SELECT b.remote_ip, b.ban_start, b.ban_start + INTERVAL 24 HOUR AS ban_end,
       count(n.place) AS blocked
FROM bans b LEFT JOIN numbered n ON n.remote_ip = b.remote_ip AND n.place > b.place
                                AND n.event_time < b.ban_start + INTERVAL 24 HOUR
GROUP BY ALL
"""

FAILURES_BY_HOST_SQL = _PARSED + """
SELECT host, remote_ip, count(*) AS attempts FROM failures GROUP BY host, remote_ip
"""
