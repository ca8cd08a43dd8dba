"""Column expressions over SSH syslog lines.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the hot path.  All delimiters are literal
text and every comparison is exact: case, spaces and tabs are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The phrase that opens a failed password record, with its trailing space.
FAILED_PASSWORD_MARKER = "Failed password for "
# The same for a login by password that succeeded.
ACCEPTED_PASSWORD_MARKER = "Accepted password for "
# Literal delimiters of the record: "<user> from <address> port <port> <version>".
FROM_DELIMITER = " from "
PORT_DELIMITER = " port "
# Prefix sshd puts before names that have no account on the machine.
INVALID_USER_PREFIX = "invalid user "

# Three-letter month names of the syslog stamp, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def password_record(line: Column, marker: str) -> Column:
    """Text after the first marker, cut before a second marker if there is one."""
    return F.split_part(line, F.lit(marker), F.lit(2))


def parse_failure(line: Column, marker: str = FAILED_PASSWORD_MARKER) -> Column:
    """Parse a failed-password line, or one with another ``marker``, into a struct.

    Fields: ``user_field`` (raw user text), ``remote_ip``, ``remote_port``,
    ``version`` and ``reason``, which is null for a well-formed line and
    otherwise names the first missing delimiter: ``no_from``, ``no_port`` or
    ``no_version``.
    """
    record = password_record(line, marker)
    rest = F.split_part(record, F.lit(FROM_DELIMITER), F.lit(2))
    tail = F.split_part(rest, F.lit(PORT_DELIMITER), F.lit(2))
    reason = (F.when(~record.contains(FROM_DELIMITER), F.lit("no_from"))
              .when(~rest.contains(PORT_DELIMITER), F.lit("no_port"))
              .when(~tail.contains(" "), F.lit("no_version")))
    return F.struct(
        F.split_part(record, F.lit(FROM_DELIMITER), F.lit(1)).alias("user_field"),
        F.split_part(rest, F.lit(PORT_DELIMITER), F.lit(1)).alias("remote_ip"),
        F.split_part(tail, F.lit(" "), F.lit(1)).alias("remote_port"),
        F.split_part(tail, F.lit(" "), F.lit(2)).alias("version"),
        reason.alias("reason"),
    )


def normalize_username(user_field: Column) -> Column:
    """Fold ``invalid user <name>`` into ``<name>``; other fields pass unchanged."""
    at = F.instr(user_field, INVALID_USER_PREFIX)
    return F.when(at > 0, F.substring(user_field, at + F.lit(len(INVALID_USER_PREFIX)),
                                      F.lit(1 << 30))).otherwise(user_field)


def syslog_event_time(line: Column, received_at: Column) -> Column:
    """Event time of a syslog line as a UTC timestamp.

    The stamp ``Mon dd HH:MM:SS`` carries no year.  It takes the year of
    ``received_at``, or the year before when that would place the event more
    than one day after it was received (a December line received in January).
    Null when the stamp does not parse or ``received_at`` is null.
    """
    pattern = r"^([A-Z][a-z]{2}) +([0-9]{1,2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})"
    month_name = F.regexp_extract(line, pattern, 1)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), month_name)
    day = F.regexp_extract(line, pattern, 2).try_cast("int")
    hour = F.regexp_extract(line, pattern, 3).try_cast("int")
    minute = F.regexp_extract(line, pattern, 4).try_cast("int")
    second = F.regexp_extract(line, pattern, 5).try_cast("int")
    year = F.year(received_at)

    def stamp(y: Column) -> Column:
        return F.try_make_timestamp(y, month.cast("int"), day, hour, minute, second,
                                    F.lit("UTC"))

    same_year = stamp(year)
    return F.when(month > 0, F.when(
        same_year > received_at + F.expr("INTERVAL 1 DAY"), stamp(year - 1)
    ).otherwise(same_year))
