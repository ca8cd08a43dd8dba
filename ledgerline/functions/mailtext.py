"""Column expressions for cleaning mail text.

Cleaning works line by line.  A line loses every literal ``Subject:``; then it
is scrubbed (leading punctuation skipped, header-like and notice lines emptied,
links and attachment notices cut, punctuation deleted); then stop words are
dropped, case-sensitively, before any lower-casing.  All steps are built-in
string and higher-order functions, so they run in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SUBJECT_TAG = "Subject:"
# Lines containing any of these notices are dropped whole.
DROP_LINE_NOTICES = [
    "Forwarded by",
    "Internet MIME message format",
    "MIME-compliant system",
    "save it or view it from within your mailer",
    "please ask your system administrator",
]
# A line is cut from the first of these markers to its end.
CUT_MARKERS = ["www.", "The following section of this message contains a file attachment"]
# Folders (first segment under the mailbox) that hold sent mail.
SENT_FOLDERS = ["sent", "sent_items", "_sent_mail"]

_NOT_WORD_OR_SPACE = "[^A-Za-z0-9 ]"
# ASCII whitespace: space, tab, CR, LF, form feed and vertical tab.
ASCII_WHITESPACE_RUN = "[ \\t\\r\\n\\f\\x0B]+"
# Token separators: anything outside ASCII letters, digits and underscore.
NON_WORD_RUN = "[^A-Za-z0-9_]+"


def _java_quote(text: str) -> str:
    return "\\Q" + text + "\\E"


def path_parts(path: Column) -> Column:
    """Split a mail-store path ``.../maildir/<mailbox>/<folder...>/<file>``.

    Returns a struct of ``mailbox`` (segment after ``maildir/``), ``folder``
    (everything between the mailbox and the last ``/``, possibly with ``/``
    inside) and ``file_name`` (after the last ``/``).
    """
    rel = F.regexp_extract(path, r"^.*?maildir/(.*)$", 1)
    return F.struct(
        F.split_part(rel, F.lit("/"), F.lit(1)).alias("mailbox"),
        F.regexp_extract(rel, r"^[^/]*/(.*)/[^/]*$", 1).alias("folder"),
        F.substring_index(rel, "/", -1).alias("file_name"),
    )


def message_lines(raw: Column) -> Column:
    """The lines of a message as an array: pieces between ``\\n``, without the
    empty piece after a trailing newline (so an empty message has no lines)."""
    pieces = F.split(raw, "\n", -1)
    return F.when(F.element_at(pieces, -1) == "",
                  F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)


def strip_subject_tag(line: Column) -> Column:
    """Delete every literal ``Subject:``."""
    return F.replace(line, F.lit(SUBJECT_TAG), F.lit(""))


def scrub_line(line: Column) -> Column:
    """Remove header-like text, links, notices and punctuation from one line."""
    rest = F.regexp_replace(line, "^[^A-Za-z0-9 ]+", "")
    notice = F.lit(False)
    for text in DROP_LINE_NOTICES:
        notice = notice | rest.contains(text)
    cut_pattern = "(?s)(" + "|".join(_java_quote(m) for m in CUT_MARKERS) + ").*"
    kept = F.regexp_replace(F.regexp_replace(rest, cut_pattern, ""), _NOT_WORD_OR_SPACE, "")
    return F.when(rest.contains(":") | notice, F.lit("")).otherwise(kept)


def remove_stop_words(line: Column, stop_words: Sequence[str]) -> Column:
    """Split on ASCII whitespace, drop stop words (exact, case-sensitive) and
    empty pieces, and join the rest with single spaces, in order."""
    words = sorted(set(stop_words))
    tokens = F.split(line, ASCII_WHITESPACE_RUN, -1)
    if words:
        kept = F.filter(tokens, lambda t: (t != "") & ~t.isin(words))
    else:
        kept = F.filter(tokens, lambda t: t != "")
    return F.array_join(kept, " ")


def clean_line(line: Column, stop_words: Sequence[str]) -> Column:
    """Subject tags stripped, scrubbed, then stop words removed."""
    return remove_stop_words(scrub_line(strip_subject_tag(line)), stop_words)


def clean_message_text(raw: Column, stop_words: Sequence[str]) -> Column:
    """A whole message cleaned line by line, non-empty lines joined by spaces."""
    cleaned = F.transform(message_lines(raw), lambda ln: clean_line(ln, stop_words))
    return F.array_join(F.filter(cleaned, lambda t: t != ""), " ")


def word_tokens(text: Column) -> Column:
    """Lower-cased tokens: split on runs outside ``[A-Za-z0-9_]``, empties dropped."""
    # Split first: lower-casing turns some letters outside ASCII into ASCII ones.
    return F.transform(F.filter(F.split(text, NON_WORD_RUN, -1), lambda t: t != ""), F.lower)


def header_lines(raw: Column) -> Column:
    """The headers of a message file, each with its continuation lines joined to it.

    Headers end at the first empty line.
    """
    text = F.concat(F.lit("\n"), F.replace(raw, F.lit("\r\n"), F.lit("\n")))
    head = F.substring_index(text, "\n\n", 1)
    return F.split(F.regexp_replace(head, r"\n(?=[ \t])", ""), "\n")


def header_values(headers: Column, names: str) -> Column:
    """The trimmed values of the headers with one of ``names`` (``to|cc``), whatever their case."""
    pattern = f"(?is)^(?:{names}):"
    return F.transform(F.filter(headers, lambda h: h.rlike(pattern)),
                       lambda h: F.regexp_replace(h, pattern + r"\s*|\s+$", ""))


def addresses(values: Column) -> Column:
    """The distinct lower-case addresses in comma-separated header values."""
    def address(piece: Column) -> Column:
        inner = F.when(piece.rlike("<[^>]*>"), F.regexp_extract(piece, "<([^>]*)>", 1)).otherwise(piece)
        return F.lower(F.regexp_replace(inner, r"^\s+|\s+$", ""))

    pieces = F.split(F.array_join(values, ","), ",")
    return F.array_distinct(F.filter(F.transform(pieces, address), lambda a: a.contains("@")))


def bare_subject(subject: Column) -> Column:
    """A subject in lower case, with single blanks and without leading reply and forward marks."""
    tidy = F.trim(F.regexp_replace(F.lower(subject), "[ \t]+", " "))
    return F.regexp_replace(tidy, "^(?:(?:re|fwd?): ?)++", "")
