"""Column expressions for URLs, tokens and body cleaning.

All are built-in Spark expressions, so they run inside whole-stage code
generation and need no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space stripped from both ends of content before splitting it
# into words: U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = "".join(
    chr(c)
    for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680,
              *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

# Scheme, optional user info, then the host (bracketed IPv6 or up to ':', '/', '?', '#').
HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]]*\]|[^:/?#]*)"
# scheme :// userinfo@ host :port path ?query #fragment
URL_PARTS_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*@)?(\[[^\]]*\]|[^:/?#]*)(:[^/?#]*)?"
    r"([^?#]*)(\?[^#]*)?(#.*)?$"
)
# The eight elements whose tags body cleaning removes, keeping the text between them.
STRIPPED_TAGS = ("script", "noscript", "iframe", "pre", "link", "frame", "meta", "form")
STRIP_TAGS_PATTERN = r"(?i)</?(?:" + "|".join(STRIPPED_TAGS) + r")(?:[\s/][^>]*)?>"
# Lines made only of spaces and tabs (LF is the only line break).
BLANK_LINE_PATTERN = r"(?md)^[ \t]+$"
# Leading spaces and tabs of every line that has other characters.
INDENT_PATTERN = r"(?md)^([ \t]*)[^ \t\n]"


def url_domain(url: Column) -> Column:
    """Lower-cased host of an absolute URL, without port, credentials or
    IPv6 brackets; NULL when there is no scheme or the host is empty."""
    host = F.lower(F.regexp_extract(url, HOST_PATTERN, 1))
    unbracketed = F.regexp_replace(host, r"^\[(.*)\]$", "$1")
    return F.when(unbracketed == "", F.lit(None)).otherwise(unbracketed)


def url_key(url: Column) -> Column:
    """Canonical key deciding whether two addresses name the same page.

    Scheme and host lower-cased, fragment removed, query pairs sorted in code
    point order, an empty path written as '/', a bare '?' dropped.  Port, user
    info, path case, escapes and tracking parameters are kept.  Text that is
    not an absolute URL is returned unchanged.
    """
    scheme, user, host, port, path, query = (
        F.regexp_extract(url, URL_PARTS_PATTERN, i) for i in range(1, 7)
    )
    pairs = F.array_sort(F.split(F.substring(query, 2, 1 << 30), "&", -1))
    sorted_query = F.when(F.length(query) > 1, F.concat(F.lit("?"), F.array_join(pairs, "&"))).otherwise(
        F.lit("")
    )
    key = F.concat(
        F.lower(scheme),
        F.lit("://"),
        user,
        F.lower(host),
        port,
        F.when(path == "", F.lit("/")).otherwise(path),
        sorted_query,
    )
    return F.when(url.rlike(URL_PARTS_PATTERN), key).otherwise(url)


def tokens(content: Column) -> Column:
    """``array<string>`` of words: strip Unicode white space at both ends,
    then split at every single space; empty pieces are words too."""
    return F.split(F.btrim(content, F.lit(WHITESPACE)), " ", -1)


def strip_tags(content: Column) -> Column:
    """Delete the start, end and self-closing tags of the eight stripped
    elements in any letter case; the text between them stays."""
    return F.regexp_replace(content, STRIP_TAGS_PATTERN, "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _common_indent(text: Column) -> Column:
    """The longest indentation that all lines with text share; '' for none."""
    indents = F.regexp_extract_all(text, F.lit(INDENT_PATTERN), 1)

    # The common prefix of the smallest and largest indent is common to all.
    def prefix(bounds: Column) -> Column:
        low, high = bounds["low"], bounds["high"]
        lengths = F.sequence(F.lit(1), F.greatest(F.length(low), F.lit(1)))
        shared = F.filter(
            lengths, lambda i: (i <= F.length(low)) & (low.substr(F.lit(1), i) == high.substr(F.lit(1), i))
        )
        return F.coalesce(low.substr(F.lit(1), F.size(shared)), F.lit(""))

    extremes = _once(indents, lambda x: F.struct(F.array_min(x).alias("low"), F.array_max(x).alias("high")))
    return _once(extremes, prefix)


def dedent(text: Column) -> Column:
    """Empty whitespace-only lines, then cut the indentation common to all
    other lines (compared character by character; LF is the only break)."""

    def cut(blanked: Column) -> Column:
        breaks = F.concat(F.lit("\n"), _common_indent(blanked))
        cut_lines = F.replace(F.concat(F.lit("\n"), blanked), breaks, F.lit("\n"))
        return cut_lines.substr(F.lit(2), F.length(cut_lines))

    return _once(F.regexp_replace(text, BLANK_LINE_PATTERN, ""), cut)


def collapse_newlines(text: Column) -> Column:
    """Each run of two or more LF becomes one LF (a CR breaks a run)."""
    return F.regexp_replace(text, r"\n{2,}", "\n")


def clean_content(content: Column) -> Column:
    """The stored body: strip the eight tags, dedent, delete every
    '</article>' (the start tag stays), collapse LF runs -- in that order."""
    return collapse_newlines(F.replace(dedent(strip_tags(content)), F.lit("</article>"), F.lit("")))


def escape_markup(content: Column) -> Column:
    """Cleaning variant whose body displays as text: after dedent delete
    '</pre>' and '</article>', turn every '<' into '&lt;', collapse LF runs."""
    text = dedent(strip_tags(content))
    text = F.replace(text, F.lit("</pre>"), F.lit(""))
    text = F.replace(text, F.lit("</article>"), F.lit(""))
    text = F.replace(text, F.lit("<"), F.lit("&lt;"))
    return collapse_newlines(text)


def url_slug(url: Column) -> Column:
    """File name after a URL: every '/' becomes '_', then '.md'."""
    return F.concat(F.replace(url, F.lit("/"), F.lit("_")), F.lit(".md"))


def body_key(run_id: Column, url: Column, content: Column, base_path: str = "") -> Column:
    """Storage key ``<base>/media/<name>.md`` whose name is a SHA-256 of the
    run id, url and content: equal exactly for equal (url, content) within a
    run, stable when the run is retried, disjoint across runs."""
    digest = F.sha2(
        F.concat(F.sha2(run_id, 256), F.sha2(F.coalesce(url, F.lit("")), 256),
                 F.sha2(F.coalesce(content, F.lit("")), 256),
                 F.when(url.isNull(), "u").otherwise(""), F.when(content.isNull(), "c").otherwise("")),
        256,
    )
    name = F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )
    prefix = f"{base_path.rstrip('/')}/media/" if base_path else "media/"
    return F.concat(F.lit(prefix), name, F.lit(".md"))
