"""Per-page HTML scan used inside Arrow-batched UDFs.

Spark has no HTML parser and regular expressions cannot balance nested
elements, so each page is scanned once in Python on the executors.  The
scan returns only small facts about the page -- the title text, the
character offsets of elements that may hold the main content, and story
links of listing pages.  Everything else (choosing the content element,
cutting it out of the HTML, cleaning, joining, counting) stays in Spark
expressions.

The tree building follows the HTML5 parsing rules that decide where an
element ends: void elements, raw-text elements, implied end tags for
paragraphs, list items and table cells, end tags limited by scope, stray
end tags ignored, and everything still open closed at the end of input.
"""

from __future__ import annotations

import html as _html
import re
from collections.abc import Iterator
from html.entities import html5 as _HTML5_ENTITIES

# Elements whose start tag never opens an element.
VOID = frozenset(
    "area base basefont bgsound br col embed frame hr img input keygen link "
    "meta param source track wbr".split()
)
# Elements whose text runs unparsed up to the matching end tag.
RAW_TEXT = frozenset("script style xmp iframe noembed noframes textarea title".split())
# HTML5 "special" elements: an unmatched end tag of another element stops at them.
SPECIAL = frozenset(
    "address applet area article aside base basefont bgsound blockquote body br "
    "button caption center col colgroup dd details dir div dl dt embed fieldset "
    "figcaption figure footer form frame frameset h1 h2 h3 h4 h5 h6 head header "
    "hgroup hr html iframe img input keygen li link listing main marquee menu meta "
    "nav noembed noframes noscript object ol p param plaintext pre script search "
    "section select source style summary table tbody td template textarea tfoot th "
    "thead title tr track ul wbr xmp".split()
)
# Start tags that close an open paragraph.
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li dd dt main "
    "menu nav ol p pre listing plaintext search section summary table ul xmp".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# End tags generated implicitly before an explicit end tag.
IMPLIED_END = frozenset("dd dt li optgroup option p rb rp rt rtc".split())
SCOPE_STOP = frozenset("applet caption html table td th marquee object template".split())
BUTTON_SCOPE_STOP = SCOPE_STOP | {"button"}
LIST_SCOPE_STOP = SCOPE_STOP | {"ol", "ul"}
TABLE_SCOPE_STOP = frozenset("html table template".split())

# Elements that mark words inside a passage without ending it.
PHRASING = frozenset("a abbr b em i span strong sub sup u".split())

# Main-content rules, in evaluation order: (attribute, test, value).
CONTENT_RULES = (
    ("class", "contains", "content"),
    ("class", "contains", "site-content"),
    ("class", "contains", "content-main"),
    ("class", "contains", "article"),
    ("id", "equals", "content-main"),
    ("id", "equals", "content"),
    ("id", "equals", "site-content"),
    ("id", "equals", "article"),
    ("tag", "equals", "article"),
)

# A comment, another declaration, an end tag without a name, or the '<' and name of a tag.
_TOKEN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|[!?][^>]*(?:>|\Z)"
    r"|/(?![A-Za-z])[^>]*(?:>|\Z)"
    r"|(/?)([A-Za-z][^\t\n\f\r />]*))",
    re.S,
)
_ATTR_NAME = re.compile(r"[\t\n\f\r /]*(=?[^\t\n\f\r />=]*)([\t\n\f\r ]*=[\t\n\f\r ]*)?")
_UNQUOTED = re.compile(r"[^\t\n\f\r >]*")
_CHARREF = re.compile(r"&(?:#[xX][0-9a-fA-F]+;?|#[0-9]+;?|[A-Za-z][A-Za-z0-9]*;?)")
_RAW_END = {
    tag: re.compile(r"</" + tag + r"(?=[\t\n\f\r />])", re.I) for tag in RAW_TEXT
}


def _read_tag(page: str, i: int) -> tuple[dict[str, str], int]:
    """Attributes of the tag whose name ends at ``i``, and the offset behind its '>'.

    Names are lower-cased, values raw; the first of a repeated name wins.  A quote
    opens a value only right after '='.  The offset is -1 where the page ends
    inside the tag, which then isn't one.
    """
    attrs: dict[str, str] = {}
    while page[i : i + 1] != ">":
        m = _ATTR_NAME.match(page, i)
        name, i = m.group(1), m.end()
        value = ""
        if m.group(2) is not None:
            quote = page[i : i + 1]
            if quote in ('"', "'"):
                close = page.find(quote, i + 1)
                if close < 0:
                    return attrs, -1
                value, i = page[i + 1 : close], close + 1
            else:
                value = _UNQUOTED.match(page, i).group()
                i += len(value)
        if name:
            attrs.setdefault(name.lower(), value)
        if i >= len(page):
            return attrs, -1
    return attrs, i + 1


def unescape_attribute(value: str) -> str:
    """Decode character references the way HTML5 does inside attribute values.

    A named reference without ';' followed by a letter, digit or '=' stays as
    written (so query strings such as '?a=1&copy=2' survive).
    """
    if "&" not in value:
        return value

    def decode(m: re.Match) -> str:
        ref = m.group(0)
        if ref.endswith(";") or ref[1] == "#":
            return _html.unescape(ref)
        name = ref[1:]
        following = value[m.end() : m.end() + 1]
        if name in _HTML5_ENTITIES and following != "=":
            return _html.unescape(ref)
        return ref

    return _CHARREF.sub(decode, value)


class _Open:
    __slots__ = ("tag", "start", "rules", "link_row")

    def __init__(self, tag: str, start: int, rules: tuple, link_row: bool):
        self.tag = tag
        self.start = start
        self.rules = rules
        self.link_row = link_row


class _OpenElements:
    """The open elements, with the depths at which each name is open, so that
    looking one up does not depend on how deep the page nests."""

    def __init__(self):
        self.elements: list[_Open] = []
        self.found: list[tuple[int, int, int]] = []  # (rule, start, end) of closed matches
        self._depths: dict[str, list[int]] = {}
        self._special: list[int] = []
        self._barriers: list[int] = []  # special elements that a list item can't close across

    def push(self, element: _Open) -> None:
        depth = len(self.elements)
        self.elements.append(element)
        self._depths.setdefault(element.tag, []).append(depth)
        if element.tag in SPECIAL:
            self._special.append(depth)
            if element.tag not in ("address", "div", "p"):
                self._barriers.append(depth)

    def close_to(self, depth: int, end_of_target: int, end_of_others: int) -> None:
        """Close the element at ``depth`` and all above it; none if it is negative."""
        while 0 <= depth < len(self.elements):
            element = self.elements.pop()
            at = len(self.elements)
            self._depths[element.tag].pop()
            for depths in (self._special, self._barriers):
                if depths and depths[-1] == at:
                    depths.pop()
            end = end_of_target if at == depth else end_of_others
            self.found.extend((rule, element.start, end) for rule in element.rules)

    def top_is(self, tags) -> bool:
        return bool(self.elements) and self.elements[-1].tag in tags

    def deepest(self, tag: str) -> int:
        depths = self._depths.get(tag)
        return depths[-1] if depths else -1

    def in_scope(self, tag: str, stops: frozenset) -> int:
        """Depth of the innermost ``tag`` with no element of ``stops`` above it, or -1."""
        depth = self.deepest(tag)
        if depth < 0 or any(self.deepest(stop) > depth for stop in stops):
            return -1
        return depth

    def below_no_special(self, tag: str) -> int:
        """Depth of the innermost ``tag`` with no special element above it, or -1."""
        depth = self.deepest(tag)
        return -1 if self._special and self._special[-1] > depth else depth

    def open_item(self, tags) -> int:
        """Depth of the innermost of ``tags`` that a new item of the same list ends, or -1."""
        depth = max(self.deepest(tag) for tag in tags)
        return -1 if self._barriers and self._barriers[-1] > depth else depth


def _rules_for(tag: str, attrs: dict[str, str]) -> tuple:
    cls = attrs.get("class")
    ident = attrs.get("id")
    hits = []
    for number, (attr, test, value) in enumerate(CONTENT_RULES, start=1):
        if attr == "tag":
            ok = tag == value
        elif attr == "class":
            ok = cls is not None and value in cls
        else:
            ok = ident == value
        if ok:
            hits.append(number)
    return tuple(hits)


def scan(page: str, want_content: bool = True, link_row_class: str | None = None):
    """Scan one page.

    Returns ``(title, candidates, links)``:

    * ``title``: the decoded text of the first ``title`` element, or None when
      there is none or it is empty.
    * ``candidates``: ``(rule, pos, start, len)`` per element matching a
      content rule, sorted by rule then start; ``start`` is the 1-based offset
      of the start tag's '<' and ``len`` runs through the matching end tag or
      to where the element is implicitly closed.
    * ``links``: decoded ``href`` values, in document order, of ``a``
      elements that are direct children of a ``td`` whose parent has a class
      attribute exactly equal to ``link_row_class`` (None disables this).
    """
    title = None
    title_seen = False
    links: list[str] = []
    stack = _OpenElements()
    found = stack.found
    n = len(page)
    i = 0

    while i < n:
        m = _TOKEN.search(page, i)
        if m is None:
            break
        start, i = m.start(), m.end()
        if m.group(2) is None:
            continue
        tag = m.group(2).lower()
        attrs, end = _read_tag(page, i)
        if end < 0:
            break
        i = end
        if m.group(1):
            _end_tag(stack, tag, start, end)
            continue

        _implied_ends(stack, tag, start)
        if link_row_class is not None and tag == "a" and "href" in attrs:
            above = stack.elements[-2:]
            if len(above) == 2 and above[1].tag == "td" and above[0].link_row:
                links.append(unescape_attribute(attrs["href"]))

        rules = _rules_for(tag, attrs) if want_content else ()
        if tag in VOID:
            found.extend((rule, start, end) for rule in rules)
        elif tag in RAW_TEXT:
            close = _RAW_END[tag].search(page, end)
            text_end = close.start() if close else n
            after = _read_tag(page, close.end())[1] if close else -1
            i = after if after >= 0 else n
            if tag == "title" and not title_seen:
                title_seen = True
                title = _html.unescape(page[end:text_end]) or None
            found.extend((rule, start, i) for rule in rules)
        elif tag == "plaintext":
            found.extend((rule, start, n) for rule in rules)
            break
        else:
            link_row = link_row_class is not None and attrs.get("class") == link_row_class
            stack.push(_Open(tag, start, rules, link_row))
    stack.close_to(0, n, n)

    candidates = []
    found.sort()
    pos = 0
    previous = None
    for rule, s, e in found:
        pos = pos + 1 if rule == previous else 1
        previous = rule
        candidates.append((rule, pos, s + 1, e - s))
    return title, candidates, links


def text_pieces(element: str) -> Iterator[tuple[str, str]]:
    """The texts between an element's tags and comments, each with the name of the
    tag in front of it ("" for a comment).  The insides of scripts and styles are
    left out; character references are decoded."""
    tag = ""
    i = 0
    while i < len(element):
        m = _TOKEN.search(element, i)
        yield tag, _html.unescape(element[i : m.start() if m else len(element)])
        if m is None:
            return
        i = m.end()
        tag = (m.group(2) or "").lower()
        if not tag:
            continue
        i = _read_tag(element, i)[1]
        if i < 0:
            return
        if m.group(1):
            continue
        if tag == "plaintext":
            yield tag, element[i:]
            return
        if tag in RAW_TEXT:
            close = _RAW_END[tag].search(element, i)
            text = element[i : close.start() if close else len(element)]
            i = close.start() if close else len(element)
            if tag not in ("script", "style"):
                yield tag, _html.unescape(text) if tag in ("title", "textarea") else text


def visible_text(element: str) -> str:
    """The text of an element, with a line break for each tag and comment."""
    return "\n".join(text for _, text in text_pieces(element))


def passages(element: str) -> list[str]:
    """The text of an element, cut at all tags but those of PHRASING."""
    found = [[]]
    for tag, text in text_pieces(element):
        if tag and tag not in PHRASING:
            found.append([])
        found[-1].append(text)
    return ["".join(pieces) for pieces in found]


def _implied_ends(stack: _OpenElements, tag: str, at: int) -> None:
    """Close the elements that the start tag ``tag`` ends without an end tag."""
    if tag in CLOSES_P:
        stack.close_to(stack.in_scope("p", BUTTON_SCOPE_STOP), at, at)
    if tag in HEADINGS and stack.top_is(HEADINGS):
        stack.close_to(len(stack.elements) - 1, at, at)
    if tag == "li":
        if stack.in_scope("li", LIST_SCOPE_STOP) >= 0:
            stack.close_to(stack.open_item(("li",)), at, at)
    elif tag in ("dd", "dt"):
        stack.close_to(stack.open_item(("dd", "dt")), at, at)
    elif tag in ("td", "th"):
        for cell in ("td", "th"):
            stack.close_to(stack.in_scope(cell, TABLE_SCOPE_STOP), at, at)
    elif tag == "tr":
        stack.close_to(stack.in_scope("tr", TABLE_SCOPE_STOP), at, at)
    elif tag in ("tbody", "thead", "tfoot"):
        for section in ("tbody", "thead", "tfoot"):
            stack.close_to(stack.in_scope(section, TABLE_SCOPE_STOP), at, at)
    elif tag in ("option", "optgroup"):
        if stack.top_is(("option",)):
            stack.close_to(len(stack.elements) - 1, at, at)
    elif tag == "a":
        stack.close_to(stack.below_no_special("a"), at, at)
    elif tag == "body":
        stack.close_to(stack.in_scope("head", SCOPE_STOP), at, at)


def _end_tag(stack: _OpenElements, tag: str, start: int, end: int) -> None:
    """Close what the end tag from ``start`` to ``end`` closes, if anything."""
    if tag in ("body", "html"):
        return
    if tag in SPECIAL or tag in IMPLIED_END:
        if tag == "li":
            stops = LIST_SCOPE_STOP
        elif tag == "p":
            stops = BUTTON_SCOPE_STOP
        elif tag in ("tr", "tbody", "thead", "tfoot", "table"):
            stops = TABLE_SCOPE_STOP
        else:
            stops = SCOPE_STOP
        stack.close_to(stack.in_scope(tag, stops), end, start)
    else:
        # Any other end tag closes the nearest open element of that name
        # unless a special element sits above it.
        stack.close_to(stack.below_no_special(tag), end, start)
