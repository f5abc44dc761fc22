"""Single-pass extraction of the visible text, title and links of an HTML page."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

# Each pattern also matches at end of input, so an unclosed tag cannot make the scan quadratic.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
# Matches a tag with its name and attributes, the start of a comment or CDATA, or a declaration.
_TAG = re.compile(
    rf"(?a)<(?:(/?[a-zA-Z][^\s/>]*+)({_ATTRIBUTES})>?|(!(?=--)|!\[CDATA\[)|[!?/][^>]*+>?)"
)
_ATTRIBUTE = re.compile(
    r"""(?a)([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_LINK_ATTRIBUTE_HINT = re.compile("(?ai)href|src")
# In a URL, '&copy=1' is a query parameter, not a character reference.
_BARE_AMPERSAND = re.compile(r"&(?!#|\w++;)")
_INCOMPLETE_SUFFIX = re.compile(r"(?:&[#\w]*|<)?\Z", re.ASCII)
# Long enough for any character reference in use and any section's closing delimiter.
_LOOKBACK_CHARS = 64
_LONG_NUMERIC_ENTITY = re.compile(r"(?<=&#)0*([0-9]{1,8})[0-9]*")
CHARSET = re.compile(r"""(?:charset|encoding)\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)

# In a *section* (raw element, comment or CDATA), no tags are parsed until the closing delimiter.
_RAW_ELEMENTS = ("noscript", "script", "style", "textarea", "title")
_CLOSING_TAG_PATTERNS = {
    name: re.compile(rf"(?ai)</{name}[\s/>]") for name in _RAW_ELEMENTS
}
_CLOSING_TAG_PATTERNS |= {"comment": re.compile("--!?>"), "cdata": re.compile(r"\]\]>")}

# Block elements start a new line. Cell elements are separated by a space within a line.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote br dd details div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tr ul".split()
)
CELL_ELEMENTS = frozenset(("button", "option", "td", "textarea", "th"))
# Browsers ignore NUL in text, so it is safe to use as a line break sentinel.
_BREAK = "\0"
_TAG_SEPARATORS = {
    slash + name: _BREAK if name in BLOCK_ELEMENTS else " "
    for name in BLOCK_ELEMENTS | CELL_ELEMENTS
    for slash in ("", "/")
}


class Page(NamedTuple):
    """A parsed page or page chunk. Concatenating the text of all chunks gives the full text.

    ``links`` holds (element, URL as written) for every href and src. ``problem`` explains why
    content may be missing.
    """

    text: str
    title: str | None = None
    links: tuple[tuple[str, str], ...] = ()
    problem: str | None = None
    is_last: bool = True


def parse_html(markup: str) -> Page:
    """Parse a full page, with one line of text per block and all other whitespace collapsed."""
    return HtmlScanner().feed(markup, is_last=True)


class HtmlScanner:
    """Incremental HTML parser. ``charset`` is the first charset declared in the markup.

    Incomplete input at the end of a chunk is buffered for the next one. If a buffered tag exceeds
    ``max_tag_chars``, only its name is kept, which drops its links but no text.
    """

    def __init__(self, max_tag_chars: int = 1 << 24) -> None:
        self.charset: str | None = None
        self._max_tag_chars = max_tag_chars
        self._held = self._lead = ""
        self._section: str | None = None
        self._n_templates = self._n_titles = 0

    def feed(self, markup: str, is_last: bool) -> Page:
        markup = self._held + markup.replace(_BREAK, "")
        pos = 0
        problem = None
        self._shown, self._title, self._links = [], None, []
        while True:
            if self._section:
                pos = self._read_section(markup, pos, is_last)
                if self._section:
                    self._held = markup[pos:]
                    break
            tag = _TAG.search(markup, pos)
            end = (
                tag.start()
                if tag
                else _find_safe_end(markup, pos, len(markup), is_last)
            )
            if end > pos and not self._n_templates:
                self._shown.append(_unescape(markup[pos:end]))
            if not tag:
                self._held = markup[end:]
                break
            if (pos := tag.end()) == len(markup) and _is_unterminated_tag(tag[0]):
                if not is_last:
                    self._held = tag[0]
                    if len(tag[0]) > self._max_tag_chars:
                        self._held, problem = (
                            _compact_partial_tag(tag),
                            "a huge tag's links are left out",
                        )
                    break
                problem = "the page ends within a tag"
            self._read_tag(tag)

        if is_last and (self._section or self._n_templates):
            problem = f"the page ends within a {self._section or 'template'}"
        return Page(self._text(), self._title, tuple(self._links), problem, is_last)

    def _read_tag(self, tag: re.Match) -> None:
        name, attributes, delimiter = tag.groups()
        if name is None:
            self._section = delimiter and ("comment" if delimiter == "!" else "cdata")
            if tag[0].startswith("<?xml"):
                self._declare(tag[0])
            return
        name = name.lower()
        if attributes and (name == "meta" or _LINK_ATTRIBUTE_HINT.search(attributes)):
            self._read_attributes(name, attributes)
        if name in _TAG_SEPARATORS and not self._n_templates:
            self._shown.append(_TAG_SEPARATORS[name])
        if name in _RAW_ELEMENTS and not _is_self_closing(attributes):
            self._section = name
            self._n_titles += name == "title"
        elif name == "template" and not _is_self_closing(attributes):
            self._n_templates += 1
        elif name == "/template" and self._n_templates:
            self._n_templates -= 1

    def _read_attributes(self, element: str, attributes: str) -> None:
        for name, *value_groups in _ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(value_groups)
            if name in ("href", "src"):
                self._links.append(
                    (element, _unescape(_BARE_AMPERSAND.sub("&amp;", value)))
                )
            elif element == "meta" and name == "charset":
                self._declare(f"charset={value}")
            elif (
                element == "meta"
                and name == "content"
                and "http-equiv" in attributes.lower()
            ):
                self._declare(value)

    def _declare(self, declaration: str) -> None:
        if self.charset is None and (match := CHARSET.search(declaration)):
            self.charset = match[1]

    def _read_section(self, markup: str, pos: int, is_last: bool) -> int:
        section = self._section
        end_match = _CLOSING_TAG_PATTERNS[self._section].search(markup, pos)
        end = (
            end_match.start()
            if end_match
            else _find_safe_end(markup, pos, len(markup) - _LOOKBACK_CHARS, is_last)
        )
        if section == "title" and self._n_titles == 1:
            self._title = _normalize_whitespace(_unescape(markup[pos:end]))
        elif section in ("cdata", "textarea") and not self._n_templates:
            self._shown.append(
                markup[pos:end] if section == "cdata" else _unescape(markup[pos:end])
            )
        if end_match:
            self._section = None
        # Leave a raw element's closing tag unconsumed so it is parsed as a regular tag.
        return end_match.end() if end_match and section not in _RAW_ELEMENTS else end

    def _text(self) -> str:
        """Return this chunk's text, using 'x' as a placeholder for the text before and after it."""
        lines = f"{self._lead}{''.join(self._shown)}x".split(_BREAK)
        text = "\n".join(filter(None, map(_normalize_whitespace, filter(None, lines))))[
            :-1
        ]
        stripped, start = text.rstrip(), bool(self._lead)
        if stripped:
            self._lead = "x" + text[len(stripped) :].replace("\n", _BREAK)
        return stripped[start:]


def _normalize_whitespace(line: str) -> str:
    # Fast path: space is the only printable whitespace character, so most lines need no splitting.
    return (
        line.strip()
        if line.isprintable() and "  " not in line
        else " ".join(line.split())
    )


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # int() rejects thousands of digits. Truncate to eight, which is still outside Unicode.
        return html.unescape(_LONG_NUMERIC_ENTITY.sub(r"\1", text))


def _find_safe_end(markup: str, start: int, end: int, is_last: bool) -> int:
    """Return how far text can be read without splitting a character reference or a tag."""
    if is_last:
        return len(markup)
    return _INCOMPLETE_SUFFIX.search(
        markup, max(start, end - _LOOKBACK_CHARS), max(start, end)
    ).start()


def _is_unterminated_tag(tag: str) -> bool:
    return _TAG.match(tag + " ").end() > len(tag)


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted value."""
    if not attributes.endswith("/"):
        return False
    last_token = attributes.rsplit(maxsplit=1)[-1]
    return "=" not in last_token or last_token[-2] in "\"'"


def _compact_partial_tag(tag: re.Match) -> str:
    """Shorten an unterminated tag while preserving the parser state at its end."""
    quote = next(
        char for char in ("", '"', "'") if not _is_unterminated_tag(f"{tag[0]}{char}>")
    )
    expects_value = quote or tag[0].rstrip().endswith("=")
    return f"<{tag[1] or '?'} _{'=' if expects_value else ''}{quote}"
