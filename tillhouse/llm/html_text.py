"""Linear-time extraction of a page's visible text, title and links, even from malformed HTML."""

import re
from html import unescape

# Elements that start a new line of text.
_BLOCK_ELEMENTS = """address article aside blockquote br dd div dl dt footer form h[1-6] header hr li main
    nav ol p pre section table td th title tr ul""".split()
# Maps each linking element to the attribute that holds its URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "form": "action",
}

_INSIDE_TAG = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_HIDDEN_CONTENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\1\s*>|\Z))",
    re.I | re.S | re.A,
)
_BLOCK_TAG = re.compile(
    rf"</?(?:{'|'.join(_BLOCK_ELEMENTS)})\b{_INSIDE_TAG}>?", re.I | re.A
)
_TAG = re.compile(rf"<[a-zA-Z/!?]{_INSIDE_TAG}>?")
_METADATA_TAG = re.compile(
    rf"<(title|meta|{'|'.join(_LINK_ATTRIBUTES)})\b({_INSIDE_TAG})>?([^<]*)",
    re.I | re.A,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


def parse_page(html: str) -> tuple[str, dict]:
    """Return the visible text, one line per block, and the ``Head`` and ``Links`` metadata."""
    visible_html = _HIDDEN_CONTENT.sub("", html)
    lines = _TAG.sub("", _BLOCK_TAG.sub("\n", visible_html.replace("\n", " "))).split(
        "\n"
    )
    return "\n".join(
        filter(None, map(_normalise_whitespace, filter(None, lines)))
    ), _extract_metadata(visible_html)


def _extract_metadata(html: str) -> dict:
    head, links = {"Metas": []}, []
    for tag, raw_attributes, text in _METADATA_TAG.findall(html):
        tag = tag.lower()
        attributes = {
            name.lower(): unescape(double_quoted or single_quoted or unquoted)
            for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
                raw_attributes
            )
        }
        if tag == "title":
            head.setdefault("Title", _normalise_whitespace(text))
        elif tag == "meta":
            head["Metas"].append(attributes)
        elif (url_attribute := _LINK_ATTRIBUTES[tag]) in attributes:
            link_text = (
                _normalise_whitespace(text) if tag == "a" else attributes.get("alt", "")
            )
            path = f"{tag.upper()}@/{url_attribute}"
            links.append(
                {"path": path, "url": attributes[url_attribute], "text": link_text}
            )
    return {"Head": head, "Links": links}


def _normalise_whitespace(text: str) -> str:
    text = unescape(text).strip()
    return text if text.isprintable() and "  " not in text else " ".join(text.split())
