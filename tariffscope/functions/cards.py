"""Product cards of a stored listing page (per-row helper).

A card is an ``a`` element with class token ``core`` whose parent is an
``article`` with class token ``prd``; a link nested deeper does not count.
For each card, in document order, the raw fields are returned: the href
attribute, the brand and name attributes (entity-decoded), and the text of the
card's first ``div.name`` and ``div.prc`` (each text piece stripped, pieces
joined without separator). Interpretation of the fields (URL resolution, price
parsing, fallbacks) is done by Spark expressions afterwards.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_TAGS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"]
)


def _classes(attrs: dict) -> set[str]:
    return set((attrs.get("class") or "").split())


class _CardParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, set[str]]] = []
        self.cards: list[dict] = []
        self.card: dict | None = None
        self.card_depth = -1
        # Open fields by name: the depth of their div and the text so far. One can lie inside another.
        self.open: dict[str, tuple[int, list[str]]] = {}

    def handle_starttag(self, tag, attrs):
        attr = {k: (v if v is not None else "") for k, v in attrs}
        classes = _classes(attr)
        if self.card is None and tag == "a" and "core" in classes and self.stack:
            parent_tag, parent_classes = self.stack[-1]
            if parent_tag == "article" and "prd" in parent_classes:
                self.card = {
                    "href": attr.get("href"),
                    "brand_attr": attr.get("data-ga4-item_brand"),
                    "name_attr": attr.get("data-ga4-item_name"),
                    "name_text": None,
                    "price_text": None,
                }
                self.card_depth = len(self.stack)
        elif self.card is not None and tag == "div":
            for field, token in (("name_text", "name"), ("price_text", "prc")):
                if token in classes and self.card[field] is None and field not in self.open:
                    self.open[field] = (len(self.stack), [])
        if tag not in VOID_TAGS:
            self.stack.append((tag, classes))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack and self.stack[-1][0] == tag:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in VOID_TAGS:
            return
        # Pop up to the matching open tag; a stray end tag is ignored.
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                while len(self.stack) > i:
                    self.stack.pop()
                    self._closed(len(self.stack))
                return

    def _closed(self, depth: int) -> None:
        for field in [f for f, (top, _) in self.open.items() if depth <= top]:
            self.card[field] = "".join(p.strip() for p in self.open.pop(field)[1])
        if self.card is not None and depth <= self.card_depth:
            self.cards.append(self.card)
            self.card = None

    def handle_data(self, data):
        for _, pieces in self.open.values():
            pieces.append(data)

    def close(self):
        super().close()
        while self.stack:
            self.stack.pop()
            self._closed(len(self.stack))


def extract_cards(html: str | None) -> list[dict]:
    """Raw fields of every product card of one page, in document order."""
    if not html:
        return []
    parser = _CardParser()
    try:
        parser.feed(html)
        parser.close()
    except Exception:
        # Markup the parser cannot follow yields the cards found so far.
        pass
    return parser.cards
