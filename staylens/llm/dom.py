"""Block elements of a web page, their text, and the features that tell articles from the rest."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from math import log1p

INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without content that part the words beside them; others, like an image or a possible break, can stand within a word.
BREAKS = frozenset(("br", "hr"))
UNSHOWN = frozenset("script style title template noscript svg iframe object head".split())
#: Elements that can stand in a head; any other, and text, ends an open one, as its end tag may be left out.
HEAD_TAGS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that an opening tag ends, up to the nearest element that encloses a new scope.
ENDS = {t: frozenset({t}) for t in ("li", "option", "tr")} | {t: frozenset({"td", "th"}) for t in ("td", "th")} | {t: frozenset({"dt", "dd"}) for t in ("dt", "dd")}
ENDS |= {t: frozenset({"p"}) for t in "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()}
SCOPES = frozenset("table td th ul ol dl article section div aside nav header footer main form body blockquote figure".split())

MAIN_TAGS = frozenset(("article", "main"))
SIDE_TAGS = frozenset("nav header footer aside form menu button select textarea dialog fieldset".split())
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption td dd dt li".split())
MAIN_WORDS = frozenset("article body content entry main page post story text prose single".split())
SIDE_WORDS = frozenset("""ad ads advert advertisement advertising alert author banner bar bio breadcrumb breadcrumbs byline comment comments consent cookie
    cookies copyright disclaimer discussion disqus foot footer gdpr head header hidden links login masthead menu meta modal nav navbar navigation newsletter notice
    pager pagination popup privacy promo promoted promotion recommended related replies reply respond reviews search share sharing side sidebar signup social sponsor
    sponsored subscribe tags toolbar topbar tracking widget""".split())

FEATURES = ("depth", "words", "tags", "words per tag", "link share", "page share", "siblings", "place among siblings", "like siblings",
            "main tag", "side tag", "text tag", "main words", "side words", "main above", "side above", "words per text", "stops")
_WORD = re.compile(r"[a-z]+")


class Page(HTMLParser):
    """Block elements in page order, with every piece of text and the element it belongs to."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names, self.marks = ["html"], [-1], [""], [None]
        self.pieces: list[tuple[int, str]] = []
        self.links: list[int] = []
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.unshown = self.linked = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS:
            self._end_head()
        if tag in UNSHOWN:
            self.unshown += 1
            self.open.append((tag, self.open[-1][1]))
            return
        if tag in VOID:
            if tag in BREAKS:
                self.pieces.append((-1, " "))
            return
        if ends := ENDS.get(tag):
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] in ends:
                    self._close(at)
                    break
                if self.open[at][0] in SCOPES:
                    break
        if tag in INLINE:
            self.linked += tag == "a"
            self.open.append((tag, self.open[-1][1]))
            return
        found = dict(attrs)
        self.tags.append(tag)
        self.parents.append(self.open[-1][1])
        self.names.append(f"{found.get('class') or ''} {found.get('id') or ''} {found.get('role') or ''}".lower())
        self.marks.append(found.get("data-main"))
        self.open.append((tag, len(self.tags) - 1))
        self.pieces.append((-1, " "))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """The slash closes only foreign elements; on others HTML ignores it."""
        self.handle_starttag(tag, attrs)
        if tag == "svg":
            self._close(len(self.open) - 1)

    def _end_head(self) -> None:
        if self.open[-1][0] == "head":
            self._close(len(self.open) - 1)

    def _close(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.unshown -= tag in UNSHOWN
            self.linked -= tag == "a"
        if any(tag not in INLINE for tag, _ in self.open[at:]):
            self.pieces.append((-1, " "))
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self._close(at)
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.unshown and data.strip():
            self._end_head()
        if not self.unshown:
            self.pieces.append((self.open[-1][1], data))
            self.links.append(len(self.pieces) - 1 if self.linked else -1)

    def features(self) -> list[list[float]]:
        """One row per element, in the order of FEATURES."""
        n = len(self.tags)
        words, linked, texts, stops, below = [0] * n, [0] * n, [0] * n, [0] * n, [1] * n
        in_link = set(self.links)
        for at, (node, text) in enumerate(self.pieces):
            if node >= 0 and (count := len(text.split())):
                words[node] += count
                texts[node] += 1
                stops[node] += text.count(".") + text.count(",")
                linked[node] += count if at in in_link else 0
        children: list[int] = [0] * n
        alike: dict[tuple[int, str], int] = {}
        place = [0] * n
        for i in range(1, n):
            parent = self.parents[i]
            place[i] = children[parent]
            children[parent] += 1
            alike[parent, self.tags[i]] = alike.get((parent, self.tags[i]), 0) + 1
        for i in range(n - 1, 0, -1):
            parent = self.parents[i]
            for total in (words, linked, texts, stops, below):
                total[parent] += total[i]
        rows: list[list[float]] = []
        whole = max(1, words[0])
        for i, tag in enumerate(self.tags):
            parent = self.parents[i]
            above = rows[parent] if i else [-1.0] + [0.0] * 17
            tokens = _WORD.findall(self.names[i]) if len(self.names[i]) > 2 else ()
            siblings = children[parent] if i else 1
            rows.append([
                above[0] + 1, log1p(words[i]), log1p(below[i]), words[i] / below[i], linked[i] / max(1, words[i]), words[i] / whole,
                siblings, place[i] / siblings, alike.get((parent, tag), 1) / siblings,
                tag in MAIN_TAGS, tag in SIDE_TAGS, tag in TEXT_TAGS, any(t in MAIN_WORDS for t in tokens), any(t in SIDE_WORDS for t in tokens),
                above[14] + above[9] + above[12], above[15] + above[10] + above[13], words[i] / max(1, texts[i]), stops[i] / max(1, words[i])])
        return rows

    def text(self, kept: list[bool]) -> str:
        """Text of the kept elements in page order, white space turned into single spaces."""
        return " ".join("".join([text for node, text in self.pieces if node < 0 or kept[node]]).split())
