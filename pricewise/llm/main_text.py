"""The main text of web pages by scoring their element tree.

Paragraphs earn points for their length and commas and pass them to their ancestors, less with each step. An
element's points are discounted by the share of its text that lies in links. The article around the
best container is kept, or else the container with all that stands beside it, up to the element that holds every
paragraph. Menus, adverts, forms, lists of links and other parts around the article are left out. A class, id or role
that names such a part is only a hint: what holds the article or most of the text stays.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricewise.llm.tables import read_corpus

_TOKEN = re.compile(r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>""", re.S)
_NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe xmp template".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr img".split())
#: What a start tag closes if it is still open, and the elements at which the search for it stops.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table html body div section article main aside".split())
_LEFT_OUT = frozenset("head script style textarea noscript iframe xmp template title nav footer aside button select menu dialog svg object canvas".split())
#: Words in a class, id or role that name something other than the article.
_AROUND = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar navigation footer
 header masthead cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login comment comments
 disqus replies reply respond related recommended share sharing social breadcrumb breadcrumbs pagination pager widget toolbar search complementary contentinfo""".split())
#: Names of readers' answers, which may be longer than the article; "comments-open" only tells a state.
_ANSWERS = re.compile(r"(?<!\S)(?:comments?|disqus|reply|replies|respond)(?![a-z])(?![-_](?:open|closed|enabled|disabled|on|off)(?!\S))")
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOXES = frozenset("div section ul ol dl table article main".split())
_PARAGRAPHS = frozenset("p pre td blockquote li div section article main body dd".split())


class Element:
    __slots__ = ("tag", "parent", "content", "out", "inside", "hint", "answers", "own", "text", "linked", "points", "held")

    def __init__(self, tag: str, parent: Element | None, names: str = ""):
        self.tag, self.parent = tag, parent
        self.content: list[Element | str] = []
        self.out = tag in _LEFT_OUT or parent is not None and parent.out
        #: The article or else the main element around this one.
        self.inside = "" if parent is None else parent.tag if parent.tag == "article" or parent.tag == "main" and not parent.inside else parent.inside
        self.hint, self.answers = "", False
        if not self.out and tag not in ("html", "body"):
            self._read(names)

    def _read(self, names: str) -> None:
        """Note what tells that the element may stand around the article: "id", or "name" for anything stronger."""
        if self.tag == "form" or self.tag == "header" and not self.inside:
            self.hint = "name"
        for kind, *values in _NAMED.findall(names):
            value = "".join(values)
            # Such an id is the target of links to a place in the text.
            if kind == "id" and (self.tag in _HEADINGS or self.parent.tag in _HEADINGS or self.inside and self.tag not in _BOXES):
                continue
            answers = bool(_ANSWERS.search(value))
            if answers or self.tag not in ("article", "main") and not _AROUND.isdisjoint(re.split(r"[^a-z]+", value)):
                self.hint = "id" if kind == "id" and self.hint != "name" else "name"
                self.answers |= answers


def parse_page(page: str) -> Element:
    """The element tree of a page, with the end tags added that authors leave out."""
    root = node = Element("#page", None)
    at, last = 0, page.rfind(">") + 1  # no tag ends later, so none is looked for
    opened: Counter[str] = Counter()  # how often each tag is open, so that no end is looked for in vain

    def back_to(up: Element) -> Element:
        here = node
        while here is not up:
            opened[here.tag] -= 1
            here = here.parent
        return up

    while found := _TOKEN.search(page, at, last):
        if found.start() > at:
            node.content.append(page[at:found.start()])
        at = found.end()
        if at == last and found[0].startswith("<!--") and not found[0].endswith(("-->", "--!>")):
            at = len(page)
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if not opened[tag]:
                continue
            up = node
            while up.parent and up.tag != tag and not (tag in _INLINE and up.tag not in _INLINE):
                up = up.parent
            if up.tag == tag:
                node = back_to(up.parent)
            continue
        if tag not in _INLINE and tag != "br":
            closes = _CLOSES.get(tag, set()) | {"p"}
            up = node
            while any(opened[c] for c in closes) and up.parent and up.tag not in closes and up.tag not in _SCOPES:
                up = up.parent
            if up.tag in closes:
                node = back_to(up.parent)
                if tag in _CLOSES and node.tag in _CLOSES[tag]:
                    node = back_to(node.parent)
        new = Element(tag, node, found[3].lower())
        node.content.append(new)
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in _VOID and not found[3].endswith("/"):
            node = new
            opened[tag] += 1
    if at < len(page):
        node.content.append(page[at:].split("<!--", 1)[0])
    return root


def _walk(root: Element) -> Iterator[tuple[Element, bool]]:
    """Each element before and after its content, without what is left out."""
    stack = [(root, False)]
    while stack:
        node, done = stack.pop()
        if node.out:
            continue
        yield node, done
        if not done:
            stack.append((node, True))
            stack += [(x, False) for x in reversed(node.content) if not isinstance(x, str)]


def _text(node: Element) -> str:
    """The text of an element without what stands around the article, its blocks joined by one space."""
    parts: list[str] = []
    stack: list[Element | str] = [node]
    while stack:
        x = stack.pop()
        if isinstance(x, str):
            parts.append(html.unescape(x))  # by itself: a reference doesn't go on behind a tag
        elif not x.out:
            gap = [] if x.tag in _INLINE else [" "]
            stack += [*gap, *reversed(x.content), *gap]
    return " ".join("".join(parts).split())


def _measure(root: Element) -> None:
    """Length, share of links and points of each element."""
    for node, done in _walk(root):
        if not done:
            node.own, node.text, node.linked, node.points, node.held = [], 0, 0, 0.0, 0
            continue
        for x in node.content:
            if isinstance(x, str):
                node.own.append(x)
                node.text += len(x.strip())
            elif not x.out:
                node.text, node.linked, node.held = node.text + x.text, node.linked + x.linked, node.held + x.held
                if x.tag in _INLINE:
                    node.own += x.own
        own = "".join(node.own)
        if node.tag == "a":
            node.linked = node.text
        if node.tag in _PARAGRAPHS and len(own.strip()) >= 25:
            points, up, step = 1 + own.count(",") + len(own) / 100, node if node.tag not in ("p", "li", "td", "pre", "dd") else node.parent, 1
            if 2 * node.linked <= node.text:
                node.held += round(100 * points)
            while up and step <= 5:
                up.points += points / step
                up, step = up.parent, step + 1


def _upwards(node: Element | None) -> Iterator[Element]:
    while node:
        yield node
        node = node.parent


def _is_section(x: Element) -> bool:
    """Whether an element is a part of an article whose id is its title, such as "related-work"."""
    if x.hint != "id" or not x.inside or 2 * x.linked > x.text:
        return False
    titled = next((c.tag in _HEADINGS for c in x.content if not isinstance(c, str)), False)
    if not (x.held or titled) if x.tag == "section" else not (x.held and titled and x.inside == "article"):
        return False
    return not x.answers or not any(n is not x and (n.answers or n.tag == "form") for n, _ in _walk(x))


def _leave_out_named(root: Element) -> bool:
    """Leave out what its names put around the article, unless it holds the article or most of the text there is."""
    articles = [n for n, done in _walk(root) if done and n.tag in ("article", "main")]
    own = [n for n in articles if not any(up.answers for up in _upwards(n))] or articles
    holders = {id(up) for n in own if n.tag == "main" for up in _upwards(n)}
    holders |= {id(up) for up in _upwards(max((n for n in own if n.tag == "article"), key=lambda n: n.held, default=None))}
    changed, scopes = False, [root]
    while scopes:
        scope = scopes.pop()
        named, plain, stack = [], scope.held, [scope]
        while stack:
            for x in stack.pop().content:
                if isinstance(x, str) or x.out:
                    continue
                if x.hint and id(x) not in holders and not _is_section(x):
                    named.append(x)
                    plain -= x.held
                else:
                    (scopes if x.tag in ("article", "main") else stack).append(x)
        # An advert is often one block of text; a container of the article has its paragraphs inside.
        others = [x for x in named if not x.answers and any(not isinstance(c, str) and c.held for c in x.content)]
        most = max(others or named, key=lambda x: x.held, default=None)
        if scope is root and any(n.text for n in own):
            enough = others and 2 * most.held > root.held and any(n.tag == "h1" for n, _ in _walk(most))
        elif others:
            enough = not plain or 2 * most.held > plain + sum(x.held for x in others)
        else:
            enough = most and scope.text == sum(x.text for x in named)
        if enough:
            named.remove(most)
            scopes.append(most)
        for x in named:
            x.out = changed = True
    return changed


def main_text(page: str | None) -> str:
    """The article of a page; all text that isn't left out if no element reads like one."""
    root = parse_page(page or "")
    _measure(root)
    if _leave_out_named(root):
        _measure(root)
    open_ = [n for n, done in _walk(root) if done and n.tag not in _INLINE]
    score = {id(n): n.points * (1 - n.linked / max(1, n.text)) for n in open_}
    best = max(open_, key=lambda n: score[id(n)])
    if not score[id(best)]:
        return _text(root)
    up = best
    while up and up.tag not in ("article", "main"):
        up = up.parent
    if up:
        return _text(up)
    top = best
    while top.parent and (top is best or top.held < root.held):
        for x in top.parent.content:
            if not isinstance(x, str) and not x.out and x is not top and x.tag not in _INLINE | _HEADINGS and 2 * x.linked > x.text:
                x.out = True
        top = top.parent
    return _text(top)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch["html"]]
        yield batch.drop_columns(["html"]).append_column("text", pa.array(texts, pa.string())).append_column("n_chars", pa.array([len(t) for t in texts], pa.int64()))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of each page.

    ``pages`` needs page_id, url and html; other columns are ignored. Returns page_id, url, text and n_chars (code
    points), one row per input row. Null and empty pages have an empty text. Broken markup is read as far as it goes. An
    empty table gives no rows.
    """
    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(_extracted, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_main_text(read_corpus(spark, folder, "pages"))
