"""The visible text of web pages, laid out as a reader sees it."""

from __future__ import annotations

import re
from collections.abc import Generator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript title iframe object audio video canvas svg "
                   "datalist dialog".split())
BLOCKS = frozenset("address article aside blockquote body center dd details div dl dt fieldset "
                   "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre "
                   "section summary table ul".split())
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# A start tag closes an open element named here, up to the container named.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup", "option"}, {"select"}),
}
SCOPES = frozenset("table td th li caption button".split())
_SPACE = re.compile("[ \t\n\r\f]+")
_NOT_SHOWN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_CLASS_RULE = re.compile(r"([^{}]+)\{([^{}]*)\}")


class Element:
    __slots__ = ("tag", "children", "seen", "start")

    def __init__(self, tag: str, seen: bool = True, start: int = 1):
        self.tag, self.seen, self.start, self.children = tag, seen, start, []


class TreeBuilder(HTMLParser):
    """Builds elements from tags, adding the ends that HTML lets authors omit."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("body")
        self.open = [self.root]
        self.unseen_classes: set[str] = set()

    def close_to(self, names: set[str], until: frozenset | set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in names:
                del self.open[i:]
                return
            if self.open[i].tag in until:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or self.open[-1].tag == "head" and tag not in IN_HEAD and tag not in ("html", "head"):
            self.close_to({"head"}, SCOPES)
        if tag in ("html", "body"):
            return
        if tag in CLOSES:
            self.close_to(*CLOSES[tag])
        if tag in BLOCKS:
            self.close_to({"p"}, SCOPES)
            if tag != "head":
                self.close_to({"head"}, SCOPES)
        own = dict(attrs)
        hidden = (tag in UNSEEN and not (tag == "dialog" and "open" in own) or "hidden" in own
                  or bool(_NOT_SHOWN.search(own.get("style") or ""))
                  or bool(self.unseen_classes) and not self.unseen_classes.isdisjoint(
                      (own.get("class") or "").split()))
        begin = own.get("start") or ""
        element = Element(tag, not hidden, int(begin) if re.fullmatch(r"-?[0-9]{1,9}", begin) else 1)
        if tag == "input" and (own.get("type") or "").lower() in ("submit", "button", "reset"):
            element.children.append(own.get("value") or "")
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
        elif tag not in ("html", "body"):
            self.close_to({tag}, {"table"} if tag not in ("table", "div", "article", "section") else set())

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "style":
            for names, rule in _CLASS_RULE.findall(data):
                if _NOT_SHOWN.search(rule):
                    self.unseen_classes.update(re.findall(r"(?:^|,)\s*\.([\w-]+)\s*(?=,|$)", names))
        elif self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self.open.pop()
        self.open[-1].children.append(data)


class Flow:
    """Lines of one block, filled from inline text and from inner blocks."""

    def __init__(self):
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.gap = 0

    def end_line(self) -> None:
        line = _SPACE.sub(" ", "".join(self.inline)).strip(" ")
        self.inline = []
        if line:
            self.put([line])

    def space(self, lines: int) -> None:
        self.end_line()
        self.gap = max(self.gap, lines)

    def put(self, lines: list[str]) -> None:
        if lines:
            self.lines += [""] * (self.gap if self.lines else 0) + lines
            self.gap = 0


def finished(step: Generator) -> list[str]:
    """What a layout step returns.  Steps yield the steps whose results they
    need; those wait on a list, so that pages can nest to any depth."""
    waiting, result = [step], None
    while waiting:
        try:
            inner = waiting[-1].send(result)
        except StopIteration as end:
            waiting.pop()
            result = end.value
        else:
            waiting.append(inner)
            result = None
    return result


def lay_out(element: Element, flow: Flow, kept_space: bool = False) -> Generator:
    """Add an element's visible text to the flow."""
    for child in element.children:
        if isinstance(child, str):
            if kept_space:
                first, *rest = child.replace("\r\n", "\n").split("\n")
                flow.inline.append(first)
                for line in rest:
                    flow.put(["".join(flow.inline)])
                    flow.inline = [line]
            else:
                flow.inline.append(child)
            continue
        if not child.seen:
            continue
        tag = child.tag
        if tag == "br":
            if flow.inline:
                flow.end_line()
            else:
                flow.gap = max(flow.gap, 1)
        elif tag not in BLOCKS:
            yield lay_out(child, flow, kept_space)
        else:
            flow.space(tag in SPACED)
            if tag == "table":
                flow.put((yield table_lines(child)))
            elif tag in ("ul", "ol"):
                flow.put((yield list_lines(child)))
            elif tag == "pre":
                inner = Flow()
                yield lay_out(child, inner, True)
                inner.put(["".join(inner.inline)] if inner.inline else [])
                flow.put(trimmed(inner.lines))
            else:
                yield lay_out(child, flow, kept_space)
            flow.space(tag in SPACED)


def trimmed(lines: list[str]) -> list[str]:
    """Lines without blank ones at the ends."""
    full = [i for i, line in enumerate(lines) if line.strip()]
    return [line.rstrip() for line in lines[full[0]:full[-1] + 1]] if full else []


def inner_lines(element: Element) -> Generator:
    flow = Flow()
    yield lay_out(element, flow)
    flow.end_line()
    return flow.lines


def list_lines(element: Element) -> Generator:
    """List items behind a dash or their number, inner lines indented."""
    lines, number = [], element.start
    loose = Element("li")
    for child in [*element.children, None]:
        if isinstance(child, Element) and child.tag == "li" or child is None:
            lines += yield inner_lines(loose)
            loose = Element("li")
            if child is None or not child.seen:
                continue
            mark = f"{number}. " if element.tag == "ol" else "- "
            number += 1
            for i, line in enumerate((yield inner_lines(child))):
                lines.append((" " * len(mark) if i else mark) + line if line else "")
        else:
            loose.children.append(child)
    return lines


def table_lines(table: Element) -> Generator:
    """Rows of cells in columns that line up; text outside cells comes first."""
    rows, loose, waiting = [], Element("caption"), [*reversed(table.children)]
    while waiting:
        node = waiting.pop()
        if isinstance(node, str) or node.tag not in ("thead", "tbody", "tfoot", "tr"):
            loose.children.append(node)
        elif node.seen and node.tag == "tr":
            cells = [c for c in node.children if isinstance(c, Element) and c.tag in ("td", "th")]
            loose.children += [c for c in node.children if c not in cells]
            rows.append([])
            for cell in cells:
                rows[-1].append(" ".join(filter(None, (yield inner_lines(cell)))) if cell.seen else "")
        elif node.seen:
            waiting += reversed(node.children)
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        widths[:len(row)] = map(max, widths, map(len, row))
    return (yield inner_lines(loose)) + [line for row in rows if (line := "  ".join(
        cell.ljust(width) for cell, width in zip(row, widths)).rstrip())]


def visible_text(html: str | None) -> str:
    """The page's visible text; empty for an empty or missing page."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return "\n".join(finished(inner_lines(builder.root)))


def extract_text(df: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Replace the html column by the page's visible text.

    Blocks begin on their own lines, with a blank line around paragraphs,
    headings, lists and tables; lists keep marks and nesting, and table cells
    line up.  Heads, scripts, and what `hidden`, inline styles or the page's
    own class rules hide are left out.  A null page gives an empty text; all
    other columns and all rows stay.
    """
    @F.arrow_udf("string")
    def render(pages: pa.Array) -> pa.Array:
        return pa.array([visible_text(page.as_py()) for page in pages], pa.string())

    kept = [F.col(c) for c in df.columns if c not in (html, text)]
    return df.select(*kept, render(F.col(html)).alias(text))
