"""A simple, unoptimised reference HTML parser using `html.parser` and recursive tree traversal."""

import re
from functools import cache
from html.parser import HTMLParser
from itertools import accumulate

VOID_ELEMENTS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIMPLE_SELECTOR_PATTERN = re.compile(
    r":not\(#[\w-]+\)|:last-child|\[[^\]]*\]|[#.]?[\w-]+"
)


class Element:
    def __init__(self, tag, attributes, parent, start):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.start = start
        self.children, self.source = [], None

    def elements(self):
        return [child for child in self.children if isinstance(child, Element)]

    def walk(self):
        """Yield a (parent, child) pair for each descendant, in document order."""
        for child in self.children:
            yield self, child
            if isinstance(child, Element):
                yield from child.walk()

    def select(self, css):
        descendants = (child for _, child in self.walk() if isinstance(child, Element))
        return [
            element for element in descendants if element.matches(css.split(), self)
        ]

    def matches(self, steps, scope):
        if not all(
            self.meets(selector)
            for selector in _SIMPLE_SELECTOR_PATTERN.findall(steps[-1])
        ):
            return False
        ancestor = self.parent
        while len(steps) > 1 and ancestor is not scope:
            if ancestor.matches(steps[:-1], scope):
                return True
            ancestor = ancestor.parent
        return len(steps) == 1

    def meets(self, selector):
        if selector == ":last-child":
            return self.parent.elements()[-1] is self
        if selector.startswith(":not"):
            return not self.meets(selector[5:-1])
        if selector.startswith("#"):
            return self.attributes.get("id") == selector[1:]
        if selector.startswith("."):
            return selector[1:] in re.split(
                "[ \t\r\n]", self.attributes.get("class", "")
            )
        if selector.startswith("["):
            name, _, quoted_value = selector[1:-1].partition("*=")
            return (
                name.lower() in self.attributes
                and quoted_value[1:-1] in self.attributes[name.lower()]
            )
        return self.tag == selector.lower()

    def attr(self, css, name):
        return first(
            m.attributes[name] for m in self.select(css) if name in m.attributes
        )

    def html(self, css):
        return first(match.source for match in self.select(css))

    def texts(self, css):
        matches = self.select(css)
        return [
            c
            for parent, c in self.walk()
            if c and isinstance(c, str) and parent in matches
        ]

    def text(self, css):
        return first(self.texts(css))

    def plain(self, without=()):
        if self.tag in ("script", "style") or self in without:
            return ""
        texts = (c if isinstance(c, str) else c.plain(without) for c in self.children)
        return re.sub("[ \t\r\n]+", " ", " ".join(texts)).strip(" ")

    def first_plain(self, css):
        return first(match.plain() for match in self.select(css))


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style")
    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self, page):
        super().__init__()
        self.page = page
        self.line_starts = [0, *accumulate(len(line) + 1 for line in page.split("\n"))]
        self.root = self.current = Element(None, {}, None, 0)
        self.feed(page)
        # Any input left in the parser's buffer is either plain text or a truncated tag.
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            self.close()
        if self.cdata_elem:
            self.handle_data(self.rawdata)
        while self.current:
            self.end_element(len(page))

    def index(self):
        line, column = self.getpos()
        return self.line_starts[line - 1] + column

    def end_element(self, end):
        self.current.source = self.page[self.current.start : end]
        self.current = self.current.parent

    def handle_starttag(self, tag, attrs):
        attributes = {name: value or "" for name, value in reversed(attrs)}
        element = Element(tag, attributes, self.current, self.index())
        self.current.children.append(element)
        self.current = element
        if tag in VOID_ELEMENTS:
            self.end_element(self.index() + len(self.get_starttag_text()))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        element_to_close = self.current
        while element_to_close and element_to_close.tag != tag:
            element_to_close = element_to_close.parent
        if not element_to_close:
            self.handle_comment("")
            return
        while self.current is not element_to_close:
            self.end_element(self.index())
        self.end_element(self.page.index(">", self.index()) + 1)

    def handle_data(self, data):
        siblings = self.current.children
        if siblings and isinstance(siblings[-1], str):
            siblings[-1] += data
        else:
            siblings.append(data)

    def handle_comment(self, data):
        self.current.children.append("")

    handle_decl = handle_pi = unknown_decl = handle_comment


def first(values):
    return next(iter(values), None)


@cache
def parse(page):
    """Parse a page and return its root element. None is treated as an empty page."""
    return _TreeBuilder(page or "").root
