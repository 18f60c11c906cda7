"""Anchor scanning driven by the standard library's ``html.parser``: a slow,
independent tokenizer used to check the fast one."""

from __future__ import annotations

from html.parser import HTMLParser

from lakeferry.sources.html_anchors import VOID_ELEMENTS, _IMPLIED_END


class _AnchorTree:
    """Open-element bookkeeping that decides where anchors start and end.
    Receives start tags, end tags and text in document order."""

    def __init__(self) -> None:
        self.anchors: list[tuple[str, str | None]] = []
        self._stack: list[str] = []
        self._open: int | None = None  # stack index of the open anchor
        self._href: str | None = None
        self._text: list[str] = []

    def _close_anchor(self) -> None:
        if self._open is not None:
            self.anchors.append(("".join(self._text), self._href))
            self._open = None
            self._href = None
            self._text = []

    def _pop_to(self, index: int) -> None:
        if self._open is not None and self._open >= index:
            self._close_anchor()
        del self._stack[index:]

    def start(self, tag: str, href: str | None = None) -> None:
        if tag in VOID_ELEMENTS:
            return
        implied = _IMPLIED_END.get(tag)
        if implied is not None:
            kinds, bounds = implied
            for i in range(len(self._stack) - 1, -1, -1):
                name = self._stack[i]
                if name in kinds:
                    self._pop_to(i)
                    break
                if name in bounds:
                    break
        if tag == "a":
            if self._open is not None:
                self._pop_to(self._open)
            self._stack.append("a")
            self._open = len(self._stack) - 1
            self._href = href
            self._text = []
            return
        self._stack.append(tag)

    def end(self, tag: str) -> None:
        for i in range(len(self._stack) - 1, -1, -1):
            if self._stack[i] == tag:
                self._pop_to(i)
                return

    def data(self, text: str) -> None:
        if self._open is not None:
            self._text.append(text)

    def close(self) -> list[tuple[str, str | None]]:
        self._close_anchor()
        return self.anchors



class _Driver(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tree = _AnchorTree()

    def handle_starttag(self, tag, attrs):
        href = None
        if tag == "a":
            for key, value in attrs:
                if key == "href":
                    href = "" if value is None else value
                    break
        self.tree.start(tag, href)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self.tree.end(tag)

    def handle_data(self, data):
        self.tree.data(data)


def scan_anchors_stdlib(html: str) -> list[tuple[str, str | None]]:
    driver = _Driver()
    driver.feed(html)
    driver.close()
    return driver.tree.close()
