"""Synthetic web pages in varied layouts, each with its expected main text."""

from __future__ import annotations

import random
import zlib

from tests.llm.corpus import prose

MARKUP_STYLES = ("semantic", "telling classes", "numbered classes", "no classes")
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "main": "main",
    "post": "article",
    "post-header": "header",
    "teaser": "article",
    "sidebar": "aside",
    "footer": "footer",
}


class RandomPage:
    """A randomly composed page, with its markup in ``html`` and its article text in ``blocks``."""

    def __init__(self, markup_style: str, seed: int) -> None:
        self._markup = markup_style
        self._draw = random.Random(seed)
        self.blocks: list[str] = []
        site_name = self._maybe(f"<h1><a href=/>{self._words(2)}</a></h1>")
        header = (
            site_name + f"<p>{self._words(4)}</p>" + self._box("menu", self._links(2))
        )
        about = f"<h3>{self._words(2)}</h3>" + self._maybe(
            f"<p>{self._sentences(3)}</p>"
        )
        columns = self._box("main", self._post() + self._maybe(self._teasers()))
        columns += self._maybe(self._box("sidebar", about + self._links(7)), 0.6)
        self.html = (
            self._maybe(
                self._box("cookie", f"<p>{self._sentences(3)}</p><button>OK</button>")
            )
            + self._box("header", header)
            + self._box("columns", columns)
            + self._maybe(f"<form><p>{self._sentences(1)}</p><input></form>")
            + self._box("footer", f"<p>{self._sentences(2)}</p>" + self._links(2))
        )

    def _maybe(self, html: str, probability: float = 0.3) -> str:
        return html if self._draw.random() < probability else ""

    def _words(self, num_words: int) -> str:
        return prose(num_words, self._draw.getrandbits(32))

    def _sentences(self, max_sentences: int) -> str:
        count = self._draw.randint(1, max_sentences)
        sentences = (
            self._words(5) + self._maybe(f", {self._words(5)}", 0.5)
            for _ in range(count)
        )
        return ". ".join(sentences) + "."

    def _links(self, num_words: int) -> str:
        return f"<ul>{''.join(f'<li><a href=/x>{self._words(num_words)}</a>' for _ in range(5))}</ul>"

    def _box(self, role: str, html: str, probability: float = 1) -> str:
        if self._draw.random() >= probability:
            return html
        if self._markup == "semantic" and role in _SEMANTIC_TAGS:
            return f"<{_SEMANTIC_TAGS[role]}>{html}</{_SEMANTIC_TAGS[role]}>"
        class_names = {
            "numbered classes": f"c{zlib.crc32(role.encode())}",
            "no classes": "",
        }
        return f'<div class="{class_names.get(self._markup, role)}">{html}</div>'

    def _block(self, tag: str, text: str) -> str:
        self.blocks.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _interlude(self) -> str:
        match self._draw.randrange(8):
            case 0:
                return self._block("h2", self._words(3))
            case 1:
                return f"<ul>{''.join(self._block('li', self._words(4)) for _ in range(3))}</ul>"
            case 2:
                return self._box("ad", f"<a href=/buy>{self._sentences(1)}</a>")
        return ""

    def _post(self) -> str:
        title = self._block(self._maybe("h2", 0.2) or "h1", self._words(5))
        tag = self._maybe("div", 0.2) or "p"
        paragraphs = [
            (self._interlude() if i else "") + self._block(tag, self._sentences(5))
            for i in range(self._draw.randint(1, 9))
        ]
        if len(paragraphs) > 3 and self._maybe("in two parts"):
            body = "".join(
                self._box("part", "".join(p)) for p in (paragraphs[:2], paragraphs[2:])
            )
        else:
            body = self._box("text", "".join(paragraphs), 0.3)
        post = self._box("post-header", title, 0.3) + body
        comments = self._maybe(self._comments())
        return (
            self._maybe(self._box("post", post + comments))
            or self._box("post", post) + comments
        )

    def _comments(self) -> str:
        def make_comment() -> str:
            author = self._box("author", f"<a href=/user>{self._words(1)}</a>")
            return self._box("comment", f"{author}<p>{self._sentences(3)}</p>")

        comments = "".join(make_comment() for _ in range(self._draw.randint(1, 10)))
        return self._box("comments", f"<h3>{self._words(1)}</h3>{comments}")

    def _teasers(self) -> str:
        def make_teaser() -> str:
            title = f"<h3><a href=/next>{self._words(5)}</a></h3>"
            return self._box("teaser", f"{title}<p>{self._sentences(1)}</p>")

        return self._box("more", "".join(make_teaser() for _ in range(3)))
