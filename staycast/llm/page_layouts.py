"""Labelled example pages for the article extractor.

Pages of many layouts are written from a random seed: semantic tags or plain
blocks, telling or meaningless class names, furniture before, inside and after
the article. Article parts carry the attribute ``data-main``, furniture inside
them ``data-aside``; the extractor's features never look at either.
"""

from __future__ import annotations

import random

MAIN, ASIDE = "data-main", "data-aside"

# Names that sites give to the parts of a page.
FURNITURE = {
    "menu": (("nav", "div", "ul"), ("nav", "menu", "main-menu", "navbar", "navigation", "breadcrumb")),
    "header": (("header", "div"), ("header", "site-header", "masthead", "top-bar", "banner")),
    "footer": (("footer", "div"), ("footer", "site-footer", "copyright", "legal", "page-footer")),
    "sidebar": (("aside", "div", "section"), ("sidebar", "related", "widget", "recommended", "right-links")),
    "notice": (("div", "dialog", "section"), ("cookie-notice", "consent", "alert", "notice", "gdpr-banner", "popup")),
    "advert": (("div", "aside", "section"), ("ad", "ads", "advert", "sponsored", "promo", "ad-banner")),
    "comments": (("section", "div", "ol"), ("comments", "comment-list", "discussion", "replies", "reader-comments")),
    "form": (("form", "div"), ("search-form", "newsletter", "subscribe", "login-form", "signup")),
}
ARTICLE_NAMES = ("content", "article", "post", "entry-content", "main", "story", "text", "article-body", "post-body")


class PageWriter:
    """Writes one page; the same seed gives the same page."""

    def __init__(self, seed: int) -> None:
        self.r = random.Random(seed)
        self.named = self.r.random() < 0.85
        self.semantic = self.r.random() < 0.6

    def words(self, low: int, high: int) -> str:
        r = self.r
        out = ["".join(r.choice(("ba", "te", "ri", "no", "lu", "sha", "mon", "er")) for _ in range(r.randint(1, 4)))
               for _ in range(r.randint(low, high))]
        return " ".join(w + r.choice((",", ".")) if r.random() < 0.12 else w for w in out) + r.choice((".", "", "!"))

    def links(self, low: int, high: int) -> str:
        tag = self.r.choice(("li", "li", "span", "div"))
        return "".join(f'<{tag}><a href="#">{self.words(1, 3)}</a></{tag}>' for _ in range(self.r.randint(low, high)))

    def wrap(self, tag: str, name: str, inner: str, mark: str = "") -> str:
        attribute = f' {self.r.choice(("class", "class", "id"))}="{name}"' if name and self.named else ""
        return f"<{tag}{attribute} {mark}>{inner}</{tag}>"

    def furniture(self, kind: str, mark: str = "") -> str:
        r, (tags, names) = self.r, FURNITURE[kind]
        telling = tags[0] if self.semantic or not self.named else r.choice(tags)
        inner = {
            "menu": lambda: self.links(3, 12),
            "header": lambda: f"<{r.choice(('div', 'p', 'h1', 'h2'))}>{self.words(1, 5)}</div>" + self.links(0, 6),
            "footer": lambda: r.choice(("&copy; ", "<p>", "")) + self.words(2, 20) + self.links(0, 6),
            "sidebar": lambda: f"<h3>{self.words(1, 4)}</h3>" + r.choice((self.links(2, 8), f"<p>{self.words(5, 40)}</p>")),
            "notice": lambda: r.choice(("<p>", "")) + self.words(8, 40) + "<button>ok</button>",
            "advert": lambda: r.choice(("<p>", "<a href='#'>", "")) + self.words(3, 40),
            "comments": lambda: "".join(f"<{t}><b>{self.words(1, 2)}</b> {self.words(4, 50)}</{t}>"
                                        for t in [r.choice(("li", "p", "div"))] * r.randint(1, 6)),
            "form": lambda: f"<label>{self.words(1, 5)}</label><input name='q'>" + r.choice(("", self.words(3, 15))),
        }[kind]()
        return self.wrap(telling, r.choice(names), inner, mark)

    def article(self) -> str:
        r = self.r
        parts = [f"<h1>{self.words(2, 9)}</h1>"] if r.random() < 0.85 else []
        for _ in range(r.choice((1, 2, 3, 5, 8, 14))):
            kind = r.random()
            if kind < 0.78:
                parts.append(f"<p>{r.choice(('', '', '<b>'))}{self.words(1, 90)}{r.choice(('</p>', '<br>', '</p>'))}")
            elif kind < 0.86:
                parts.append(f"<h2>{self.words(1, 6)}</h2>")
            elif kind < 0.92:
                parts.append("<ul>" + "".join(f"<li>{self.words(2, 20)}</li>" for _ in range(r.randint(2, 6))) + "</ul>")
            elif kind < 0.95:
                parts.append(f"<blockquote>{self.words(5, 40)}</blockquote>")
            else:
                parts.append(self.furniture(r.choice(("advert", "sidebar", "form")), ASIDE))
        tag = r.choice(("article", "main", "article")) if self.semantic or not self.named else "div"
        return self.wrap(tag, r.choice(ARTICLE_NAMES) if r.random() < 0.7 else "", "".join(parts), MAIN)

    def page(self) -> str:
        r = self.r
        def some(*kinds: str) -> list[str]:
            return [self.furniture(k) for k in kinds if r.random() < 0.5]

        before = some("notice", "header", "menu", "advert", "form", "sidebar")
        after = some("comments", "advert", "sidebar", "form", "notice")
        if r.random() < 0.85:
            after.append(self.furniture("footer"))
        inner = "".join([*before, self.article(), *after])
        if r.random() < 0.4:
            inner = self.wrap("div", r.choice(("page", "wrapper", "container", "")), inner)
        return f"<html><head><title>{self.words(1, 6)}</title></head><body>{inner}</body></html>"
