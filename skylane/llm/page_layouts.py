"""Made-up web pages in common layouts, with each text block marked as article or not."""

from __future__ import annotations

import random
from collections.abc import Iterator

# Names that sites give to the parts of a page, by what the part holds.
ARTICLE = "article post entry content post-content entry-content article-body articleBody story story-body main-content text body-text page-content".split()
WRAPPERS = "wrapper page root container layout site main-wrapper row col app outer".split()
MENU = "nav navbar menu main-menu top-nav navigation breadcrumbs breadcrumb links toc tabs".split()
HEADER = "header masthead site-header top-bar banner-top logo branding".split()
FOOTER = "footer site-footer bottom copyright legal colophon credits".split()
SIDE = "sidebar widget related related-posts aside rail recommended popular tags share social author-box trending".split()
ADVERT = "ad ads advert advertisement sponsored promo ad-slot banner-ad adbox sponsor".split()
NOTICE = "cookie cookie-notice consent gdpr notice alert banner popup modal subscribe newsletter paywall".split()
COMMENTS = "comments comment-list comment commentlist responses discussion replies disqus reader-comments".split()
NAMES = ARTICLE + WRAPPERS + MENU + HEADER + FOOTER + SIDE + ADVERT + NOTICE + COMMENTS
# Words that menus, notices and the like use in several languages.
SMALL_WORDS = (
    "Home About Contact Login Register Search Menu News Sports Archive Privacy Terms Cookies Accept Subscribe Newsletter Share Reply "
    "Related Advertisement Sponsored Next Previous Start Impressum Datenschutz Kontakt Anmelden Suche Accueil Recherche Connexion "
    "Mentions Inicio Buscar Contacto Aviso Publicidad Comentarios Kommentare Commentaires Copyright © 2026 | · »"
).split()
SYLLABLES = "the an er in on th re at en he nd ti es or ing ou ed is it al ar st to nt ng se ha as le la ur de un ch sch ung ich que eau ent ción ado os que ä é ü ñ".split()


class _Page:
    def __init__(self, rng: random.Random):
        self.rng, self.out, self.labels = rng, [], []

    def words(self, low: int, high: int, small: float = 0.0) -> str:
        rng = self.rng
        n = rng.randint(low, high)
        text = [rng.choice(SMALL_WORDS) if rng.random() < small else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]
        for i in range(0, n, rng.randint(6, 14)):
            text[i] = text[i].capitalize()
            if i and rng.random() < 0.8:
                text[i - 1] += rng.choice(".....,!?")
        return " ".join(text)

    def leaf(self, tag: str, text: str, main: bool, link: bool = False) -> None:
        if main and self.rng.random() < 0.2:
            text = f"<b>{text}" if self.rng.random() < 0.3 else text.replace(" ", " <em>x</em> ", 1)
        text = f'<a href="/x">{text}</a>' if link else text
        close = "" if tag in ("p", "li") and self.rng.random() < 0.1 else f"</{tag}>"
        self.out.append(f"<{tag}>{text}{close}")
        self.labels.append(main)

    def part(self, tags: str, names: list[str], named: float = 0.8):
        tag = self.rng.choice(tags.split())
        name = f' {self.rng.choice(("class", "class", "id"))}="{self.rng.choice(names)}"' if tag in ("div", "section", "ul", "ol") and self.rng.random() < named or self.rng.random() < 0.3 else ""
        self.out.append(f"<{tag}{name}>")
        return f"</{tag}>"

    def menu(self) -> None:
        end = self.part("nav nav div ul", MENU)
        for _ in range(self.rng.randint(2, 9)):
            self.leaf("li", self.words(1, 3, 0.4), False, link=True)
        self.out.append(end)

    def header(self) -> None:
        end = self.part("header header div", HEADER, 1)
        self.leaf(self.rng.choice(("div", "p", "h1", "h2")), self.words(1, 6, 0.3), False, self.rng.random() < 0.5)
        if self.rng.random() < 0.5:
            self.menu()
        self.out.append(end)

    def footer(self) -> None:
        end = self.part("footer footer footer div", FOOTER, 1)
        if self.rng.random() < 0.5:
            self.out.append(f"&copy; {self.words(2, 20, 0.2)}")
            self.labels.append(False)
        for _ in range(self.rng.randint(0 if self.labels and not self.labels[-1] else 1, 3)):
            self.leaf(self.rng.choice(("p", "div", "li")), self.words(2, 25, 0.3), False, self.rng.random() < 0.4)
        self.out.append(end)

    def box(self, tags: str, names: list[str], most: int, link: float = 0.3) -> None:
        end = self.part(tags, names, 1)
        if self.rng.random() < 0.4:
            self.out.append(self.words(2, most, 0.15))
            self.labels.append(False)
        else:
            for _ in range(self.rng.randint(1, 4)):
                self.leaf(self.rng.choice(("p", "p", "div", "li", "h3")), self.words(1, most, 0.2), False, self.rng.random() < link)
        self.out.append(end)

    def form(self) -> None:
        self.out.append("<form>")
        for _ in range(self.rng.randint(1, 3)):
            self.leaf(self.rng.choice(("div", "p", "button", "legend")), self.words(1, 8, 0.4), False)
        self.out.append("</form>")

    def comments(self) -> None:
        end = self.part("section div ol", COMMENTS, 1)
        self.leaf("h3", self.words(1, 3, 0.5), False)
        for _ in range(self.rng.randint(1, 6)):
            inner = self.part("div li article", ["comment", "comment-body", "reply", "comment-text"], 1)
            self.leaf("p", self.words(3, 60), False)
            self.out.append(inner)
        self.out.append(end)

    def article(self) -> None:
        rng = self.rng
        end = self.part("article article article main div div section", ARTICLE, 0.9)
        if rng.random() < 0.8:
            self.leaf("h1", self.words(2, 14), True)
        for _ in range(rng.choice((1, 2, 3, 5, 8, 13, 20))):
            kind = rng.random()
            if kind < 0.75:
                self.leaf("p", self.words(*rng.choice(((1, 5), (5, 40), (30, 120)))), True)
            elif kind < 0.82:
                self.leaf(rng.choice(("h2", "h3")), self.words(1, 8), True)
            elif kind < 0.9:
                self.out.append("<ul>")
                for _ in range(rng.randint(1, 4)):
                    self.leaf("li", self.words(1, 20), True)
                self.out.append("</ul>")
            elif kind < 0.94:
                self.leaf(rng.choice(("blockquote", "pre", "div")), self.words(3, 40), True)
            elif kind < 0.97:
                self.box("div aside", ADVERT + SIDE + NOTICE, 15)
            else:
                self.form()
        self.out.append(end)


def training_pages(n: int, seed: int) -> Iterator[tuple[str, list[bool]]]:
    """``n`` pages as (html, labels), one label per text block in page order."""
    rng = random.Random(seed)
    for _ in range(n):
        page = _Page(rng)
        page.out.append("<!DOCTYPE html><html><head><title>x</title></head><body>")
        ends = [page.part("div div section", WRAPPERS, 1) for _ in range(rng.choice((0, 0, 1, 2)))]
        before = [page.menu, page.header, lambda: page.box("div", ADVERT, 40), lambda: page.box("div section", NOTICE, 30), lambda: page.box("aside div", SIDE, 20, 0.6), page.form]
        for make in rng.sample(before, rng.randint(0, 4)):
            make()
        if rng.random() < 0.96:
            page.article()
        after = [page.comments, lambda: page.box("aside div", SIDE, 30, 0.6), lambda: page.box("div", ADVERT, 40), page.form, lambda: page.box("div section", NOTICE, 30)]
        for make in rng.sample(after, rng.randint(0, 3)):
            make()
        if rng.random() < 0.85:
            page.footer()
        yield "".join(page.out + ends[::-1]) + "</body></html>", page.labels
