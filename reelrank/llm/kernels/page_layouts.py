"""Synthetic labelled pages for initial training: a filler article inside common site boilerplate.

The model ignores the words, so only the layouts matter. A layout marks up its sections with
semantic tags, descriptive class names, or neither.
"""

import random

# Boilerplate type -> (semantic tag, if any; common class names).
_BOILERPLATE = {
    "menu": ("nav", ["menu", "navbar", "breadcrumbs", "main-nav"]),
    "header": ("header", ["site-header", "masthead", "topbar"]),
    "footer": ("footer", ["footer", "site-foot", "legal"]),
    "sidebar": ("aside", ["sidebar", "widget", "side-col"]),
    "notice": ("", ["cookie-banner", "notice", "consent", "modal"]),
    "advert": ("", ["ad", "advert", "sponsored", "promo"]),
    "related": ("", ["related-posts", "share", "recommended"]),
    "comments": ("", ["comments", "comment-list", "discussion", "replies"]),
}
_WRAPPERS = [
    "content",
    "main",
    "container",
    "content with-sidebar",
    "page sidebar-right",
]


class _LayoutGenerator(random.Random):
    def compose(self) -> tuple[str, str]:
        self.style = self.choice(["tags", "tags", "classes", "classes", "opaque"])
        self.main_text: list[str] = []
        top = self.some("notice", "header", "menu", "advert", chance=0.55)
        left = self.some("sidebar", "menu", chance=0.2)
        right = self.some("sidebar")
        bottom = self.some("notice", chance=0.2) + self.some("footer", chance=0.8)
        middle = (
            "" if self.style != "opaque" and self.random() < 0.08 else self.article()
        )
        middle += self.some("advert", "related", "comments", "form")
        if self.random() < 0.5:
            middle = self.named("main", _WRAPPERS, middle)
        if self.random() < 0.12:
            rows = [f"<td>{top}", f"<td>{left}<td>{middle}<td>{right}", f"<td>{bottom}"]
            page = f"<table><tr>{'<tr>'.join(rows)}<tr><td>{self.words(0, 12)}</table>"
        else:
            page = self.perhaps_boxed(
                top + self.perhaps_boxed(left + middle + right) + bottom
            )
        if self.random() < 0.05:
            page = f"<form>{page}</form>"
        return f"<html><body>{page}</body></html>", " ".join(self.main_text)

    def article(self) -> str:
        heading_tag = self.choice(["h1"] * 4 + ["h2", "", ""])
        title = self.content(heading_tag, 2, 10) if heading_tag else ""
        longest = self.choice([8, 30, 60, 150])
        paragraph_template = self.choice(
            ["<p>{}</p>"] * 4 + ["<div>{}</div>"] * 2 + ["<div><p>{}</div>"]
        )
        body = self.section(paragraph_template, longest)
        if self.random() < 0.3:
            sections = [
                body,
                *(
                    self.section(paragraph_template, longest)
                    for _ in range(self.randint(1, 2))
                ),
            ]
            section_template = self.choice(
                ["<section>{}</section>", "<div>{}</div>", "<div>{}</div>"]
            )
            separator = self.some(
                "related" if self.style == "opaque" else "advert", chance=0.7
            )
            body = separator.join(map(section_template.format, sections))
        if self.random() < 0.3:
            body = self.named("", ["entry-content", "article-body"], body)
        if self.style != "opaque":
            body += self.some("comments", "footer", "form", chance=0.15)
        if self.random() < 0.15:
            return title + body
        return self.named(
            self.choice(["article"] * 4 + ["main"]), ["post", "story"], title + body
        )

    def section(self, paragraph_template: str, longest: int) -> str:
        html = paragraph_template.format(self.content("span", 4, longest))
        num_outcomes = self.choice([16, 200])
        for _ in range(self.choice([0, 1, 2, 3, 5, 8, 25])):
            match self.randrange(num_outcomes):
                case 0:
                    html += self.content("h2", 1, 6)
                case 1:
                    html += f"<ul>{''.join(self.content('li', 1, 12) for _ in range(3))}</ul>"
                case 2:
                    html += f"<blockquote>{self.content('p', 3, longest)}</blockquote>"
                case 3:
                    cells = "".join(self.content("td", 1, 4) for _ in range(3))
                    html += f"<table><tr>{cells}</tr></table>"
                case 4:
                    html += f"<p>{self.content('a', 1, 6)}</p>"
                case 5:
                    html += f"<div>{self.content('p', 3, longest)}</div>"
                case 6 | 7 if self.style != "opaque":
                    html += self.furniture(
                        self.choice(["advert", "sidebar", "notice", "related"])
                    )
                case 8:
                    html += self.furniture("related")
            html += paragraph_template.format(
                self.content("span", 1, self.choice([8, longest, longest]))
            )
        return html

    def content(self, tag: str, min_words: int, max_words: int) -> str:
        link_text = self.words(1, 3) if self.random() < 0.2 else ""
        self.main_text += [self.words(min_words, max_words), link_text]
        return f"<{tag}>{self.main_text[-2]} <a>{link_text}</a></{tag}>"

    def some(self, *kinds: str, chance: float = 0.4) -> str:
        return "".join(self.furniture(kind) for kind in kinds if self.random() < chance)

    def furniture(self, kind: str) -> str:
        if kind == "form":
            return f"<form><p>{self.words(2, 20)}</p><label>{self.words(1, 3)}</label></form>"
        if kind == "comments":
            inner_html = f"<h3>{self.words(1, 2)}</h3>"
            for _ in range(self.randint(1, 6)):
                comment = f"<div>{self.words(1, 4)}</div><p>{self.words(3, 70)}</p>"
                inner_html += self.named("", ["comment", "item"], comment)
        elif kind in ("menu", "related"):
            inner_html = self.links()
        elif kind == "header":
            inner_html = "<{0}>{1}</{0}>".format(
                self.choice(["h1", "div", "a"]), self.words(1, 3)
            )
            inner_html += self.links()
        else:
            inner_html = self.choice(["{}", "<p>{}</p>"]).format(self.words(3, 28))
            inner_html += (
                self.links() if kind != "advert" and self.random() < 0.6 else ""
            )
        return self.named(*_BOILERPLATE[kind], inner_html)

    def links(self) -> str:
        links = [
            f"<a>{self.words(1, self.choice([2, 8]))}</a> "
            for _ in range(self.randint(2, 6))
        ]
        return self.choice(["".join(links), f"<ul><li>{'<li>'.join(links)}</ul>"])

    def named(self, tag: str, classes: list[str], inner_html: str) -> str:
        if self.style == "tags" and tag:
            return f"<{tag}>{inner_html}</{tag}>"
        use_class = self.style != "opaque" and self.random() < 0.9
        return f'<div class="{self.choice(classes) if use_class else ""}">{inner_html}</div>'

    def perhaps_boxed(self, inner_html: str) -> str:
        return self.choice([inner_html, f"<div>{inner_html}</div>"])

    def words(self, min_words: int, max_words: int) -> str:
        return self.randbytes(3 * self.randint(min_words, max_words)).hex(" ", 3)


def compose(seeds: list[str]) -> list[tuple[str, str]]:
    """Generate an (HTML, main text) pair for each seed."""
    return [_LayoutGenerator(seed).compose() for seed in seeds]
