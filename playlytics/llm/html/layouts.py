"""Synthetic articles in random layouts, for training when no labelled pages are available.

Layouts range from semantic HTML through ``div`` elements with descriptive class names to generic
markup, so the model learns to use cues when present and fall back on density features otherwise.
"""

import random
from collections.abc import Iterator

# Page section role -> (semantic tags, commonly used class names).
_MARKUP_BY_ROLE = {
    "article": (
        ["article"],
        ["post", "entry-content", "article-body", "story", "content"],
    ),
    "main": (["main"], ["main", "content", "site-content"]),
    "menu": (["nav"], ["menu", "navbar", "breadcrumbs", "main-nav"]),
    "header": (["header"], ["header", "masthead", "site-header"]),
    "footer": (["footer"], ["footer", "site-footer", "copyright", "entry-footer"]),
    "sidebar": (["aside"], ["sidebar", "related-posts", "widget", "share"]),
    "notice": ([], ["cookie-banner", "notice", "consent"]),
    "advert": ([], ["ad", "sponsored-content", "promo"]),
    "form": (["form"], ["newsletter", "search"]),
    "comments": ([], ["comments", "discussion", "post-comments"]),
}
_STYLES = [(1, 1), (1, 1), (0.9, 0.7), (0.5, 0.9), (0, 1), (0, 0.5), (0, 0)]
_WORDS = [
    "".join(random.Random(n).choices("etaoinshrdlu", k=1 + n % 9)) for n in range(300)
]


def generate_example_pages(count: int, seed: int) -> Iterator[tuple[str, str]]:
    """Generate ``count`` synthetic ``(html, main_text)`` pairs."""
    rng = random.Random(seed)
    return (_Layout(rng).compose() for _ in range(count))


class _Layout:
    """A random page. Its style sets the probability of semantic tags and descriptive classes."""

    def __init__(self, rng: random.Random):
        self._rng, self._main_blocks = rng, []
        self._semantic, self._named = rng.choice(_STYLES)
        self._unmarked = rng.choice([(), (), (), ("article", "main")])
        self._paragraph_words = rng.choice([8, 20, 30, 60, 100, 200])
        self._paragraph_tag = rng.choice(["p"] * 6 + ["div"])

    def compose(self) -> tuple[str, str]:
        middle = self._article() + self._some(
            0.2, self._advert, self._sidebar, self._form
        )
        middle += self._some(0.4, self._comments)
        if self._chance(0.4):
            middle = self._mark(
                "main", self._some(0.15, self._menu, self._advert) + middle
            )
        top = self._some(0.5, self._header, self._menu, self._notice, self._advert)
        top += self._some(0.15, self._sidebar)
        bottom = self._some(0.2, self._sidebar, self._notice) + self._some(
            0.8, self._footer
        )
        templates = ["{}{}{}", "{1}", "<table><tr><td>{}<td>{}<tr><td>{}</table>"]
        (template,) = self._rng.choices(templates, [0.87, 0.05, 0.08])
        body = template.format(top, self._nest(middle), bottom)
        if self._chance(0.08):
            wrapper = self._rng.choice(
                ["<form>{}</form>", '<div class="has-sidebar">{}</div>']
            )
            body = wrapper.format(body)
        return self._nest(body), "\n\n".join(self._main_blocks)

    def _article(self) -> str:
        title = (
            self._main("h1" if self._chance(0.85) else "h2", 14)
            if self._chance(0.9)
            else ""
        )
        if self._semantic == 1 and self._chance(0.3):
            title = f"<header>{title}</header>"
        body = "".join(
            self._passage() for _ in range(self._rng.choice([1, 1, 2, 3, 5, 8, 14, 40]))
        )
        body = self._mark("article", body) if self._chance(0.2) else body
        clutter_prob = 0.2 if self._named == 1 else 0.04 * self._named
        prefix = self._some(clutter_prob / 2, self._sidebar, self._menu, self._advert)
        suffix = self._some(
            clutter_prob, self._sidebar, self._footer, self._comments, self._form
        )
        return self._mark("article", title + prefix + body + suffix)

    def _passage(self) -> str:
        rng, draw = self._rng, self._rng.random()
        if draw < 0.06:
            prefix = f"<ul>{''.join(self._main('li', 14) for _ in range(rng.randint(2, 5)))}</ul>"
        elif draw < 0.08:
            rows = (
                f"<tr>{self._main('td', 4)}{self._main('td', 4)}</tr>" for _ in range(3)
            )
            prefix = f"<table>{''.join(rows)}</table>"
        elif draw < 0.2:
            prefix = self._main(
                rng.choice(["h2", "h3", "pre", "blockquote", "figcaption"]), 12
            )
        else:
            prefix = self._advert() if draw < 0.24 and self._named > 0.8 else ""
        passage = prefix + self._main(self._paragraph_tag, self._paragraph_words)
        return f"<section>{passage}</section>" if self._chance(0.08) else passage

    def _main(self, tag: str, max_words: int) -> str:
        self._main_blocks.append(self._prose(max_words))
        words = self._main_blocks[-1].split()
        if self._chance(0.3):
            index = self._rng.randrange(len(words))
            inline_tag = self._rng.choice(["a", "b", "em"])
            words[index] = f"<{inline_tag}>{words[index]}</{inline_tag}>"
        text = " ".join(words)
        return (
            f"{text}<hr>"
            if tag == "div" and self._chance(0.4)
            else f"<{tag}>{text}</{tag}>"
        )

    def _menu(self) -> str:
        return self._mark("menu", self._links(2))

    def _header(self) -> str:
        tag = self._rng.choice(["h1", "div", "a", "p"])
        name = f"<{tag}>{self._prose(4)}</{tag}>"
        return self._mark(
            "header", name + self._some(0.4, self._menu, lambda: self._remark(12))
        )

    def _footer(self) -> str:
        return self._mark(
            "footer", self._some(0.4, lambda: self._links(2)) + self._remark(30)
        )

    def _sidebar(self) -> str:
        parts = self._some(0.6, lambda: self._links(9), lambda: self._remark(60))
        for _ in range(self._rng.choice([0, 0, 0, 1, 3])):
            parts += f"<article><h4>{self._link(9)}</h4>{self._remark(20)}</article>"
        return self._mark("sidebar", f"<h3>{self._prose(3)}</h3>{parts}")

    def _notice(self) -> str:
        return self._mark(
            "notice", self._remark(40) + self._some(0.4, lambda: self._link(2))
        )

    def _advert(self) -> str:
        return self._mark(
            "advert", self._link(12) if self._chance(0.3) else self._remark(30)
        )

    def _form(self) -> str:
        return self._mark(
            "form", f"{self._remark(20)}<label>{self._prose(3)}</label><input>"
        )

    def _comments(self) -> str:
        tag = self._rng.choice(
            ["div", "li", "p", "article" if self._named == 1 else "div"]
        )
        class_attr = ' class="comment"' if self._chance(0.5 * self._named) else ""
        has_author = self._chance(0.6)
        max_words = self._rng.choice([20, 80])
        action_link = self._some(0.4, lambda: self._link(2))
        comments = [self._some(0.7, lambda: f"<h3>{self._prose(2)}</h3>")]
        for _ in range(
            self._rng.choice([1, 2, 4, 12, 40] if self._named == 1 else [1, 2, 4])
        ):
            author = f"<b>{self._prose(2)}</b> " if has_author else ""
            body = self._prose(max_words) if tag == "p" else self._remark(max_words)
            comments.append(f"<{tag}{class_attr}>{author}{body} {action_link}</{tag}>")
        return self._mark("comments", "".join(comments))

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._rng.randint(2, 7))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _link(self, max_words: int) -> str:
        return f"<a>{self._prose(max_words)}</a>"

    def _remark(self, max_words: int) -> str:
        text = self._prose(
            max_words * (5 if self._named == 1 and self._chance(0.2) else 1)
        )
        templates = ["{}", "<p>{}</p>", '<div class="text">{}</div>']
        return self._rng.choices(templates, [0.45, 0.45, 0.1])[0].format(text)

    def _prose(self, max_words: int) -> str:
        words = self._rng.choices(_WORDS, k=self._rng.randint(1, max_words))
        step = self._rng.randint(2, 20)
        text = ", ".join(
            " ".join(words[i : i + step]) for i in range(0, len(words), step)
        )
        return text + self._rng.choice(["", "."])

    def _mark(self, role: str, inner_html: str) -> str:
        tags, class_names = (
            ([], ["box"]) if role in self._unmarked else _MARKUP_BY_ROLE[role]
        )
        misleading_class = (
            "with-comments" if role == "article" and self._chance(0.08) else ""
        )
        if tags and self._chance(self._semantic):
            return f"<{tags[0]} class='{misleading_class}'>{self._nest(inner_html)}</{tags[0]}>"
        class_name = (
            self._rng.choice(class_names) if self._chance(self._named) else "box"
        )
        return f'<div class="{class_name} {misleading_class}">{self._nest(inner_html)}</div>'

    def _nest(self, inner_html: str) -> str:
        return (
            f"<div>{self._nest(inner_html)}</div>" if self._chance(0.2) else inner_html
        )

    def _some(self, prob: float, *builders) -> str:
        return "".join(
            build()
            for build in self._rng.sample(builders, len(builders))
            if self._chance(prob)
        )

    def _chance(self, prob: float) -> bool:
        return self._rng.random() < prob
