"""Generate labelled pages in common web layouts, to train an extractor without hand-labelled data.

The pages are synthetic and use filler text, since no feature depends on the words. They vary as
real pages do: semantic tags, descriptive or generic class names, table layouts, boilerplate inside
the article, comments longer than the article, and one-word or missing articles.
"""

from random import Random

from tillhouse.llm.dom import LABEL_ATTRIBUTE

# The HTML tag and class names commonly used for each page component.
_PAGE_COMPONENTS = {
    "wrapper": (
        "div",
        "page wrapper container row layout site inner col grid content has-sidebar",
    ),
    "main": ("main", "main content main-content primary page-content"),
    "article": (
        "article",
        "article post entry story content main-content blog-post news hentry",
    ),
    "heading": ("header", "title headline entry-header post-head"),
    "body": (
        "section",
        "article-body post-content entry-content story-text body text prose",
    ),
    "header": ("header", "header site-header masthead banner branding topbar top head"),
    "menu": (
        "nav",
        "nav navbar navigation menu main-menu breadcrumbs pagination pager links",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget rail secondary complementary about author-bio",
    ),
    "related": (
        "aside",
        "related related-posts recommended popular trending more-stories teasers",
    ),
    "notice": (
        "dialog",
        "notice cookie-banner cookies consent gdpr alert popup modal disclaimer",
    ),
    "advert": (
        "aside",
        "ad ads advert ad-slot ad-container adsbygoogle sponsored promo hidden",
    ),
    "form": ("form", "form newsletter subscribe signup login search"),
    "tools": ("footer", "share social tags tools post-meta byline"),
    "comments": (
        "section",
        "comments comment-list discussion responses replies reviews thread",
    ),
    "comment": (
        "article",
        "comment comment-body reply response review feedback message item",
    ),
    "footer": ("footer", "footer site-footer foot colophon copyright legal bottom"),
}
# Class names that some sites use for any component.
_GENERIC_CLASS_NAMES = (
    "box block content text item wrap section panel module card body inner".split()
)


def generate_synthetic_pages(count: int, seed: int = 0) -> list[str]:
    """Generate HTML pages whose main text is labelled with ``dom.LABEL_ATTRIBUTE``."""
    return [_SiteTemplate(Random(f"{seed}-{index}")).page() for index in range(count)]


class _SiteTemplate:
    """A page generator with one site's randomly chosen markup conventions."""

    def __init__(self, rng: Random):
        self._random = rng
        self._semantic, self._named = rng.choice(
            [
                (1, 0),
                (1, 0.3),
                (0.8, 1),
                (0.5, 0.7),
                (0, 1),
                (0, 1),
                (0, 0.6),
                *[(0, 0)] * 3,
            ]
        )
        is_generic = not (self._semantic or self._named)
        self._habit = rng.choice(["bare", "vague", "tables"]) if is_generic else "bare"
        self._paragraph_tag = rng.choice(["p"] * 8 + ["div", ""])
        self._paragraph_words = rng.choice([4, 15, 30, 40, 50, 80])

    def page(self) -> str:
        article, after = self._article()
        columns = [
            (
                self._part("main", article + after)
                if self._chance(0.4)
                else article + after
            )
        ]
        for _ in range(self._random.choice([0, 0, 1, 1, 2])):
            columns.insert(self._random.randint(0, 1), self._sidebar())
        middle = "".join(columns)
        if self._chance(0.08):
            middle = (
                "<table><tr>"
                + "".join(f"<td>{cell}</td>" for cell in columns)
                + "</table>"
            )
        top = self._some(self._notice, self._header, self._menu, self._advert)
        bottom = (
            self._some(self._advert, self._form, self._notice, share=0.2)
            + self._footer()
        )
        return self._wrapped(top + self._wrapped(middle) + bottom)

    def _article(self) -> tuple[str, str]:
        """Return the HTML for the article and for the content that follows it in its column."""
        blocks = [self._block() for _ in range(self._amount(5))]
        for build in (
            self._advert,
            self._advert,
            self._related,
            self._form,
            self._notice,
        ):
            if self._chance(0.1):
                blocks.insert(self._random.randint(0, len(blocks)), build())
        if len(blocks) > 3 and self._chance(0.15):
            tag = "section" if self._semantic else "div"
            starts = range(0, len(blocks), 3)
            blocks = [
                f"<{tag}>{''.join(blocks[start : start + 3])}</{tag}>"
                for start in starts
            ]
        body = "".join(blocks)
        body = self._part("body", body, "yes") if self._chance(0.45) else body

        tag = self._random.choice(["h1"] * 8 + ["h2", ""])
        title = (
            f'<{tag} {LABEL_ATTRIBUTE}="yes">{self._words(7)}</{tag}>' if tag else ""
        )
        title += self._tools() if self._chance(0.15) else ""
        title = self._part("heading", title) if self._chance(0.2) else title
        ending = [
            self._some(self._tools, self._related, self._comments, share=0.35),
            "",
        ]
        inside, after = ending if self._chance(0.3) else ending[::-1]
        before, title = (title, "") if self._chance(0.12) else ("", title)
        article = before + self._part("article", title + body + inside, "yes")
        return "" if self._chance(0.03) else article, after

    def _block(self) -> str:
        tag = self._random.choice(
            ["p"] * 24 + "h2 h3 ul ol blockquote pre table".split()
        )
        if tag in ("ul", "ol"):
            return f"<{tag}>{self._several(3, lambda: f'<li>{self._prose(9)}</li>')}</{tag}>"
        if tag == "table":
            row = (
                "<tr>"
                + self._several(3, lambda: f"<td>{self._words(3)}</td>")
                + "</tr>"
            )
            return f"<table>{row * self._amount(3)}</table>"
        if tag == "blockquote" and self._chance(0.5):
            return f"<blockquote>{self._paragraph(25)}</blockquote>"
        if tag == "p":
            return self._paragraph(self._paragraph_words)
        return f"<{tag}>{self._words(5 if tag[0] == 'h' else 25)}</{tag}>"

    def _header(self) -> str:
        tag = self._random.choice(["h1", "h2", "div", "p"])
        name = self._link(2) if self._chance(0.5) else self._words(2)
        return self._part(
            "header", f"<{tag}>{name}</{tag}>" + self._some(self._blurb, self._menu)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(1))

    def _sidebar(self) -> str:
        widgets = self._some(
            self._blurb, self._blurb, self._related, self._advert, self._form
        )
        return self._part("sidebar", self._caption() + (widgets or self._links(3)))

    def _related(self) -> str:
        teasers = self._several(
            3, lambda: f"<div><h3>{self._link(6)}</h3>{self._blurb()}</div>"
        )
        entries = teasers if self._chance(0.4) else self._links(6)
        return self._part("related", self._caption() + entries)

    def _notice(self) -> str:
        return self._part("notice", self._blurb() + self._some(self._button))

    def _advert(self) -> str:
        return self._part(
            "advert", self._link(8) if self._chance(0.3) else self._blurb()
        )

    def _form(self) -> str:
        fields = f"<label>{self._words(3)}</label><input>{self._button()}"
        return self._part("form", self._caption() + self._some(self._blurb) + fields)

    def _tools(self) -> str:
        return self._part(
            "tools", self._links(1) if self._chance(0.7) else self._prose(5)
        )

    def _comments(self) -> str:
        opening, closing = self._part("comment", "|").split("|")
        author = self._random.choice(
            ["<b>{}</b>", "<div>{}</div>", "<h4>{}</h4>", "<p>{}</p>", ""]
        )
        build_name = self._random.choice([self._link, self._words])
        length = self._amount(30)

        def build_comment() -> str:
            text = self._several(1, lambda: self._paragraph(length))
            return opening + author.format(build_name(2)) + text + closing

        if self._named == 1 and self._chance(0.15):
            return self._several(4, build_comment)
        list_html = (
            f"<ol>{self._several(4, lambda: f'<li>{build_comment()}</li>')}</ol>"
        )
        entries = list_html if self._chance(0.25) else self._several(4, build_comment)
        return self._part(
            "comments", self._caption() + entries + self._some(self._form, share=0.3)
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._some(lambda: self._links(2), self._blurb) + self._blurb()
        )

    def _part(self, component: str, content: str, label: str = "no") -> str:
        tag, class_names = _PAGE_COMPONENTS[component]
        force_div = component in ("advert", "notice") and self._chance(0.8)
        if force_div or not self._chance(
            0.9 if component == "form" else self._semantic
        ):
            tag = "div"
        if self._chance(max(self._named, self._semantic * force_div)):
            name = self._random.choice(class_names.split())
            name += self._random.choice(
                [""] * 6 + [" box", " block", " col", " inner", " section"]
            )
        elif self._habit == "vague":
            name = self._random.choice(_GENERIC_CLASS_NAMES)
        elif self._habit == "tables":
            return f'<table {LABEL_ATTRIBUTE}="{label}"><tr><td>{content}</td></tr></table>'
        else:
            name = "".join(
                self._random.choices("bcdfghjkqvwxz", k=self._random.choice([0, 0, 4]))
            )
        return f'<{tag} class="{name}" {LABEL_ATTRIBUTE}="{label}">{content}</{tag}>'

    def _wrapped(self, content: str) -> str:
        return (
            self._wrapped(self._part("wrapper", content))
            if self._chance(0.35)
            else content
        )

    def _links(self, words: int) -> str:
        if self._chance(0.3):
            return self._several(5, lambda: f"{self._link(words)} | ")
        return f"<ul>{self._several(4, lambda: f'<li>{self._link(words)}</li>')}</ul>"

    def _caption(self) -> str:
        tag = self._random.choice(["h2", "h3", "h4", "", ""])
        return f"<{tag}>{self._words(2)}</{tag}>" if tag else ""

    def _blurb(self) -> str:
        return self._paragraph(20) if self._chance(0.5) else self._prose(12) + " "

    def _button(self) -> str:
        return f"<button>{self._words(1)}</button>"

    def _paragraph(self, words: int) -> str:
        tag = self._paragraph_tag
        return (
            f"<{tag}>{self._prose(words)}</{tag}>"
            if tag
            else f"{self._prose(words)}<br>"
        )

    def _prose(self, words: int) -> str:
        suffix = self._random.choice(
            [""] * 6 + [f" {self._link(2)}", f" <b>{self._words(2)}</b>"]
        )
        return self._words(words) + suffix

    def _link(self, words: int) -> str:
        return f'<a href="/">{self._words(words)}</a>'

    def _words(self, median_count: int) -> str:
        return " ".join(["x" * self._random.randint(3, 8)] * self._amount(median_count))

    def _some(self, *builders, share: float = 0.5) -> str:
        return "".join(build() for build in builders if self._chance(share))

    def _several(self, median_count: int, build) -> str:
        return "".join(build() for _ in range(self._amount(median_count)))

    def _amount(self, median_count: int) -> int:
        return max(1, round(median_count * self._random.lognormvariate(0, 0.8)))

    def _chance(self, share: float) -> bool:
        return self._random.random() < share
