"""Synthetic labelled pages for training an initial extractor until hand-labelled data exists.

A crawl provides labels only for its pages with clear markup. These generated pages cover the other
common ways of laying out an article and its boilerplate: descriptively named containers, containers
with opaque names, and tables. Many have misleading, boilerplate-like names inside the article, and
boilerplate in inline and custom elements. Apart from hint words and a few stock phrases, no feature
depends on vocabulary, so the text is made of random syllables.
"""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.html_blocks import BOILERPLATE_HINTS, BOILERPLATE_PHRASES
from touchline.operators.frames import create_small_df

# Maps each page section to its semantic HTML tag, if any, and commonly used class names.
BOILERPLATE_SECTIONS = {
    "menu": ("nav", "menu nav navbar navigation breadcrumbs pagination"),
    "header": ("header", "header masthead site-header topbar"),
    "footer": ("footer", "footer site-footer foot copyright bottom"),
    "sidebar": ("aside", "sidebar side widget rail"),
    "notice": (None, "notice cookie-banner consent alert modal popup"),
    "advert": (None, "ad ads ad-slot advert promo sponsored"),
    "form": ("form", "newsletter search signup subscribe login"),
    "comments": (None, "comments comment-list discussion replies responses"),
    "related": ("aside", "related related-posts recommended share social tags"),
    "article": ("article", "article content entry-content main post post-body story"),
    "main": ("main", "content main"),
    "wrapper": (None, "container page row wrapper has-sidebar"),
}

# Hint words that are also used to style ordinary text, and those that can be a whole section title.
STYLING_WORDS = "alert banner bottom foot form header hidden rail side".split()
SECTION_HEADING_WORDS = "discussion responses".split()
TOPIC_WORDS = (
    "advertising consent cookies copyright form menu navigation search social".split()
)

_HINT_WORDS = " ".join(BOILERPLATE_HINTS.values()).split()
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]


def generate_synthetic_pages(
    spark: SparkSession, count: int = 2700, seed: int = 0
) -> DataFrame:
    """Return the ``html`` and ``main_text`` of ``count`` synthetic pages."""
    rng = Random(seed)
    pages = (_PageGenerator(rng).compose() for _ in range(count))
    return create_small_df(spark, pages, {"html": "string", "main_text": "string"})


def _wrap_in_tag(tag: str, content: str, attributes: str = "") -> str:
    return f"<{tag}{attributes}>{content}</{tag}>"


class _PageGenerator:
    def __init__(self, rng: Random):
        self.random = rng
        self.style = rng.choice(
            ["semantic", "semantic", "named", "named", "opaque", "table"]
        )
        self.misleads = rng.random() < 0.5
        self.lines: list[str] = []

    def compose(self) -> tuple[str, str]:
        headline = self.words(1, 10, self.pick("", "", "."))
        body = self.exercise(headline) if self.chance(0.65) else self.layout(headline)
        title = self.pick(
            headline, f"{headline} | {self.words(1, 2)}", self.words(1, 4)
        )
        return f"<html><head><title>{title}</title></head><body>{body}", "\n".join(
            self.lines
        )

    def exercise(self, headline: str) -> str:
        """Generate a short article with one section that hint words alone cannot classify."""
        self.style, self.misleads = "named", True
        weights = {
            self.inset: 8,
            self.chapter: 6,
            self.opinions: 2,
            self.styled: 2,
            self.hidden: 1,
        }
        (make_hard_case,) = self.random.choices(list(weights), weights.values())
        heading = self.line("h1", headline)
        body = self.paragraphs(1) + make_hard_case() + self.paragraphs(0)
        return _wrap_in_tag(
            "article", heading + (self.wrapped(body) if self.chance(0.2) else body)
        )

    def layout(self, headline: str) -> str:
        main_column = self.part(
            self.pick(*["article"] * 3, "main"), self.article(headline)
        )
        main_column += self.some("related", "comments", naming=1)
        if self.chance(0.4):
            main_column = self.part("main", self.some("advert", naming=1) + main_column)
        columns = [main_column, self.some("sidebar", chance=0.6)]
        self.random.shuffle(columns)
        if self.style == "table":
            columns = [
                "<table><tr>",
                *(_wrap_in_tag("td", cell) for cell in columns),
                "</tr></table>",
            ]
        top = (
            self.some("notice")
            + self.some("header", "menu", chance=0.7)
            + self.some("advert")
        )
        bottom = (
            self.some("form", "advert")
            + self.some("footer", chance=0.8)
            + self.some("notice")
        )
        body = top + "".join(columns) + bottom
        return self.part("wrapper", body) if self.chance(0.4) else body

    def pick(self, *options):
        return self.random.choice(options)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def words(self, min_words: int, max_words: int, suffix: str = "") -> str:
        def make_word() -> str:
            return "".join(self.random.choices(_SYLLABLES, k=self.pick(1, 2, 3)))

        n_words = self.random.randint(min_words, max_words)
        return " ".join(make_word() for _ in range(n_words)).capitalize() + suffix

    def prose(self) -> str:
        suffix = self.phrase(0.03) + self.pick(".", ".", ".", "?", "")
        return self.words(*self.pick((1, 6), (5, 25), (20, 90)), suffix)

    def phrase(self, probability: float) -> str:
        return f" {self.pick(*BOILERPLATE_PHRASES)}" if self.chance(probability) else ""

    def repeated(self, make_item, min_count: int, max_count: int) -> str:
        return "".join(
            make_item() for _ in range(self.random.randint(min_count, max_count))
        )

    def part(
        self, kind: str, content: str, naming: float = 0.9, tagging: float = 0.85
    ) -> str:
        """Wrap ``content`` in a container whose markup is as descriptive as the page's style."""
        tag, class_names = BOILERPLATE_SECTIONS[kind]
        is_named = self.style in ("semantic", "named") and self.chance(naming)
        is_form = kind == "form" and (not is_named or self.chance(tagging))
        if tag and (is_form or self.style == "semantic" and self.chance(tagging)):
            return _wrap_in_tag(tag, content)
        if self.style == "table" and self.chance(0.5):
            return f"<table><tr><td>{content}</td></tr></table>"
        name = (
            self.name(kind, class_names)
            if is_named
            else str(self.random.randrange(100))
        )
        if is_named and kind in BOILERPLATE_HINTS:
            if kind != "notice" and content.startswith("<h") and self.chance(0.4):
                content = (
                    f"{content[:4]}{name.replace('-', ' ').capitalize()} {content[4:]}"
                )
            if self.chance(0.12):
                return _wrap_in_tag(name if "-" in name else f"{name}-box", content)
            if "<" not in content and self.chance(0.5):
                return _wrap_in_tag(
                    self.pick("span", "span", "ins", "p"), content, f' class="{name}"'
                )
            if kind == "notice" and self.chance(0.2):
                return _wrap_in_tag(
                    "div", content, self.pick(" hidden", " role=dialog", " role=alert")
                )
        tag = self.pick("div", "div", "div", "section")
        return _wrap_in_tag(tag, content, f' {self.pick("class", "id")}="{name}"')

    def name(self, kind: str, class_names: str) -> str:
        """Pick a common class name or a hint word for ``kind``, sometimes adding a random word."""
        name = self.pick(
            *self.pick(class_names, BOILERPLATE_HINTS.get(kind, class_names)).split()
        )
        is_site_specific = self.chance(
            0.45 if kind in ("advert", "notice", "form", "related") else 0.2
        )
        return (
            self.mixed(name) if is_site_specific and name not in STYLING_WORDS else name
        )

    def mixed(self, word: str) -> str:
        return "-".join(self.random.sample([word, self.words(1, 1).lower()], 2))

    def styling(self, probability: float, words: list[str] = STYLING_WORDS) -> str:
        """Occasionally return a class attribute that falsely suggests boilerplate."""
        is_styled = self.misleads and self.chance(probability)
        position_class = (
            f"{self.pick('article', 'content', 'story')}-{self.pick('bottom', 'side')}"
        )
        name = position_class if self.chance(0.15) else self.mixed(self.pick(*words))
        return f' class="{name}"' if is_styled else ""

    def some(self, *kinds: str, chance: float = 0.35, naming: float = 0.9) -> str:
        sampled_kinds = (kind for kind in kinds if self.chance(chance))
        return "".join(
            self.part(kind, self.furniture(kind), naming) for kind in sampled_kinds
        )

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a> '

    def links(self, max_words: int = 2) -> str:
        link_list = f"<ul>{self.repeated(lambda: f'<li>{self.link(max_words)}</li>', 1, 7)}</ul>"
        return self.pick(
            link_list, link_list, self.repeated(lambda: self.link(max_words), 2, 6)
        )

    def furniture(self, kind: str) -> str:
        text = self.words(3, self.pick(12, 40), self.phrase(0.3) + self.pick(".", ""))
        note = self.pick(text, f"<p>{text}</p>", f"<p>{text} {self.link()}</p>")
        heading = self.pick(
            "", _wrap_in_tag(self.pick("h2", "h3", "h4"), self.words(1, 3))
        )
        match kind:
            case "menu":
                return self.links()
            case "header":
                site_name = self.pick(self.link(), self.words(1, 3))
                tag = self.pick("h1", "div", "p")
                return f"<{tag}>{site_name}</{tag}>" + self.pick("", self.links(), note)
            case "footer":
                return self.pick("", self.links()) + self.pick(
                    note, f"<p>&copy; {text}</p>"
                )
            case "sidebar" | "related":
                return heading + self.pick("", "", note) + self.links(8)
            case "form":
                label = f"<label>{self.words(1, 3)}</label>"
                return self.pick(label, note + label, note, heading + note) + "<input>"
            case "comments":
                return heading + self.repeated(self.comment, 1, 5)
        return self.pick(
            note, note, f"{heading}<p>{text}</p><p>{self.words(1, 12)}</p>"
        )

    def comment(self) -> str:
        tag = self.pick("div", "div", "li", "article")
        author = self.words(1, 2)
        byline = self.pick("", f"<b>{author}</b>", f"<div>{author} {self.link()}</div>")
        attributes = ' class="comment"' * (
            self.style in ("semantic", "named") and self.chance(0.3)
        )
        return _wrap_in_tag(tag, f"{byline}<p>{self.prose()}</p>", attributes)

    def inset(self) -> str:
        """Generate boilerplate to insert between the paragraphs of an article."""
        kind = self.pick(
            *["advert", "notice", "related", "form"] * 2, "sidebar", "comments"
        )
        if kind == "comments":
            return self.opinions()
        return self.part(kind, self.furniture(kind), naming=1, tagging=0.3)

    def opinions(self) -> str:
        """Generate comments as plain paragraphs, identifiable only by their container's name."""
        name = self.pick("comment", "comments", "comments", "replies", "reply")
        name = self.pick(name, self.mixed(name))
        heading = self.pick(
            "", _wrap_in_tag(self.pick("h2", "h3"), name.replace("-", " "))
        )
        comments = self.pick(
            self.prose(), *[self.repeated(lambda: f"<p>{self.prose()}</p>", 1, 6)] * 3
        )
        attributes = f' {self.pick("class", "id")}="{name}"'
        return _wrap_in_tag(self.pick("div", "section"), heading + comments, attributes)

    def chapter(self) -> str:
        """Generate a heading and its paragraphs, with an anchor that resembles a boilerplate hint."""
        topic = self.pick(*self.pick(SECTION_HEADING_WORDS, TOPIC_WORDS))
        name = self.pick(topic, self.mixed(self.pick(*_HINT_WORDS, *TOPIC_WORDS * 3)))
        title = name.replace("-", " ").capitalize()
        if name not in TOPIC_WORDS and self.chance(0.4):
            title = self.words(1, 5)
        anchor = f' id="{name}"'
        heading_tag = self.pick("h2", "h3")

        def make_body() -> str:
            if has_subsections:
                return _wrap_in_tag(
                    "section", self.line("h4", self.words(1, 4)) + self.paragraphs(1)
                )
            return self.paragraphs(1)

        has_subsections = self.chance(0.3)
        if self.chance(0.35):
            return self.line(heading_tag, title, anchor) + make_body()
        if name in SECTION_HEADING_WORDS and self.chance(0.4):
            return _wrap_in_tag("section", make_body(), anchor)
        title_matches_name = title.lower() == name.replace("-", " ")
        tag = self.pick("section", "div") if title_matches_name else "section"
        attributes = (
            self.pick(anchor, anchor, f' class="{name}"')
            if title_matches_name
            else anchor
        )
        return _wrap_in_tag(
            tag,
            self.line(heading_tag, title) + self.repeated(make_body, 1, 2),
            attributes,
        )

    def paragraphs(self, min_count: int) -> str:
        return self.repeated(
            lambda: self.line("p", self.prose()), min_count, self.pick(1, 3)
        )

    def wrapped(self, body: str) -> str:
        """Wrap the whole article body in a container that may have any name, such as "has-ads"."""
        return _wrap_in_tag(
            "div", body, self.styling(0.8, STYLING_WORDS * 2 + _HINT_WORDS)
        )

    def hidden(self) -> str:
        return _wrap_in_tag(self.pick("div", "p", "span"), self.prose(), " hidden")

    def styled(self) -> str:
        tag = self.pick("blockquote", "div", "div", "section")
        return _wrap_in_tag(tag, self.paragraphs(1), self.styling(0.8))

    def line(self, tag: str, text: str, attributes: str = "") -> str:
        """Record ``text`` as main content and render it as a block, occasionally with a link."""
        self.lines.append(text)
        words = text.split(" ")
        if self.chance(0.15) and tag != "h1":
            start = self.random.randrange(len(words))
            words[start : start + 3] = [
                f'<a href="/">{" ".join(words[start : start + 3])}</a>'
            ]
        return _wrap_in_tag(tag, " ".join(words), attributes or self.styling(0.05))

    def article(self, headline: str) -> str:
        heading = (
            self.line(self.pick("h1", "h1", "h1", "h2"), headline)
            if self.chance(0.9)
            else ""
        )
        if self.style == "semantic" and self.chance(0.25):
            heading = f"<header>{heading}</header>"
        paragraph_tag = self.pick("p", "p", "p", "p", "div")

        def make_block() -> str:
            match self.random.randrange(24):
                case 0 | 1:
                    return self.line(self.pick("h2", "h3", "h4"), self.words(1, 7))
                case 2:
                    items = self.repeated(
                        lambda: self.line("li", self.words(1, 15)), 1, 5
                    )
                    return _wrap_in_tag(self.pick("ul", "ol"), items)
                case 3:
                    cells = self.repeated(
                        lambda: self.line(self.pick("td", "th"), self.words(1, 4)), 2, 6
                    )
                    return f"<table><tr>{cells}</tr></table>"
                case 4:
                    return self.line(
                        self.pick("blockquote", "pre", "figcaption", "dd"), self.prose()
                    )
                case 5:
                    return self.styled()
                case 6 | 7 if self.style in ("semantic", "named"):
                    return self.inset()
                case 8 | 9 | 10 | 11 | 12 if self.misleads and self.style in (
                    "semantic",
                    "named",
                ):
                    first_paragraph = self.line(paragraph_tag, self.prose())
                    return (
                        first_paragraph
                        + self.inset()
                        + self.line(paragraph_tag, self.prose())
                    )
                case 13 | 14 | 15 if self.misleads:
                    return self.chapter()
            return self.line(paragraph_tag, self.prose())

        body = self.repeated(make_block, 1, self.pick(2, 8, 20))
        if self.chance(0.5 if self.misleads else 0.25):
            body = self.wrapped(body)
        has_hints = self.style in ("semantic", "named")
        footer = self.some("footer", "comments", chance=0.15 * has_hints, naming=1)
        return (
            heading
            + body
            + footer
            + (self.opinions() if self.chance(0.15 * has_hints) else "")
        )
