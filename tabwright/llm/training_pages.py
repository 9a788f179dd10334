"""Generate synthetic web pages with varied layouts and known main text, to train an extractor without labelled data."""

import random

from tabwright.llm.html_blocks import CONTENT_HINT, AMBIGUOUS_HINT_WORDS, HINT_WORDS

SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


def made_up_page(seed: int) -> tuple[str, str]:
    """Return the HTML and ground-truth main text of a synthetic page with random words and layout."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n".join(generator.main_lines)


class _PageGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.main_lines = []
        self.style = self.choice(
            ["semantic", "semantic", "named", "named", "anonymous", "table"]
        )

    def maybe(self, probability: float, generate, *args) -> str:
        return generate(*args) if self.random() < probability else ""

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{self.getrandbits(16):x}"
            for _ in range(self.randint(min_words, max_words))
        )

    def prose(self, max_words: int = 70) -> str:
        return self.words(
            *self.choice([(1, 8), (6, max_words), (max_words // 3, max_words)])
        ) + self.choice([".", ".", ".", "?", ""])

    def main(self, tag: str, text: str) -> str:
        self.main_lines.append(text)
        words = text.split(" ")
        if len(words) > 3 and self.random() < 0.3:
            start = self.randrange(len(words) // 2)
            inline_tag = self.choice(["a", "a", "b", "em", "span"])
            words[start] = f"<{inline_tag}>{words[start]}"
            words[start + self.randrange(len(words) // 2)] += f"</{inline_tag}>"
        templates = {"br": "{}<br>", "boxed": "<div><p>{}</p></div>"}
        return templates.get(tag, f"<{tag}>{{}}</{tag}>").format(" ".join(words))

    def region(self, hint: str, inner_html: str) -> str:
        if (
            self.style in ("anonymous", "table")
            and hint not in ("comment", "form")
            and self.random() < 0.8
        ):
            return f'<div class="c{self.getrandbits(8)}">{inner_html}</div>'
        return self.named(hint, inner_html)

    def named(self, hint: str, inner_html: str) -> str:
        attr = self.choice(
            [
                "{}",
                "{}",
                "site-{}",
                "{}-box",
                "{}-content",
                "post-{}",
                "main-{}",
                "{}-slot",
            ]
        )
        attr = f' {self.choice(["class", "id"])}="{attr.format(self.choice(HINT_WORDS[hint].split()))}"'
        tag = (
            self.choice(["article", "article", "main"])
            if hint == CONTENT_HINT
            else SEMANTIC_TAGS.get(hint)
        )
        if tag and (self.style == "semantic" or hint == "form"):
            return f"<{tag}{self.choice(['', attr])}>{inner_html}</{tag}>"
        tag = self.choice(["div", "div", "section"])
        return f"<{tag}{attr}>{inner_html}</{tag}>"

    def links(self, max_words: int = 2) -> str:
        links = [
            f'<a href="/">{self.words(1, max_words)}</a>'
            for _ in range(self.randint(1, 6))
        ]
        if self.random() < 0.6:
            return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        return self.choice(["{}", "<p>{}</p>"]).format(
            self.choice([" ", " | "]).join(links)
        )

    def heading(self) -> str:
        return "<{0}>{1}</{0}>".format(
            self.choice(["h2", "h3", "h4"]), self.words(1, 4)
        )

    def blurb(self, max_words: int = 30) -> str:
        return self.choice(["{}", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>"]).format(
            self.prose(max_words)
        )

    def comment(self) -> str:
        body = self.choice(
            ["<p>{}</p>", '<div class="content"><p>{}</p></div>', "<div>{}</div>"]
        ).format(self.prose(90))
        template = self.choice(
            [
                "<article>{}</article>",
                '<div class="comment">{}</div>',
                "<ol><li>{}</li></ol>",
                "{}",
            ]
        )
        return template.format(
            self.maybe(0.6, lambda: f"<div><b>{self.words(1, 2)}</b></div>") + body
        )

    def filling(self, hint: str) -> str:
        match hint:
            case "menu":
                return self.links()
            case "header":
                title = self.choice(
                    ["<h1>{}</h1>", "<div>{}</div>", "<h1><a>{}</a></h1>"]
                ).format(self.words(1, 3))
                return (
                    title
                    + self.maybe(0.4, self.blurb, 12)
                    + self.maybe(0.5, self.links)
                )
            case "footer":
                return (
                    self.maybe(0.5, self.links)
                    + f"<p>{self.choice(['&copy; ', ''])}{self.prose(25)}</p>"
                )
            case "sidebar":
                teaser = (
                    f"<article>{self.heading()}{self.blurb()}</article>"
                    if self.style == "semantic"
                    else ""
                )
                return self.maybe(0.7, self.heading) + self.choice(
                    [self.links(8), self.blurb(45), teaser + self.links(6)]
                )
            case "form":
                return (
                    self.maybe(0.5, self.blurb)
                    + f"<label>{self.words(1, 5)}</label><input><button>ok</button>"
                )
            case "comment":
                return self.maybe(0.7, self.heading) + "".join(
                    self.comment() for _ in range(self.randint(1, 5))
                )
            case "byline":
                return self.choice([self.links(), self.words(2, 6)])
        return self.blurb() + self.maybe(0.4, self.links)

    def extras(self, probability: float, *hints: str) -> str:
        return "".join(
            self.region(hint, self.filling(hint))
            for hint in hints
            if self.random() < probability
        )

    def passage(self, tag: str) -> str:
        match self.choices(
            ["prose", "heading", "list", "quote", "table", "code", "insert"],
            [20, 3, 2, 2, 1, 1, 4],
        )[0]:
            case "heading":
                return self.main(
                    self.choice(["h2", "h3", "h4"]), self.words(1, 7)
                ) + self.main(tag, self.prose())
            case "list":
                items = "".join(
                    self.main("li", self.prose(15)) for _ in range(self.randint(2, 5))
                )
                return self.choice(["<ul>{}</ul>", "<ol>{}</ol>"]).format(items)
            case "quote":
                return f"<blockquote>{self.main(self.choice(['p', 'br']), self.prose())}</blockquote>"
            case "table":
                rows = (
                    "".join(self.main(cell, self.words(1, 4)) for _ in range(2))
                    for cell in ("th", "td", "td")
                )
                return f"<table>{''.join(f'<tr>{row}</tr>' for row in rows)}</table>"
            case "code":
                return self.main("pre", self.words(2, 20))
            case "insert":
                hint = self.choice(
                    [
                        "advert",
                        "advert",
                        "sidebar",
                        "form",
                        "notice",
                        "byline",
                        "hidden",
                        "menu",
                    ]
                )
                return self.choice(
                    [
                        self.named(hint, self.filling(hint)),
                        f'<p class="{hint}">{self.prose(30)}</p>',
                    ]
                )
        return self.main(tag, self.prose())

    def topical_section(self, tag: str) -> str:
        """Generate an article section whose topic-based ``id`` contains a word that usually indicates boilerplate."""
        hint_word = self.choice(self.choice(list(HINT_WORDS.values())).split())
        topic = self.choice(
            [
                self.choice(sorted(AMBIGUOUS_HINT_WORDS)),
                f"{hint_word} effects",
                f"early {hint_word}",
            ]
        )
        heading = self.main(self.choice(["h2", "h3"]), topic.capitalize())
        id_attr = f' id="{topic.replace(" ", "-")}"'
        body = self.main(tag, self.prose()) + "".join(
            self.passage(tag) for _ in range(self.randint(0, 2))
        )
        if self.random() < 0.25:
            return heading.replace(">", f"{id_attr}>", 1) + body
        return "<{0}{1}>{2}{3}</{0}>".format(
            self.choice(["section", "section", "div"]), id_attr, heading, body
        )

    def article(self) -> str:
        title = self.maybe(
            0.85, self.main, self.choice(["h1", "h1", "h1", "h2"]), self.words(1, 12)
        )
        if self.style == "semantic" and "<h1>" in title and self.random() < 0.3:
            title = f"<header>{title}{self.extras(0.5, 'byline')}</header>"
        tag = self.choice(["p"] * 6 + ["div", "br", "boxed"])
        template = self.choice(
            ["{}", "{}", "{}", "<div>{}</div>", "<section>{}</section>"]
        )
        sections = [
            template.format(
                self.main(tag, self.prose())
                + "".join(self.passage(tag) for _ in range(self.randint(0, 7)))
            )
            for _ in range(self.choice([1, 1, 1, 2, 3]))
        ]
        sections += [
            self.topical_section(tag) for _ in range(self.choice([0, 0, 1, 2]))
        ]
        trailing_boilerplate = "".join(
            self.maybe(0.12, self.named, hint, self.filling(hint))
            for hint in ("byline", "footer", "comment")
        )
        return self.region(
            CONTENT_HINT, title + "".join(sections) + trailing_boilerplate
        )

    def page(self) -> str:
        if self.random() < 0.08:
            tag = self.choice(["p", "div", "br"])
            return "".join(
                self.main(tag, self.prose(30)) for _ in range(self.randint(1, 3))
            )
        header = (
            self.extras(0.3, "notice")
            + self.extras(0.7, "header", "menu")
            + self.extras(0.3, "form", "advert")
        )
        content = self.maybe(0.92, self.article) + self.extras(
            0.3, "advert", "sidebar", "comment", "form"
        )
        if self.random() < 0.3:
            content = self.region(CONTENT_HINT, self.extras(0.3, "menu") + content)
        columns = [
            self.extras(0.3, "sidebar"),
            content,
            self.extras(0.4, "sidebar", "advert"),
        ]
        template = (
            "<table><tr><td>{}</td><td>{}</td><td>{}</td></tr></table>"
            if self.style == "table"
            else "{}{}{}"
        )
        body = (
            header
            + template.format(*columns)
            + self.extras(0.85, "footer")
            + self.extras(0.2, "notice")
        )
        wrappers = [
            "{}",
            '<div id="page">{}</div>',
            '<div class="with-sidebar">{}</div>',
            "<form>{}</form>",
        ]
        (wrapper,) = self.choices(wrappers, [12, 6, 1, 1])
        return f"<!DOCTYPE html><html><head><title>t</title></head><body>{wrapper.format(body)}</body></html>"
