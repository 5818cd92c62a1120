"""Synthetic web pages with varying layouts, each paired with its expected main text."""

from random import Random

from tests.llm.texts import prose

SEMANTIC = "semantic tags"
TELLING = "telling classes"
MEANINGLESS = "meaningless classes"
BARE = "no classes"


def random_page(seed: int, style: str) -> tuple[str, str]:
    rng, expected = Random(seed), []

    def random_text(min_words: int, max_words: int) -> str:
        return prose(rng.randrange(10**9), rng.randint(min_words, max_words)).replace(
            "\n", " "
        )

    def add_content(tag: str, min_words: int, max_words: int) -> str:
        expected.append(random_text(min_words, max_words))
        return f"<{tag}>{expected[-1]}</{tag}>"

    def wrap(role: str, inner_html: str, tag: str = "div") -> str:
        if style == SEMANTIC and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        class_name = {MEANINGLESS: role[::-1], BARE: ""}.get(style, role)
        return f'<div class="{class_name}">{inner_html}</div>'

    def make_links(count: int) -> str:
        return (
            "<ul>"
            + "".join(f'<li><a href="/">{random_text(1, 5)}</a>' for _ in range(count))
            + "</ul>"
        )

    block_factories = [
        lambda: add_content("h2", 2, 5),
        lambda: f"<ul>{add_content('li', 2, 9)}{add_content('li', 2, 9)}</ul>",
        lambda: wrap("listing", add_content("pre", 5, 20)),
        lambda: wrap("advert", random_text(8, 20)),
    ]
    headline = add_content("h1", 3, 9)
    body = ""
    wrap_paragraphs = rng.random() < 0.2
    for _ in range(rng.choice([1, 2, 3, 5, 8, 14])):
        body += rng.choice(block_factories)() if rng.random() < 0.4 else ""
        paragraph = add_content("p", 15, 110)
        body += wrap("para", paragraph) if wrap_paragraphs else paragraph
    article = (
        headline + body
        if rng.random() < 0.6
        else wrap("title", headline) + wrap("text", body)
    )
    comments = [
        wrap("comment", f"<p>{random_text(1, 2)}<p>{random_text(8, 70)}")
        for _ in range(rng.choice([0, 1, 3, 10]))
    ]
    main = wrap(rng.choice(["post", "post has-sidebar"]), article, "article") + wrap(
        "comments", "".join(comments)
    )
    sections = [
        wrap("cookie-notice", f"<p>{random_text(15, 40)}"),
        wrap(
            "site-header",
            random_text(2, 6) + wrap("menu", make_links(7), "nav"),
            "header",
        ),
        wrap(
            "wrap",
            wrap("main", main, "main")
            + wrap(
                "sidebar",
                f"<h3>About</h3><p>{random_text(10, 60)}{make_links(5)}",
                "aside",
            ),
        ),
        f"<form><p>{random_text(8, 20)}</form>",
        wrap("footer", f"<p>{random_text(8, 30)}{make_links(4)}", "footer"),
    ]
    return "".join(sections), "\n".join(expected)
