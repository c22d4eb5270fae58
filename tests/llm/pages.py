"""Synthetic web pages with no semantic tags or class names to distinguish the article from boilerplate."""

import random

from tests.llm.corpus import generate_text


def unmarked_page(seed):
    """Generate a page and return its HTML and the text blocks of its article."""
    rng = random.Random(seed)

    def make_words(max_words):
        return generate_text(rng.random(), rng.randint(1, max_words))

    def make_sentences(max_sentences):
        return " ".join(
            f"{make_words(8)}, {make_words(10)}."
            for _ in range(rng.randint(1, max_sentences))
        )

    def wrap(*contents):
        class_name = f"c{rng.randrange(10**6)}"
        return "".join(
            f'<div class="{class_name}">{content}</div>' for content in contents
        )

    def make_links():
        return (
            "<ul>"
            + "".join(
                f'<li><a href="/">{make_words(5)}</a>' for _ in range(rng.randint(3, 9))
            )
            + "</ul>"
        )

    blocks = [("h1", make_words(8))]
    for _ in range(rng.randint(2, 14)):
        blocks += [("h2", make_words(4))] * (rng.random() < 0.15) + [
            ("p", make_sentences(6))
        ]
    parts = [f"<{tag}>{text}</{tag}>" for tag, text in blocks]
    article = rng.choice(
        [
            "".join(parts),
            parts[0] + wrap("".join(parts[1:])),
            parts[0] + wrap(*parts[1:]),
        ]
    )
    comments = wrap(
        wrap(
            *[
                f"<h4>{make_words(2)}</h4><p>{make_sentences(5)}</p>"
                for _ in range(rng.randint(0, 9))
            ]
        )
    )
    sidebar = wrap(f"<h3>{make_words(2)}</h3>{make_links()}<p>{make_sentences(2)}</p>")
    body = rng.choice(
        [wrap(article) + comments + sidebar, sidebar + wrap(article + comments)]
    )
    return wrap(make_links()) + wrap(f"<p>{make_sentences(2)}</p>") + wrap(body) + wrap(
        make_sentences(1)
    ), [text for _, text in blocks]
