"""Small made-up documents for the corpus tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, block string, key int"


def documents(seed: int = 3, n: int = 60) -> list[tuple]:
    """Random texts over few words, with shared passages, copies, near copies, a long text, nulls and empty texts."""
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Éa", "x,", "The", "the"]
    passages = [[rnd.choice(words) for _ in range(k)] for k in (13, 14, 20, 40)]
    texts: list[str | None] = []
    for i in range(n):
        body = [rnd.choice(words) for _ in range(rnd.choice([3, 12, 13, 14, 40, 90]))]
        if i % 3 == 0:
            at = rnd.randrange(len(body) + 1)
            body[at:at] = rnd.choice(passages)
        if i % 7 == 0 and texts and texts[-1]:
            body = texts[-1].split()
            if i % 2:
                body[len(body) // 2] = "changed"
        texts.append((" " if i % 5 else "\n").join(body))
    texts += [None, "", " \n\t ", texts[4], texts[4], " ".join(words * 8), "w1", "w1 w1 w1 w1 " * 9]
    return [(1000 - i if i % 2 else i, t, None, "s", None, i) for i, t in enumerate(texts)]
