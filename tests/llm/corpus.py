"""Made-up documents for the tests: invented words, shared passages and lines, near copies and odd rows."""

import random
import re

WORD = re.compile(r"[^ \t-\r]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def documents(n: int = 120, seed: int = 4) -> list[tuple]:
    rng = random.Random(seed)
    words = ["".join(rng.choice("abdeéilmnorstu") for _ in range(rng.randint(1, 7))) for _ in range(900)]
    prose = lambda k: "".join(rng.choice(words) + rng.choice([" "] * 12 + ["\n", ", ", ".\n", "  "]) for _ in range(k))
    passage, line = prose(45), "Subscribe to our weekly letter!"
    rows = []
    for i in range(n):
        text = prose(rng.choice([3, 40, 90, 200]))
        if i % 7 == 0:
            text += passage + prose(20)
        if i % 5 == 0:
            text += "\n" + rng.choice([line, line.upper(), f"  {line}\t"]) + "\n" + prose(5)
        if i % 6 == 1:  # a copy of an earlier text with few words changed
            parts = rows[rng.randrange(len(rows))][1].split(" ")
            for _ in range(rng.choice([0, 1, 3])):
                parts[rng.randrange(len(parts))] = rng.choice(words)
            text = " ".join(parts)
        rows.append((i, text, "xx", f"s{i % 4}", len(text)))
    odd = [None, "", " \n\t", "one", "A b c d", "a B c D", "x\x00y\x1cz", "日本語 " * 60, "w " * 5000, "." * 3000]
    rows += [(n + i, text, None, None, None) for i, text in enumerate(odd)]
    return rows
