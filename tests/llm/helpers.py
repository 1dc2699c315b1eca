"""Test helpers for generating synthetic text and inspecting query plans."""

from __future__ import annotations

import random

SYLLABLES = (
    "ba",
    "de",
    "fi",
    "go",
    "hu",
    "ka",
    "lé",
    "mi",
    "no",
    "pu",
    "ra",
    "si",
    "tö",
    "ve",
)


def generate_words(n_words: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: object) -> str:
    return " ".join(generate_words(n_words, seed))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def runs_python(df) -> bool:
    return any(
        keyword in get_executed_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
