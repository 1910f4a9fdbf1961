"""A small labelled table of personal data in sentences, to train the finder on.

All sentences are made up.  In the patterns, ``{kind|...}`` marks a span, 9 stands for any digit, ~ for any word and
^ for a word with a capital.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

PATTERNS = """
Call {phone|(999) 999-9999} after lunch
~ ~ {phone|(999) 999 9999} ~ ~
^ ~ ~ {phone|+9 (999) 999-9999} ~ ~ ~
~, {phone|999-999-9999}, ~ ~
~ ~ {phone|999.999.9999} ~
Tel. {phone|099 999 9999}
Phone: {phone|+99 99 9999 9999}
Téléphone : {phone|09 99 99 99 99}
Telefon {phone|+99 999 9999999} oder {phone|0999 999999}
Teléfono {phone|999 999 999}
ring {phone|999-9999} or {phone|999-9999} ~ ~
~ *** {phone|+9 (999) 999-9999} *** ~
Fax {phone|(099) 999-9999} , ~ ~
{phone|1-999-999-9999} ~ ~ ~
Write to {email|~.~@~.com} today
~ ~ {email|~@~.example.org} ~ ~
~ {email|~.99@~9.~.com} , ~
mail {email|~ at ~ dot com} ~
~ ~ {email|~ at ~ dot org} ~ ~
~ ~ {email|~ [at] ~ [dot] com} ~
~ {email|~ (at) ~ (dot) net} ~ ~
~ {email|~ (at) ~.com} ~ ~
~ {email|~.~ [at] ~.org} , ~ ~
Schreib an {email|~ (at) ~ punkt de}
correo {email|~ arroba ~ punto es} ~
courriel {email|~ arobase ~ point fr} ~
~ {email|~ @ ~ . com} ~ ~
~ {email|~@~ dot com} ~ ~
~ ~ {ip|99.99.99.999} ~ ~
Host {ip|999.99.9.99} is down
~ {ip|99 . 99 . 99 . 999} ~ ~
~ {ip|99[.]99[.]999[.]99} ~ ~
blocked {ip|999[.]99[.]9[.]9} , ~
~ ~ {ip|99-999-99-99} ~ host ~
IP: {ip|999.999.99.99} ~
~ ~ {card|9999999999999999} ~ ~ ~
~ {card|9999 9999 9999 9999} ~
Card {card|9999-9999-9999-9999} ~ ~
Visa {card|9999.9999.9999.9999} ~
~ ~ {card|9999/9999/9999/9999} ~
card no. {card|9999  9999  9999  9999} ~
Karte {card|9999_9999_9999_9999} ~ ~
~ *** {card|9999999999999999} $$$ ~ ~
^ ~ ~ ~, ~ ~ ~ ~ ~.
~ ~ ~ ~ ~ ~ ~ ~
^ ~, ^ ~ ~ ~ ~; ~ ~ ~ ~!
~ *** ~ %%% ~ &&& ~ ### ~ $$$ ~
| ~ | ~ | ~ |
Version 9.9 of the ~ license
Licensed under ~ version 9.99.9
License, version 9.
^ ~ ~ 9999 ~ ~
~ ~ 99, ~ ~ 999 ~
in 9999 ~ ~ 99 ~ ~ ~
It was 9999-99-99 at 99:99:99 ~
~ 99.99.9999 ~ ~
am 9. ^ 9999 ~ ~
~ costs 9,999.99 ~ ~
~ $ 999.99 ~ ~ 99 %
pages 999-999 ~ ~
~ 9.9, 9.99 ~ 99.9 ~
token = "9~99~9~99~9~9~" ~ ~
id 9~9~99~999~9 ~
order 99999999 ~ ~
ISBN 999-9-999-99999-9
ISBN 9-999-99999-9 ~
we met at ~ and ~ at ~ ~
a dot ~ at the ~ of ~
~ at ~ the ~ dot ~ ~
chapter 9.9.9 ~ ~
lines 99 99 99 ~
scores 9-9, 9-9 ~ ~ 99-99
~ @~ ~ ~ @~9
room 999 at 99.99 ~
http ://~.com/~/9999/99
build 9999.99.9 ~ ~
"""

_PARTS = re.compile(r"\{(\w+)\|([^}]*)\}|[^{]+")


def example_rows(copies: int = 8, seed: int = 5) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """``(text, spans)`` of each pattern, ``copies`` times with other digits and words; a span is ``(kind, start, end)``."""
    chance = random.Random(seed)
    letters = "aaeeeioutnrslhdcmpgbvéü"
    word = lambda: "".join(chance.choice(letters) for _ in range(chance.randint(2, 9)))
    fills = {"9": lambda: str(chance.randrange(10)), "~": word, "^": lambda: word().capitalize()}
    fill = lambda pattern: "".join(fills[c]() if c in fills else c for c in pattern)
    rows = []
    for pattern in PATTERNS.strip().splitlines() * copies:
        text, spans = "", []
        for part in _PARTS.finditer(pattern):
            shown = fill(part[2] or part[0])
            if part[1]:
                spans.append((part[1], len(text), len(text) + len(shown)))
            text += shown
        rows.append((text, spans))
    return rows


def labelled_examples(spark: SparkSession) -> DataFrame:
    """The table ``(text, spans)`` that :func:`private_data.learn` takes."""
    return spark.createDataFrame(example_rows(), "text string, spans array<struct<kind:string,start:int,end:int>>")
