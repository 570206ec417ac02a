"""Labelled sentences for bootstrapping a PII tagger. All names, numbers and addresses are synthetic."""

from __future__ import annotations

import re
import string
from random import Random

from stayledger.llm.span_tagger import Span

# Words that often appear in or next to PII, grouped by cue type.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau mme madame monsieur señor señora sra",
    "greeting": "dear hello sincerely regards attn",
    "name": "name named surname nom nombre",
    "given_name": "alice anna anne bob carlos carmen david elizabeth emily emma hans james jane jean jennifer john "
    "josé juan julia laura linda maria marie mary michael paul peter pierre robert sarah sophie susan thomas william",
    "phone": "call phone tel telephone mobile cell fax telefon téléphone teléfono",
    "card": "card visa mastercard amex karte carte tarjeta",
    "id": "ssn passport",
    "mail": "email e-mail mail",
    "at": "at",
    "dot": "dot",
    "domain": "com org net edu",
    "street": "street avenue ave road lane drive boulevard",
    "leading_street": "rue calle avenida",
    "reference": "order invoice version isbn page ticket",
}

# Template syntax: # is a digit, % a hex digit, ^ an upper-case letter and {slot} a random value from these lists.
_SLOT_VALUES = {
    "given": CUE_WORDS["given_name"].title().split(),
    "family": "Quillon Varnek Ostrey Maddow Brelling O'Tarn McAvel Lind-Harrow Zubiel Ferrandt".split(),
    "title": CUE_WORDS["title"].title().split(),
    "word": "a to the of and with report garden window yesterday bleibt toujours cuando at dot call card".split(),
    "opener": "A At The Then Call Name Street".split(),
    "user": "quill varnek.o m_ostrey brell42".split(),
    "domain": CUE_WORDS["domain"].split(),
    "street": CUE_WORDS["street"].title().split(),
    "leading_street": "rue Rue Calle Avenida".split(),
    "thing": "General Public License Creative Commons United Nations Annual Report North River Open Source".split(),
    "mark": [*".,:;!?|*#&$", "", "", "", ""],
}
_VALUE_TEMPLATES = {
    "email": (
        "{user}@example.{domain}",
        "{user} at example dot {domain}",
        "{user} [at] example [dot] {domain}",
        "{user}(at)example.{domain}",
    ),
    "ip": (
        "192.0.2.##",
        "10.#.##.1##",
        "2001:db8::%%%%:%%",
        "2001:db8:%%%%:%%:%%%%:%%%%:%%%:%%%%",
    ),
    "card": (
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
        "#" * 15,
        "#" * 16,
    ),
    "phone": (
        "(###) 555-####",
        "###-555-####",
        "###.555.####",
        "0# ## ## ## ##",
        "+1 (###) 555-####",
        "+## ## ######",
    ),
    "name": ("{given} {family}", "{given} {family}", "{given} ^. {family}"),
    "address": (
        "### {family} {street}",
        "## {family} {street}",
        "#### {thing} {family} {street}",
        "## {leading_street} {family}",
        "{leading_street} {family} ##",
    ),
    "id": ("###-##-####",),
}
# Values that count as PII only when preceded by a cue.
_CUED_TEMPLATES = (
    ("{title} ", "name", "{family}"),
    ("{title} ", "name", "{family} {family}"),
    ("{title}. ", "name", "{family}"),
    ("{title}. ", "name", "{family} {family}"),
    ("{title}. ", "name", "{given} {family}"),
    ("my name is ", "name", "{family} {family}"),
    ("Name: ", "name", "{family} {family}"),
    ("Dear ", "name", "{given}"),
    ("call ", "phone", "555-####"),
    ("Phone: ", "phone", "### 555 ####"),
    ("Tel. ", "phone", "0## #######"),
    ("passport ", "id", "^########"),
    ("SSN: ", "id", "#########"),
)
_HARD_NEGATIVE_TEMPLATES = (
    "{thing} {thing}",
    "the ^^^ {thing} {thing} {thing}, version #.",
    "Copyright (c) 20## {thing} {thing}.",
    "{word}. {family} {word}",
    "{family}. {family}. {family}, {family}",
    "{family} {family} {family} {family}",
    "{opener} {opener} {opener} {opener} {opener}",
    "^ ^ ^ ^ ^ ^",
    "20##-0#-1#",
    "##/0#/19## ##:##:##",
    "19##-20##",
    "version #.##.#",
    "order ########",
    "ISBN 978-#-###-#####-#",
    "$#,###.##",
    "## {word} ### {word} ####",
    "### {thing} {word}",
    "the street {word}",
    "www.example.{domain}/{word}",
    'token = "' + "%" * 32 + '"',
)
_PREFIX_TEMPLATES = (
    "",
    "{family} {word} ",
    "{word} {word}{mark} ",
    "{word} {word} ",
    "^^^^{mark} ",
)
_SEPARATOR_TEMPLATES = (
    ", ",
    " {word} ",
    " {word} ",
    "{mark} {word} {word} ",
    " {word} ^ {word} ",
    ". {family} {word} ",
)
_SUFFIX_TEMPLATES = (
    "",
    ".",
    "{mark} {word} {word}",
    " {word} {word}.",
    " {word} {thing}",
)
_MENTIONS_PER_SENTENCE = 3


def generate_example_sentences(
    per_format: int = 30, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate labelled sentences that use each PII template and each hard negative ``per_format`` times."""
    rng = Random(seed)
    templates = [
        *(
            ("", kind, template)
            for kind, kind_templates in _VALUE_TEMPLATES.items()
            for template in kind_templates
        ),
        *_CUED_TEMPLATES,
        *(("", None, template) for template in _HARD_NEGATIVE_TEMPLATES),
    ]
    mentions = rng.sample(templates * per_format, len(templates) * per_format)
    sentences = []
    for offset in range(0, len(mentions), _MENTIONS_PER_SENTENCE):
        text, spans = "", []
        for cue, kind, template in mentions[offset : offset + _MENTIONS_PER_SENTENCE]:
            text += _fill_template(
                rng.choice(_SEPARATOR_TEMPLATES if text else _PREFIX_TEMPLATES) + cue,
                rng,
            )
            start = len(text)
            text = text + _fill_template(template, rng)
            if kind:
                spans.append(Span(kind, start, len(text)))
        sentences.append(
            (text + _fill_template(rng.choice(_SUFFIX_TEMPLATES), rng), spans)
        )
    return sentences


def _fill_template(template: str, rng: Random) -> str:
    choices = {
        "#": string.digits,
        "%": string.hexdigits[:16],
        "^": string.ascii_uppercase,
        **_SLOT_VALUES,
    }
    return re.sub(
        r"[#%^]|\{\w+\}",
        lambda slot: rng.choice(choices[slot[0].strip("{}")]),
        template,
    )
