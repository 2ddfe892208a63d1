"""Annotated sentences to learn personal data from, for users who have none of their own.

All values are made up at random. Personal ones stand beside look-alikes, such as order numbers,
dates and amounts, with and without words that give them away.
"""

import json
import random
import string
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


class _TemplateGroup(NamedTuple):
    """Templates for one PII kind (None for non-PII). ``cued_shapes`` require a context keyword."""

    kind: str | None
    lead_ins: str
    shapes: str
    cued_shapes: str = ""


# Character set for each template placeholder. Template alternatives are separated by "|".
_PLACEHOLDERS = {
    "#": string.digits,
    "!": "123456789",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "~": "0123456789abcdef",
}
_TEMPLATE_GROUPS = (
    _TemplateGroup(
        "email",
        "write to|e-mail:|contact|courriel :|correo",
        "?????.????@??????.org|???? [at] ????? [dot] com|??????(at)?????.de|????## @ ??????.net"
        "|????? at ??????? dot com|???.???? at ???? dot co dot uk",
        "?????? at ???????.org",
    ),
    _TemplateGroup(
        "phone",
        "call|phone:|Tel.|fax|mobile|téléphone :|móvil",
        "(!##) ###-####|!##-###-####|!##.###.####|+!# ## #### ####|+1 (!##) ###-####|0!# ########"
        "|0! ## ## ## ##|0!##/#######|1-8##-###-####|00!# ### ### ###",
        "!#########|!##-####|!## ### ###",
    ),
    _TemplateGroup(
        "card",
        "card number|paid by Visa|Kreditkarte|carte|tarjeta",
        "!### #### #### ####|!###-####-####-####|!###.####.####.####|3### ###### #####"
        "|!###############",
        "3##############|4############",
    ),
    _TemplateGroup(
        "ssn",
        "SSN|social security no.|taxpayer id",
        "!##-##-####",
        "!########|!## ## ####",
    ),
    _TemplateGroup(
        "iban",
        "IBAN|account|Konto|transfer to",
        "DE## #### #### #### #### ##|GB## ^^^^ #### #### #### ##|FR#########################"
        "|ES## #### #### #### #### ####|NL##^^^^##########",
    ),
    _TemplateGroup(
        "ip",
        "IP address|client|login from",
        "2~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~|2~~~:~~~::~~~~:~|fe80::~~~~:~~~~:~~~~:~~~~",
    ),
    _TemplateGroup(
        None,
        "order|invoice no.|tracking number|serial|ref.|build|timestamp|SKU|ISBN",
        "!######|!#######|!########|!#########|1############|978-#-###-#####-#|^^##^^^^####",
        "!###############|!##-###-####|!##-##-####|!###-####-####-####|0#########",
    ),
    _TemplateGroup(
        None,
        "on|since|updated|version|between",
        "20##-0!-1#|1#.0!.20##|0!/1#/19##|20##-0!-2# 1#:##:##|1#:##:##|19##-20##|!#.#.#####.####"
        "|!##.!##.!#.!##|!#.!##.!##.!#|! !# !# !# !# !#|!.########|~~:~~:~~",
    ),
    _TemplateGroup(
        None,
        "about|total $|a price of €|see|look",
        "! ### ###|!#.###.###|!## ### ### views|!######### bytes|!##.###.### EUR|!#####.## USD"
        "|~~~~#########~~~~~~~~|id=##########|????/##########/???|?????? at ???????.org"
        "|??? at ??????.##|????? at !.#|???? at ?????.?????????|??????? at !#.1##.!#.1##"
        "|?????? at ??????.##@????",
    ),
)
_FILLER_WORDS = (
    "the and of it was then here we they und der ist et le de que por with for".split()
)


def _generate_sentence(rng: random.Random) -> dict:
    kind, cues, templates, cued_templates = rng.choice(_TEMPLATE_GROUPS)
    has_cue = rng.random() < 0.5
    choices = (
        f"{templates}|{cued_templates}" if has_cue and cued_templates else templates
    )
    template = rng.choice(choices.split("|"))
    value = "".join(rng.choice(_PLACEHOLDERS.get(char, char)) for char in template)
    words = rng.choices(_FILLER_WORDS, k=rng.randrange(5)) + has_cue * [
        rng.choice(cues.split("|"))
    ]
    prefix = "".join(f"{word} " for word in words)
    suffix = (
        rng.choice(["", ".", ",", "\n"])
        + " "
        + " ".join(rng.choices(_FILLER_WORDS, k=3))
    )
    span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
    return {"text": prefix + value + suffix, "spans": [span] if kind else []}


def generate_synthetic_examples(
    spark: SparkSession, n_sentences: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``text`` and ``spans`` for sentences that each contain one PII or non-PII value."""
    rng = random.Random(seed)
    sentences_json = json.dumps([_generate_sentence(rng) for _ in range(n_sentences)])
    schema = "array<struct<text string, spans array<struct<kind string, start int, end int>>>>"
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(sentences_json), schema))
    )
