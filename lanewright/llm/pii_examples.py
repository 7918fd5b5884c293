"""A small labelled dataset for training the PII tagger when no annotated data is available yet.

All names, numbers and addresses in it are synthetic.
"""

import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewright.llm.batches import column
from lanewright.llm.pii import SPAN_FIELDS, find_personal_data
from lanewright.llm.pii_patterns import Span
from lanewright.llm.training import sample_per_class

# Value templates for each PII kind. # is a digit, ~ a random lowercase word, ^ a title-case word, * an uppercase
# word, and {a|b} a random choice between alternatives.
_PII_TEMPLATES = {
    "name": ("^ ^", "^ ^", "^ {A|J|M|R}. ^", "^ ^-^"),
    "address": (
        "{#|##|###|####} {^|^|^ ^} {Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Court}",
    ),
    "birth_date": (
        "19##-0#-1#",
        "0#/1#/19##",
        "1# {January|March|May|July|October} 19##",
    ),
    "national_id": ("###-##-####",),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+# (###) ###-####",
        "+## ## #### ####",
    ),
    "email": (
        "~@~.example",
        "~.~##@~.example",
        "~ [at] ~ [dot] {com|org|net}",
        "~ (at) ~ (dot) {com|org|net}",
    ),
}
# Cues that precede a value of each kind. Names and birth dates only count as PII after one of these cues.
_CUE_TEMPLATES = {
    "name": "{Mr.|Mrs.|Ms.|Dr.|Prof.|Dear|Name:|my name is|My name is|signed by|Regards,|Sincerely,|Patient:}",
    "address": "{lives at|Address:|ship to|at|~|~}",
    "birth_date": "{born on|was born|DOB:|date of birth:|Birthday:}",
    "national_id": "{SSN|SSN:|security number|~|~}",
    "phone": "{call|Phone:|Tel.|fax|at|~|~|~,}",
    "email": "{write to|Email:|contact|~|~}",
}
# Text that looks like PII but is not.
_HARD_NEGATIVE_TEMPLATES = (
    "{the|The|in|of|by|is|to|~|~.|~,|^:} {^|^ ^|^ ^ ^|^ {A|B}. ^}",
    "{on|since|Date:|was|~} {20##-0#-1#|0#/1#/20##|1# {January|March|May|July|October} 20##|19##-20##}",
    "{Version|version|~} {#|#.#|#.##.#|###.###.###.###|##.###.#.###}",
    "{order|at|to|~} {##|####|###-####|##########|################|#### #### #### ####|####-####-####-####}",
    "{ISBN ###-#-###-#####-#|$#,###.##|##%|(####)|(###)|[##]|##:##|+#|+## ###|pages ###-###}",
    "{in|at|~} {#|##|###|####} {^|^ ^|~ ~}",
    "{the|a|this} {street|road|lane|drive|court|name|patient|phone|call|number|contact|dot} {is|was|of|~}",
    "{born in|signed|dear|name is|at|write to|regards} ~",
    "{^|^|^|^,|At|By|Is|Of|On|The|To} " * 12,
    "{^.|^.|^.|^,|^|^!|A.|At.|By.|Is.|To.} " * 10,
    "{*|*|*!|*!!|*,|*.|*Ä*|A|IS|~?|~...|(~)|[~]|-|/|=} " * 10,
)
_FILLER_TEMPLATE = "{~|~|~|~,|~.|^|the|of|and|to|is|on|by|at|a}"
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
_CHOICE_PATTERN = re.compile(r"\{([^{}]*)\}")


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "#":
            return str(rng.randrange(10))
        word = "".join(rng.choices(_SYLLABLES, k=3))
        return {"~": word, "^": word.title(), "*": word.upper()}[match[0]]

    while "{" in template:
        template = _CHOICE_PATTERN.sub(
            lambda match: rng.choice(match[1].split("|")), template
        )
    return re.sub("[#~^*]", fill_placeholder, template)


def _generate_sentences(per_kind: int, rng: random.Random) -> Iterator[dict]:
    def generate_filler() -> str:
        return _fill_template(f" {_FILLER_TEMPLATE}" * rng.randrange(4), rng)

    def generate_suffix() -> str:
        return _fill_template("{|||,|.}", rng) + generate_filler()

    for _ in range(per_kind):
        for kind, templates in _PII_TEMPLATES.items():
            prefix = f"{generate_filler()} {_fill_template(_CUE_TEMPLATES[kind], rng)} "
            value = _fill_template(rng.choice(templates), rng)
            span = Span(kind, len(prefix), len(prefix) + len(value), by_pattern=False)
            yield {
                "text": prefix + value + generate_suffix(),
                "spans": [span._asdict()],
            }
        for template in _HARD_NEGATIVE_TEMPLATES:
            yield {
                "text": f"{generate_filler()} {_fill_template(template, rng)}{generate_suffix()}",
                "spans": [],
            }


def generate_synthetic_examples(
    spark: SparkSession, per_kind: int = 100, seed: int = 0
) -> DataFrame:
    """Generate short examples with English cues: ``per_kind`` for each PII kind and each hard negative template."""
    examples = pa.Table.from_pylist(
        list(_generate_sentences(per_kind, random.Random(seed)))
    )
    return spark.createDataFrame(
        examples, f"text string, spans array<struct<{SPAN_FIELDS}>>"
    )


def sample_corpus_examples(
    docs: DataFrame,
    max_documents: int = 100,
    max_bytes: int = 64 << 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return a bounded corpus sample, labelled by the regex patterns, to give the tagger typical in-domain text.

    Card numbers and IP addresses are left unlabelled: they differ from other numbers by their digits, not their shape.
    """
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    dummy_labels = texts.select("id", F.lit(0).alias("label"))
    sample = sample_per_class(
        texts, dummy_labels, "id", "text", "label", max_documents, max_bytes
    )
    training_spans = F.filter("spans", lambda span: span["kind"].isin(*_PII_TEMPLATES))
    return find_personal_data(sample, tagger=None).select(
        "text", training_spans.alias("spans")
    )


def build_default_examples(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Union the synthetic examples with a sample of the target corpus."""
    corpus_examples = sample_corpus_examples(
        docs, id_column=id_column, text_column=text_column
    )
    return generate_synthetic_examples(docs.sparkSession).unionByName(corpus_examples)
