"""Licence detection using only built-in DataFrame functions.

Each text is split into sentences, which are normalised and mapped to the ids of known licence
sentences. Ordered rules then match contiguous sequences of those ids to licences. Matching ignores
line wrapping, comment markers, case and punctuation, but is sensitive to additional clauses.
All transformations are narrow, so there is no shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.license_rules import (
    CATEGORIES,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    Rule,
)

# Don't split on a single newline (licence texts are line-wrapped) or on the dot in "v.".
_SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n[ \t\r]*\n"
_NORMALISATION_RULES = (
    (r"licenc", "licens"),
    (r"©", " copyright "),
    (r"n['’]t\b", " not"),
    (r"(?:\b|(?<=gpl))(?:version|v)[\W_]*(?=\d)", " "),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
)


def scan_licenses(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[Rule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Return each row's id with its ``license``, ``category``, ``licenses`` and ``sentence_ids``.

    ``licenses`` lists all detected licences, most restrictive first and then by name; ``license``
    and ``category`` describe the first. ``sentence_ids`` lists the matched sentences in text order.
    If no licence is detected, ``license`` is null and ``category`` is ``unknown`` when sentences
    matched but no rule did, otherwise ``none``. Negations ("not licensed under") are ignored.

    Null text is treated as empty. Each input row produces one output row, including duplicates and
    rows with a null id. Other columns are ignored, and empty input returns an empty DataFrame.
    """

    def contains_keyword(text: Column) -> Column:
        return reduce(or_, (text.contains(keyword) for keyword in (*keywords, "©")))

    lower_text = F.col("lowered")
    candidates = F.filter(F.split(lower_text, _SENTENCE_END), contains_keyword)
    matched_ids = F.transform(
        F.transform(candidates, _normalise_sentence),
        lambda s: _match_sentence_ids(s, sentence_patterns),
    )
    sentence_ids = F.when(
        contains_keyword(lower_text), F.flatten(matched_ids)
    ).otherwise(F.array())
    most_restrictive = F.get("found", 0)
    fallback_category = F.when(F.size("sentence_ids") > 0, "unknown").otherwise("none")
    return (
        documents.select(
            F.col(id_column).alias("id"), F.lower(text_column).alias("lowered")
        )
        .select("id", sentence_ids.alias("sentence_ids"))
        .withColumn("found", _match_rules(F.col("sentence_ids"), rules))
        .select(
            F.col("id").alias(id_column),
            most_restrictive["license"].alias("license"),
            F.coalesce(most_restrictive["category"], fallback_category).alias(
                "category"
            ),
            F.col("found.license").alias("licenses"),
            "sentence_ids",
        )
    )


def _normalise_sentence(sentence: Column) -> Column:
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(sentence)


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return matching pattern ids in text order. Lines without full stops can match several."""
    positions = F.array(
        *(F.regexp_instr(sentence, F.lit(rf"\b(?:{p})\b")) for p in patterns.values())
    )
    entries = F.arrays_zip(
        positions.alias("place"), F.lit(list(patterns)).alias("identifier")
    )
    return F.sort_array(F.filter(entries, lambda entry: entry["place"] > 0))[
        "identifier"
    ]


def _match_rules(sentence_ids: Column, rules: Sequence[Rule]) -> Column:
    """Apply the rules in order and return the matched licences. Each match consumes its ids."""
    rule_lookup = F.arrays_zip(
        F.lit([CATEGORIES.index(rule.category) for rule in rules]).alias("leniency"),
        F.lit([rule.license for rule in rules]).alias("license"),
        F.lit([rule.category for rule in rules]).alias("category"),
    )
    encoded_rules = F.lit([f"<{'><'.join(rule.sentences)}>" for rule in rules])

    def apply_rule(acc: Column, index: Column) -> Column:
        updated_acc = F.struct(
            F.replace(acc["rest"], encoded_rules[index], F.lit("|")).alias("rest"),
            F.array_append(acc["fitting"], index).alias("fitting"),
        )
        return F.when(
            acc["rest"].contains(encoded_rules[index]), updated_acc
        ).otherwise(acc)

    encoded_ids = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    empty_array = F.array().cast("array<int>")
    rule_indices = F.when(
        F.size(sentence_ids) > 0, F.sequence(F.lit(0), F.lit(len(rules) - 1))
    )
    initial_acc = F.struct(encoded_ids.alias("rest"), empty_array.alias("fitting"))
    matches = F.aggregate(rule_indices.otherwise(empty_array), initial_acc, apply_rule)[
        "fitting"
    ]
    return F.sort_array(
        F.array_distinct(F.transform(matches, lambda index: rule_lookup[index]))
    )
