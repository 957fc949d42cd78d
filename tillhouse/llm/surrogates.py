"""Pseudonymize PII with keyed, format-preserving surrogates, using only DataFrame functions.

An entity is an identifying part of a mention, such as a family name or a phone number without its
country code, normalized for case and punctuation. Within each PII type, entities map one-to-one
to surrogates across the corpus. Only documents that contain a mention are shuffled.
"""

import hashlib
import hmac
from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import RECORD, let, pack_record, unpack_record
from tillhouse.llm.entities import (
    CASED_OR_DIGIT,
    GIVEN_NAMES,
    IPV4,
    PII_TYPES,
    LETTER_OR_DIGIT,
    PERSON,
    GivenNames,
    PiiType,
    PiiPatterns,
    name_stem,
)
from tillhouse.operators.skew import skew_join
from tillhouse.runtime.scratch import materialize

_DRAWS_PER_RETRY = 8
# After this many attempts, treat the format's value space as exhausted and allow longer surrogates.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 4

_START = f"(?<!{CASED_OR_DIGIT})(?:"
_END = f")(?!{CASED_OR_DIGIT})"
_ENTITY_KEY = ["kind", "identity"]
_REPLACEMENTS_TYPE = "array<struct<start: long, kind: string, surrogate: string>>"


def replace_personal_data(
    docs: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add a ``replacements`` array column.

    Each replacement holds its ``start`` in the new text (0-based, in code points), ``kind`` and
    ``surrogate``; the original value is not included. Surrogates preserve punctuation, case,
    script, labels and titles, and have valid check digits. Given names keep their gender. If a
    document mentions a person, standalone given names and standalone occurrences of that person's
    names are also replaced. Null texts and texts without a mention are left unchanged.

    Anyone with the key can test guesses of an original value. The key is exposed in the query
    plan, and documents containing PII remain in the shared directory until the application ends.

    Args:
        given_names: name lists by script and gender. A person is detected by one of these names, a
            title, or a self-introduction. A listed name is replaced by another from the same list.
    """
    if not key:
        raise ValueError("the key must not be empty")
    patterns = PiiPatterns(given_names)
    has_pii = F.coalesce(
        F.col("text").rlike(_START + patterns.any_mention + _END), F.lit(False)
    )
    # Materialize so that row IDs stay stable across task retries.
    split_docs = materialize(
        _split_at_mentions(pack_record(docs.where(has_pii)), patterns)
    )
    pii_values = materialize(_extract_pii_values(split_docs, patterns))
    surrogates = assign_surrogates(
        pii_values.select(*_ENTITY_KEY).dropna().distinct(), key, given_names
    )
    replacements = _build_replacements(skew_join(pii_values, surrogates, _ENTITY_KEY))
    pseudonymized = unpack_record(
        split_docs.join(replacements, "row"),
        text=_interleave(F.col("gaps"), F.col("replacements.surrogate")),
        replacements=F.col("replacements"),
    )
    unchanged = unpack_record(
        pack_record(docs.where(~has_pii)),
        replacements=F.array().cast(_REPLACEMENTS_TYPE),
    )
    return unchanged.union(pseudonymized)


def assign_surrogates(
    entities: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``kind`` and ``identity`` pair.

    Given names use a keyed cyclic permutation of their list, so they cannot collide. Other entities
    retry until a candidate matches neither a real entity in the corpus nor an assigned surrogate.
    Collisions within an attempt go to the smallest identity. Candidates depend only on the key and
    the entity, so separate runs agree except where one of them hits a collision.
    """
    given_name_map = F.str_to_map(
        F.lit(",".join(_given_name_mappings(key, given_names)))
    )

    def is_given_name(col_name: str) -> Column:
        return (F.col("kind") == PERSON.name) & F.map_contains_key(
            given_name_map, F.col(col_name)
        )

    entities = materialize(entities)
    known_names = entities.where(is_given_name("identity"))
    assignments = [
        known_names.withColumn("surrogate", given_name_map[F.col("identity")])
    ]
    pending = entities.where(~is_given_name("identity"))
    reserved = entities.toDF("kind", "surrogate")
    for attempt in count():
        candidates = _generate_candidates(pending, key, attempt).join(
            reserved, ["kind", "surrogate"], "left_anti"
        )
        first_candidates = candidates.groupBy(*_ENTITY_KEY).agg(
            F.min_by("surrogate", "draw").alias("surrogate")
        )
        assigned = first_candidates.groupBy("kind", "surrogate").agg(
            F.min("identity").alias("identity")
        )
        assigned = materialize(assigned.where(~is_given_name("surrogate")))
        assignments.append(assigned)
        pending = materialize(pending.join(assigned, _ENTITY_KEY, "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assignments)
        reserved = reserved.union(assigned.select("kind", "surrogate"))


def _split_at_mentions(packed_docs: DataFrame, patterns: PiiPatterns) -> DataFrame:
    """Add a ``row`` ID and split each text into ``mentions`` and the ``gaps`` around them."""
    text = F.col(RECORD)["text"]
    person_mentions = F.regexp_extract_all(
        text, F.lit(_START + patterns.mentions[PERSON.name] + _END), 0
    )
    names = F.regexp_extract_all(
        F.array_join(person_mentions, " "), F.lit(PERSON.private), 0
    )
    with_names = packed_docs.withColumn("names", F.array_distinct(names))
    # The lookahead avoids comparing lowercase words against the names.
    name_template = rf"|(?=\p{{Lu}})(?:%s|{patterns.given_name})"
    standalone_pattern = F.when(
        F.size("names") > 0,
        F.format_string(name_template, _build_trie_regex(F.col("names"))),
    )
    pattern = F.concat_ws(
        "", F.lit(_START + patterns.any_mention), standalone_pattern, F.lit(_END)
    )
    return with_names.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(RECORD).withField("text", F.lit("")).alias(RECORD),
        F.regexp_extract_all(text, pattern, 0).alias("mentions"),
        F.split(text, pattern).alias("gaps"),
    )


def _build_trie_regex(words: Column) -> Column:
    """Build a trie regex matching any of ``words``, so match time does not grow with their number.

    Each letter opens a group. In sorted order, each word closes the previous word's groups back to
    their common prefix and starts a new alternative there.
    """

    def build_branch(prev_word: Column, word: Column) -> Column:
        prefix_length = F.length(
            F.regexp_extract(F.concat_ws(" ", prev_word, word), r"^(\S*)\S* \1", 1)
        )
        alternation = F.concat(
            F.repeat(F.lit(")"), F.length(prev_word) - prefix_length), F.lit("|")
        )
        return F.concat_ws(
            "",
            alternation,
            F.regexp_replace(F.substr(word, prefix_length + 1), ".", "$0(?:"),
        )

    def build_trie(sorted_words: Column) -> Column:
        branches = F.transform(
            sorted_words,
            lambda word, index: build_branch(F.get(sorted_words, index - 1), word),
        )
        n_open_groups = F.length(F.array_max(sorted_words))
        return F.concat(F.array_join(branches, ""), F.repeat(F.lit(")"), n_open_groups))

    return let(F.sort_array(words), build_trie)


def _extract_pii_values(split_docs: DataFrame, patterns: PiiPatterns) -> DataFrame:
    """Explode mentions into one row per PII value, raw (``written``) and normalized (``identity``).

    A mention with no PII value yields one row with null values, to preserve its place in the text.
    """
    mentions = split_docs.select(
        "row",
        F.posexplode(F.arrays_zip("mentions", "gaps")).alias("mention_number", "cut"),
    ).selectExpr(
        "row", "mention_number", "cut.mentions AS mention", "length(cut.gaps) AS gap"
    )
    kind_matches = (
        F.when(F.col("mention").rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in patterns.mentions.items()
    )
    # A mention that matches no PII type on its own is a standalone name.
    classified = mentions.dropna().withColumn(
        "kind", F.coalesce(*kind_matches, F.lit(PERSON.name))
    )
    raw_values = _dispatch_by_kind(
        lambda pii_type: F.regexp_extract_all("mention", F.lit(pii_type.private), 0)
    )
    pii_values = classified.select(
        "*",
        _dispatch_by_kind(lambda pii_type: F.split("mention", pii_type.private)).alias(
            "frame"
        ),
        F.posexplode_outer(raw_values).alias("part_number", "written"),
    )
    identity = _dispatch_by_kind(
        lambda pii_type: F.regexp_replace(F.lower("written"), pii_type.ignored, "")
    )
    return pii_values.withColumn("identity", identity).drop("mention")


def _generate_candidates(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    """Generate candidates per entity: one at first, as collisions are rare, then several per retry."""
    draws = range(
        max(0, (attempt - 1) * _DRAWS_PER_RETRY + 1), attempt * _DRAWS_PER_RETRY + 1
    )
    extra_length = max(0, attempt - _MAX_FORMAT_PRESERVING_ATTEMPTS + 1)
    identity = F.col("identity")
    # Hash the stem so that the male and female forms of a family name share a surrogate stem.
    seed_value = F.when(F.col("kind") == PERSON.name, name_stem(identity)).otherwise(
        identity
    )
    seeded = entities.withColumn("draw", F.explode(F.lit(list(draws)))).withColumn(
        "noise", keyed_hash(key, F.concat_ws(" ", "kind", "draw", seed_value))
    )
    surrogate = _dispatch_by_kind(
        lambda pii_type: pii_type.draw(identity, F.col("noise"), extra_length)
    )
    return materialize(
        seeded.select(*_ENTITY_KEY, "draw", surrogate.alias("surrogate"))
    )


def keyed_hash(key: str, message: Column) -> Column:
    """Return the hex HMAC-SHA256 of ``message``, keyed with the SHA-256 digest of ``key``."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_hash), 256)


def _given_name_mappings(key: str, given_names: GivenNames) -> list[str]:
    """Return a lowercase ``name:surrogate`` entry for each given name."""
    pairs = []
    for names in given_names.values():
        cycle = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        pairs += zip(cycle, cycle[1:] + cycle[:1])
    return [":".join(pair).lower() for pair in pairs]


def _build_replacements(pii_values: DataFrame) -> DataFrame:
    """Reassemble mentions from their surrogate values and collect them into an array per ``row``."""
    formatted = F.when(F.col("kind") == IPV4.name, F.col("surrogate")).otherwise(
        _match_format(F.col("written"), F.col("surrogate"))
    )
    mentions = pii_values.groupBy("row", "mention_number", "kind", "gap", "frame").agg(
        F.sort_array(
            F.collect_list(F.struct("part_number", formatted.alias("text")))
        ).alias("parts")
    )
    mentions = mentions.withColumn(
        "surrogate", _interleave(F.col("frame"), F.col("parts.text"))
    )
    running_window = Window.partitionBy("row").orderBy("mention_number")
    start = F.sum(F.col("gap") + F.length("surrogate")).over(running_window) - F.length(
        "surrogate"
    )
    replacements = F.sort_array(F.collect_list(F.struct("start", "kind", "surrogate")))
    return (
        mentions.withColumn("start", start)
        .groupBy("row")
        .agg(replacements.alias("replacements"))
    )


def _match_format(original: Column, surrogate: Column) -> Column:
    """Apply the case and punctuation of the original value to the surrogate."""
    cased_chars = F.zip_with(
        F.regexp_extract_all(surrogate, F.lit("."), 0),
        F.regexp_extract_all(original, F.lit(LETTER_OR_DIGIT), 0),
        lambda new, old: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    return _interleave(F.split(original, LETTER_OR_DIGIT), cased_chars)


def _interleave(gaps: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, values, lambda gap, value: F.concat_ws("", gap, value)), ""
    )


def _dispatch_by_kind(build_expr: Callable[[PiiType], Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("kind") == pii_type.name, build_expr(pii_type))
            for pii_type in PII_TYPES
        )
    )
