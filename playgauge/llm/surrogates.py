"""Pseudonymization of PII with realistic keyed surrogates, using only built-in Spark functions.

Masks such as ``<EMAIL>`` teach a model to generate masks and make entities indistinguishable.
Instead, an address is replaced by another address, and a name by another name of the same gender
and script. The mapping is one-to-one across the corpus: all mentions of an entity get the same
surrogate, and different entities get different ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    left,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    unhex,
    when,
    xxhash64,
)

from playgauge.llm import person_names
from playgauge.llm.identifiers import (
    IDENTIFIER_PATTERN,
    IDENTIFIERS,
    PREFILTER_PATTERN,
    IdentifierType,
    interleave,
)
from playgauge.plans.joins import skew_safe_join
from playgauge.plans.scratch import ScratchDir, materialize

_ENTITY_KEY = ["kind", "identity"]


def replace_personal_data(
    docs_df: DataFrame, key: str, max_attempts: int = 16
) -> DataFrame:
    """Replace PII in ``text`` with surrogates and update ``n_chars`` to match, if present.

    Covers email and IP addresses, phone and social security numbers, card numbers and IBANs with a
    valid checksum, and person names. Everything else is preserved, including null and empty texts
    and duplicate rows; no other column is inspected. The result depends only on the key and the set
    of entities. Values derived from the key appear in query plans, so treat the plans as secrets.

    Only documents containing PII are materialized and shuffled, and intermediate tables holding
    real values are deleted before returning. See ``assign_surrogates`` for ``max_attempts``.
    """
    text = col("row.text")
    rows_df = docs_df.select(struct("*").alias("row"))
    has_identifier = text.rlike(PREFILTER_PATTERN) & text.rlike(IDENTIFIER_PATTERN)
    has_pii = coalesce(
        has_identifier | person_names.contains_person_name(text), lit(False)
    )
    pattern = concat_ws("|", lit(IDENTIFIER_PATTERN), "names")

    with ScratchDir(docs_df.sparkSession, "surrogates") as scratch:
        numbered_df = rows_df.filter(has_pii).withColumn(
            "number", monotonically_increasing_id()
        )
        pii_df = scratch.save(
            numbered_df.withColumn("names", person_names.build_name_pattern(text))
        )
        matches = posexplode(regexp_extract_all(text, pattern, 0)).alias(
            "place", "mention"
        )
        mentions_df = scratch.save(
            _add_entity_columns(pii_df.select("number", matches))
        )
        entities_df = mentions_df.select(*_ENTITY_KEY).dropna().distinct()
        surrogates_df = assign_surrogates(entities_df, key, scratch, max_attempts)

        indexed_replacement = struct("place", _build_replacement().alias("text"))
        replacements_df = (
            skew_safe_join(mentions_df, surrogates_df, _ENTITY_KEY, "left")
            .groupBy("number")
            .agg(
                sort_array(collect_list(indexed_replacement))["text"].alias(
                    "replacements"
                )
            )
        )
        new_text = coalesce(interleave(split(text, pattern), col("replacements")), text)
        joined_df = pii_df.join(replacements_df, "number", "left").withColumn(
            "new_text", new_text
        )
        row = col("row").withField("text", col("new_text"))
        if "n_chars" in docs_df.columns:
            n_chars = length("new_text").cast(docs_df.schema["n_chars"].dataType)
            row = row.withField("n_chars", n_chars)
        rewritten_df = materialize(joined_df.select(row.alias("row")), "replaced")
    return rows_df.filter(~has_pii).union(rewritten_df).select("row.*")


def assign_surrogates(
    entities_df: DataFrame, key: str, scratch: ScratchDir, max_attempts: int = 16
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``(kind, identity)``.

    A candidate is rejected if it is a real value in the corpus or is already assigned. When two
    entities collide on a candidate, the smaller identity keeps it. Rejected entities retry with a
    new candidate. If a format runs out of free values, entities still unassigned after
    ``max_attempts`` get a keyed placeholder such as ``[ipv4-3f...]``. Given names are instead
    permuted within their list, since a large corpus contains all of them.

    The returned DataFrame reads from ``scratch``.
    """
    if not key:
        raise ValueError("the key must not be empty")
    secret = hashlib.sha256(key.encode()).digest()
    entities_df = scratch.save(entities_df)
    is_given_name = col("kind") == "given_name"
    permuted_name = person_names.generate_given_name(col("identity"), secret)
    assigned_df = entities_df.filter(is_given_name).withColumn(
        "surrogate", permuted_name
    )
    pending_df = entities_df.filter(~is_given_name)
    collision_window = Window.partitionBy("surrogate").orderBy(
        asc_nulls_first("identity"), "kind"
    )
    for attempt in count():
        if pending_df.isEmpty():
            return assigned_df
        seed = _hmac(secret, concat_ws(":", lit(attempt), *_ENTITY_KEY))
        candidate = (
            _generate_candidate(attempt)
            if attempt < max_attempts
            else _build_placeholder()
        )
        candidates_df = pending_df.withColumn("seed", seed).select(
            *_ENTITY_KEY, candidate.alias("surrogate")
        )
        reserved_df = assigned_df.select("surrogate").union(
            entities_df.select("identity")
        )
        ranked_df = scratch.save(
            candidates_df.unionByName(reserved_df, allowMissingColumns=True)
            .withColumn("won", row_number().over(collision_window) == 1)
            .filter(col("identity").isNotNull())
        )
        assigned_df = assigned_df.unionByName(ranked_df.filter("won").drop("won"))
        pending_df = ranked_df.filter(~col("won")).select(*_ENTITY_KEY)


def _add_entity_columns(mentions_df: DataFrame) -> DataFrame:
    """Add ``kind`` and ``identity``. The kind is null for a number that fails its checksum."""
    mention = col("mention")
    kind_cases = (
        when(
            mention.rlike(f"^(?:{id_type.pattern})$") & id_type.is_valid(mention),
            id_type.kind,
        )
        for id_type in IDENTIFIERS
    )
    kind = coalesce(
        *kind_cases,
        when(person_names.is_given_name(mention), "given_name"),
        when(person_names.is_name_word(mention), "family_name"),
    )
    identity = _dispatch_by_kind(
        lambda id_type: id_type.identity(mention), otherwise=mention
    )
    return mentions_df.withColumn("kind", kind).withColumn("identity", identity)


def _generate_candidate(attempt: int) -> Column:
    def random_int(salt: Column | int, upper_bound: Column | int) -> Column:
        return pmod(xxhash64("seed", lit(salt)), lit(upper_bound)).cast("int")

    identity = col("identity")
    family_name = person_names.generate_family_name(
        identity, random_int, syllables=3 + attempt // 2
    )
    return _dispatch_by_kind(
        lambda id_type: id_type.invent(identity, random_int), otherwise=family_name
    )


def _build_placeholder() -> Column:
    return format_string("[%s-%s]", "kind", left("seed", lit(20)))


def _build_replacement() -> Column:
    mention = col("mention")
    surrogate = col("surrogate")
    formatted = _dispatch_by_kind(
        lambda id_type: id_type.spell(surrogate, mention), otherwise=surrogate
    )
    is_placeholder = surrogate.startswith("[")
    return (
        when(surrogate.isNull(), mention)
        .when(is_placeholder, surrogate)
        .otherwise(formatted)
    )


def _dispatch_by_kind(
    build_expr: Callable[[IdentifierType], Column], otherwise: Column
) -> Column:
    cases = (
        when(col("kind") == id_type.kind, build_expr(id_type))
        for id_type in IDENTIFIERS
    )
    return coalesce(*cases, otherwise)


def _hmac(secret: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 (RFC 2104). The secret must be at most 64 bytes."""
    inner_key, outer_key = (
        bytes(byte ^ pad for byte in secret.ljust(64, b"\0")) for pad in (0x36, 0x5C)
    )
    digest = unhex(sha2(concat(lit(inner_key), message.cast("binary")), 256))
    return sha2(concat(lit(outer_key), digest), 256)
