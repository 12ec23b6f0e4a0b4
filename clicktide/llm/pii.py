"""Pseudonymize PII with format-preserving surrogates, using only built-in Spark expressions.

The mapping from entities to surrogates is one-to-one and consistent across the corpus, so
mentions of an entity stay linked without revealing its identity.
"""

import hashlib
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from clicktide.functions.columns import with_pushdown_barrier, let, null_to_zero
from clicktide.llm.corpus import select_valid_texts, unique_column_name
from clicktide.llm.pii_patterns import GIVEN_NAMES, PATTERNS, SECRET_LABEL, TITLES
from clicktide.llm.surrogates import (
    generate_candidate,
    canonicalize_entity,
    passes_luhn,
    format_surrogate,
)
from clicktide.session import materialize, new_scratch_path, temporary_folder

MAX_BROADCAST_BYTES = 32 << 20

WORD_START = r"(?<![\p{L}\d])"
WORD_END = r"(?![\p{L}\d])"
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
GIVEN_NAME_PATTERN = f"(?:{'|'.join(ALL_GIVEN_NAMES)})"
SURNAME_PATTERN = (
    rf"(?:Ma?c|O')?\p{{Lu}}\p{{Ll}}{{1,30}}(?:-\p{{Lu}}\p{{Ll}}{{1,30}})?{WORD_END}"
)
PERSON_PATTERN = (
    rf"(?=\p{{Lu}}){WORD_START}(?:(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}+|(?={GIVEN_NAME_PATTERN} {SURNAME_PATTERN}))"
    rf"((?:{GIVEN_NAME_PATTERN} ){{0,3}}{SURNAME_PATTERN})"
)
# Every structured pattern requires one of these characters, and most texts contain none.
PII_PREFILTER_PATTERN = r"[\d@=:]"


def replace_personal_data(
    docs: DataFrame, secret: str, count_as: str | None = None
) -> DataFrame:
    """Replace PII in ``text`` with surrogates, optionally counting replacements in ``count_as``.

    Detects email and IP addresses, phone, card, IBAN and social security numbers, access keys,
    labeled passwords and tokens, and names that start with a title or a common given name. When a
    document names a person, standalone occurrences of each name part are also replaced.

    Surrogates preserve format, case, script and name gender, and card and IBAN check digits stay
    valid. Runs with the same ``secret`` produce the same surrogates, except for entities retried
    after a collision. All rows, including duplicates, and all other columns are preserved. Null
    texts and texts without PII are unchanged.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    docs = docs.where(col("doc_id").isNotNull())
    # Intermediate tables contain raw PII, so delete them as soon as the edits are materialized.
    with temporary_folder(docs.sparkSession) as folder:
        mentions = materialize(find_mentions(docs), f"{folder}/mentions")
        entities = mentions.where("is_personal").select("kind", "entity")
        surrogates = assign_surrogates(entities, secret, folder)
        formatted = format_surrogate(col("kind"), col("value"), col("surrogate"))
        replacement = concat("label", coalesce(formatted, "value")).alias("new")
        edits = materialize(
            mentions.join(surrogates, ["kind", "entity"], "left")
            .groupBy("doc_id", "version")
            .agg(
                sort_array(
                    collect_set(struct("position", replacement, "is_personal"))
                ).alias("all")
            )
            .select(
                "doc_id",
                "version",
                "all.new",
                _count_true("all.is_personal").alias("found"),
            )
            .where("found > 0")
        )
    edit_bytes = edits.agg(
        F.sum(octet_length(array_join("new", " " * 16)) + 64)
    ).first()[0]
    edit_cols = [unique_column_name(docs, f"edit_{name}") for name in edits.columns]
    edits, (doc_id, version, replacement, pii_count) = edits.toDF(*edit_cols), map(
        col, edit_cols
    )
    if (edit_bytes or 0) <= MAX_BROADCAST_BYTES:
        edits = broadcast(edits)
    text = col("text")
    joined = docs.join(
        edits, (col("doc_id") == doc_id) & (xxhash64(text) == version), "left"
    )
    segments = split(text, _build_mention_pattern(_extract_name_parts(text)))
    rewritten = array_join(
        zip_with(segments, replacement, lambda a, b: concat_ws("", a, b)), ""
    )
    updates = {"text": when(replacement.isNull(), text).otherwise(rewritten)}
    if count_as:
        updates[count_as] = null_to_zero(pii_count)
    return joined.withColumns(updates).drop(*edit_cols)


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per candidate PII mention.

    The columns are ``doc_id, version, position, kind, label, value, entity, is_personal``.
    ``version`` is a hash of the text and ``position`` is the mention's zero-based index. ``label``
    is the prefix before a secret ``value``, and ``entity`` is the value's canonical form.
    ``is_personal`` is false for card-like numbers that fail the Luhn check.
    """
    text = col("text")
    match = col("match")
    kind = col("kind")
    with_names = select_valid_texts(docs).select(
        "*", with_pushdown_barrier(names=_extract_name_parts(text))
    )
    matches = with_names.where(
        (size("names") > 0) | text.rlike(PII_PREFILTER_PATTERN)
    ).select(
        "doc_id",
        xxhash64(text).alias("version"),
        regexp_extract_all(text, _build_mention_pattern(col("names")), 0).alias(
            "matches"
        ),
    )
    kinds = [
        when(match.rlike(f"^(?:{pattern})$"), name)
        for name, pattern in PATTERNS.items()
    ]
    kinds.append(
        when(match.rlike(f"^{GIVEN_NAME_PATTERN}$"), "given_name").otherwise("surname")
    )
    is_valid_card = passes_luhn(col("entity"))
    return (
        matches.select(
            "doc_id", "version", posexplode("matches").alias("position", "match")
        )
        .withColumn("kind", coalesce(*kinds))
        .withColumn("label", regexp_extract(match, f"^{SECRET_LABEL}", 0))
        .withColumn("value", substr(match, length("label") + 1))
        .withColumn("entity", canonicalize_entity(kind, col("value")))
        .withColumn("is_personal", when(kind == "card", is_valid_card).otherwise(True))
        .drop("match")
    )


def assign_surrogates(
    entities: DataFrame, secret: str, folder: str | None = None
) -> DataFrame:
    """Return ``kind, entity, surrogate`` for each distinct entity, materialized under ``folder``.

    A candidate that collides with a real value in the corpus or with another entity's surrogate
    is rejected, and the entity is retried. Given names are the exception: they are permuted within
    their list, so they stay distinct but may match other people's real names.
    """
    spark = entities.sparkSession
    folder = folder or new_scratch_path(spark, "surrogates")
    # Query plans expose literals, so use a single-purpose derived key instead of the secret.
    key = lit(hashlib.sha256(f"surrogates:{secret}".encode()).hexdigest())
    pending = distinct_entities = materialize(entities.distinct(), f"{folder}/entities")
    reserved = distinct_entities.where("kind != 'given_name'").toDF("kind", "surrogate")
    schema = "kind string, entity string, surrogate string, granted boolean"
    used = reserved
    for attempt in count():
        candidate = generate_candidate(col("kind"), col("entity"), lit(attempt), key)
        row_number = F.row_number().over(
            Window.partitionBy("kind", "surrogate").orderBy("entity")
        )
        results = materialize(
            pending.select("kind", "entity", with_pushdown_barrier(surrogate=candidate))
            .unionByName(used, allowMissingColumns=True)
            .withColumn("granted", row_number == 1)
            .where("entity is not null"),
            f"{folder}/attempts/{attempt}",
        )
        paths = [f"{folder}/attempts/{i}" for i in range(attempt + 1)]
        assigned = (
            spark.read.schema(schema).parquet(*paths).where("granted").drop("granted")
        )
        pending = results.where("not granted")
        used = reserved.union(assigned.drop("entity"))
        if pending.isEmpty():
            return assigned


def _count_true(flags: str) -> Column:
    return size(array_remove(flags, False))


def _extract_name_parts(text: Column) -> Column:
    """Extract the distinct given names and surnames of the people mentioned in ``text``."""
    full_names = regexp_extract_all(text, lit(PERSON_PATTERN), 1)
    return array_distinct(flatten(transform(full_names, lambda name: split(name, " "))))


def _build_mention_pattern(name_parts: Column) -> Column:
    """Build a per-row regex that matches structured PII and any of ``name_parts``."""
    structured = f"{WORD_START}(?:{'|'.join(PATTERNS.values())}"

    def build_pattern(parts: Column) -> Column:
        longest_first = array_join(sort_array(parts, asc=False), "|")
        name_regex = concat(lit("|(?:"), longest_first, lit(f"){WORD_END}"))
        return concat_ws(
            "", lit(structured), when(size(parts) > 0, name_regex), lit(")")
        )

    return let(name_parts, build_pattern)
