"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Well-formed entities are found by their form. They then serve as seeds: the
words in front of them become patterns, a pattern is trusted if most of the
different identifiers that follow it are known ones, and trusted patterns reveal
identifiers that no form describes, which in turn support further patterns.
Patterns and identifiers are two sides of a graph that Spark scores round by
round. Everything is made of Spark's own functions and joins; texts are read once
and only what is found in them is moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billbook.session import checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
# The forms of entities. Possessive repeats and a look at the character before keep the search linear on any text.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
"""A character without which a text has no entity of the kind."""
# Digits with brackets, dots or hyphens between them that are neither an IP address nor the beginning of a word.
DIGIT_GROUP = r"(?![0-9]++(?:\.[0-9]++){3})[0-9]++(?:[().-]{1,2}[0-9]++)*+(?![\p{L}@])"
OTHER = (
    rf"(?<!\S)(?:[+(]{{0,2}}{DIGIT_GROUP}(?:\)?\x20\(?{DIGIT_GROUP})++"
    r"|[^\s0-9@]*+[0-9@](?:\S*[A-Za-z0-9])?)"
)
"""A candidate for an identifier of unusual form: groups of digits with single spaces between them, or any word with a digit or an at sign."""

CONTEXT_CHARACTERS = 64
CONTEXT_WORDS = 2
MIN_SEEDS = 3
"""Different known identifiers that must follow a pattern before it is trusted."""
MIN_CONFIDENCE = 0.7
"""Share of known ones among all identifiers that follow a trusted pattern."""


def _found(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern, each with the length and the last characters of the text since the match before."""
    gaps = F.split(text, pattern)
    pairs = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"), F.slice(gaps, 1, F.size(gaps) - 1).alias("gap")
    )
    found = F.transform(
        pairs,
        lambda pair, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("place"),
            F.length(pair["gap"]).alias("gap"),
            F.right(pair["gap"], F.lit(CONTEXT_CHARACTERS)).alias("before"),
            pair["match"].alias("match"),
        ),
    )
    needed = text.contains(NEEDED[kind]) if kind in NEEDED else text.rlike("[0-9@]")
    none = F.array().cast("array<struct<kind: string, place: int, gap: int, before: string, match: string>>")
    return F.when(needed, found).otherwise(none)


def _luhn(digits: Column) -> Column:
    def value(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    values = F.transform(F.sequence(F.lit(1), F.length(digits)), value)
    return F.aggregate(values, F.lit(0), lambda total, n: total + n) % 10 == 0


def _valid(kind: Column, match: Column) -> Column:
    """Whether a match is an entity: parts of an IP address up to 255, Luhn's sum of a card, number of digits."""

    def small(part: Column) -> Column:
        plain = F.concat(F.lit("0"), F.ltrim(part, F.lit("0")))
        return F.when(F.length(plain) <= 4, plain.cast("int") <= 255).otherwise(False)

    digits = F.regexp_replace(match, "[^0-9]", "")
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", F.forall(F.split(match, r"\."), small))
        .when(kind == "card", F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(False)
    )


def _plausible(kind: Column, match: Column) -> Column:
    """Whether an identifier of unusual form can be of a kind at all."""
    digits = F.length(F.regexp_replace(match, "[^0-9]", ""))
    return (
        F.when(kind == "email", match.contains("@"))
        .when(kind == "ip", match.rlike(r"^[0-9A-Fa-f]*([.:][0-9A-Fa-f]*){2,7}$"))
        .when(kind == "card", digits.between(12, 19))
        .when(kind == "phone", digits.between(7, 15))
    )


def _mentions(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row for each entity and candidate with its place in the text, and one for each text without any."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    texts = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("digest"), text.alias("text")
    )
    found = F.concat(*[_found(F.col("text"), kind, form) for kind, form in [*FORMS.items(), ("other", OTHER)]])
    rows = texts.select("row", "doc_id", "digest", F.explode_outer(found).alias("m")).select("row", "doc_id", "digest", "m.*")
    same_kind = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.length("match")).over(same_kind)
    context = F.filter(F.split(F.lower("before"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    last_words = F.slice(context, F.greatest(F.size(context) - (CONTEXT_WORDS - 1), F.lit(1)), CONTEXT_WORDS)
    placed = rows.select(
        "row",
        "doc_id",
        "digest",
        "kind",
        "match",
        (end - F.length("match")).alias("start"),
        end.alias("end"),
        F.when(F.size(last_words) > 0, F.array_join(last_words, " ")).alias("pattern"),
        _valid(F.col("kind"), F.col("match")).alias("valid"),
    )
    # A candidate that overlaps an entity is a part of it and says nothing of its own.
    earlier = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    before = F.max(F.when(F.col("valid"), F.col("end"))).over(earlier)
    after = F.min(F.when(F.col("valid"), F.col("start"))).over(later)
    free = (F.col("kind") == "other") & (F.coalesce(before, F.lit(0)) <= F.col("start")) & F.coalesce(after >= F.col("end"), F.lit(True))
    return placed.withColumn("free", F.coalesce(free, F.lit(False)))


def _trusted_patterns(mentions: DataFrame) -> DataFrame:
    """``pattern, found_kind``: the patterns after which an identifier is known to be of a kind."""
    pairs = mentions.where("pattern is not null and (valid or free)").select("pattern", "match", "free").distinct().checkpoint()
    known = mentions.where("valid").select("match", F.col("kind").alias("found_kind")).distinct()
    count = -1
    while True:  # each round but the last adds identifiers, of which there are only so many
        of_kind = pairs.join(known, "match").groupBy("pattern", "found_kind").agg(F.countDistinct("match").alias("known"))
        totals = pairs.groupBy("pattern").agg(F.countDistinct("match").alias("all"))
        strong = of_kind.where(F.col("known") >= MIN_SEEDS).join(totals, "pattern")
        trusted = strong.where(F.col("known") >= MIN_CONFIDENCE * F.col("all")).select("pattern", "found_kind").checkpoint()
        revealed = pairs.where("free").join(trusted, "pattern").where(_plausible(F.col("found_kind"), F.col("match")))
        known = known.union(revealed.select("match", "found_kind")).distinct().checkpoint()
        before, count = count, known.count()
        if count == before:
            return trusted


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: ``doc_id, digest, entities``.

    ``entities`` is an array of ``start, rank, kind, end, by_form`` in the order of
    places in the text, counted in characters with the end exclusive. ``by_form``
    tells the entities of regular form from those that a pattern revealed.
    ``digest`` is a hash of the text. NULL and empty texts have no entities.
    Repeated rows are kept; texts are searched to their end.
    """
    checkpoint_dir(documents.sparkSession)
    mentions = _mentions(documents, id_column, text_column).checkpoint()
    trusted = _trusted_patterns(mentions)
    named = mentions.join(trusted, "pattern", "left")
    revealed = F.col("free") & _plausible(F.col("found_kind"), F.col("match"))
    kind = F.when(F.col("valid"), F.col("kind")).when(revealed, F.col("found_kind"))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), kind)
    entity = F.struct(
        F.col("start"), rank.alias("rank"), kind.alias("kind"), F.col("end"), F.col("valid").alias("by_form")
    )
    found = named.groupBy("row", "doc_id", "digest").agg(F.sort_array(F.collect_list(F.when(kind.isNotNull(), entity))).alias("entities"))
    return found.drop("row")


def spans_text(entities: Column) -> Column:
    """Entities as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(entities, lambda e: F.concat_ws(":", e["kind"], e["start"], e["end"])), ",")


def redact_personal_data(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length_column: str | None = "n_chars"
) -> DataFrame:
    """The documents with ``<EMAIL>``, ``<IP>``, ``<CARD>`` or ``<PHONE>`` in place of personal data.

    All rows and columns stay; ``length_column``, if there is one, is set to the
    new number of characters. Texts without personal data, NULL ones included, are
    left as they are.
    """
    found = find_personal_data(documents, id_column, text_column).where(F.size("entities") > 0)
    own = "_found"
    while any(name.lower().startswith(own) for name in documents.columns):
        own += "_"
    found_id, found_digest, entities = f"{own}_id", f"{own}_digest", f"{own}_entities"
    found = found.select(F.col("doc_id").alias(found_id), F.col("digest").alias(found_digest), F.col("entities").alias(entities))
    found = found.dropDuplicates([found_id, found_digest])
    text = F.col(text_column)
    digest = F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))
    joined = documents.join(found, documents[id_column].eqNullSafe(found[found_id]) & (digest == found[found_digest]), "left")

    def replace(done: Column, entity: Column) -> Column:
        between = F.substring(text, done["at"] + 1, F.greatest(entity["start"] - done["at"], F.lit(0)).cast("int"))
        mark = F.when(entity["start"] >= done["at"], F.concat(F.lit("<"), F.upper(entity["kind"]), F.lit(">"))).otherwise("")
        return F.struct(F.concat(done["out"], between, mark).alias("out"), F.greatest(done["at"], entity["end"].cast("int")).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    clean = F.aggregate(entities, start, replace, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    hit = F.col(entities).isNotNull()
    done = joined.withColumn(text_column, F.when(hit, clean).otherwise(text))
    if length_column in documents.columns:
        done = done.withColumn(length_column, F.when(hit, F.length(text_column)).otherwise(F.col(length_column)))
    return done.select(*documents.columns)
