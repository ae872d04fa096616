"""Surrogates for personal data: each entity is replaced by an invented one.

Entities are found by patterns and replaced by values derived from a secret
key, of the same kind and format: an address stays an address, a name keeps
its script, case and the gender of its title.  The same entity gets the same
surrogate everywhere, and two entities never share one.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quipu.session import materialize

_MALE = "Mr|Sir|Herr|Señor|Sr|Don|Monsieur|Господин"
_FEMALE = "Mrs|Ms|Miss|Madam|Frau|Señora|Sra|Doña|Madame|Mme|Госпожа"


def _named(titles: str) -> str:
    """Up to two capitalised words after a title, one at a time."""
    return (rf"(?=\p{{Lu}})(?<=\b(?:{titles})\.? )\p{{Lu}}\p{{L}}+"
            rf"|(?=\p{{Lu}})(?<=\b(?:{titles})\.? \p{{Lu}}\p{{L}}{{1,20}} )\p{{Lu}}\p{{L}}+")


#: Words that name a secret, in any case and at the end of longer names.
_SECRET = "(?i:password|passwd|secret|token|api[_-]?key)"
#: National phone numbers: groups of three, three and four digits, or an area
#: code that starts with 0 and eight digits or more in all, but no date.
_NATIONAL = (r"(?<![\d.,/-])(?:(?:1[-. ])?\d{3}[-. ]\d{3}[-. ]\d{4}(?![\d-]|\.\d)"
             r"|0(?!\d[-/ ]\d\d[-/ ]\d{4}(?!\d))\d{1,4}[ /-]\d(?:[ -]?\d){5,8}(?![\d-]|\.\d))")

#: Years in a row, which look like the groups of a card number.
_YEARS = r"(?:(?:1[89]|20)\d\d[ -]){2,}(?:1[89]|20)\d\d(?!\d)"

#: Patterns by kind; where two match at one place, the first counts.  A secret
#: has a letter or digit: one masked by asterisks tells nothing.
PATTERNS = {
    "email": r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]{1,64}+@(?:[\p{L}0-9-]{1,63}\.){1,8}\p{L}{2,24}",
    "secret": rf"AKIA[0-9A-Z]{{16}}|(?<=[=:\"'] ?)(?<={_SECRET}[\"']? ?[=:] ?[\"']?)"
              r"(?=[^\s\"'=:]*[\p{L}\p{N}])[^\s\"'=:]{8,}",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    "phone": r"\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d{2,4}(?:[ -]?\d{2,4}){1,4}(?!\d)|\(\d{3}\) ?\d{3}-\d{4}(?!\d)|" + _NATIONAL,
    "number": rf"(?<![\d.,-])(?!{_YEARS})\d{{4}}(?:[ -]?\d{{4}}){{2}}[ -]?\d{{1,7}}(?!\d)|(?<![\d-])\d{{3}}-\d{{2}}-\d{{4}}(?![\d-])",
    "male": _named(_MALE),
    "female": _named(_FEMALE),
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Only texts that match this or hold a title are searched.
HINT = f"[0-9@]|AKIA|{_SECRET}"
TITLES = [f"{title}{end}" for title in f"{_MALE}|{_FEMALE}".split("|") for end in (" ", ". ")]

#: Syllables of invented names by script, 16 each, and the endings of male and
#: female names.
SYLLABLES = {
    "Latin": ("ba be da do fe ga jo ka le li ma ne ro sa ti vo", "n", "na"),
    "Cyrillic": ("ба бе да до фе га жо ка ле ли ма не ро са ти во", "н", "на"),
    "Greek": ("βα βε δα δο φε γα ζο κα λε λι μα νε ρο σα τι βο", "νος", "να"),
}


def _hex(digest: Column, place: Column | int) -> Column:
    """A number from 0 to 255 from a digest of 128 hexadecimal digits, read in a circle."""
    place = F.lit(place) if isinstance(place, int) else place
    return F.conv(F.substring(digest, F.pmod(place * 2, F.lit(126)) + 1, F.lit(2)), 16, 10).cast("int")


def _same_shape(value: Column, digest: Column, first: Column) -> Column:
    """Replaces letters and digits from place ``first`` on by others of their class."""
    def other(char: Column, i: Column) -> Column:
        number = _hex(digest, i)
        return (F.when(i < first, char)
                .when(char.rlike(r"\p{N}"), F.pmod(number, F.lit(10)).cast("string"))
                .when(char.rlike("[a-f]") & value.rlike("^[0-9a-f]+$"), F.char(F.pmod(number, F.lit(6)) + 97))
                .when(char.rlike(r"\p{Lu}"), F.char(F.pmod(number, F.lit(26)) + 65))
                .when(char.rlike(r"\p{L}"), F.char(F.pmod(number, F.lit(26)) + 97))
                .otherwise(char))

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _name(value: Column, kind: Column, digest: Column, more: Column) -> Column:
    """Four syllables and up to eight ``more`` in the script of the name, with an
    ending for its gender."""
    def spelled(script: str) -> Column:
        spelling, male, female = SYLLABLES[script]
        syllables = F.array(*map(F.lit, spelling.split()))
        drawn = [F.get(syllables, F.pmod(_hex(digest, i), F.lit(16))) for i in range(12)]
        return F.concat(*drawn[:4], *[F.when(more > i, syllable).otherwise("") for i, syllable in enumerate(drawn[4:])],
                        F.when(kind == "female", female).otherwise(male))

    name = F.initcap(F.when(value.rlike(r"\p{IsCyrillic}"), spelled("Cyrillic"))
                     .when(value.rlike(r"\p{IsGreek}"), spelled("Greek")).otherwise(spelled("Latin")))
    return F.when(value == F.upper(value), F.upper(name)).otherwise(name)


def surrogate(kind: Column, value: Column, key: str, attempt: Column) -> Column:
    """The replacement of an entity under ``key``; each attempt gives another one.

    From the ninth attempt on they grow longer, except for IP addresses, so
    that a free one is found when all of the entity's own length are taken.
    """
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, value, attempt.cast("string"), F.lit(key)), 512)
    octets = F.concat_ws(".", *[(F.pmod(_hex(digest, i), F.lit(254)) + 1).cast("string") for i in range(4)])
    # Country codes and the mark of access keys stay; so does an address's top-level domain.
    code = F.when(value.startswith("+"), F.length(F.regexp_extract(value, r"^\+\d{1,3}(?=[ -(])|^\+\d", 0))) \
        .when(value.startswith("AKIA"), 4).otherwise(0)
    domain = F.regexp_extract(value, r"\.\p{L}+$", 0)
    local = F.substring(value, F.lit(1), F.length(value) - F.length(domain))
    more = F.greatest(attempt - 7, F.lit(0))
    digits = F.substring(F.translate(digest, "abcdef", "012345"), F.lit(1), more)
    letters = F.substring(F.translate(digest, "0123456789", "ghijklmnop"), F.lit(1), more)
    return (F.when(kind == "ip", octets)
            .when(kind.isin("male", "female"), _name(value, kind, digest, more))
            .when(kind == "email", F.concat(_same_shape(local, digest, F.lit(0)), letters, domain))
            .otherwise(F.concat(_same_shape(value, digest, code), F.when(kind == "secret", letters).otherwise(digits))))


def find_entities(texts: DataFrame) -> DataFrame:
    """The different entities of each text (columns text_hash and text) as rows
    text_hash, kind, value.

    They are the matches of ``ANY``, the pattern by which they are replaced.
    The kind tells how a surrogate is made; all but addresses and names are
    codes.  A name after titles of both genders counts as male.
    """
    text = F.col("text")
    titled = reduce(or_, [text.contains(s) for s in TITLES])

    def matches(pattern: str, when: Column) -> Column:
        return F.when(when, F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 0))).otherwise(F.array().cast("array<string>"))

    # An outer explode keeps Spark from searching each text again to filter it first.
    found = texts.select("text_hash", matches(PATTERNS["male"], titled).alias("male"), matches(PATTERNS["female"], titled).alias("female"),
                         F.explode_outer(matches(ANY, titled | text.rlike(HINT))).alias("value")).where("value is not null")
    value = F.col("value")
    kind = (F.when(value.rlike(f"^(?:{PATTERNS['email']})$"), "email").when(value.rlike(f"^(?:{PATTERNS['ip']})$"), "ip")
            .when(F.array_contains("male", value), "male").when(F.array_contains("female", value), "female").otherwise("code"))
    return found.select("text_hash", kind.alias("kind"), "value").distinct()


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """One row (kind, value, surrogate) for each different entity.

    A surrogate that another entity has, or that is itself an entity of the
    corpus, is drawn again until none is shared.
    """
    table = materialize(entities.select("kind", "value").distinct()
                        .withColumn("attempt", F.lit(0)).withColumn(
                            "surrogate", surrogate(F.col("kind"), F.col("value"), key, F.lit(0))))
    real = table.select(F.col("value").alias("surrogate"), F.lit(True).alias("real")).distinct()
    while True:
        rank = F.row_number().over(Window.partitionBy("surrogate").orderBy("attempt", "kind", "value"))
        judged = table.withColumn("rank", rank).join(real, "surrogate", "left")
        clash = (F.col("rank") > 1) | F.col("real").isNotNull()
        if judged.where(clash).isEmpty():
            return table.select("kind", "value", "surrogate")
        again = F.col("attempt") + clash.cast("int")
        table = materialize(judged.select("kind", "value", again.alias("attempt"), F.when(
            clash, surrogate(F.col("kind"), F.col("value"), key, again)).otherwise(F.col("surrogate")).alias("surrogate")))


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """The documents with every entity replaced, and ``entities``, the number
    of different ones in each.

    Names found after a title are also replaced where they stand alone in the
    same text.  Null and empty texts, and texts without an entity, stay as
    they are; repeated rows are treated alike; other columns pass unchanged.
    """
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("text_hash"), "text")
    found = materialize(find_entities(texts))
    table = surrogate_table(found, key)
    named = F.when(F.col("kind").isin("male", "female"), F.struct("value", "surrogate"))
    # Stored and merged, so that Spark can split a text with many copies at any size.
    maps = materialize(found.join(table, ["kind", "value"]).groupBy(F.col("text_hash").alias("_hash")).agg(
        F.collect_list(named).alias("names"), F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("by_value")))
    joined = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("_own")).join(
        maps.hint("merge"), F.col("_own") == F.col("_hash"), "left")
    text = F.col("doc.text")
    between, entities = F.split(text, ANY, -1), F.regexp_extract_all(text, F.lit(ANY), 0)
    # Names that stand alone: in the text between entities.
    between = F.transform(between, lambda part: F.aggregate("names", part, lambda t, n: F.regexp_replace(
        t, F.concat(F.lit(r"(?<!\p{L})"), n["value"], F.lit(r"(?!\p{L})")), n["surrogate"])))
    # The search that found the entities finds them here, so each has a surrogate.
    replaced = F.transform(entities, lambda e: F.coalesce(F.element_at("by_value", e), e))
    text = F.when(F.col("by_value").isNotNull(), F.array_join(F.flatten(F.transform(
        F.arrays_zip(between.alias("a"), replaced.alias("b")),
        lambda z: F.array(z["a"], F.coalesce(z["b"], F.lit(""))))), "")).otherwise(text)
    columns = [c for c in docs.columns if c != "entities"]
    return joined.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in columns],
                         F.coalesce(F.size("by_value"), F.lit(0)).alias("entities"))


def private_documents(spark: SparkSession, base: str, key: str = "surrogates") -> DataFrame:
    """All documents with personal data and secrets replaced under ``key``."""
    return replace_entities(spark.read.parquet(f"{base}/documents.parquet"), key)
