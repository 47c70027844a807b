"""Replaces personal data by keyed surrogates of the same kind and look.

The same entity gets the same surrogate everywhere, different ones never share
one, and no surrogate is an entity that occurs in the texts; where the keyed
choice breaks that, another is drawn.  A surrogate keeps its entity's
punctuation, letter case and script.  A person's names are replaced one by one,
given names by others of their gender, so that a later mention by one name
alone still points to the same person.  All of it runs as DataFrame expressions.
"""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from faultscope.llm.corpus import documents
from faultscope.llm.names import ALSO_WORDS, GIVEN_NAMES, NO_SURNAMES, any_of
from faultscope.session import stored

ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "абвгдежзиклмнопрстуфхцчшэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ",
             "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ")

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w])"
# Numbers end where no further digit follows, so decimals and addresses are not cut.
END = r"(?!\w|\.\d)"
CARD = r"(?:[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5})" + END       # in groups; must pass the Luhn check
PHONE = "(?:" + "|".join((
    r"(?:\+?1[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}", r"(?:\+?1[ .-])?\d{3}[.-]\d{3}[.-]\d{4}",
    r"\+?1 \d{3} \d{3} \d{4}",
    r"(?:\+|00)[1-9](?:[ ./()-]{0,3}\d){7,14}",                                   # with a country code
    r"8 ?\(\d{3}\) ?\d{3}(?:[ -]?\d\d){2}", r"0[1-9](?:[ .-]\d\d){4}",
    r"(?=(?:\D{0,2}\d){9})\(?0[1-9]\d{1,3}\)?[ /-]{1,3}\d{2,8}(?:[ -]\d{2,8}){0,4}",
    r"(?<=(?i:phone|tel|telefon|teléfono|téléphone|mobile?|handy|cell|fax|телефон|тел)[.:]{0,2} {0,2})\(?\d(?:[ ./()-]{0,2}\d){6,14}")) + ")" + END
IBAN = r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2}(?: ?\d[A-Z\d]{3}){0,4}(?: ?\d[A-Z\d]{0,2})?" + END
DAY = r"(?:19|20)\d\d(?:0[1-9]|1[0-2])(?:0[1-9]|[12]\d|3[01])"
ACCOUNT = rf"(?:(?<!\b0,)(?!{DAY}(?!\d))\d{{8,30}}|\d{{3}}-\d\d-\d{{4}})" + END
NUMBER = rf"(?<![\w.+])(?<!\d[-/])(?:{CARD}|{PHONE}|{IBAN}|{ACCOUNT})"
NAME = r"(?<![\p{L}\p{N}])\p{Lu}(?:\p{L}+|['’]\p{Lu}\p{L}+)(?:-\p{Lu}\p{L}+)*"
SURNAME = rf"(?!{any_of(NO_SURNAMES)}(?!\p{{L}})){NAME}"
MORE = rf"(?: \p{{Lu}}\.){{0,2}} (?:(?:von|van|der|den|de|del|della|di|da|la|le|zu|bin|al) ){{0,3}}{SURNAME}"
GIVEN = any_of([n for names in GIVEN_NAMES for n in names]) + r"(?!\p{L})"
PERSON = r"(?=\p{Lu})(?<![\p{L}\p{N}])(?:" + "|".join((
    rf"{GIVEN}(?:-\p{{Lu}}\p{{L}}+)?(?: {GIVEN}(?= \p{{Lu}}))?{MORE}",
    # after a title, after a label, and under a letter
    rf"(?<=(?<!\p{{L}})(?:Mr|Mrs|Ms|Miss|Dr|Prof|Professor|Herrn?|Frau|Señora?|Sra?|Monsieur|Madame|Mme|Mlle)\.? )(?:\p{{Lu}}\. )?{SURNAME}(?:{MORE})?",
    rf"(?<=(?:^|[\n.;,|] ?)(?:Name|Full name|Contact|Patient|Customer|Signed|Nom|Nombre|Имя|ФИО) ?: ?){SURNAME}(?:{MORE}){{1,2}}",
    rf"(?<=(?i:regards|sincerely|yours|wishes|cheers|thanks|grüßen|grüße|cordialement|saludos|atentamente|уважением),? ?\n{{1,2}})"
    rf"{SURNAME}(?:{MORE}){{0,2}}(?= *(?:\n|$))")) + ")"
ENTITY = "|".join((EMAIL, ADDRESS, NUMBER, PERSON))
SMALL_ENTITIES = 500_000      # up to so many found entities are broadcast to their texts


def _entity_key(entity: Column) -> Column:
    """What makes two mentions the same entity: addresses of mail ignore case."""
    return F.when(F.contains(entity, F.lit("@")), F.lower(entity)).otherwise(entity)


def _is_entity(mention: Column) -> Column:
    """False for digits grouped like a card's whose check digit is wrong."""
    digits = F.reverse(F.regexp_replace(mention, r"\D", ""))
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    total = F.aggregate(F.transform(F.split(digits, "(?!^)(?!$)"), lambda d, k: F.when(k % 2 == 1, doubled(d.cast("int"))).otherwise(d.cast("int"))),
                        F.lit(0), lambda a, b: a + b)
    return F.when(mention.rlike(f"^{CARD}$"), total % 10 == 0).otherwise(True)


def _surrogate(entity: Column, key: str, attempt: Column) -> Column:
    digest = F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), entity), 512)
    at = lambda k: F.conv(F.substring(F.repeat(digest, 8), k * 3 + 1, F.lit(4)), 16, 10).cast("int")

    def letter(text: Column, k: Column) -> Column:
        char = F.substring(text, k, F.lit(1))
        out = F.when(char.rlike(r"\p{Ll}"), F.substring(F.lit(ALPHABETS[1]), at(k) % 26 + 1, F.lit(1))).when(
            char.rlike(r"\p{Lu}"), F.substring(F.lit(ALPHABETS[2]), at(k) % 26 + 1, F.lit(1))).otherwise(char)
        for alphabet in ALPHABETS:
            out = F.when(F.contains(F.lit(alphabet), char), F.substring(
                F.lit(alphabet), at(k) % len(alphabet) + 1, F.lit(1))).otherwise(out)
        return out

    def redrawn(text: Column) -> Column:
        return F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda k: letter(text, k)), "")

    # Short layouts may run out of surrogates: from the fourth redraw on they grow.
    more = F.when(attempt > 3, F.substring(digest, 1, 12)).otherwise("")
    longer = F.when(attempt > 3, redrawn(F.repeat(F.right(entity, F.lit(1)), 12))).otherwise("")
    return (F.when(F.contains(entity, F.lit("@")), F.concat(
        more, redrawn(F.substring_index(entity, "@", 1)), F.lit("@"), redrawn(F.regexp_extract(entity, r"@(.*)\.", 1)),
        F.regexp_extract(entity, r"\.[^.]*$", 0)))
        .when(entity.rlike(f"^{ADDRESS}$"), F.array_join(F.transform(
            F.sequence(F.lit(1), F.lit(4)), lambda k: (at(k) % 254 + 1).cast("string")), "."))
        .otherwise(F.concat(redrawn(entity), longer)))


def _given_names(key: str) -> Column:
    """A map of each given name to the next of its list in an order that ``key`` decides."""
    pairs = []
    for names in GIVEN_NAMES:
        order = sorted(names, key=lambda n: hashlib.sha256(f"{key}|{n}".encode()).digest())
        pairs += zip(order, order[1:] + order[:1])
    return F.str_to_map(F.lit(",".join(map(":".join, pairs))), F.lit(","), F.lit(":"))


def _renamed(text: Column, surrogates: Column, kept: list[str]) -> Column:
    """``text`` with each name that has a surrogate replaced, but for those ``kept``."""
    return F.array_join(F.zip_with(F.split(text, NAME, -1), F.regexp_extract_all(text, F.lit(NAME), F.lit(0)), lambda between, name: F.concat(
        between, F.coalesce(F.when(~name.isin(kept), F.element_at(surrogates, name)), name, F.lit("")))), "")


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """``entity, surrogate`` for distinct entities, free of collisions."""
    draw = lambda rows: rows.withColumn("surrogate", _surrogate(F.col("entity"), key, F.col("attempt")))
    table = stored(draw(entities.withColumn("attempt", F.lit(0))), "surrogates")
    while True:
        taken = entities.select(F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
        again = (table.join(taken, "surrogate", "left").withColumn(
            "redraw", F.col("real").isNotNull() | (F.row_number().over(W.partitionBy("surrogate").orderBy("attempt", "entity")) > 1)))
        if again.where("redraw").isEmpty():
            return table.select("entity", "surrogate")
        table = stored(draw(again.select("entity", (F.col("attempt") + F.col("redraw").cast("int")).alias("attempt"))), "surrogates")


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with all its columns, the personal data in ``text`` replaced.

    ``key`` decides the surrogates; without it they cannot be traced back.
    Null and empty texts, and texts without personal data, stay as they are.
    """
    mentions = F.array_distinct(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))
    found = stored(docs.select("text").where(F.regexp_like("text", F.lit(ENTITY))).select(
        F.xxhash64("text").alias("text_id"), F.explode(mentions).alias("mention")).distinct().where(_is_entity(F.col("mention"))), "mentions")
    person = ~F.col("mention").rlike(r"[@\d]")
    found = found.select("text_id", person.alias("person"), F.explode(
        F.when(person, F.regexp_extract_all("mention", F.lit(NAME), F.lit(0))).otherwise(F.array("mention"))).alias("mention")).distinct()
    found = stored(found.withColumn("entity", _entity_key(F.col("mention"))).withColumn(
        "given", F.when(F.col("person"), F.element_at(_given_names(key), F.col("mention")))), "entities")
    table = surrogate_table(found.where("given is null").select("entity").distinct(), key)
    same_case = F.when((F.col("mention") != F.col("entity")) & (F.upper("mention") == F.col("mention")),
                       F.upper("surrogate")).otherwise(F.col("surrogate"))
    by_text = found.join(table, "entity", "left").groupBy("text_id").agg(F.max("person").alias("named"), F.map_from_entries(
        F.collect_set(F.struct("mention", F.coalesce("given", same_case).alias("surrogate")))).alias("surrogates"))
    by_text = F.broadcast(by_text) if found.count() <= SMALL_ENTITIES else by_text
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("text_id")).join(by_text, "text_id", "left")
    text = F.col("row.text")
    new = F.array_join(F.zip_with(
        F.split(text, ENTITY, -1), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)),
        lambda between, mention: F.concat(
            F.when(F.col("named"), _renamed(between, F.col("surrogates"), ALSO_WORDS)).otherwise(between),
            F.coalesce(F.element_at("surrogates", mention), F.when(F.col("named"), _renamed(mention, F.col("surrogates"), [""])), mention, F.lit("")))), "")
    return rows.select(*[F.when(F.col("surrogates").isNull(), text).otherwise(new).alias(c) if c == "text"
                         else F.col("row")[c].alias(c) for c in docs.columns])


def surrogate_key() -> str:
    """The secret named by the environment variable ``SURROGATE_KEY``, which gives
    the same surrogates in every run, or else one made for this run."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def private_documents(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """All documents with surrogates for their personal data."""
    return replace_entities(documents(spark, root), key or surrogate_key())
