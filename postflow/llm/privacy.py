"""Replace personal data in texts by surrogates of the same kind.

Addresses, telephone, card and network numbers, access tokens and names of
persons are found by patterns.  Each entity gets one surrogate, derived from a
secret key, wherever it is mentioned: the same number in another notation, or
the same family name with another title.  A surrogate keeps the notation, the
case, the script and, for given names, the gender.  All surrogates of a corpus
are compared with each other: where two entities would share one, all but one
of them are derived anew until each has its own.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.llm.quality import bind
from postflow.llm.staging import read_table, staged

#: Setting that holds the secret key; only with the same key do later runs give the same surrogates.
KEY = "spark.postflow.surrogates.key"

FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Госпожа")
MALE_TITLES = ("Mr", "Mister", "Herr", "Monsieur", "Señor", "Господин")
FEMALE_NAMES = ("Anna", "Maria", "Mary", "Elizabeth", "Jennifer", "Linda", "Susan", "Sarah", "Emma", "Julia", "Laura", "Sophie", "Camille", "Carmen", "Lucía", "Ursula", "Анна", "Мария", "Ольга")
MALE_NAMES = ("John", "James", "Robert", "Michael", "William", "David", "Thomas", "Peter", "Paul", "Daniel", "Pierre", "Jean", "Hans", "Jürgen", "José", "Carlos", "Иван", "Сергей", "Алексей")

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
WORD = r"\p{Lu}\p{Ll}{1,30}"
TITLE = rf"(?:{'|'.join(FEMALE_TITLES + MALE_TITLES)})\.? "
GIVEN = rf"(?:{'|'.join(FEMALE_NAMES + MALE_NAMES)})"
#: Digits as cards show them, where a space ends the number; three more digits can belong to it or be its security code.
CARD = r"(?:\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{3})?|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?!\d)"
PATTERNS = (
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9-])",
    r"(?<![0-9A-Za-z])(?=[0-9]{0,63}[A-Fa-f])(?=[A-Fa-f]{0,63}[0-9])[0-9A-Fa-f]{32,64}(?![0-9A-Za-z])",
    rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)",
    r"(?<![\p{L}\d])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    rf"(?<!\d)(?:{CARD}|\d(?:(?![ -]{CARD})[ -]?\d){{12,18}}(?!\d))",
    rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{TITLE}{WORD}(?: {WORD})?|{GIVEN} {WORD})(?!\p{{L}})",
)
ENTITY = "|".join(PATTERNS)
#: What telephone, card and network numbers have in them, and access tokens.
NUMBER = r"[0-9](?:[ .()-]{0,2}[0-9]){6}|(?:[0-9]{1,3}\.){3}[0-9]"
TOKEN = r"[0-9A-Fa-f]{32}"

HEX, CONSONANTS, VOWELS = "0123456789abcdef", "bcdfghjklmnprstv", "aeiouaeiouaeioua"
LATIN, CYRILLIC = "abcdefghijklmnoprstuv", "абцдефгхийклмнопрстув"
SEPARATOR = "\u0000"


def may_mention(text: Column) -> Column:
    """False only for texts without a match of ``ENTITY``, which takes several times as long to search for."""
    numbers = text.rlike("[0-9]") & (text.rlike(NUMBER) | text.rlike(TOKEN))
    return text.contains("@") | numbers | text.rlike(PATTERNS[-1])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _check_sum(digits: Column, first: int) -> Column:
    """Sum of digits from the last on, every second doubled, beginning with the last but ``first``."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == first, doubled(c.cast("int"))).otherwise(c.cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0)))


def _card(mention: Column) -> Column:
    """The digits of a card number, less a security code after it; NULL for other digits."""
    digits = _digits(mention)
    short = F.substring(digits, 1, 16)
    coded = mention.rlike(r"[ -]\d{3}$") & (F.length(digits) == 19)
    return F.when(_check_sum(digits, 1) % 10 == 0, digits).when(coded & (_check_sum(short, 1) % 10 == 0), short)


def kind_of(mention: Column) -> Column:
    """The kind of a match of ``ENTITY``; NULL for digits that are no card number."""
    return (
        F.when(mention.contains("@"), "email")
        .when(mention.rlike(r"^[0-9A-Fa-f]{32,64}$"), "token")
        .when(mention.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "network")
        .when(mention.rlike(r"^\p{Lu}"), "name")
        .when(F.length(_digits(mention)) < 13, "phone")
        .when(mention.rlike(r"[+(]"), "phone")
        .when(_card(mention).isNotNull(), "card")
    )


def _names(mention: Column) -> tuple[Column, Column, Column]:
    """Title, given name and family name of a mention of a person; empty where there is none."""
    title = F.regexp_extract(mention, f"^{TITLE}", 0)
    rest = F.split(F.substring(mention, F.length(title) + 1, F.length(mention)), " ")
    return title, F.when(F.size(rest) > 1, rest[0]).otherwise(""), F.element_at(rest, -1)


def _gender(title: Column, given: Column) -> Column:
    female = F.regexp_replace(title, r"[. ]", "").isin(*FEMALE_TITLES) | ((title == "") & given.isin(*FEMALE_NAMES))
    return F.when(female, "female").otherwise("male")


def entities(mention: Column) -> Column:
    """The entities of a mention, as ``kind`` + separator + ``key``: two for a full name, none for other digits."""
    title, given, family = _names(mention)
    key = lambda kind, value: F.concat_ws(SEPARATOR, kind if isinstance(kind, Column) else F.lit(kind), value)
    names = F.array(key("family", F.lower(family)), F.when(given != "", key(_gender(title, given), F.lower(given))))

    def found(kind: Column) -> Column:
        plain = F.when(kind == "phone", F.right(_digits(mention), F.lit(10))).when(kind == "card", _card(mention)).otherwise(F.lower(mention))
        return F.array_compact(F.when(kind == "name", names).when(kind.isNotNull(), F.array(key(kind, plain))).otherwise(F.array().cast("array<string>")))

    return bind(kind_of(mention), found)


def surrogate(entity: Column, attempt: Column, secret: str) -> Column:
    """The plain surrogate of an entity, another one for each attempt."""
    kind, key = F.substring_index(entity, SEPARATOR, 1), F.substring_index(entity, SEPARATOR, -1)

    def made(h: Column) -> Column:
        digits = F.translate(h, "abcdef", "012345")
        letters = [F.translate(F.substring(h, i, 1), HEX, VOWELS if i % 2 == 0 else CONSONANTS) for i in range(1, 9)]
        octet = lambda i: F.conv(F.substring(h, i, 2), 16, 10).cast("int")
        word = lambda n, ending: F.concat(*letters[:n], F.lit(ending))
        name = F.when(kind == "female", word(6, "a")).when(kind == "male", word(6, "n")).otherwise(word(8, "r"))
        short = F.concat(F.substring(key, 1, 1), F.substring(digits, F.lit(1), F.length(key) - 2))
        return (
            F.when(kind == "email", F.concat(word(8, "."), F.substring(digits, 20, 4), F.lit("@example.org")))
            .when(kind == "token", F.substring(h, F.lit(1), F.length(key)))
            .when(kind == "network", F.concat_ws(".", octet(1) % 223 + 1, octet(3), octet(5), octet(7)))
            .when(kind == "phone", F.substring(digits, F.lit(1), F.length(key)))
            .when(kind == "card", F.concat(short, ((10 - _check_sum(short, 0) % 10) % 10).cast("string")))
            .otherwise(F.when(key.rlike(r"^\p{IsCyrillic}"), F.translate(name, LATIN, CYRILLIC)).otherwise(name))
        )

    return bind(F.sha2(F.concat_ws(SEPARATOR, F.lit(secret), attempt.cast("string"), entity).cast("binary"), 256), made)


def _written(mention: Column, of: Callable[[Column], Column]) -> Column:
    """A mention with its entities' surrogates in its own notation; ``of`` gives an entity's surrogate."""
    title, given, family = _names(mention)
    digits = _digits(mention)

    def filled(kind: Column, new: Column) -> Column:
        rest = F.length(digits) - F.length(new)
        number = F.when(kind == "card", F.concat(new, F.right(digits, rest))).otherwise(F.concat(F.substring(digits, F.lit(1), rest), new))
        place = lambda i: F.length(_digits(F.substring(mention, F.lit(1), i + 1)))
        write = lambda number: F.array_join(F.transform(F.split(mention, ""), lambda c, i: F.when(c.rlike(r"^\d$"), F.substring(number, place(i), F.lit(1))).otherwise(c)), "")
        return bind(number, write)

    def written(found: Column) -> Column:
        kind = F.substring_index(F.get(found, F.lit(0)), SEPARATOR, 1)
        cased = lambda new: F.when((mention == F.upper(mention)) & (mention != F.lower(mention)), F.upper(new)).otherwise(new)
        name = lambda new: F.concat(title, F.when(given != "", F.concat(F.initcap(of(F.get(found, F.lit(1)))), F.lit(" "))).otherwise(""), F.initcap(new))
        one = lambda new: F.when(kind == "family", name(new)).when(kind.isin("phone", "card"), filled(kind, new)).otherwise(cased(new))
        return F.when(F.size(found) == 0, mention).otherwise(bind(of(F.get(found, F.lit(0))), one))

    return bind(entities(mention), written)


def replaced(text: Column, attempts: Column, secret: str) -> Column:
    """``text`` with surrogates; ``attempts`` maps the entities that don't use their first one."""
    of = lambda entity: surrogate(entity, F.coalesce(attempts[entity], F.lit(0)), secret)

    def joined(mentions: Column) -> Column:
        between = F.split(text, ENTITY, -1)
        new = F.transform(mentions, lambda m: _written(m, of))
        parts = F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
        return F.when(F.size(mentions) == 0, text).otherwise(F.array_join(parts, ""))

    return F.when(may_mention(text), bind(F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)), joined)).otherwise(text)


def later_attempts(found: DataFrame, secret: str) -> DataFrame:
    """Entities whose first surrogate is taken, with the number of the attempt that gives them their own.

    Each round keeps one entity for every new surrogate, the least, and goes on
    with the others, until none is left.
    """
    left, settled, kept = found.select("entity", F.lit(0).alias("attempt")), None, []
    kind = F.substring_index("entity", SEPARATOR, 1)
    while True:
        tried = left.withColumns({"kind": kind, "value": surrogate(F.col("entity"), F.col("attempt"), secret)})
        rank = F.row_number().over(Window.partitionBy("kind", "value").orderBy("entity"))
        same = F.col("value") == F.substring_index("entity", SEPARATOR, -1)
        tried = tried.withColumn("own", (rank == 1) & ~same)
        if settled is not None:
            taken = settled.select("kind", "value", F.lit(True).alias("taken"))
            tried = tried.join(taken, ["kind", "value"], "left").withColumn("own", F.col("own") & F.col("taken").isNull()).drop("taken")
        tried = staged(tried, "surrogates")
        kept.append(tried.where("own"))
        settled = kept[-1] if settled is None else settled.unionByName(kept[-1])
        left = tried.where("NOT own").select("entity", (F.col("attempt") + 1).alias("attempt"))
        if left.isEmpty():
            return settled.where("attempt > 0").select("entity", "attempt")


def hide_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """``docs`` with surrogates in ``text``; all other columns and rows stay.

    NULL and empty texts stay as they are, and rows with the same text get the
    same result.
    """
    mentions = bind(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)), lambda m: F.array_distinct(F.flatten(F.transform(m, entities))))
    found = docs.select("text", F.when(may_mention(F.col("text")), mentions).alias("entities")).where(F.size("entities") > 0)
    found = staged(found.select(F.md5(F.col("text").cast("binary")).alias("text_key"), F.explode("entities").alias("entity")), "mentions")
    later = later_attempts(found.select("entity").distinct(), secret)
    none = F.lit(None).cast("map<string,int>")
    if later.isEmpty():
        return docs.withColumn("text", replaced(F.col("text"), none, secret))
    pairs = F.map_from_entries(F.collect_set(F.struct("entity", "attempt")))
    changed = found.join(later, "entity").groupBy("text_key").agg(pairs.alias("attempts"))
    new = replaced(docs["text"], changed["attempts"], secret)
    joined = docs.join(changed, F.md5(docs["text"].cast("binary")) == changed["text_key"], "left")
    return joined.select(*(new.alias(c) if c == "text" else docs[c] for c in docs.columns))


def surrogate_key(spark: SparkSession) -> str:
    """The secret key of the session; a random one, kept until the session ends, where none is set."""
    if not spark.conf.get(KEY, None):
        spark.conf.set(KEY, secrets.token_hex(32))
    return spark.conf.get(KEY)


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates for personal data."""
    return hide_personal_data(read_table(spark, folder, "documents"), surrogate_key(spark))
