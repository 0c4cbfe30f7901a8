"""Replaces personal data and secrets by surrogates that look alike.

Detected are e-mail addresses, phone and card numbers, IPv4 addresses, access keys, passwords and tokens
behind their names, and names of persons: in full, behind a title, and any part of a full name wherever
the same text repeats it. A surrogate depends on the key and the entity alone, so all
mentions of an entity, in any document, get the same one. It keeps the entity's format: its length,
punctuation, letter case, script and, for given names, gender. A table of all distinct entities is
checked for two entities with one surrogate, and for surrogates that are somebody else's real data; these
are drawn again. Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import let, save

#: Given names by gender and script. A name is replaced by another one of its row.
GIVEN_NAMES = (
    "Anna Maria Laura Julia Sarah Emma Elena Sofia Claire Ingrid Carmen Alice Emily Hannah Jane Susan "
    "Mary Patricia Jennifer Linda Elizabeth Barbara Jessica Karen Lisa Nancy Sandra Ashley Kimberly Donna Michelle Carol Amanda "
    "Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Pamela Nicole Catherine Christine Rachel Heather Diane "
    "Olivia Charlotte Amelia Isabella Victoria Lucy Helen Margaret Ruth Sabine Petra Monika Ursula Katrin Heike Greta Lena Lea "
    "Marie Sophie Camille Isabelle Nathalie Ana Isabel Pilar Teresa Rosa Lucia Paula Marta Cristina Beatriz Fatima Aisha Priya Yuki",
    "John Peter Thomas Michael David Robert James Daniel Carlos Pierre Hans Martin Paul Luis William Henry "
    "Kevin Richard Joseph Charles Christopher Matthew Anthony Donald Steven Andrew Kenneth Joshua George Brian Timothy Ronald Jason "
    "Edward Jeffrey Ryan Jacob Nicholas Gary Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander "
    "Patrick Jack Dennis Oliver Harry Simon Adam Philip Stefan Andreas Klaus Jürgen Wolfgang Uwe Dieter Felix Lukas Jonas Sebastian "
    "Jean Jacques François Michel Antoine Louis Nicolas Juan José Antonio Manuel Javier Miguel Pedro Pablo Diego Mohammed Ahmed Ali Omar Raj",
    "Анна Мария Елена Ольга Ирина Наталья Татьяна Светлана Екатерина Анастасия Юлия Людмила Галина Дарья Ксения Марина",
    "Иван Пётр Сергей Дмитрий Алексей Николай Михаил Андрей Александр Владимир Павел Максим Юрий Виктор Олег Игорь",
)
_LETTERS = ("abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщъыьэюя")

_ALL_NAMES = sorted(" ".join(GIVEN_NAMES).split())
_INITIALS = "".join(sorted({name[0] for name in _ALL_NAMES}))
#: Any given name; names are sorted by their first letter, so that few are tried at a place.
_NAMES = "|".join(f"{c}(?:{'|'.join(name[1:] for name in _ALL_NAMES if name[0] == c)})(?!\\p{{L}})" for c in _INITIALS)
_TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Professor|Herr|Herrn|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra|господин|госпожа"
#: Capitalised words that are no surnames though they may follow a given name.
_NO_SURNAME = "The|And|Or|Of|In|On|At|To|For|From|With|Is|Was|Has|Had|He|She|It|We|They|Und|Der|Die|Das|Ist|Hat|El|Et|Est"
_SURNAME = rf"(?!(?:{_NO_SURNAME}|{_TITLES})(?!\p{{L}}))(?:\p{{Lu}}['’])?\p{{Lu}}\p{{L}}++(?:-\p{{Lu}}\p{{L}}++)*+"
#: What is searched, by kind, in order of precedence. Every pattern starts with a character that few
#: other places have, or behind a border, so that a text is searched in one quick pass.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    # The name may end a longer one and stand in quotes; a value in quotes may hold spaces.
    "secret": r"(?=[PpSsTtAa])(?i:password|passwd|pwd|secret(?:[_-]?access)?(?:[_-]?key)?|token|api[_ -]?key)\\?[\"']?\s{0,3}[=:]\s{0,3}"
    r"(?:\"[^\"\n]{6,}+(?=\"|$)|'[^'\n]{6,}+(?='|$)|\\?[\"']?[^\s\"']{6,})",
    "access_key": r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)",
    "card": r"(?<![\w.])\d{4}(?:(?:[ -]?\d{4}){2}[ -]?\d{1,7}|[ -]\d{6}[ -]\d{4,5})\b",
    # With a country code or brackets; in groups of 3, 3 and 4 digits; or at least 9 digits that begin with 0 and are no date.
    "phone": r"(?:(?<!\w)\+\d{1,3}[ .-]?)?(?<!\w)\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}\b|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}\b"
    r"|(?<![\w.,+-])(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?!\w|[.-]\d)"
    r"|(?<![\w.,:/+-])(?=0[1-9](?:[ ./-]?\d){7})(?!\d\d[./-]\d\d[./-](?:19|20)\d\d(?!\d))0[1-9]\d{0,3}(?:[ ./-]?\d{2,8}){1,4}\b",
    # A given name, perhaps more of them or initials, and a surname; or a title and a surname.
    "person": rf"(?<!\p{{L}})(?=[{_INITIALS}MDPHFSг])(?:(?:(?:{_TITLES})\.?\s)*(?:{_NAMES})(?:\s(?:{_NAMES}|\p{{Lu}}\.))*"
    rf"\s(?:(?:van|von|de|der|den|la|da|di)\s){{0,3}}{_SURNAME}|(?:(?:{_TITLES})\.?\s)+{_SURNAME})",
}
ANY = "|".join(PATTERNS.values())
#: Every entity but a person has one of these signs; most texts have none and need no closer look.
_SIGNS = "[0-9@=:]|AKIA|ASIA"
#: Draws for an entity before its surrogate grows by a character. Short names and numbers have few surrogates, of
#: which some are taken; each longer one has many times as many, so the draws soon end.
DRAWS_PER_LENGTH = 3
#: The beginning of an entity that stays as it is.
_FIXED = {
    "secret": r"^[^=:]+[=:]\s*\\?[\"']?",
    "access_key": r"^[A-Z]{4}",
    "phone": r"^\+\d{1,3}(?=\D)|^",
    "card": r"^\d",
    "person": rf"^(?:\S+\s)*(?:(?:{_NAMES})$)?",
}


def _kind(entity: Column) -> Column:
    out = F.lit("person")
    for kind, pattern in reversed([*PATTERNS.items()][:-1]):
        out = F.when(entity.rlike(f"^(?:{pattern})$"), kind).otherwise(out)
    return out


def _fixed(entity: Column, kind: Column) -> Column:
    out = F.lit("")
    for name, pattern in _FIXED.items():
        out = F.when(kind == name, F.regexp_extract(entity, pattern, 0)).otherwise(out)
    return out


def search_pattern(text: Column) -> Column:
    """What to search a text for: ANY and, alone, every name of a person that the text mentions in full.

    Null where it mentions nobody; then ANY is enough.
    """
    words = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(PATTERNS["person"]), F.lit(0)), lambda full: F.split(full, r"\s")))
    names = F.array_distinct(F.filter(words, lambda w: w.rlike(f"^{_SURNAME}$")))
    # In descending order a name comes before its own beginning.
    either = let(names, lambda n: F.array_join(F.sort_array(F.array_union(n, F.transform(n, F.upper)), asc=False), "|"))
    return F.when(text.rlike(PATTERNS["person"]), F.concat(F.lit(ANY + r"|(?<![\p{L}\d_])(?:"), either, F.lit(r")(?![\p{L}\d_])")))


def find_entities(text: Column, pattern: Column) -> Column:
    """All entities of a text in order: an array of (kind, fixed, core), core being what is replaced.

    pattern is the text's search_pattern. Null where there are none.
    """

    def entity(found: Column) -> Column:
        return let(_kind(found), lambda kind: let(_fixed(found, kind), lambda fixed: parted(found, kind, fixed)))

    def parted(found: Column, kind: Column, fixed: Column) -> Column:
        return F.struct(kind.alias("kind"), fixed.alias("fixed"), F.substr(found, F.char_length(fixed) + 1).alias("core"))

    parts = F.transform(F.regexp_extract_all(text, F.coalesce(pattern, F.lit(ANY)), F.lit(0)), entity)
    return F.when(pattern.isNotNull() | text.rlike(_SIGNS), parts)


def _with_entities(docs: DataFrame) -> DataFrame:
    """The documents with their search pattern and entities.

    Behind a generator these are columns, which no other expression or filter computes again.
    """
    docs = docs.select("*", F.explode(F.array(search_pattern(F.col("text")))).alias("pattern"))
    return docs.select("*", F.explode(F.array(find_entities(F.col("text"), F.col("pattern")))).alias("entities"))


def surrogate(kind: Column, core: Column, attempt: Column, key: str) -> Column:
    """The surrogate of a core: every letter and digit is drawn anew, in its case and script.

    The draws depend on the key, the kind, the attempt and the core in lower case. After every DRAWS_PER_LENGTH
    attempts the surrogate is a character longer than the core, but for an IP address.
    """
    latin, cyrillic = _LETTERS
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, attempt.cast("string"), F.lower(core)).cast("binary"), 256)

    def pick(letters: str, draw: Column) -> Column:
        return F.substr(F.lit(letters), F.pmod(draw, F.lit(len(letters))).cast("int") + 1, F.lit(1))

    def letter(c: Column, draw: Column, small: Column) -> Column:
        return (
            F.when(c.rlike("[0-9]"), pick("0123456789", draw))
            .when(c.rlike("[а-яё]"), pick(cyrillic, draw))
            .when(c.rlike("[А-ЯЁ]"), F.upper(pick(cyrillic, draw)))
            .when(c.rlike(r"\p{Lu}"), F.upper(pick(latin, draw)))
            .when(c.rlike(r"\p{L}"), F.when(small, pick(latin[:6], draw)).otherwise(pick(latin, draw)))
            .otherwise(c)
        )

    def characters(seed: Column) -> Column:
        # Hexadecimal digits stay such; the last label of a mail address stays as it is.
        body = F.when(kind == "email", F.regexp_extract(core, r"^(.*)\.[^.]*$", 1)).otherwise(core)
        more = F.repeat(F.regexp_extract(body, r"([0-9\p{L}])[^0-9\p{L}]*$", 1), F.floor(attempt / DRAWS_PER_LENGTH).cast("int"))
        body = F.when(attempt >= DRAWS_PER_LENGTH, F.concat(body, more)).otherwise(body)
        drawn = let(
            core.rlike("^[0-9a-f]{16,}$"),
            lambda small: F.transform(F.split(body, "", -1), lambda c, i: let(F.xxhash64(seed, i), lambda d: letter(c, d, small))),
        )
        return F.concat(F.array_join(drawn, ""), F.when(kind == "email", F.regexp_extract(core, r"\.[^.]*$", 0)).otherwise(""))

    def octets(seed: Column) -> Column:
        numbers = F.transform(F.split(core, r"\."), lambda o, i: (F.pmod(F.xxhash64(seed, i), F.lit(254)) + 1).cast("string"))
        return F.array_join(numbers, ".")

    return let(digest, lambda seed: F.when(kind == "ip", octets(seed)).otherwise(characters(seed)))


def _given_names(fixed: Column, key: str) -> Column:
    """Every given name in what precedes a surname is replaced; titles and initials stay."""
    return F.array_join(F.transform(F.split(fixed, r"(?<=\s)", -1), lambda word: _given_name(word, key)), "")


def _given_name(fixed: Column, key: str) -> Column:
    """Another given name of the same gender and script; the key turns each row of names by a fixed step."""
    out = fixed
    for row in GIVEN_NAMES:
        names = row.split()
        turn = F.pmod(F.xxhash64(F.lit(key), F.lit(row)), F.lit(len(names) - 1)).cast("int") + 1
        place = F.array_position(F.array(*map(F.lit, names)), F.regexp_replace(fixed, r"\s", "")).cast("int")
        other = F.get(F.array(*map(F.lit, names)), (place - 1 + turn) % len(names))
        out = F.when(place > 0, F.concat(other, F.regexp_extract(fixed, r"\s?$", 0))).otherwise(out)
    return out


def _redrawn(spark: SparkSession, docs: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The entities of every text (known by its hash), and the attempts of those whose first surrogate was not free."""
    found = _with_entities(docs).select(F.xxhash64("text").alias("of"), F.explode("entities").alias("e"))
    mentions = found.select("of", "e.kind", F.lower("e.core").alias("core")).distinct()
    # A value of signs alone, such as a masked password, is its own surrogate.
    mentions = save(spark, mentions.where(F.col("core").rlike(r"[0-9\p{L}]")), "entities")
    entities = mentions.select("kind", "core").distinct().withColumn("attempt", F.lit(0))
    moved = None
    while True:
        drawn = save(spark, entities.withColumn("drawn", F.lower(surrogate(F.col("kind"), F.col("core"), F.col("attempt"), key))), "surrogates")
        # A drawn value is claimed by the entity that is so in truth, else by the first one.
        real = drawn.select("kind", F.col("core").alias("value"), F.lit("").alias("owner"))
        claims = real.union(drawn.select("kind", "drawn", F.concat(F.lit("\x01"), F.col("core"))))
        shared = claims.groupBy("kind", "value").agg(F.min("owner").alias("first"), F.count("*").alias("n")).where("n > 1")
        shared = save(spark, shared, "shared-surrogates")
        if shared.isEmpty():
            return mentions, drawn.where("attempt > 0").select("kind", "core", "attempt")
        taken = shared.select("kind", F.col("value").alias("drawn"), "first")
        lost = F.coalesce(F.col("first") != F.concat(F.lit("\x01"), F.col("core")), F.lit(False))
        entities = drawn.join(taken, ["kind", "drawn"], "left").select("kind", "core", (F.col("attempt") + lost.cast("int")).alias("attempt"))


def replace_entities(spark: SparkSession, docs: DataFrame, key: str) -> DataFrame:
    """Every document with surrogates in place of its personal data: doc_id, text and n_entities.

    A null text stays null; a text without entities stays as it is. Whoever has the key can tell whether
    a guessed entity belongs to a surrogate, so it must be kept secret.
    """
    docs = docs.select("doc_id", "text")
    mentions, redrawn = _redrawn(spark, docs, key)
    attempts = F.lit(None).cast("map<string,int>")
    if not redrawn.isEmpty():
        entry = F.struct(F.concat_ws("\x1f", "kind", "core"), "attempt")
        own = mentions.join(redrawn, ["kind", "core"]).groupBy("of").agg(F.map_from_entries(F.collect_set(entry)).alias("attempts"))
        docs = docs.join(own, F.xxhash64("text") == F.col("of"), "left")
        attempts = F.col("attempts")

    def replaced(e: Column) -> Column:
        attempt = F.coalesce(F.element_at(attempts, F.concat_ws("\x1f", e["kind"], F.lower(e["core"]))), F.lit(0))
        fixed = F.when(e["kind"] == "person", _given_names(e["fixed"], key)).otherwise(e["fixed"])
        return F.concat(fixed, surrogate(e["kind"], e["core"], attempt, key))

    # What lies between the entities, and the entities themselves, in turn.
    between = F.split("text", F.coalesce("pattern", F.lit(ANY)), -1)
    parts = F.zip_with(between, F.transform("entities", replaced), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return _with_entities(docs).select(
        "doc_id",
        F.when(F.size("entities") > 0, F.array_join(parts, "")).otherwise(F.col("text")).alias("text"),
        F.greatest(F.coalesce(F.size("entities"), F.lit(0)), F.lit(0)).alias("n_entities"),
    )
