"""Personal data: replace what identifies a person by keyed surrogates of the same kind and form.

Masks such as ``[EMAIL]`` teach a model text that nobody writes.  Surrogates keep the text natural: a
phone number becomes another phone number in the same layout, a woman's name another woman's name in
the same script.  One value gets one surrogate everywhere, so references survive, and two values
never share one, so people stay distinct.  Without the key surrogates can't be traced back.

A person is found by a known given name before a surname; once found, the surname or given name alone
is replaced too in that document, and goes to the first person there who bears it.  Not found are
given names missing in ``given_names``, surnames before the given name or on another line, persons
never named in full, inflected names, postal addresses, dates of birth, and secrets that neither have
a known form nor are assigned to a name like ``password``.

Everything here is SQL functions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topup_pulse.llm.given_names import KNOWN_NAMES, any_of
from topup_pulse.llm.samples import stored

#: Given names of surrogates, by script and gender.
GIVEN_NAMES = {
    ("latin", "f"): "Alice Anna Barbara Carmen Charlotte Claire Elena Emily Emma Hannah Isabel Julia Katharina Laura Maria Sarah Sofia Sophie".split(),
    ("latin", "m"): "Alexander Antonio Carlos Charles David Felix Henri James John Jorge Louis Lukas Michael Miguel Paul Peter Robert Thomas".split(),
    ("cyrillic", "f"): "Анна Вера Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Софья Татьяна".split(),
    ("cyrillic", "m"): "Алексей Андрей Борис Виктор Дмитрий Иван Михаил Николай Олег Павел Сергей Юрий".split(),
}
#: Syllables of surrogate family names.
SYLLABLES = {
    "latin": "ba be bo da de do ka ke ko la le lo ma me mo na ne no ra re ro sa se so ta te to va ve vo".split(),
    "cyrillic": "ба бе бо да де до ка ке ко ла ле ло ма ме мо на не но ра ре ро са се со та те то ва ве во".split(),
}
_FAMILY_END = {("latin", "f"): "n", ("latin", "m"): "n", ("cyrillic", "f"): "нова", ("cyrillic", "m"): "нов"}

_GIVEN = any_of({form for names in KNOWN_NAMES.values() for name in names for form in (name, name.upper())})
_PARTICLES = "(?:(?:van|von|der|den|de|del|della|di|da|dos|das|do|du|la|las|los|le|ten|ter|zu|zum|zur|bin|ibn|al|el) )*+"
_SURNAME = r"(?![IVX]++(?!\p{L}))(?:\p{Lu}['’])?+\p{Lu}\p{L}++(?:['’-]\p{Lu}\p{L}++)*+"
_SECOND_SURNAME = r"(?: (?:y )?(?:\p{Lu}\p{Ll}*ez|García|Díaz|Ruiz|Moreno|Romero|Torres|Navarro|Ramos|Silva|Santos|Oliveira|Pereira|Costa|Ferreira)(?!\p{L}))?+"
#: Groups: the given names, and the surname after initials or a patronymic.  The list of given names is long and
#: stands here once: plans repeat this pattern, and the driver keeps their text.
_NAME = rf"(?=\p{{Lu}})(?<!\p{{L}})((?:(?:(?<!\p{{L}})|(?<=\p{{L}})[ -]){_GIVEN})+)(?: \p{{Lu}}\.)*(?: \p{{Lu}}\p{{Ll}}+(?:вич|вна|чна|ьич))? ({_PARTICLES}{_SURNAME}{_SECOND_SURNAME})"

#: How keys of common services begin.
_KEY_START = r"(?:A[KS]IA|AIza|(?:gh[opsru]|github_pat|npm|hf|[prs]k_live|[prs]k_test)_|glpat-|xox[abeoprs]-|sk-|eyJ)"
_SECRETS = (
    r"(?<![0-9A-Za-z])(?=[a-fA-F]*+\d)[0-9a-fA-F]{32,128}+(?![0-9A-Za-z])",
    r"(?<![0-9A-Za-z])(?:A[KS]IA[0-9A-Z]{16}|AIza[\w-]{35}|(?:gh[opsru]|npm|hf)_[0-9A-Za-z]{30,}+|github_pat_\w{22,}+|[prs]k_(?:live|test)_[0-9A-Za-z]{16,}+"
    r"|(?:glpat-|xox[abeoprs]-|sk-(?=[\w-]*\d))[\w-]{16,}+|eyJ[\w-]{8,}+\.[\w-]{8,}+(?:\.[\w-]++)?+)(?![0-9A-Za-z])",
    r"(?<=PRIVATE KEY-----)[^-]{40,}+(?=-----END)",
    # What is assigned to a name like password: in quotes, or right after the equals sign.
    r"""(?<=[="'])(?<=(?i:api[_-]?key|access[_-]?key|secret[_-]?key|secret|token|passwd|password)["']?(?: ?[:=] ?["']|=))(?=[^\s"'&,;<>(){}\[\]]*\d)[^\s"'&,;<>(){}\[\]]{8,}+""",
)

#: Kinds of personal data in the order in which they are tried at a place.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": "|".join(_SECRETS),
    "iban": r"(?<![\p{L}\p{N}])(?=(?:[A-Z ]*\d){12})[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![\p{L}\p{N}])",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
    r"|(?<![\p{L}\p{N}:])(?=[a-fA-F:]*+\d)(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}|[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){1,5}::(?:[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){0,4})?)(?![\p{L}\p{N}:])",
    "phone": r"(?<![\p{L}\p{N}+])\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\p{L}\p{N}])\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
    r"|(?<![\p{L}\p{N}.,/+-])(?:\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4}|0\d{2,4}[ /-]\d{5,8})(?![\p{L}\p{N}-])",
    "number": r"(?<![\p{L}\p{N}.])(?:\d{4}[ -]){3}\d{1,7}(?![\p{L}\p{N}])|(?<![\p{L}\p{N}.])\d{13,19}(?![\p{L}\p{N}])|(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "name": _NAME,
}
#: Nothing but numbers starts right after a letter, so most places are passed over with one look.
_ANY = rf"(?:(?<![A-Za-z])|(?=\d))(?:{'|'.join(PATTERNS.values())})"
#: Marks cuts in a text and occurs in none.  Splitting by ``_ANY`` itself would compile that long pattern for each row.
_CUT = "\ue000cut-7d1f0c52b94e4a86a3e85b60c9f2d714\ue000"
#: Rounds of new draws after collisions; what still collides then gets a placeholder with its own digest.
ROUNDS = 8


def _searched(text: Column, search: Callable[[Column], Column]) -> Column:
    """``search`` with the pattern that fits a text.  Finding and cutting both choose it here, so they agree.

    All kinds but names hold a digit, an ``@`` or the start of a key, so that most texts need a search for names only.
    """
    return F.when(text.rlike(f"[0-9@]|PRIVATE KEY-----|{_KEY_START}"), search(F.lit(_ANY))).otherwise(search(F.lit(PATTERNS["name"])))


def personal_data(text: Column) -> Column:
    """All personal data in a text, in order; empty for null."""
    every = _searched(text, lambda pattern: F.regexp_extract_all(text, pattern, F.lit(0)))
    return F.coalesce(every, F.array().cast("array<string>"))


def between_personal_data(text: Column) -> Column:
    """What stands before, between and after the personal data of a text: one piece more than there are data."""
    return F.split(_searched(text, lambda pattern: F.regexp_replace(text, pattern, F.lit(_CUT))), _CUT, -1)


def _kind(value: Column) -> Column:
    # Some secrets are known by the text before them only, so a secret is what is nothing else.
    kind = F.lit("secret")
    for name, pattern in reversed(PATTERNS.items()):
        if name != "secret":
            kind = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _canonical(kind: Column, value: Column) -> Column:
    """What two spellings of the same data share: the digits of a number, an address in lower case, a name in title case."""
    digits = F.regexp_replace(value, r"(?!^\+)\D", "")
    lower = kind.isin("email", "ip") | (kind == "secret") & value.rlike("^[0-9a-fA-F]+$")
    return F.when(kind.isin("phone", "number"), digits).when(kind == "iban", F.replace(value, F.lit(" "), F.lit(""))).when(lower, F.lower(value)).when(kind == "name", F.initcap(value)).otherwise(value)


def _refill(shape: Column, drawn: Column, letters: str, digits: str) -> Column:
    """``shape`` with each letter and digit replaced by the drawn hexadecimal digit at its place, read as a letter or digit."""
    places = F.transform(F.split(shape, ""), lambda c, i: F.struct(c.alias("c"), F.substring(drawn, i % 128 + 1, F.lit(1)).alias("d")))
    new = lambda p: F.when(p.c.rlike(r"^\d$"), F.translate(p.d, "0123456789abcdef", digits)).when(
        p.c.rlike(r"^\p{L}$"), F.translate(p.d, "0123456789abcdef", letters)
    ).otherwise(p.c)
    return F.array_join(F.transform(places, new), "")


def _pick(options: list[str], drawn: Column, at: Column | int) -> Column:
    """The option that four hexadecimal digits of ``drawn`` choose."""
    number = F.conv(F.substring(drawn, F.lit(at), F.lit(4)), 16, 10).cast("int")
    return F.element_at(F.array(*map(F.lit, options)), number % len(options) + 1)


def _card_check(body: Column) -> Column:
    """The last digit of a card number whose other digits are ``body``."""
    doubled = F.transform(F.split(F.reverse(body), ""), lambda d, i: F.coalesce(d.try_cast("int"), F.lit(0)) * (2 - i % 2))
    total = F.aggregate(doubled, F.lit(0), lambda held, d: (held + d - F.when(d > 9, 9).otherwise(0)).cast("int"))
    return ((10 - total % 10) % 10).cast("string")


def _iban_check(country: Column, account: Column) -> Column:
    """The two check digits of an IBAN."""
    places = F.split(F.concat(account, country, F.lit("00")), "")
    value = lambda c: F.coalesce(F.conv(c, 36, 10).try_cast("int"), F.lit(0))
    rest = F.aggregate(places, F.lit(0), lambda held, c: ((held * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97).cast("int"))
    return F.lpad((98 - rest).cast("string"), 2, "0")


#: What a phone number keeps: its country code, or the first digit of a national number.
_DIALLED = r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|\d)"


def _with_draws(values: DataFrame) -> DataFrame:
    """What several kinds of surrogates are made of, each computed once: values refilled from their draw, and checks."""
    value, drawn = F.col("value"), F.col("drawn")
    start = F.when(F.col("kind") == "secret", F.regexp_extract(value, f"^{_KEY_START}", 0)).otherwise("")
    body = lambda number: F.substring(number, F.lit(1), F.length(value) - 1)
    is_number = F.col("kind") == "number"
    values = values.withColumns({"start": start, "filled": _refill(value, drawn, "abcdefghiklmnopr", "0123456789012345")})
    rest = F.substring(value, F.length("start") + 1, F.length(value))
    values = values.withColumn("hexed", F.when(F.col("kind").isin("secret", "ip"), _refill(rest, drawn, "abcdefabcdefabcd", "1234567890123456")))
    checks = F.when(is_number, F.transform(F.array(body(value), body(F.col("filled"))), _card_check))
    return values.withColumn("checks", checks)


def _surrogate(attempt: int) -> Column:
    """A value of the same kind and form, in canonical spelling; later attempts draw from a larger space where the form allows it.

    It is made from the columns of :func:`_with_draws`.
    """
    kind, value, drawn, filled = (F.col(name) for name in ("kind", "value", "drawn", "filled"))
    more = F.substring(drawn, F.lit(100), F.lit(2 * attempt))
    domain = F.concat(F.lit("@example."), F.coalesce(F.nullif(F.regexp_extract(value, r"\.(com|net|org)$", 1), F.lit("")), F.lit("org")))
    octets = F.array_join(F.array(*(((F.conv(F.substring(drawn, i, 4), 16, 10).cast("int") % 254) + 1).cast("string") for i in (1, 5, 9, 13))), ".")
    names = F.lit(None).cast("string")
    first = F.regexp_extract(value, r"^\p{L}+", 0)
    dialled = F.regexp_extract(value, _DIALLED, 0)
    country, account = F.substring(value, 1, 2), F.upper(F.substring(filled, F.lit(5), F.length(value)))
    for (script, gender), given in GIVEN_NAMES.items():
        family = F.concat(*(_pick(SYLLABLES[script], drawn, 5 + 4 * i) for i in range(3 + attempt)), F.lit(_FAMILY_END[script, gender]))
        names = F.when(first.isin(KNOWN_NAMES[script, gender]), F.concat_ws(" ", _pick(given, drawn, 1), F.initcap(family))).otherwise(names)
    return (
        F.when(kind == "email", F.concat(F.regexp_replace(filled, "@.*$", ""), more, domain))
        .when(kind == "secret", F.concat("start", "hexed"))
        .when((kind == "ip") & value.contains(":"), F.col("hexed"))
        .when(kind == "ip", octets)
        .when(kind == "phone", F.concat(dialled, F.substring(filled, F.length(dialled) + 1, F.length(value))))
        .when((kind == "number") & (F.col("checks")[0] == F.right(value, F.lit(1))), F.concat(F.substring(filled, F.lit(1), F.length(value) - 1), F.col("checks")[1]))
        .when(kind == "number", filled)
        .when(kind == "iban", F.concat(country, _iban_check(country, account), account))
        .otherwise(names)
    )


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``(kind, value, surrogate)`` for distinct canonical ``values`` (``kind``, ``value``).

    A surrogate is drawn from a keyed digest of its value.  Draws that equal a real value, a
    surrogate already given, or another value's draw are collisions; all but the first of equal
    draws are drawn anew.
    """
    waiting, given = values, None
    for attempt in range(ROUNDS):
        digest = lambda salt: F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(f"{salt}{attempt}"), "kind", "value"), 256)
        drawn = waiting.withColumn("drawn", F.concat(digest("a"), digest("b")))
        drawn = stored(_with_draws(drawn).select("kind", "value", _surrogate(attempt).alias("surrogate")), "drawn-surrogates")
        taken = values.select("kind", F.col("value").alias("surrogate"))
        if given is not None:
            taken = taken.unionAll(given.select("kind", "surrogate"))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("value")).join(taken, ["kind", "surrogate"], "left_anti")
        settled = stored(first.select("kind", "value", "surrogate"), "surrogates")
        given = settled if given is None else given.unionAll(settled)
        waiting = stored(drawn.select("kind", "value").join(settled, ["kind", "value"], "left_anti"), "collisions")
        if waiting.isEmpty():
            return given
    own = F.concat(F.lit("["), F.upper("kind"), F.lit("-"), F.sha2(F.concat_ws("\x1f", F.lit(key), "kind", "value"), 256), F.lit("]"))
    return given.unionAll(waiting.withColumn("surrogate", own))


def _as_written(kind: Column, value: Column, surrogate: Column) -> Column:
    """A surrogate in the layout and case of the value that it replaces."""
    put = F.replace(surrogate, F.lit("+"), F.lit(""))
    so_far = lambda i: F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), "[^0-9A-Z]", ""))
    digits = F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike("^[0-9A-Z]$"), F.substring(put, so_far(i), F.lit(1))).otherwise(c))
    shouted = (value == F.upper(value)) & (value != F.lower(value))
    laid_out = kind.isin("phone", "number", "iban") & ~surrogate.startswith("[")
    return F.when(laid_out, F.array_join(digits, "")).when(kind.isin("email", "secret", "name") & shouted, F.upper(surrogate)).otherwise(surrogate)


def _name_parts(written: Column, new: Column) -> Column:
    """``(old, new)`` for what a person may be called later on: the surname, each word of it, and the given name."""
    given, surname = (F.regexp_extract(written, _NAME, group) for group in (1, 2))
    words = F.filter(F.split(surname, " "), lambda word: word.rlike(r"^\p{Lu}"))
    surnames = F.array_distinct(F.concat(F.array(surname), words))
    new_given, new_surname = F.split_part(new, F.lit(" "), F.lit(1)), F.split_part(new, F.lit(" "), F.lit(-1))
    parts = F.transform(surnames, lambda old: F.struct(old.alias("old"), new_surname.alias("new")))
    return F.concat(parts, F.array(F.struct(given.alias("old"), new_given.alias("new"))))


def _fill_between(text: Column, pattern: Column | str, new: Column) -> Column:
    """``text`` with the matches of ``pattern`` replaced by the items of ``new``, in order."""
    return F.array_join(F.zip_with(F.split(text, pattern, -1), F.concat(new, F.array(F.lit(""))), lambda kept, put: F.concat(kept, put)), "")


def replace_personal_data(documents: DataFrame, key: str, output: str = "replaced") -> DataFrame:
    """``documents`` with the personal data in the whole ``text`` replaced, and their number in column ``output``.

    Texts without personal data, null and empty ones among them, stay as they are and are not
    shuffled.  Repeated rows and rows with a null ``doc_id`` are treated like any other.  A column
    that already has the name ``output`` is replaced.
    """
    found = documents.select("doc_id", personal_data(F.col("text")).alias("__found")).where(F.size("__found") > 0)
    found = stored(found.distinct(), "personal-data")
    mentions = found.select("doc_id", "__found", F.posexplode("__found").alias("place", "written"))
    mentions = mentions.withColumn("kind", _kind(F.col("written")))
    mentions = mentions.withColumn("value", _canonical(F.col("kind"), F.col("written")))
    surrogates = assign_surrogates(mentions.select("kind", "value").distinct(), key)
    new = _as_written(F.col("kind"), F.col("written"), F.col("surrogate"))
    mentions = mentions.join(surrogates, ["kind", "value"]).withColumn("new", new)
    parts = F.when(F.col("kind") == "name", _name_parts(F.col("written"), F.col("new"))).otherwise(F.array().cast("array<struct<old:string,new:string>>"))
    lists = mentions.withColumn("parts", parts).groupBy("doc_id", "__found").agg(F.array_sort(F.collect_list(F.struct("place", "new", "parts"))).alias("__new"))
    lists = lists.select(F.col("doc_id").alias("__doc_id"), F.col("__found").alias("__old"), F.col("__new.new").alias("__new"), F.flatten("__new.parts").alias("__parts"))

    searched = documents.drop(output).withColumn("__found", personal_data(F.col("text")))
    clean = searched.where(F.size("__found") == 0).drop("__found").withColumn(output, F.lit(0))
    private = searched.where(F.size("__found") > 0).join(lists, F.col("doc_id").eqNullSafe(F.col("__doc_id")) & (F.col("__found") == F.col("__old")))
    again = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join("__parts.old", "|"), F.lit(r")(?=s?(?![\p{L}\p{N}]))"))
    private = private.withColumns({"__between": between_personal_data(F.col("text")), "__again": F.when(F.size("__parts") > 0, again)})
    renamed = lambda old: F.element_at("__parts.new", F.array_position("__parts.old", old).cast("int"))
    later = lambda text: _fill_between(text, F.col("__again"), F.transform(F.regexp_extract_all(text, F.col("__again"), F.lit(0)), renamed))
    between = F.when(F.col("__again").isNull(), F.col("__between")).otherwise(F.transform("__between", later))
    repeated = F.aggregate("__between", F.lit(0), lambda held, text: held + F.coalesce(F.regexp_count(text, F.col("__again")), F.lit(0)))
    pieces = F.zip_with(between, F.concat("__new", F.array(F.lit(""))), lambda text, new: F.concat(text, new))
    private = private.withColumns({"text": F.array_join(pieces, ""), output: F.size("__found") + repeated})
    private = private.drop("__found", "__doc_id", "__old", "__new", "__parts", "__between", "__again")
    return clean.unionByName(private)
