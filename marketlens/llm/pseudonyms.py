"""Format-preserving pseudonyms for personal data.

Card numbers, telephone numbers, identity numbers, network addresses and dates
are replaced by others of the same format through a keyed Feistel permutation:
the value is cut in two parts, and each part in turn is shifted by a keyed hash
of the other. Equal values get equal pseudonyms in every document, different
values get different ones, and whoever has the key can reverse them. Values are
checked first: a long number counts as a card only if its check digit is right,
and its pseudonym has a right one too. E-mail addresses keep their domain; a
keyed digest replaces the name.

Everything is a column expression on one row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Dates from 1900 to 2099 are personal; their number is the product of two parts.
FIRST_DAY, DATE_PARTS = "1900-01-01", (17, 4297)
#: Of two patterns that fit, the later counts: a day comes before its month unless it can't.
DATE_FORMATS = {r"^\d{4}-": "yyyy-MM-dd", r"^\d{4}/": "yyyy/MM/dd", r"^\d\d\.": "dd.MM.yyyy", r"^\d\d/": "dd/MM/yyyy",
                r"^\d\d/(?:1[3-9]|[23])": "MM/dd/yyyy"}
#: Country codes of telephone numbers; those not named have three digits.
COUNTRY = r"^(\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}))"

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
EMAIL = r"[A-Za-z0-9._%+\-]++@[A-Za-z0-9\-]++(?:\.[A-Za-z0-9\-]++)+"
ADDRESS = rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.?[0-9])"
DATE = r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![0-9])"
IDENTITY = r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])"
CARD = r"[0-9](?:[ \-]?[0-9]){12,18}(?![0-9])"
#: Cards as they are usually written, and all other ways, long ones first.
USUAL_CARDS = (r"[0-9]{13,19}", r"[0-9]{4}(?:[ \-][0-9]{4}){3}", r"[0-9]{4}[ \-][0-9]{6}[ \-][0-9]{4,5}")
OTHER_CARDS = tuple(rf"[0-9](?:[ \-]?[0-9]){{{n - 1}}}" for n in range(19, 12, -1))
LOCAL_PHONE = r"(?:\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{4})(?![0-9])"
#: The last groups of an international number are not the start of another value.
PHONE = r"(?:\+[0-9]{1,3}[ .\-]?\(?[0-9]{1,4}\)?(?:[ .\-]?[0-9]{2,4}){2}" \
        rf"(?:(?![ .\-](?:{DATE}|{IDENTITY}|{LOCAL_PHONE}|<usual>))[ .\-]?[0-9]{{2,4}}){{0,2}}(?![0-9])|{LOCAL_PHONE})"
#: Found only where no word, number or address is under way.
START = r"(?<![A-Za-z0-9._%+\-@])"
#: A card in its usual form may also follow a letter at once.
CARD_START = rf"(?:{START}|(?<=[A-Za-z]))"
#: The cards of the text take the places of <usual> and <other>, so that a number
#: which is no card never hides what it runs into.
PERSONAL = rf"(?:{START}(?:{EMAIL}|{ADDRESS}|{DATE}|{IDENTITY}|<usual>|{PHONE}|<other>)|(?<=[A-Za-z])<usual>(?![A-Za-z]))"
NOTHING = "(?!)"


def _keyed(key: str, *parts: Column) -> Column:
    """A whole number below 2^60 from a digest of the key and the parts."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def feistel(left: Column, right: Column, sizes: tuple, key: str, kind: Column) -> Column:
    """Permute the pairs of 0 <= left < sizes[0] and 0 <= right < sizes[1]; the
    result is a struct of both."""
    first, second = (F.lit(s).cast("bigint") if isinstance(s, int) else s for s in sizes)

    def turn(pair: Column, k: Column) -> Column:
        a, b = pair["a"], pair["b"]
        odd = k % 2 == 1
        return F.struct(F.when(odd, (a + _keyed(key, kind, k, b)) % first).otherwise(a).alias("a"),
                        F.when(odd, b).otherwise((b + _keyed(key, kind, k, a)) % second).alias("b"))

    start = F.struct(left.cast("bigint").alias("a"), right.cast("bigint").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (2 to 36)."""
    length = F.length(digits)
    half = F.floor(length / 2).cast("int")
    size = lambda n: F.pow(F.lit(10.0), n).cast("bigint")
    pair = feistel(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), (size(half), size(length - half)),
                   key, F.concat(F.lit(kind), length.cast("string")))
    return F.transform(F.array(pair), lambda p: F.concat(F.lpad(p["a"].cast("string"), half, "0"),
                                                         F.lpad(p["b"].cast("string"), length - half, "0")))[0]


def _check_sum(payload: Column) -> Column:
    """The check digit that a card number with these leading digits needs."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(payload, i, F.lit(1)).cast("int")
        twice = (F.length(payload) - i) % 2 == 0
        return total + F.when(twice, 2 * digit - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return (10 - F.aggregate(F.sequence(F.lit(1), F.length(payload)), F.lit(0), add) % 10) % 10


def _is_card(value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return _check_sum(F.substr(digits, F.lit(1), F.length(digits) - 1)) == F.right(digits, F.lit(1)).cast("int")


def _cards(text: Column, forms: tuple[str, ...], start: str = START) -> Column:
    """A pattern for the numbers of these forms in the text whose check digit is right."""
    found = [F.regexp_extract_all(text, F.lit(rf"{start}(?=({form})(?![0-9]))"), F.lit(1)) for form in forms]
    cards = F.filter(F.array_distinct(F.flatten(F.array(*found))), _is_card)
    return F.concat(F.lit("(?:"), F.array_join(F.concat(F.array(F.lit(NOTHING)), cards), "|"), F.lit(")(?![0-9])"))


def _fill(pattern: Column, digits: Column) -> Column:
    """Put the digits, in order, where the pattern has digits."""
    def place(done: Column, i: Column) -> Column:
        char = F.substr(pattern, i, F.lit(1))
        isdigit = char.rlike("[0-9]")
        return F.struct(
            F.concat(done["text"], F.when(isdigit, F.substr(digits, done["k"], F.lit(1))).otherwise(char)).alias("text"),
            (done["k"] + F.when(isdigit, 1).otherwise(0)).alias("k"))

    return F.aggregate(F.sequence(F.lit(1), F.length(pattern)), F.struct(F.lit("").alias("text"), F.lit(1).alias("k")),
                       place, lambda done: done["text"])


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; a value that fails its check stays."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    payload = F.substr(digits, F.lit(1), F.length(digits) - 1)
    card_ok = _check_sum(payload) == F.right(digits, F.lit(1)).cast("int")
    new_payload = _permuted_digits(payload, key, "card")
    card = F.when(card_ok, _fill(value, F.transform(F.array(new_payload), lambda p: F.concat(
        p, _check_sum(p).cast("string")))[0])).otherwise(value)

    octet = lambda i: F.split(value, r"\.")[i].cast("bigint")
    address = F.transform(
        F.array(feistel(octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), (65536, 65536), key, F.lit("address"))),
        lambda p: F.concat_ws(".", *[F.shiftright(p[half], 8 - low) % 256 for half in "ab" for low in (0, 8)]))[0]

    date = value
    for start, form in DATE_FORMATS.items():
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        a, b = DATE_PARTS
        moved = feistel(F.floor(day / b), day % b, DATE_PARTS, key, F.lit("date"))
        other = F.transform(F.array(moved), lambda p: F.date_format(
            F.date_add(F.lit(FIRST_DAY).cast("date"), (p["a"] * b + p["b"]).cast("int")), form))[0]
        date = F.when(value.rlike(start), F.when((day >= 0) & (day < a * b), other).otherwise(value)).otherwise(date)

    prefix = F.regexp_extract(value, COUNTRY, 1)
    local = F.substr(value, F.length(prefix) + 1)
    phone = F.concat(prefix, _fill(local, _permuted_digits(F.regexp_replace(local, "[^0-9]", ""), key, "phone")))

    name = F.regexp_extract(value, "^([^@]*)@", 1)
    email = F.concat(F.lit("u"), F.substring(F.sha2(F.concat(F.lit(key), F.lower(value)), 256), 1, 12),
                     F.substr(value, F.length(name) + 1))
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return F.when(value.contains("@"), email).when(whole(ADDRESS), address).when(whole(DATE), date) \
        .when(whole(IDENTITY), _fill(value, _permuted_digits(digits, key, "identity"))) \
        .when(whole(CARD), card).otherwise(phone)


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """Columns ``doc`` (struct of all input columns), ``clean`` (the text with
    pseudonyms) and ``found`` (values replaced). A null text stays null."""
    text = F.col("text")
    plain = F.lit(PERSONAL.replace("<usual>", NOTHING).replace("<other>", NOTHING))
    own = F.replace(F.replace(F.lit(PERSONAL), F.lit("<usual>"), _cards(text, USUAL_CARDS, CARD_START)),
                    F.lit("<other>"), _cards(text, OTHER_CARDS))
    searched = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text",
                           F.when(text.rlike(CARD_START + OTHER_CARDS[-1]), own).alias("own"))
    found = searched.select("doc", "text", "own", F.when(text.rlike("[0-9@]"), F.when(
        F.col("own").isNull(), F.regexp_extract_all("text", plain, F.lit(0)))
        .otherwise(F.regexp_extract_all("text", F.col("own"), F.lit(0)))).alias("values"))
    some = F.size("values") > 0
    named = found.select("doc", "text", "values", F.when(some, F.split("text", F.coalesce("own", plain), -1)).alias("rest"),
                         F.when(some, F.transform("values", lambda v: pseudonym(v, key))).alias("names"))
    joined = F.array_join(F.zip_with("rest", "names", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.arrays_zip("values", "names"), lambda p: p["values"] != p["names"]))
    return named.select("doc", F.when(F.col("names").isNotNull(), joined).otherwise(F.col("text")).alias("clean"),
                        F.when(F.col("names").isNotNull(), changed).otherwise(0).cast("bigint").alias("found"))


def pseudonym_report(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, the ``text`` with pseudonyms and ``n_replaced``, one row per document."""
    return with_pseudonyms(docs, key).select("doc.doc_id", F.col("clean").alias("text"), F.col("found").alias("n_replaced"))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """The documents with pseudonyms in ``text``, ``n_chars`` kept in step."""
    columns = {"text": F.col("clean"), "n_chars": F.length("clean").cast("bigint")}
    return with_pseudonyms(docs, key).select(
        *[columns[c].alias(c) if c in columns else F.col(f"doc.`{c}`") for c in docs.columns])
