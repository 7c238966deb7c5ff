"""Keyed pseudonyms for personal data that keep each value's format.

Numbers and dates are permuted inside their own format by a Feistel network:
a valid card number becomes another valid card number of the same length, a
date another date, an address another address. Equal values get equal
pseudonyms under one key, so records stay linked across documents while the
value itself is gone. Everything is built from Spark column functions.

What is found, and what it becomes:

- e-mail addresses: a keyed name of twelve hex digits at ``example.invalid``
- access tokens, 32 or more hex digits in a row with a number among them: as many keyed
  hex digits
- IPv4 addresses whose four parts are 0 to 255: another such address
- dates ``yyyy-MM-dd`` that exist, 1900 to 2099: another such date
- phone numbers with a country code or an area code in brackets: other digits,
  country code and punctuation kept. A number ends with its country's count of digits,
  so what follows it is read by itself
- social security numbers ``ddd-dd-dddd``: other digits
- card numbers of 13 to 19 digits whose check digit is right: other digits, again with
  the right one. Other long numbers, such as times in milliseconds, stay
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
SECRET = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![0-9A-Za-z])"
_BYTE = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"(?<![0-9.])(?:{_BYTE}\.){{3}}{_BYTE}(?!\.?[0-9])"
DATE = r"(?<![0-9-])(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9-])"
#: A digit of a phone number with what may stand before it; never the start of an address or a date.
_DIGIT = rf"(?:\)[ .-]?|[ .-]?\(|[ .-])?(?!{IPV4}|{DATE})[0-9]"
#: Country codes by the number of digits that follow them.
_COUNTRIES = {8: "45|47", 9: "27|31|33|34|40|41|48|61|351|380|420|421", 10: "1|7|30|44|52|90|91", 11: "86"}
#: Elsewhere, or in another length, the first group that brings nine digits ends the
#: number; shorter ones are two to four groups.
PHONE = (
    r"(?<![0-9+])(?:"
    + "|".join(rf"\+(?:{codes})(?:{_DIGIT}){{{n}}}(?![0-9])" for n, codes in _COUNTRIES.items())
    + rf"|\+[0-9]{{1,3}}(?:{_DIGIT}){{9,12}}?(?![0-9])"
    + rf"|\+[0-9]{{1,3}}[ .-]?(?:\([0-9]{{2,4}}\)[ .-]?)?[0-9]{{2,4}}(?:[ .-]?(?!{IPV4}|{DATE})[0-9]{{2,4}}){{1,3}}"
    + r"|\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4})(?![0-9])"
)
#: Country codes have one digit in zones 1 and 7, two for these countries, and three elsewhere.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
SSN = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
NUMBER = r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])"
#: Every kind at once; where two could begin at one place, the earlier wins.
PERSONAL = "|".join([EMAIL, SECRET, IPV4, DATE, PHONE, SSN, NUMBER])

ROUNDS = 8
#: Days from 1900-01-01 to 2099-12-31 are 17 times 4297.
_DAY_PARTS = (17, 4297)


def _feistel(left: Column, right: Column, left_size, right_size, key: str, label: str) -> Column:
    """Permutes pairs below the two sizes: each half in turn is shifted by a keyed
    number drawn from the other. A struct holds both, so no step is computed twice."""
    state = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    turns = F.array(*[F.lit(i) for i in range(ROUNDS)])
    wrap = lambda size: F.lit(size) if isinstance(size, int) else size

    def step(pair: Column, turn: Column) -> Column:
        from_right = F.sha2(F.concat_ws("|", F.lit(key), F.lit(label), turn, F.lit("l"), pair["r"]), 256)
        from_left = F.sha2(F.concat_ws("|", F.lit(key), F.lit(label), turn, F.lit("r"), pair["l"]), 256)
        number = lambda digest: F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        return F.when(
            turn % 2 == 0,
            F.struct(F.pmod(pair["l"] + F.pmod(number(from_right), wrap(left_size)), wrap(left_size)).alias("l"), pair["r"].alias("r")),
        ).otherwise(
            F.struct(pair["l"].alias("l"), F.pmod(pair["r"] + F.pmod(number(from_left), wrap(right_size)), wrap(right_size)).alias("r"))
        )

    return F.aggregate(turns, state, step)


def permute_digits(digits: Column, key: str, label: str) -> Column:
    """Another string of as many digits, 2 to 36; a permutation for each length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.pow(F.lit(10), n).cast("long")
    left, right = F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest)
    pair = _feistel(left, right, size(half), size(rest), key, label)
    spelled = lambda pair: F.concat(F.lpad(pair["l"].cast("string"), half, "0"), F.lpad(pair["r"].cast("string"), rest, "0"))
    return F.transform(F.array(pair), spelled)[0]


def _luhn(digits: Column) -> Column:
    """The check digit for ``digits``."""
    places = F.split(F.reverse(digits), "")
    doubled = lambda d, i: F.when(i % 2 == 0, F.when(d * 2 > 9, d * 2 - 9).otherwise(d * 2)).otherwise(d)
    total = F.aggregate(F.transform(places, lambda d, i: doubled(d.cast("int"), i)), F.lit(0), lambda a, d: a + d)
    return F.pmod(10 - total % 10, F.lit(10)).cast("string")


def _checked(digits: Column) -> Column:
    """Whether the last of ``digits`` is the check digit of the others."""
    return F.substring(digits, -1, 1) == _luhn(F.substring(digits, F.lit(1), F.length(digits) - 1))


def _refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))
    return F.aggregate(
        F.split(shape, ""),
        start,
        lambda so_far, c: F.when(
            c.rlike("^[0-9]$"),
            F.struct(F.concat(so_far["text"], F.substring(digits, so_far["at"], F.lit(1))).alias("text"), (so_far["at"] + 1).alias("at")),
        ).otherwise(F.struct(F.concat(so_far["text"], c).alias("text"), so_far["at"].alias("at"))),
    )["text"]


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that :data:`PERSONAL` matches as a whole."""
    is_a = lambda pattern: value.rlike(f"^(?:{pattern})$")
    keyed = lambda label: F.sha2(F.concat(F.lit(f"{key}|{label}|"), value), 512)
    digits = F.regexp_replace(value, "[^0-9]", "")

    email = F.concat(F.substring(F.sha2(F.concat(F.lit(f"{key}|email|"), F.lower(value)), 256), 1, 12), F.lit("@example.invalid"))
    more = F.transform(F.sequence(F.lit(0), F.floor(F.length(value) / 128)), lambda i: F.when(i == 0, keyed("secret")).otherwise(F.sha2(F.concat(keyed("secret"), i.cast("string")), 512)))
    secret = F.substring(F.array_join(more, ""), F.lit(1), F.length(value))
    secret = F.when(value.rlike("[A-F]"), F.upper(secret)).otherwise(secret)

    part = F.split(value, r"\.")
    pair = _feistel(part[0].cast("long") * 256 + part[1].cast("long"), part[2].cast("long") * 256 + part[3].cast("long"), 65536, 65536, key, "ipv4")
    octets = lambda p: F.concat_ws(".", F.shiftright(p["l"], 8), p["l"] % 256, F.shiftright(p["r"], 8), p["r"] % 256)
    address = F.transform(F.array(pair), octets)[0]

    first = F.lit("1900-01-01").cast("date")
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), first)
    pair = _feistel(F.floor(day / _DAY_PARTS[1]), day % _DAY_PARTS[1], *_DAY_PARTS, key, "date")
    moved = F.transform(F.array(pair), lambda p: F.date_add(first, (p["l"] * _DAY_PARTS[1] + p["r"]).cast("int")).cast("string"))[0]

    country = F.regexp_extract(value, COUNTRY, 0)
    subscriber = F.substring(value, F.length(country) + 1, F.length(value))
    phone = F.concat(country, _refill(subscriber, permute_digits(F.regexp_replace(subscriber, "[^0-9]", ""), key, "phone")))

    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    moved_body = permute_digits(body, key, "card")
    card = F.transform(F.array(moved_body), lambda b: F.concat(b, _luhn(b)))[0]
    number = F.when(_checked(digits), _refill(value, card)).otherwise(value)
    return (
        F.when(value.contains("@"), email)
        .when(is_a(SECRET) & (F.length(value) >= 32), secret)
        .when(is_a(IPV4), address)
        .when(is_a(DATE), F.coalesce(moved, value))
        .when(is_a(SSN), _refill(value, permute_digits(digits, key, "ssn")))
        .when(is_a(NUMBER), number)
        .otherwise(phone)
    )


def is_personal(value: Column) -> Column:
    """Whether a value that :data:`PERSONAL` matches is a real date or a checked number, where it looks like one."""
    return (
        F.when(value.rlike(f"^(?:{DATE})$"), F.try_to_date(value, "yyyy-MM-dd").isNotNull())
        .when(value.rlike(f"^(?:{NUMBER})$"), _checked(F.regexp_replace(value, "[^0-9]", "")))
        .otherwise(True)
    )


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced and ``n_replaced`` added.

    Whole texts are read. A text without personal data stays as it is, character
    for character; a null text stays null with count 0. Dates of the right form
    that do not exist and long numbers without check digit stay and are not counted. Repeated rows stay repeated.
    """
    text = F.col(text_col)
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)))
    # One array element carries the matches and their neighbours, so each text is
    # searched once and cut once, and only where it has a match.
    rebuilt = F.transform(
        F.array(F.struct(found.alias("values"))),
        lambda one: F.when(
            F.size(one["values"]) > 0,
            F.struct(
                F.array_join(
                    F.zip_with(
                        F.split(text, PERSONAL, -1),
                        F.transform(one["values"], lambda value: pseudonym(value, key)),
                        lambda plain, replaced: F.concat(plain, F.coalesce(replaced, F.lit(""))),
                    ),
                    "",
                ).alias("text"),
                F.size(F.filter(one["values"], is_personal)).alias("n"),
            ),
        ),
    )
    made = "_rebuilt"
    while made in docs.columns:
        made += "_"
    marked = docs.withColumn(made, F.explode(rebuilt))
    columns = [
        F.coalesce(F.col(f"{made}.text"), text).alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c != "n_replaced"
    ]
    return marked.select(*columns, F.coalesce(F.col(f"{made}.n"), F.lit(0)).alias("n_replaced"))
