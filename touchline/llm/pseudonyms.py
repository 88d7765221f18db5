"""Format-preserving pseudonyms for personal data in texts.

A keyed Feistel network permutes the values of each format among themselves:
a card number becomes another valid card number, a date another date, an
address another address of the same shape.  Equal values get equal
pseudonyms in every document, so records stay linked, and without the key
nobody can compute the value back.  All of it is built-in column functions.

What is replaced, once it passes its own check:

* e-mail addresses (the top-level domain stays; equal domains stay equal, whatever their case),
* IPv4 addresses with numbers up to 255,
* card numbers of 13 to 19 digits that pass the Luhn check,
* IBANs whose check digits are right (country and length stay),
* social security numbers of a range that is issued,
* phone numbers with a country code or area code (the country code stays; a number stays linked however it is spaced),
* calendar dates of the years 1000 to 9999, with or without leading zeros or a time after ``T`` (century and time stay),
* quoted values assigned to a name such as ``token`` or ``password``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9-])"
SECRET = r"(?<!\w)(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)[\"']?\s{0,4}[=:]\s{0,4}[\"'][^\"'\s]{8,256}[\"']"
ADDRESS = r"(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\w|\.\d)"
IBAN = r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
DATE = (r"(?<![\w./-])(?:\d{4}-\d{1,2}-\d{1,2}(?=T\d)"
        r"|(?:\d{4}-\d{1,2}-\d{1,2}|\d{4}/\d{1,2}/\d{1,2}|\d{1,2}\.\d{1,2}\.\d{4}|\d{1,2}/\d{1,2}/\d{4})(?!\w|[./-]\d))")
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
PHONE = (r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
         r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?![\w]|-\d)")
CARD = r"(?<![\w.-])(?:\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w|-\d)"
#: What stays of a phone number: the country code, of one, two or three digits as they are assigned, and a zero that is dialled inside the country only.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}|\d{1,2}(?=\D))(?:[ .-]?\(0\))?"
#: Every match holds one of these; texts without them, which are most, need no closer look.
SIGNS = r"[0-9@]|[=:]\s{0,4}[\"']"
ANY = "|".join([EMAIL, SECRET, ADDRESS, IBAN, DATE, SOCIAL, PHONE, CARD])
#: How a date starts or what it holds, and its format.
DATE_FORMATS = {r"^\d{4}-": "yyyy-MM-dd", r"^\d{4}/": "yyyy/MM/dd", r"\.": "dd.MM.yyyy", r"^\d{2}/": "MM/dd/yyyy"}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _digest(key: str, *parts: Column | str) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *(p if isinstance(p, Column) else F.lit(p) for p in parts)), 256)


def _number(digest: Column, digits: int = 12) -> Column:
    return F.conv(F.substring(digest, 1, digits), 16, 10).cast("long")


def _rotated(text: Column, digest: Column) -> Column:
    """Every letter and digit moved within its alphabet by the digest's next four hex digits."""

    def moved(c: Column, i: Column, digest: Column) -> Column:
        by = F.conv(F.substring(digest, i * 4 % 60 + 1, F.lit(4)), 16, 10).cast("int")
        within = lambda first, size: F.char((F.ascii(c) - first + by) % size + first)
        return F.when(c.between("0", "9"), within(48, 10)).when(c.between("a", "z"), within(97, 26)).when(c.between("A", "Z"), within(65, 26)).otherwise(c)

    return _let(digest, lambda d: F.array_join(F.transform(F.split(text, ""), lambda c, i: moved(c, i, d)), ""))


def permuted(text: Column, key: str, kind: str) -> Column:
    """A keyed permutation of all ASCII texts with the same classes of characters in the same places."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        F.struct(F.substring(text, F.lit(1), half).alias("left"), F.substring(text, half + 1, F.length(text)).alias("right")),
        lambda s, i: F.struct(s["right"].alias("left"), _rotated(s["left"], _digest(key, kind, i.cast("string"), s["right"])).alias("right")),
        lambda s: F.concat(s["left"], s["right"]))


def permuted_pair(left: Column, right: Column, n_left: Column, n_right: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the pairs below ``(n_left, n_right)``; a struct of ``left`` and ``right``."""

    def turn(s: Column, i: Column) -> Column:
        first = (s["left"] + _number(_digest(key, kind, i.cast("string"), s["right"].cast("string")))) % n_left
        return _let(first, lambda x: F.struct(
            x.alias("left"), ((s["right"] + _number(_digest(key, kind, i.cast("string"), F.lit("r"), x.cast("string")))) % n_right).alias("right")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(left.cast("long").alias("left"), right.cast("long").alias("right")), turn)


def _plain(text: Column) -> Column:
    return F.regexp_replace(text, "[^A-Za-z0-9]", "")


def _refilled(form: Column, values: Column) -> Column:
    """``values`` in the places of the letters and digits of ``form``."""
    place = lambda i: F.length(_plain(F.substring(form, F.lit(1), i + 1)))
    filled = lambda c, i, v: F.when(c.rlike("[A-Za-z0-9]"), F.substring(v, place(i), F.lit(1))).otherwise(c)
    return _let(values, lambda v: F.array_join(F.transform(F.split(form, ""), lambda c, i: filled(c, i, v)), ""))


def _reshaped(text: Column, key: str, kind: str) -> Column:
    return _refilled(text, permuted(_plain(text), key, kind))


def _reshaped_any_case(text: Column, key: str, kind: str) -> Column:
    """Texts that differ in case only get pseudonyms that differ in case only."""
    recased = lambda c, old: F.when(old.between("A", "Z"), F.upper(c)).otherwise(c)
    return F.array_join(F.zip_with(F.split(_reshaped(F.lower(text), key, kind), ""), F.split(text, ""), recased), "")


def _luhn(digits: Column) -> Column:
    """The sum that a valid number has at a multiple of ten."""
    value = lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c > "4", 9).otherwise(0))
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, b: a + b)


def _mod97(iban: Column) -> Column:
    """The remainder that a valid IBAN has at one; letters count 10 to 35."""
    turned = F.concat(F.substring(iban, F.lit(5), F.length(iban)), F.substring(iban, 1, 4))
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda r, c: F.when(c <= "9", r * 10 + F.ascii(c) - 48).otherwise(r * 100 + F.ascii(c) - 55) % 97)


def _email(m: Column, key: str) -> Column:
    top = F.concat(F.lit("."), F.substring_index(m, ".", -1))
    domain = F.substring_index(m, "@", -1)
    names = F.substring(domain, F.lit(1), F.length(domain) - F.length(top))
    return F.concat(_reshaped_any_case(F.substring_index(m, "@", 1), key, "name"), F.lit("@"), _reshaped_any_case(names, key, "domain"), top)


def _secret(m: Column, key: str) -> Column:
    value = F.regexp_extract(m, "[\"'](.*)[\"']$", 1)
    return F.concat(F.substring(m, F.lit(1), F.length(m) - F.length(value) - 1), _reshaped(value, key, "secret"), F.right(m, F.lit(1)))


def _address(m: Column, key: str) -> Column:
    part = lambda i: F.split(m, r"\.")[i].cast("int")
    new = permuted_pair(part(0) * 256 + part(1), part(2) * 256 + part(3), F.lit(65536), F.lit(65536), key, "address")
    made = _let(new, lambda n: F.concat_ws(".", *(x.cast("string") for half in ("left", "right") for x in (F.floor(n[half] / 256), n[half] % 256))))
    return F.when(F.greatest(*map(part, range(4))) < 256, made)


def _iban(m: Column, key: str) -> Column:
    country = F.substring(m, 1, 2)
    new = F.concat(country, F.lit("00"), permuted(F.substring(_plain(m), F.lit(5), F.length(m)), key, "iban"))
    checked = _let(new, lambda n: F.concat(country, F.lpad((98 - _mod97(n)).cast("string"), 2, "0"), F.substring(n, F.lit(5), F.length(n))))
    return F.when(_mod97(_plain(m)) == 1, _let(checked, lambda n: _refilled(m, n)))


def _date_as(m: Column, form: str, key: str) -> Column:
    """Centuries have 92 * 397 days, or 75 * 487 if they start with a leap year."""
    day = F.to_date(F.try_to_timestamp(m, F.lit(form)))
    first = F.make_date((F.floor(F.year(day) / 100) * 100).cast("int"), F.lit(1), F.lit(1))
    long = F.year(first) % 400 == 0
    wide = F.when(long, 487).otherwise(397)
    offset = F.date_diff(day, first)
    new = permuted_pair(F.floor(offset / wide), offset % wide, F.when(long, 75).otherwise(92), wide, key, "date")
    moved = _let(new, lambda n: F.date_format(F.date_add(first, (n["left"] * wide + n["right"]).cast("int")), form))
    return F.when(F.year(day) >= 1000, moved)


def _date(m: Column, key: str) -> Column:
    def moved(full: Column) -> Column:
        made = F.lit(None).cast("string")
        for start, form in reversed(DATE_FORMATS.items()):
            made = F.when(full.rlike(start), _date_as(full, form, key)).otherwise(made)
        return _let(made, lambda new: F.when(full == m, new).otherwise(F.regexp_replace(new, r"\b0(\d)\b", "$1")))

    return _let(F.regexp_replace(m, r"\b(\d)\b", "0$1"), moved)


def _social(m: Column, key: str) -> Column:
    """Area 001-899 but 666, group 01-99 and serial 0001-9999, as they are issued."""
    area, group, serial = (F.split(m, "-")[i].cast("int") for i in range(3))
    rank = (area - 1 - F.when(area > 666, 1).otherwise(0)) * 99 + group - 1
    new = permuted_pair(rank, serial - 1, F.lit(898 * 99), F.lit(9999), key, "social")
    back = lambda n: F.floor(n["left"] / 99) + 1
    made = _let(new, lambda n: F.format_string("%03d-%02d-%04d", (back(n) + F.when(back(n) > 665, 1).otherwise(0)).cast("long"), n["left"] % 99 + 1, n["right"] + 1))
    return F.when(area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), made)


def _phone(m: Column, key: str) -> Column:
    country = F.regexp_extract(m, COUNTRY, 0)
    rest = F.substring(m, F.length(country) + 1, F.length(m))
    return F.when(F.length(_plain(m)).between(8, 15), F.concat(country, _reshaped(rest, key, "phone")))


def _card(m: Column, key: str) -> Column:
    digits = _plain(m)
    body = permuted(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    whole = _let(body, lambda b: F.concat(b, ((10 - _luhn(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
    return F.when(_luhn(digits) % 10 == 0, _let(whole, lambda w: _refilled(m, w)))


#: Tried in this order; the first format that fits a match decides.
FORMATS = {EMAIL: _email, SECRET: _secret, ADDRESS: _address, IBAN: _iban, DATE: _date, SOCIAL: _social, PHONE: _phone, CARD: _card}


def pseudonym(match: Column, key: str) -> Column:
    """The pseudonym of a string that one of the formats matches; null if it fails that format's check."""
    made = F.lit(None).cast("string")
    for pattern, make in reversed(FORMATS.items()):
        made = F.when(match.rlike(f"^(?:{pattern})$"), make(match, key)).otherwise(made)
    return made


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text``; all other columns and rows stay as they are.

    Texts keep their length but for IPv4 addresses.  Null and empty texts stay.
    """
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    new = F.transform(found, lambda m: F.coalesce(pseudonym(m, key), m))
    between = F.split("text", ANY, -1)
    rebuilt = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return docs.withColumn("text", F.when(F.col("text").rlike(SIGNS), rebuilt).otherwise(F.col("text")))
